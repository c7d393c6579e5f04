"""Audits of the stored tables against the store's business rules.

Each audit returns one row per violation. Comparisons with a predecessor id
are equi-joins on `id - 1`, never a window ordered over a whole table, so
they partition on the id like any other join. Group rules ("the lowest id
of a group is kept") aggregate the group's minimum and join it back, which
AQE's skew-join handling splits when one group is very large.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfstat.functions.columns import as_date, calendar_age, day_start
from shelfstat.plans.admission import admit_against_stock
from shelfstat.plans.frames import distinct_lines, materialize
from shelfstat.plans.keys import missing_ids, repeated_ids
from shelfstat.sources.schema import (
    DEFAULT_AS_OF,
    EARLIEST_DATE,
    ENUMS,
    FOREIGN_KEYS,
    MAX_LENGTHS,
    MIN_HIRING_AGE,
    OPTIONAL_COLUMNS,
    PRIMARY_KEYS,
    RETIREMENT_AGE,
    TABLE_NAMES,
    TABLE_SCHEMAS,
    UNIQUE_COLUMNS,
)
from shelfstat.sources.tables import StoreTables


#: Missing keys that are sent to every task at most: about 50 MB.
MOST_MISSING = 1_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rules(df: DataFrame, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """key, rule: one row per rule whose condition is true (a NULL condition is no violation)."""
    hits = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return df.select(F.col(key), F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("rule"))


def check_worker_dates(t: StoreTables) -> DataFrame:
    """Workers born after hire, fired before hire, or hired at 16 or younger."""
    w = t.workers
    return _rules(
        w,
        "w_id",
        [
            ("birth_after_hire", F.col("w_birth_date") > F.col("w_employment_date")),
            ("hire_after_firing", F.col("w_firing_date") < F.col("w_employment_date")),
            ("hired_too_young", (F.year("w_employment_date") - F.year("w_birth_date")) <= MIN_HIRING_AGE),
        ],
    )


CHECK_WORKER_DATES_SQL = """
SELECT w_id, 'birth_after_hire' AS rule FROM workers WHERE w_birth_date > w_employment_date
UNION ALL SELECT w_id, 'hire_after_firing' FROM workers WHERE w_firing_date < w_employment_date
UNION ALL SELECT w_id, 'hired_too_young' FROM workers WHERE year(w_employment_date) - year(w_birth_date) <= 16
"""


def _employment_rules(df: DataFrame, key: str, ts: str, job_rule: str, job: str) -> DataFrame:
    day = F.to_date(F.col(ts))
    not_employed = (day < F.col("w_employment_date")) | (F.col("w_firing_date").isNotNull() & (day > F.col("w_firing_date")))
    return _rules(df, key, [(job_rule, F.col("w_job") != F.lit(job)), ("not_employed", not_employed)])


def check_delivery_receiver(t: StoreTables) -> DataFrame:
    """Deliveries received by a worker who was not an employed purchasing manager that day."""
    w = t.workers.select("w_id", "w_job", "w_employment_date", "w_firing_date")
    joined = t.invoice.join(w, t.invoice.i_w_id == w.w_id)
    return _employment_rules(joined, "i_id", "i_date_time", "not_purchasing_manager", "purchasing_manager")


def _employment_sql(table: str, key: str, ts: str, worker: str, rule: str, job: str) -> str:
    return f"""
SELECT {key}, '{rule}' AS rule FROM {table} JOIN workers ON {worker} = w_id WHERE w_job <> '{job}'
UNION ALL SELECT {key}, 'not_employed' FROM {table} JOIN workers ON {worker} = w_id
WHERE CAST({ts} AS DATE) < w_employment_date OR (w_firing_date IS NOT NULL AND CAST({ts} AS DATE) > w_firing_date)
"""


CHECK_DELIVERY_RECEIVER_SQL = _employment_sql("invoice", "i_id", "i_date_time", "i_w_id", "not_purchasing_manager", "purchasing_manager")


def check_receipt_cashier(t: StoreTables) -> DataFrame:
    """Receipts issued by a worker who was not an employed cashier that day."""
    w = t.workers.select("w_id", "w_job", "w_employment_date", "w_firing_date")
    joined = t.receipts.join(w, t.receipts.t_w_id == w.w_id)
    return _employment_rules(joined, "t_id", "t_date_time", "not_cashier", "cashier")


CHECK_RECEIPT_CASHIER_SQL = _employment_sql("receipts", "t_id", "t_date_time", "t_w_id", "not_cashier", "cashier")


def check_stock_available(t: StoreTables) -> DataFrame:
    """Sale lines that, replayed in id order per product, would take stock below zero.

    Lines with null or non-positive units take no part. Opening stock is all
    units ever received. A reported line consumes nothing.
    """
    lines = (
        distinct_lines(t.selling)
        .filter(F.col("sel_units_amount") > 0)
        .select("sel_id", F.col("sel_g_id").alias("g_id"), F.col("sel_units_amount").alias("units"))
    )
    opening = t.supplies.groupBy(F.col("s_g_id").alias("g_id")).agg(
        F.sum(F.coalesce(F.col("s_units_amount"), F.lit(0))).cast("bigint").alias("opening")
    )
    replay = admit_against_stock(lines, opening, key="g_id", order="sel_id", units="units")
    return replay.filter(~F.col("accepted")).select(
        "sel_id", F.col("g_id").alias("sel_g_id"), F.col("units").cast("int").alias("units"), "stock_before"
    )


def check_lot_expiry(t: StoreTables) -> DataFrame:
    """Lots whose delivery arrived after 00:00 of their expiry date."""
    lots = t.supplies.join(t.invoice, t.supplies.s_i_id == t.invoice.i_id)
    return lots.filter(F.col("i_date_time") > F.col("s_expiration_date").cast("timestamp_ntz")).select(
        "s_id", F.col("i_date_time").alias("delivered_at"), F.col("s_expiration_date").alias("expires_on")
    )


CHECK_LOT_EXPIRY_SQL = """
SELECT s_id, i_date_time AS delivered_at, s_expiration_date AS expires_on
FROM supplies JOIN invoice ON s_i_id = i_id WHERE i_date_time > CAST(s_expiration_date AS TIMESTAMP)
"""


def _earlier_than_predecessor(df: DataFrame, key: str, ts: str) -> DataFrame:
    """key, ts, previous_time: rows strictly earlier than the row with id key - 1."""
    prev = df.select((F.col(key) + 1).alias(key), F.col(ts).alias("previous_time"))
    return df.select(key, ts).join(prev, key).filter(F.col(ts) < F.col("previous_time"))


def check_delivery_sequence(t: StoreTables) -> DataFrame:
    """Deliveries recorded earlier than the delivery with the id just before them."""
    return _earlier_than_predecessor(t.invoice, "i_id", "i_date_time").select("i_id", "i_date_time", "previous_time")


CHECK_DELIVERY_SEQUENCE_SQL = """
SELECT a.i_id, a.i_date_time, b.i_date_time AS previous_time
FROM invoice a JOIN invoice b ON b.i_id = a.i_id - 1 WHERE a.i_date_time < b.i_date_time
"""


def check_duplicate_lots(t: StoreTables) -> DataFrame:
    """Lots repeating a product already listed in the same delivery; the lowest s_id is kept."""
    s = t.supplies.select("s_id", "s_i_id", "s_g_id")
    kept = s.groupBy("s_i_id", "s_g_id").agg(F.min("s_id").alias("kept_s_id"), F.count(F.lit(1)).alias("_n"))
    return (
        s.join(kept.filter(F.col("_n") > 1), ["s_i_id", "s_g_id"])
        .filter(F.col("s_id") != F.col("kept_s_id"))
        .select("s_id", "s_i_id", "s_g_id", "kept_s_id")
    )


CHECK_DUPLICATE_LOTS_SQL = """
SELECT s_id, s_i_id, s_g_id, kept_s_id FROM (
  SELECT *, min(s_id) OVER (PARTITION BY s_i_id, s_g_id) AS kept_s_id FROM supplies) WHERE s_id <> kept_s_id
"""


def check_receipt_sequence(t: StoreTables) -> DataFrame:
    """Receipts earlier than their predecessor id, and repeats of one cashier at one instant."""
    out_of_seq = _earlier_than_predecessor(t.receipts, "t_id", "t_date_time").select(
        "t_id", F.lit("out_of_sequence").alias("rule")
    )
    r = t.receipts.select("t_id", "t_w_id", "t_date_time")
    first = r.groupBy("t_w_id", "t_date_time").agg(F.min("t_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    same = (
        r.join(first.filter(F.col("_n") > 1), ["t_w_id", "t_date_time"])
        .filter(F.col("t_id") != F.col("_first"))
        .select("t_id", F.lit("same_instant").alias("rule"))
    )
    return out_of_seq.unionByName(same)


CHECK_RECEIPT_SEQUENCE_SQL = """
SELECT a.t_id, 'out_of_sequence' AS rule FROM receipts a JOIN receipts b ON b.t_id = a.t_id - 1
WHERE a.t_date_time < b.t_date_time
UNION ALL
SELECT t_id, 'same_instant' FROM (
  SELECT t_id, min(t_id) OVER (PARTITION BY t_w_id, t_date_time) AS f FROM receipts) WHERE t_id <> f
"""

# Columns checked against a range, with the rule's condition for a bad value.
_POSITIVE = (("goods", "g_retail_price"), ("supplies", "s_purchase_price"), ("supplies", "s_units_amount"), ("selling", "sel_units_amount"))
_DATED = (("workers", "w_employment_date"), ("invoice", "i_date_time"), ("receipts", "t_date_time"))


def _domain_rules(name: str, as_of: dt.date) -> list[tuple[str, str, Column]]:
    """(column, rule, condition) for every domain rule of table `name`."""
    out: list[tuple[str, str, Column]] = []
    for field in TABLE_SCHEMAS[name].fields:
        c = F.col(field.name)
        if field.name not in OPTIONAL_COLUMNS:
            out.append((field.name, "not_null", c.isNull()))
        if (name, field.name) in MAX_LENGTHS:
            out.append((field.name, "too_long", F.length(c) > MAX_LENGTHS[(name, field.name)]))
        if (name, field.name) in ENUMS:
            out.append((field.name, "bad_enum", ~c.isin(*ENUMS[(name, field.name)])))
        if (name, field.name) in _POSITIVE:
            out.append((field.name, "out_of_range", c <= 0))
        if (name, field.name) in _DATED:
            low, high = day_start(EARLIEST_DATE), day_start(as_of + dt.timedelta(days=1))
            v = c.cast("timestamp_ntz")
            out.append((field.name, "out_of_range", (v < low) | (v >= high)))
    if name == "discount_cards":
        p = F.col("dc_percentage")
        out.append(("dc_percentage", "out_of_range", (p < 0) | (p > 100)))
    if name == "workers":
        out.append(("w_birth_date", "out_of_range", calendar_age(as_of, "w_birth_date") >= RETIREMENT_AGE))
    return out


def check_domains(t: StoreTables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Missing required values, over-long text, unknown labels and out-of-range values in all nine tables."""
    day = as_date(as_of)
    parts = []
    for name in TABLE_NAMES:
        rules = _domain_rules(name, day)
        hits = F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(col).alias("column"), F.lit(rule).alias("rule")))
                for col, rule, cond in rules
            ]
        )
        parts.append(
            t.table(name).select(
                F.lit(name).alias("table"),
                F.col(PRIMARY_KEYS[name]).cast("bigint").alias("id"),
                F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("h"),
            ).select("table", "id", "h.column", "h.rule")
        )
    return _union(parts).distinct()


def _check_domains_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        key = PRIMARY_KEYS[name]
        for field in TABLE_SCHEMAS[name].fields:
            c = field.name
            conds = []
            if c not in OPTIONAL_COLUMNS:
                conds.append(("not_null", f"{c} IS NULL"))
            if (name, c) in MAX_LENGTHS:
                conds.append(("too_long", f"length({c}) > {MAX_LENGTHS[(name, c)]}"))
            if (name, c) in ENUMS:
                labels = ", ".join(f"'{x}'" for x in ENUMS[(name, c)])
                conds.append(("bad_enum", f"{c} NOT IN ({labels})"))
            if (name, c) in _POSITIVE:
                conds.append(("out_of_range", f"{c} <= 0"))
            if (name, c) in _DATED:
                conds.append(("out_of_range", f"(CAST({c} AS TIMESTAMP) < TIMESTAMP '2010-07-19' OR CAST({c} AS TIMESTAMP) >= TIMESTAMP '2018-01-01')"))
            if c == "dc_percentage":
                conds.append(("out_of_range", "(dc_percentage < 0 OR dc_percentage > 100)"))
            if c == "w_birth_date":
                conds.append(("out_of_range", "2017 - year(w_birth_date) >= 60"))
            for rule, cond in conds:
                parts.append(f"SELECT '{name}' AS \"table\", CAST({key} AS BIGINT) AS id, '{c}' AS \"column\", '{rule}' AS rule FROM {name} WHERE {cond}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n)"


CHECK_DOMAINS_SQL = _check_domains_sql()


def _key_columns() -> list[tuple[str, str]]:
    return [(name, PRIMARY_KEYS[name]) for name in TABLE_NAMES] + list(UNIQUE_COLUMNS)


def check_unique_keys(t: StoreTables) -> DataFrame:
    """Values of the nine primary keys and three unique columns held by more than one row.

    Ids are counted in blocks, so far fewer rows are shuffled than there are ids.
    """
    parts = []
    for name, col in _key_columns():
        rows = t.table(name)
        if isinstance(rows.schema[col].dataType, IntegralType):
            found = repeated_ids(rows, col)
        else:
            found = rows.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
        parts.append(found.select(F.lit(name).alias("table"), F.lit(col).alias("column"), F.col("value").cast("string").alias("value"), "rows"))
    return _union(parts)


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS \"table\", '{col}' AS \"column\", CAST({col} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM {name} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    for name, col in _key_columns()
)


def check_foreign_keys(t: StoreTables) -> DataFrame:
    """Non-null references that point to no existing parent row.

    The missing keys are found first, among the distinct ones, and are
    stored. Then the rows that hold them are fetched. While the missing keys
    are few enough to be sent to every task, no child table is shuffled.
    """
    lost = [
        missing_ids(t.table(child), col, t.table(parent), pcol).select(F.lit(child).alias("table"), F.lit(col).alias("column"), "missing")
        for child, col, parent, pcol in FOREIGN_KEYS
    ]
    missing = materialize(_union(lost))
    if missing.count() <= MOST_MISSING:
        missing = F.broadcast(missing)
    parts = []
    for name in dict.fromkeys(child for child, *_ in FOREIGN_KEYS):
        columns = [col for child, col, *_ in FOREIGN_KEYS if child == name]
        references = F.array(*(F.struct(F.lit(col).alias("column"), F.col(col).cast("bigint").alias("missing")) for col in columns))
        parts.append(t.table(name).select(F.lit(name).alias("table"), F.col(PRIMARY_KEYS[name]).cast("bigint").alias("id"), F.inline(references)))
    found = [part.join(missing, ["table", "column", "missing"]) for part in parts]
    return _union(found).select("table", "id", "column", "missing").distinct()


CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(
    f"SELECT '{child}' AS \"table\", {PRIMARY_KEYS[child]} AS id, '{col}' AS \"column\", {col} AS missing "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
    for child, col, parent, pcol in FOREIGN_KEYS
) + "\n)"
