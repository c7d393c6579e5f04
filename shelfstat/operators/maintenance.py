"""Table maintenance: defaults, new ids, conditional updates and deletes,
cascading deletes and key changes, schema widening, guarded appends and merges.

Every function takes DataFrames and returns DataFrames (the new table
state, or a change log); publishing the new state as snapshots is the
caller's step, through `SnapshotStore`. Nothing is collected to the driver:
new ids come from two-level positions (counts per id chunk, then offsets
over the chunks), cascades are semi-joins along the reference graph, and
merges are anti-joins plus unions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from shelfstat.plans.admission import DEFAULT_CHUNK_WIDTH, admit_against_stock
from shelfstat.plans.frames import dealt, distinct_lines, materialize
from shelfstat.sources.schema import DEFAULTS, FOREIGN_KEYS, PRIMARY_KEYS, TABLE_SCHEMAS
from shelfstat.sources.tables import StoreTables

# Tables in an order where every parent comes before its children.
PARENTS_FIRST = (
    "departments",
    "manufacturers",
    "discount_cards",
    "workers",
    "goods",
    "invoice",
    "receipts",
    "supplies",
    "selling",
)


def apply_defaults(batch: DataFrame, table: str) -> DataFrame:
    """The batch with the table's declared columns in declared order.

    A declared column the batch leaves out gets its declared default (NULL
    when it has none). Columns the batch carries pass through unchanged,
    explicit NULLs included.
    """
    defaults = DEFAULTS.get(table, {})
    present = set(batch.columns)
    cols = []
    for field in TABLE_SCHEMAS[table].fields:
        if field.name in present:
            cols.append(F.col(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return batch.select(*cols)


def positions(df: DataFrame, order: str, out: str = "position", chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Add `out` = 1-based position of each row in ascending `order` (a unique bigint).

    Rows are counted per chunk of `chunk_width` consecutive order values;
    chunk offsets are a running sum over the chunk counts (one small row per
    non-empty chunk), and the in-chunk position a row_number per chunk. No
    task sees more than one chunk of rows.
    """
    chunked = df.withColumn("_chunk", F.expr(f"{order} div {int(chunk_width)}"))
    counts = chunked.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_chunk").orderBy(order)
    return (
        chunked.join(offsets, "_chunk")
        .withColumn(out, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_chunk", "_offset")
    )


def assign_ids(batch: DataFrame, table: DataFrame, id_col: str, order: str, out: str = "new_id") -> DataFrame:
    """Give each batch row new id = M + k, M the table's largest id, k its position in `order`."""
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_m"))
    placed = positions(batch, order, "_k")
    above = placed.crossJoin(F.broadcast(top))  # one row
    return above.withColumn(out, (F.col("_m") + F.col("_k")).cast("bigint")).drop("_m", "_k")


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Every row; rows where `condition` is true get `assignments`, NULL conditions change nothing."""
    hit = F.coalesce(condition, F.lit(False))
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(
        *[
            F.when(hit, assignments[c].cast(types[c])).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows for which `condition` is false or NULL."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def _children(parent: str) -> list[tuple[str, str, str]]:
    """(child table, child column, parent column) of every reference to `parent`."""
    return [(c, col, pcol) for c, col, p, pcol in FOREIGN_KEYS if p == parent]


def cascade_delete(t: StoreTables, table: str, condition: Column) -> tuple[DataFrame, StoreTables]:
    """Delete rows of `table` matching `condition` and every row depending on them.

    Returns (deleted, new tables): deleted has one row per deleted row,
    (table, id), repeated rows once. A row is deleted when any reference
    path from a deleted row reaches it; NULL references never match.
    """
    doomed: dict[str, DataFrame] = {}
    kept: dict[str, DataFrame] = {}
    for name in PARENTS_FIRST:
        frame = dealt(t.selling, "sel_t_id") if name == "selling" else t.table(name)
        hit = F.coalesce(condition, F.lit(False)) if name == table else F.lit(False)
        marked = frame.withColumn("_gone", hit)
        refs = [(p, col) for child, col, p, _ in FOREIGN_KEYS if child == name and p in doomed]
        refs.sort(key=lambda ref: ref[1] != "sel_t_id")  # sale lines are dealt out for this join already
        for parent, col in refs:
            gone_key, hit_flag = f"_{col}_gone", f"_{col}_hit"
            keys = doomed[parent].select(F.col(PRIMARY_KEYS[parent]).alias(gone_key)).distinct().withColumn(hit_flag, F.lit(True))
            marked = (
                marked.join(keys, marked[col] == keys[gone_key], "left")
                .withColumn("_gone", F.col("_gone") | F.coalesce(F.col(hit_flag), F.lit(False)))
                .drop(gone_key, hit_flag)
            )
        if name == table or refs:
            doomed[name] = marked.filter("_gone").drop("_gone")
            kept[name] = marked.filter(~F.col("_gone")).drop("_gone")
    deleted = reduce(
        lambda a, b: a.unionByName(b),
        [
            d.select(F.lit(n).alias("table"), F.col(PRIMARY_KEYS[n]).cast("bigint").alias("id"))
            for n, d in doomed.items()
        ],
    ).distinct()
    return deleted, t.replace(**kept)


def cascade_rekey(t: StoreTables, parent: str, mapping: DataFrame) -> tuple[DataFrame, StoreTables]:
    """Change `parent` keys through mapping (old, new) and carry them into every reference.

    Returns (changes, new tables): one change row per changed value, with
    table, id (the row's first column after the change), column, old_value,
    new_value. Unmapped values stay as they are.
    """
    m = mapping.select(F.col("old").cast("bigint").alias("_old"), F.col("new").cast("bigint").alias("_new")).dropDuplicates(["_old"])
    targets = [(parent, PRIMARY_KEYS[parent])] + [(c, col) for c, col, _ in _children(parent)]
    new_frames: dict[str, DataFrame] = {}
    changes = []
    for name, col in targets:
        frame = new_frames.get(name, t.table(name))
        joined = frame.join(m, frame[col] == m._old, "left")
        changed = F.col("_new").isNotNull()
        updated = joined.select(*[F.when(changed, F.col("_new")).otherwise(F.col(c)).alias(c) if c == col else F.col(c) for c in frame.columns], changed.alias("_changed"), F.col("_old"), F.col("_new"))
        key = PRIMARY_KEYS[name]
        changes.append(
            updated.filter("_changed").select(
                F.lit(name).alias("table"),
                F.col(key).cast("bigint").alias("id"),
                F.lit(col).alias("column"),
                F.col("_old").alias("old_value"),
                F.col("_new").alias("new_value"),
            )
        )
        new_frames[name] = updated.drop("_changed", "_old", "_new")
    return reduce(lambda a, b: a.unionByName(b), changes), t.replace(**new_frames)


def widen_schema(schema: StructType, name: str, dtype: DataType) -> StructType:
    """`schema` with a new nullable column appended (unchanged if already present)."""
    if name in schema.fieldNames():
        return schema
    return StructType(list(schema.fields) + [StructField(name, dtype, True)])


def add_column(df: DataFrame, name: str, dtype: DataType) -> DataFrame:
    """Every row with a new nullable column `name`, NULL on all existing rows."""
    return df.select(*df.columns, F.lit(None).cast(dtype).alias(name))


# Rules of a new sale line, in the order they are checked; the first failing one is reported.
SALE_BATCH_RULES = ("units_null", "units_not_positive", "unknown_receipt", "unknown_product", "already_stored", "no_stock")


def append_sale_batch(t: StoreTables, stored: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Admit a batch of sale lines after the stored ones.

    Returns (status, new_selling, quarantine): one status row per batch line
    (sel_id, status, rule); the stored lines plus the accepted ones; the
    rejected batch lines with their rule. Batch lines passing the value and
    parent rules are admitted per product in ascending sel_id against the
    stock left after all stored lines.
    """
    receipts = t.receipts.select(F.col("t_id").alias("_t")).distinct()
    goods = t.goods.select(F.col("g_id").alias("_g")).distinct()
    stored_ids = stored.select(F.col("sel_id").alias("_s")).distinct()
    checked = (
        batch.join(receipts, batch.sel_t_id == receipts._t, "left")
        .join(goods, F.col("sel_g_id") == goods._g, "left")
        .join(stored_ids, F.col("sel_id") == stored_ids._s, "left")
    )
    u = F.col("sel_units_amount")
    first_rule = (
        F.when(u.isNull(), "units_null")
        .when(u <= 0, "units_not_positive")
        .when(F.col("_t").isNull(), "unknown_receipt")
        .when(F.col("_g").isNull(), "unknown_product")
        .when(F.col("_s").isNotNull(), "already_stored")
    )
    checked = checked.withColumn("_rule", first_rule).drop("_t", "_g", "_s")
    received = t.supplies.groupBy(F.col("s_g_id").alias("g_id")).agg(F.sum(F.coalesce(F.col("s_units_amount"), F.lit(0))).alias("_in"))
    sold = distinct_lines(stored).groupBy(F.col("sel_g_id").alias("g_id")).agg(F.sum(F.coalesce(F.col("sel_units_amount"), F.lit(0))).alias("_out"))
    opening = received.join(sold, "g_id", "full").select(
        "g_id", (F.coalesce(F.col("_in"), F.lit(0)) - F.coalesce(F.col("_out"), F.lit(0))).cast("bigint").alias("opening")
    )
    candidates = checked.filter(F.col("_rule").isNull()).select(*batch.columns).withColumn("g_id", F.col("sel_g_id")).withColumn("_units", u)
    admitted = admit_against_stock(candidates, opening, key="g_id", order="sel_id", units="_units")
    replayed = admitted.select(
        *batch.columns, F.when(F.col("accepted"), F.lit(None).cast("string")).otherwise(F.lit("no_stock")).alias("_rule")
    )
    judged = materialize(checked.filter(F.col("_rule").isNotNull()).unionByName(replayed))  # all three results read it
    status = judged.select(
        "sel_id",
        F.when(F.col("_rule").isNull(), "accepted").otherwise("rejected").alias("status"),
        F.col("_rule").alias("rule"),
    )
    accepted = judged.filter(F.col("_rule").isNull()).select(*stored.columns)
    quarantine = judged.filter(F.col("_rule").isNotNull()).select(*batch.columns, F.col("_rule").alias("rule"))
    return status, stored.unionByName(accepted), quarantine


def upsert(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Merge `batch` into `current` by `key`: batch rows replace or insert, other rows stay."""
    incoming = batch.select(*current.columns)
    keys = incoming.select(F.col(key).alias("_k")).distinct()
    untouched = current.join(keys, current[key] == keys._k, "left_anti")
    return untouched.unionByName(incoming)
