"""Analyses across receipts, lots and cards: recalls, price history, baskets and loyalty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.functions.columns import amount, as_date, discounted, zero_if_null
from shelfstat.functions.duckdb_sql import LINES
from shelfstat.plans.admission import running_total
from shelfstat.plans.frames import distinct_lines, line_times, materialize
from shelfstat.sources.tables import StoreTables

# Units of a product that share a part when sales are matched with lots.
PART_UNITS = 1024


def trace_sales_to_lots(t: StoreTables) -> DataFrame:
    """The lots that every sale line's units came from, first in, first out.

    All units of a product are numbered, delivered ones by lot and sold ones
    by line; a line comes from the lots with the same numbers. Lines and lots
    meet in parts of PART_UNITS numbers, so a hot product is spread over many
    tasks and no line meets more than a part's lots. Units beyond everything
    delivered have no s_id.
    """

    def numbered(rows: DataFrame, order: str, tie: str | None = None) -> DataFrame:
        """Add `first` and `end`: the numbers of the row's units."""
        total = running_total(rows.filter(F.col("units") > 0), "g_id", order, "units", "end", tie=tie)
        return total.withColumn("first", F.col("end") - F.col("units"))

    def in_parts(rows: DataFrame) -> DataFrame:
        parts = F.sequence(F.expr(f"first div {PART_UNITS}"), F.expr(f"(end - 1) div {PART_UNITS}"))
        return rows.withColumn("part", F.explode(parts))

    units = lambda name: F.col(name).cast("bigint").alias("units")
    sold = distinct_lines(t.selling).select("sel_id", F.col("sel_t_id").alias("t_id"), F.col("sel_g_id").alias("g_id"), units("sel_units_amount"))
    sold = materialize(numbered(materialize(sold), "sel_id"))  # numbering reads the distinct lines twice
    lots = numbered(t.supplies.select("s_id", "s_i_id", F.col("s_g_id").alias("g_id"), units("s_units_amount")), "s_i_id", tie="s_id")
    lots = materialize(lots.select("s_id", "g_id", "first", "end"))
    lines, delivered = in_parts(sold).alias("l"), in_parts(lots).alias("d")
    first, end = F.greatest("l.first", "d.first"), F.least("l.end", "d.end")
    # Numbers that two rows share may span parts: they count in the part where they begin.
    here = (first < end) & (F.expr(f"greatest(l.first, d.first) div {PART_UNITS}") == F.col("part"))
    matched = lines.join(delivered, ["g_id", "part"]).filter(here)
    traced = matched.select("sel_id", "t_id", "g_id", "s_id", (end - first).alias("units"))
    stock = lots.groupBy("g_id").agg(F.max("end").alias("received"))
    beyond = sold.join(stock, "g_id", "left").withColumn("over", F.col("end") - F.greatest("first", zero_if_null("received")))
    missing = beyond.filter(F.col("over") > 0).select("sel_id", "t_id", "g_id", F.lit(None).cast("bigint").alias("s_id"), F.col("over").alias("units"))
    return traced.unionByName(missing)


TRACE_SALES_TO_LOTS_SQL = f"""
WITH l AS (SELECT *, sum(sel_units_amount) OVER (PARTITION BY sel_g_id ORDER BY sel_id) AS e
           FROM {LINES} WHERE sel_units_amount > 0),
d AS (SELECT *, sum(s_units_amount) OVER (PARTITION BY s_g_id ORDER BY s_i_id, s_id) AS f FROM supplies WHERE s_units_amount > 0),
r AS (SELECT s_g_id, sum(s_units_amount) AS received FROM d GROUP BY 1)
SELECT sel_id, sel_t_id AS t_id, sel_g_id AS g_id, s_id,
       least(e, f) - greatest(e - sel_units_amount, f - s_units_amount) AS units
FROM l JOIN d ON sel_g_id = s_g_id AND e - sel_units_amount < f AND f - s_units_amount < e
UNION ALL
SELECT sel_id, sel_t_id, sel_g_id, NULL, e - greatest(e - sel_units_amount, coalesce(received, 0))
FROM l LEFT JOIN r ON sel_g_id = s_g_id WHERE e > coalesce(received, 0)
"""


def revenue_at_sale_price(t: StoreTables, prices: DataFrame) -> DataFrame:
    """Net revenue per month and department at the price in force on each sale date, and at today's prices.

    prices: g_id, valid_from (date) and price. A product has the price with
    the latest valid_from on or before the date, else its current one.
    """
    history = prices.groupBy("g_id").agg(F.array_sort(F.collect_list(F.struct("valid_from", "price"))).alias("history"))
    goods = t.goods.select("g_id", "g_d_id", "g_retail_price").join(history, "g_id", "left")
    pairs = line_times(t).groupBy("sel_t_id", "sel_g_id", "t_dc_id", F.to_date("t_date_time").alias("sale_date")).agg(
        F.sum(zero_if_null("sel_units_amount")).alias("units")
    )
    cards = t.discount_cards.select("dc_id", "dc_percentage")
    in_force = F.filter("history", lambda p: p["valid_from"] <= F.col("sale_date"))
    price = F.coalesce(F.try_element_at(in_force, F.lit(-1))["price"], F.col("g_retail_price"))
    priced = (
        pairs.join(goods, pairs.sel_g_id == goods.g_id)
        .withColumn("price", price)
        .drop("history")  # so that the join with the cards doesn't shuffle it with every row
        .join(t.departments.select("d_id"), F.col("g_d_id") == F.col("d_id"))
        .join(cards, F.col("t_dc_id") == F.col("dc_id"), "left")
    )

    def net(price: str):
        gross = amount("units", price)
        return F.sum(F.coalesce(discounted(gross, F.col("dc_percentage")), gross)).cast("decimal(38,2)")

    month = F.trunc("sale_date", "month").alias("month")
    return priced.groupBy(month, "d_id").agg(net("price").alias("net"), net("g_retail_price").alias("net_current"))


def products_bought_together(t: StoreTables, one_in: int = 10_000) -> DataFrame:
    """Pairs of products in at least one of `one_in` baskets, with their shares and lift.

    A product in fewer baskets can't be in such a pair and is left out before
    pairs are made. That leaves a bounded number of products, as every basket
    holds few.
    """
    baskets = materialize(t.selling.select("sel_t_id", "sel_g_id").distinct())
    total = baskets.select("sel_t_id").distinct().agg(F.count("*").alias("total"))
    counts = baskets.groupBy("sel_g_id").agg(F.count("*").alias("n")).crossJoin(F.broadcast(total))  # one row
    counts = materialize(counts.filter(F.col("n") * one_in >= F.col("total")))
    often = baskets.join(counts.select("sel_g_id"), "sel_g_id", "left_semi")
    a, b = (often.select("sel_t_id", F.col("sel_g_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = a.join(b, "sel_t_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    of = lambda name: counts.select(F.col("sel_g_id").alias(f"product_{name}"), F.col("n").alias(f"n_{name}"), "total")
    known = pairs.join(of("a"), "product_a").join(of("b").drop("total"), "product_b").filter(F.col("baskets") * one_in >= F.col("total"))
    return known.select(
        "product_a",
        "product_b",
        "baskets",
        (F.col("baskets") / F.col("n_a")).alias("share_a"),
        (F.col("baskets") / F.col("n_b")).alias("share_b"),
        (F.col("baskets").cast("double") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT sel_t_id AS t, sel_g_id AS g FROM selling),
n AS (SELECT g, count(*) AS n FROM b GROUP BY 1), total AS (SELECT count(DISTINCT t) AS total FROM b),
p AS (SELECT x.g AS a, y.g AS b, count(*) AS baskets FROM b x JOIN b y ON x.t = y.t AND x.g < y.g GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, baskets, baskets / na.n AS share_a, baskets / nb.n AS share_b,
       CAST(baskets AS DOUBLE) * total / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.g = a JOIN n nb ON nb.g = b, total WHERE baskets * 10000 >= total
"""


def card_retention(t: StoreTables) -> DataFrame:
    """Of the cards first used in each month, those used again each number of months later."""
    month = F.trunc("t_date_time", "month").alias("month")
    used = t.receipts.filter(F.col("t_dc_id").isNotNull()).select("t_dc_id", month).distinct()
    since = used.withColumn("cohort_month", F.min("month").over(Window.partitionBy("t_dc_id")))  # one row for each month of a card
    after = F.months_between("month", "cohort_month").cast("int").alias("months_after")
    counts = since.groupBy("cohort_month", after).agg(F.count("*").alias("cards"))
    cohort = F.max(F.when(F.col("months_after") == 0, F.col("cards"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_cards", cohort).withColumn("share", F.col("cards") / F.col("cohort_cards"))


CARD_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT t_dc_id AS c, CAST(date_trunc('month', t_date_time) AS DATE) AS m FROM receipts WHERE t_dc_id IS NOT NULL),
f AS (SELECT c, min(m) AS cohort_month FROM u GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_cards FROM f GROUP BY 1)
SELECT cohort_month, datediff('month', cohort_month, m) AS months_after, count(*) AS cards, cohort_cards, count(*) / cohort_cards AS share
FROM u JOIN f USING (c) JOIN s USING (cohort_month) GROUP BY 1, 2, 4
"""


def predict_card_return(t: StoreTables, train_end: dt.date = dt.date(2017, 11, 30), months: int = 6, prior_cards: int = 20) -> DataFrame:
    """How likely each card is to be used in the month after train_end, the last day of a month.

    Cards with about as many visits so far are alike. The estimate is the
    share of such cards that came back, over each of the last `months` months.
    Groups with few cards lean towards the share of all cards, as if they had
    `prior_cards` more.
    """
    ends = [as_date(train_end)]
    for _ in range(months):
        ends.append(ends[-1].replace(day=1) - dt.timedelta(days=1))
    visits = t.receipts.filter(F.col("t_dc_id").isNotNull()).select(F.col("t_dc_id").alias("dc_id"), F.to_date("t_date_time").alias("day"))
    until = lambda end: F.count_if(F.col("day") <= F.lit(end))
    level = lambda count: F.floor(F.log2(count + 1) * 2).cast("int").alias("level")
    then = [F.struct(level(until(end)), until(end).alias("visits"), (until(after) > until(end)).alias("came")) for after, end in zip(ends, ends[1:])]
    cards = materialize(visits.filter(F.col("day") <= F.lit(ends[0])).groupBy("dc_id").agg(level(F.count("*")), F.array(*then).alias("then")))
    past = cards.select(F.explode("then").alias("p")).select("p.*").filter("visits > 0")
    groups = past.groupBy("level").agg(F.count_if("came").alias("came"), F.count("*").alias("cards"))
    usual = past.agg(F.coalesce(F.avg(F.col("came").cast("int")), F.lit(0.5)).alias("usual"))  # one row
    estimate = (zero_if_null("came") + prior_cards * F.col("usual")) / (zero_if_null("cards") + prior_cards)
    return cards.join(groups, "level", "left").crossJoin(F.broadcast(usual)).select("dc_id", estimate.cast("double").alias("probability"))
