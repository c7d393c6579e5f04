"""Offers to customers: which products to put before a card, and which lots to mark down in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.functions.columns import as_date, day_end, day_start, zero_if_null
from shelfstat.functions.duckdb_sql import LINES
from shelfstat.plans.admission import running_total
from shelfstat.plans.frames import distinct_lines, line_times, materialize
from shelfstat.sources.schema import DEFAULT_AS_OF
from shelfstat.sources.tables import StoreTables

#: At most so many rows, the best of all top lists, are sent to every task.
BEST_ROWS = 100_000
#: The top list of all products; every category has one too.
ALL = "all"


def recommend_products(t: StoreTables, train_end: dt.date | str = dt.date(2017, 11, 30), n: int = 10, prior: int = 10) -> DataFrame:
    """The `n` best products for every card that it hadn't bought by train_end.

    A product counts with the receipts that it is on. It counts more if the
    card buys its category more often than all cards do, where every card is
    taken to have bought `prior` more products in the usual shares. Categories
    that a card buys less often aren't counted down.

    So the best products for a card are among the first of the list of all
    products and of the lists of its categories. From each it reads `n` places
    more than it has bought there, and the rows grow with what cards bought,
    not with cards times products.
    """
    sold = line_times(t).filter(F.col("t_date_time") <= day_end(as_date(train_end)))
    baskets = materialize(sold.select("sel_t_id", F.col("sel_g_id").alias("g_id"), F.col("t_dc_id").alias("dc_id")).distinct())
    receipts = baskets.groupBy("g_id").agg(F.count("*").alias("receipts"))
    category = F.concat(F.lit("category "), "g_category").alias("list")
    bought = materialize(
        baskets.filter(F.col("dc_id").isNotNull()).select("dc_id", "g_id").distinct().join(t.goods.select("g_id", category), "g_id", "left")
    )

    products = t.goods.select("g_id", category).join(receipts, "g_id", "left").withColumn("receipts", zero_if_null("receipts"))
    lists = products.withColumn("list", F.explode(F.array(F.lit(ALL), "list"))).filter(F.col("list").isNotNull())
    places = materialize(_places(lists))

    whole = bought.groupBy("dc_id").agg(F.count("*").alias("bought"))
    taste = bought.filter(F.col("list").isNotNull()).groupBy("dc_id", "list").agg(F.count("*").alias("here"))
    usual = taste.groupBy("list").agg(F.sum("here").alias("by_all"))
    total = usual.agg(F.sum("by_all").alias("total"))  # one row
    expected = F.col("bought") * F.col("by_all") / F.col("total")
    liking = F.greatest(F.lit(1.0), (F.col("here") + prior) / (expected + prior)).alias("liking")
    own = taste.join(whole, "dc_id").join(usual, "list").crossJoin(F.broadcast(total)).select("dc_id", "list", "here", liking)
    reads = whole.select("dc_id", F.lit(ALL).alias("list"), F.col("bought").alias("here"), F.lit(1.0).alias("liking")).unionByName(own)

    # Cards are dealt out before they read their lists: all that follows stays with its card, and the rows read aren't shuffled.
    found = _read_lists(reads.repartition("dc_id").withColumn("place", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("here") + n))), places)
    had = bought.repartition("dc_id").select("dc_id", "g_id", F.lit(0.0).alias("liking"), F.lit(0).cast("bigint").alias("receipts"), F.lit(True).alias("had"))
    scored = (
        found.select("dc_id", "g_id", "liking", "receipts", F.lit(False).alias("had"))
        .unionByName(had)
        .groupBy("dc_id", "g_id")
        .agg(F.max(F.col("liking") * F.col("receipts")).alias("score"), F.max("receipts").alias("receipts"), F.max("had").alias("had"))
    )
    best = Window.partitionBy("dc_id").orderBy(F.desc("score"), F.desc("receipts"), "g_id")
    new = scored.filter(~F.col("had"))
    return new.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n).select("dc_id", "g_id", "rank")


def _places(lists: DataFrame) -> DataFrame:
    """Add `place`: 1 for the product on most receipts of a list, and so on; ties go to the lowest g_id.

    Products with as many receipts are numbered among themselves, in chunks of
    ids, and come after all that have more. So no task sorts a whole list.
    """
    tied = lists.withColumn("tied", F.struct("list", "receipts")).withColumn("one", F.lit(1))
    numbered = running_total(tied, "tied", "g_id", "one", "nth").drop("tied", "one")
    sizes = lists.groupBy("list", "receipts").agg(F.count("*").alias("size"))
    more = Window.partitionBy("list").orderBy(F.desc("receipts")).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("list", "receipts", zero_if_null(F.sum("size").over(more)).alias("before"))
    return numbered.join(before, ["list", "receipts"]).select("list", (F.col("before") + F.col("nth")).alias("place"), "g_id", "receipts")


def _read_lists(reads: DataFrame, places: DataFrame) -> DataFrame:
    """The products at the places that cards read.

    All cards read the first places. These are sent to every task, as many as
    fit into BEST_ROWS, and only reads of later places are shuffled.
    """
    first = BEST_ROWS // max(1, places.select("list").distinct().count())
    near, far = F.col("place") <= first, F.col("place") > first
    by = ["list", "place"]
    return reads.filter(near).join(F.broadcast(places.filter(near)), by).unionByName(reads.filter(far).join(places.filter(far), by).repartition("dc_id"))


def lots_to_mark_down(t: StoreTables, as_of: dt.date | str = DEFAULT_AS_OF, window_days: int = 28) -> DataFrame:
    """Lots of which at least one whole unit will be unsold when they expire.

    All units ever sold used up a product's lots in order of delivery. From the
    day after as_of it sells as fast as in the `window_days` days up to it,
    always from the lot that expires first, up to and including its last day.

    Units are counted in window_days-ths, so that a day's sales are a whole
    number. Sales up to a day are what is there to sell up to it, less the most
    that any earlier day left over; this takes one running minimum over the
    days on which a product's lots expire. The lots of one day then share what
    that day allows, the lowest s_id first.
    """
    end = as_date(as_of)
    units = lambda name: F.col(name).cast("bigint").alias("units")
    lots = t.supplies.filter("s_units_amount > 0").select(
        "s_id", "s_i_id", F.col("s_g_id").alias("g_id"), F.col("s_expiration_date").alias("expires_on"), units("s_units_amount")
    )
    sold = distinct_lines(t.selling).filter("sel_units_amount > 0").groupBy(F.col("sel_g_id").alias("g_id")).agg(F.sum("sel_units_amount").alias("sold"))
    recent = line_times(t).filter(
        (F.col("sel_units_amount") > 0)
        & (F.col("t_date_time") >= day_start(end - dt.timedelta(days=window_days - 1)))
        & (F.col("t_date_time") <= day_end(end))
    )
    pace = recent.groupBy(F.col("sel_g_id").alias("g_id")).agg(F.sum("sel_units_amount").alias("pace"))
    left = F.least("units", F.col("end") - zero_if_null("sold")).alias("units_left")
    stock = running_total(lots, "g_id", "s_i_id", "units", "end", tie="s_id").join(sold, "g_id", "left").select("s_id", "g_id", "expires_on", left)
    stock = materialize(stock.filter((F.col("units_left") > 0) & (F.col("expires_on") > F.lit(end))))

    days = stock.groupBy("g_id", "expires_on").agg((F.sum("units_left") * window_days).alias("there")).join(pace, "g_id", "left")
    so_far = Window.partitionBy("g_id").orderBy("expires_on").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("g_id").orderBy("expires_on")
    days = (
        days.withColumn("can_sell", zero_if_null("pace") * F.datediff("expires_on", F.lit(end)))
        .withColumn("offered", F.sum("there").over(so_far))
        .withColumn("sold_by", F.col("offered") + F.least(F.lit(0), F.min(F.col("can_sell") - F.col("offered")).over(so_far)))
        .withColumn("room", F.col("can_sell") - F.lag("sold_by", 1, 0).over(earlier))
        .select(F.struct("g_id", "expires_on").alias("day"), "room")
    )
    shared = running_total(stock.withColumn("day", F.struct("g_id", "expires_on")), "day", "s_id", "units_left", "through")
    over = F.least(F.col("units_left") * window_days, F.greatest(F.lit(0), F.col("through") * window_days - F.col("room")))
    unsold = shared.join(days, "day").withColumn("over", over).withColumn("units_unsold", F.expr(f"over div {int(window_days)}"))
    return unsold.filter("units_unsold >= 1").select("s_id", "g_id", "expires_on", "units_left", "units_unsold")


LOTS_TO_MARK_DOWN_SQL = f"""
WITH RECURSIVE l AS (SELECT * FROM {LINES} WHERE sel_units_amount > 0),
sold AS (SELECT sel_g_id AS g, sum(sel_units_amount) AS sold FROM l GROUP BY 1),
pace AS (SELECT sel_g_id AS g, sum(sel_units_amount) AS pace FROM l JOIN receipts ON sel_t_id = t_id
         WHERE CAST(t_date_time AS DATE) BETWEEN DATE '2017-12-04' AND DATE '2017-12-31' GROUP BY 1),
d AS (SELECT *, sum(s_units_amount) OVER (PARTITION BY s_g_id ORDER BY s_i_id, s_id) AS e FROM supplies WHERE s_units_amount > 0),
stock AS (SELECT s_id, s_g_id AS g, s_expiration_date AS x, CAST(least(s_units_amount, e - coalesce(sold, 0)) AS BIGINT) AS u,
                 CAST(coalesce(pace, 0) AS BIGINT) * (s_expiration_date - DATE '2017-12-31') AS can_sell,
                 row_number() OVER (PARTITION BY s_g_id ORDER BY s_expiration_date, s_id) AS n
          FROM d LEFT JOIN sold ON sold.g = s_g_id LEFT JOIN pace ON pace.g = s_g_id
          WHERE s_expiration_date > DATE '2017-12-31' AND e > coalesce(sold, 0)),
-- lot after lot: 28ths of a unit sold up to and with this one
sale AS (SELECT *, CAST(0 AS BIGINT) AS before, least(28 * u, can_sell) AS after FROM stock WHERE n = 1
         UNION ALL
         SELECT s.*, sale.after, least(sale.after + 28 * s.u, s.can_sell) FROM sale JOIN stock s ON s.g = sale.g AND s.n = sale.n + 1)
SELECT s_id, g AS g_id, x AS expires_on, u AS units_left, (28 * u - (after - before)) // 28 AS units_unsold
FROM sale WHERE 28 * u - (after - before) >= 28
"""
