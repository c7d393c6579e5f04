"""Approximate answers and forecasts.

Distinct cards use Spark's HyperLogLog++ (`approx_count_distinct`), receipt
value quantiles the Greenwald-Khanna sketch behind `percentile_approx`; both
merge per-task sketches, so a month holding a third of all receipts is
summarised inside each input task. The top products are exact: a count per
product is a partial aggregate whose shuffle is one row per product and
task, cheaper than any sketch, and `orderBy(...).limit(20)` runs as a
distributed top-k.

The forecast is a robust level: the median of each product's daily units
over all history, zero days included, where recent days weigh more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.functions.columns import as_date
from shelfstat.plans.frames import distinct_lines, line_times, lines_by_receipt
from shelfstat.sources.tables import StoreTables

# Relative standard deviation of the distinct-count sketch; 5 % bounds hold with a wide margin.
CARD_SKETCH_RSD = 0.01
# Rank accuracy of the quantile sketch: a rank error of 1 / 10000 of a month's receipts.
QUANTILE_ACCURACY = 10000


def approx_distinct_cards_by_month(t: StoreTables, rsd: float = CARD_SKETCH_RSD) -> DataFrame:
    """Estimated distinct non-null cards on each month's receipts."""
    r = t.receipts.filter(F.col("t_dc_id").isNotNull())
    return r.groupBy(F.trunc(F.to_date("t_date_time"), "month").alias("month")).agg(
        F.approx_count_distinct("t_dc_id", rsd).cast("double").alias("cards")
    )


def receipt_values(t: StoreTables) -> DataFrame:
    """t_id, t_date_time, value: receipt gross over distinct lines whose product exists."""
    lines = lines_by_receipt(t)
    g = t.goods.select("g_id", "g_retail_price")
    per = (
        lines.join(g, lines.sel_g_id == g.g_id)
        .groupBy("sel_t_id")
        .agg(F.sum(F.col("sel_units_amount").cast("decimal(20,0)") * F.col("g_retail_price")).alias("value"))
    )
    r = t.receipts.select("t_id", "t_date_time")
    return per.join(r, per.sel_t_id == r.t_id).select("t_id", "t_date_time", "value")


def approx_receipt_value_quantiles(t: StoreTables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of receipt value per month."""
    v = receipt_values(t).filter(F.col("value").isNotNull())
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        v.groupBy(F.trunc(F.to_date("t_date_time"), "month").alias("month"))
        .agg(q.alias("q"))
        .select("month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_products(t: StoreTables, n: int = 20) -> DataFrame:
    """The n products with the most distinct sale lines, with their counts (exact)."""
    counts = distinct_lines(t.selling).groupBy(F.col("sel_g_id").alias("g_id")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.orderBy(F.col("lines").desc(), F.col("g_id")).limit(int(n))


APPROX_TOP_PRODUCTS_SQL = """
SELECT sel_g_id AS g_id, count(*) AS lines FROM (SELECT DISTINCT ON (sel_id) * FROM selling)
GROUP BY 1 ORDER BY lines DESC, g_id LIMIT 20
"""


def daily_units(t: StoreTables) -> DataFrame:
    """g_id, sale_date, units: distinct lines' units per product and receipt date (null units 0)."""
    return line_times(t).groupBy(F.col("sel_g_id").alias("g_id"), F.to_date("t_date_time").alias("sale_date")).agg(
        F.sum(F.coalesce(F.col("sel_units_amount"), F.lit(0))).cast("bigint").alias("units")
    )


def forecast_daily_units(
    t: StoreTables,
    train_end: dt.date = dt.date(2017, 11, 30),
    horizon_end: dt.date = dt.date(2017, 12, 31),
    active_days: int = 30,
    half_life: int = 28,
) -> DataFrame:
    """Forecast units per product and day after train_end up to horizon_end.

    Products are those with a line in the last `active_days` days of
    training. The forecast of every horizon day is the weighted median of the
    product's daily units over all days up to train_end. A day counts half as
    much as one `half_life` days later. Days without sales count as 0, and so do
    those before the records begin.
    """
    end = as_date(train_end)
    active_start = end - dt.timedelta(days=active_days - 1)
    decay = 0.5 ** (1 / half_life)
    half = 0.5 / (1 - decay)  # of the weights of all days
    before = t.receipts.filter(F.col("t_date_time") < F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz"))
    weight = F.pow(F.lit(decay), F.datediff(F.lit(end), "sale_date"))
    # One row per product and number of units: few, however long the history is.
    by_units = (
        daily_units(t.replace(receipts=before))
        .groupBy("g_id", "units")
        .agg(F.sum(weight).alias("weight"), F.max("sale_date").alias("last_sale"))
    )
    or_more = Window.partitionBy("g_id").orderBy(F.desc("units")).rowsBetween(Window.unboundedPreceding, 0)
    level = (
        by_units.withColumn("weight", F.sum("weight").over(or_more))
        .groupBy("g_id")
        .agg(F.max(F.when(F.col("weight") >= half, F.col("units"))).cast("double").alias("forecast"), F.max("last_sale").alias("last_sale"))
        .filter(F.col("last_sale") >= F.lit(active_start))
    )
    horizon = F.sequence(F.lit(end + dt.timedelta(days=1)), F.lit(as_date(horizon_end)))
    forecast = F.greatest(F.coalesce("forecast", F.lit(0.0)), F.lit(0.0)).alias("forecast")
    return level.select("g_id", F.explode(horizon).alias("sale_date"), forecast)
