"""Groups of loyalty cards that are used alike, for campaigns of their own."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.functions.columns import amount, as_date, day_start
from shelfstat.plans.frames import lines_by_receipt, materialize
from shelfstat.sources.tables import StoreTables

#: Starts of the search for segments; the best result counts.
SEEDS = (1, 2, 3)


def card_figures(t: StoreTables, as_of: dt.date = dt.date(2017, 12, 31)) -> DataFrame:
    """How recently, how often and for how much every card was used: dc_id, days, receipts and gross."""
    end = as_date(as_of)
    used = t.receipts.filter(F.col("t_dc_id").isNotNull() & (F.col("t_date_time") < day_start(end + dt.timedelta(days=1))))
    visits = used.groupBy(F.col("t_dc_id").alias("dc_id")).agg(
        F.datediff(F.lit(end), F.to_date(F.max("t_date_time"))).alias("days"), F.count("*").alias("receipts")
    )
    # Units per card and product first: only these sums meet the prices.
    bought = lines_by_receipt(t).join(used, F.col("sel_t_id") == F.col("t_id")).groupBy("t_dc_id", "sel_g_id").agg(F.sum("sel_units_amount").alias("units"))
    priced = bought.join(t.goods.select("g_id", "g_retail_price"), F.col("sel_g_id") == F.col("g_id"))
    spent = priced.groupBy("t_dc_id").agg(F.sum(amount("units", "g_retail_price")).alias("spent"))
    gross = F.coalesce("spent", F.lit(0)).cast("decimal(38,2)").alias("gross")
    return visits.join(spent, F.col("dc_id") == F.col("t_dc_id"), "left").select("dc_id", "days", "receipts", gross)


def segment_cards(t: StoreTables, as_of: dt.date = dt.date(2017, 12, 31), segments: int = 5) -> DataFrame:
    """`card_figures` with each card's segment, from 1 for the segment with the highest mean gross.

    Segments are found by k-means over the logarithms of the three figures, each
    scaled to the same spread. Cards with equal figures share a segment, so
    fewer different cards than `segments` make fewer segments.
    """
    cards = materialize(card_figures(t, as_of))
    names = ("days", "receipts", "gross")
    logs = {name: F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in names}
    spread = cards.agg(*(f(logs[name]) for name in names for f in (F.avg, F.stddev_pop))).first()
    different = cards.select(*names).distinct().limit(segments).count()
    if different < 2:
        return cards.withColumn("segment", F.lit(1))
    scaled = [(logs[name] - spread[2 * n]) / spread[2 * n + 1] if spread[2 * n + 1] else F.lit(0.0) for n, name in enumerate(names)]
    points = cards.withColumn("features", array_to_vector(F.array(*scaled)))
    models = [KMeans(k=different, seed=seed, maxIter=50, tol=1e-5).fit(points) for seed in SEEDS]
    best = min(models, key=lambda model: model.summary.trainingCost)
    found = best.transform(points).drop("features")
    means = found.groupBy("prediction").agg(F.avg("gross").alias("mean"))  # a row for each segment
    ranks = means.select("prediction", F.row_number().over(Window.orderBy(F.desc("mean"), "prediction")).alias("segment"))
    return found.join(F.broadcast(ranks), "prediction").select("dc_id", *names, "segment")
