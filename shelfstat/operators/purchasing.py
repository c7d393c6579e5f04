"""Orders for products that run out, and the prices that were in force over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.columns import amount, as_date, day_start, zero_if_null
from shelfstat.functions.duckdb_sql import LEDGER, LINES
from shelfstat.plans.frames import ledger, line_times
from shelfstat.sources.snapshots import SnapshotStore
from shelfstat.sources.tables import StoreTables

LAST_DAY = dt.date(2017, 12, 31)
REORDER_AT = 5


def products_to_order(t: StoreTables, last_day: dt.date = LAST_DAY, days: int = 7, reorder_at: int = REORDER_AT) -> DataFrame:
    """How much to order of every supplied and sold product with a stock of `reorder_at` or less.

    An order covers as many days as it looks back from last_day, less what is
    in stock. unit_price is what the latest priced lot cost, and `known` says
    if the product's manufacturer is in the catalogue.
    """
    end = as_date(last_day)
    recent = line_times(t).filter(
        (F.col("t_date_time") >= day_start(end - dt.timedelta(days=days - 1))) & (F.col("t_date_time") < day_start(end + dt.timedelta(days=1)))
    )
    wanted = recent.groupBy(F.col("sel_g_id").alias("wanted_id")).agg(F.sum(zero_if_null("sel_units_amount")).alias("wanted"))
    short = ledger(t).filter(F.col("has_supply") & F.col("has_sale") & (F.col("stock") <= reorder_at)).select("g_id", "g_m_id", "stock")
    orders = short.join(wanted, F.col("g_id") == F.col("wanted_id")).withColumn("units", (F.col("wanted") - F.greatest("stock", F.lit(0))).cast("bigint"))
    latest = F.max(F.struct("s_i_id", -F.col("s_id"), "s_purchase_price"))["s_purchase_price"].alias("unit_price")
    prices = t.supplies.filter("s_purchase_price > 0").groupBy("s_g_id").agg(latest)
    makers = t.manufacturers.select("m_id").distinct()
    return (
        orders.filter("units > 0")
        .join(prices, F.col("g_id") == F.col("s_g_id"), "left")
        .join(makers, F.col("g_m_id") == F.col("m_id"), "left")
        .select(F.col("g_m_id").alias("m_id"), "g_id", "units", "unit_price", amount("units", "unit_price").alias("amount"), F.col("m_id").isNotNull().alias("known"))
    )


def draft_orders(store: SnapshotStore, t: StoreTables, run: str, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Write a day's draft orders and return their lines.

    Three tables are kept for each day: order lines, orders (one for each
    manufacturer, with its total) and products that no known manufacturer
    makes. A new run for the same day takes the place of the one before.
    """
    day = as_date(last_day).isoformat()
    drafts = store.spark.read.parquet(store.write(products_to_order(t, last_day), f"drafts_{day}", run=run).path)
    lines = store.write(drafts.filter("known").drop("known"), f"order_lines_{day}", run=run)
    totals = [F.count("*").alias("products"), F.sum("units").alias("units"), F.sum("amount").alias("amount"), F.count_if(F.col("amount").isNull()).alias("unpriced")]
    store.write(drafts.filter("known").groupBy("m_id").agg(*totals), f"orders_{day}", run=run)
    store.write(drafts.filter("NOT known").drop("known"), f"unknown_manufacturer_{day}", run=run)
    return store.spark.read.parquet(lines.path)


DRAFT_ORDERS_SQL = f"""
WITH w AS (SELECT sel_g_id AS g, sum(coalesce(sel_units_amount, 0)) AS wanted FROM {LINES} l JOIN receipts ON sel_t_id = t_id
           WHERE CAST(t_date_time AS DATE) BETWEEN DATE '2017-12-25' AND DATE '2017-12-31' GROUP BY 1),
p AS (SELECT s_g_id AS g, s_purchase_price AS unit_price FROM supplies WHERE s_purchase_price > 0
      QUALIFY row_number() OVER (PARTITION BY s_g_id ORDER BY s_i_id DESC, s_id) = 1)
SELECT g_m_id AS m_id, g_id, CAST(wanted - greatest(stock, 0) AS BIGINT) AS units, unit_price, CAST(wanted - greatest(stock, 0) AS BIGINT) * unit_price AS amount
FROM {LEDGER} JOIN w ON w.g = g_id LEFT JOIN p ON p.g = g_id
WHERE has_supply AND has_sale AND stock <= 5 AND wanted > greatest(stock, 0) AND g_m_id IN (SELECT m_id FROM manufacturers)
"""


class PriceHistory:
    """The periods in which every product had a price, from catalogues taken in one by one.

    Current prices and ended periods are kept apart. A catalogue rewrites only
    the current prices, and adds the periods that it ends.
    """

    CURRENT, ENDED = "prices_current", "prices_ended"

    def __init__(self, store: SnapshotStore):
        self.store, self.spark = store, store.spark

    def take(self, catalogue: DataFrame, day: dt.date) -> None:
        """Take in the catalogue (g_id, price) of a day; one taken before, or stopped half-way, adds nothing twice.

        A product that isn't in it has no price from that day on. Catalogues
        come oldest first; an older one that was never taken is refused.
        """
        run, taken = day.isoformat(), [snap.run for snap in self.store.committed(self.CURRENT)]
        if run in taken:
            return
        if taken and run < max(taken):
            raise ValueError(f"the catalogue of {run} is older than that of {max(taken)}")
        current = self.store.read(self.CURRENT) if taken else self.spark.createDataFrame([], "g_id bigint, valid_from date, price decimal(9,2)")
        new = catalogue.select("g_id", F.col("price").alias("new_price"))
        both = current.join(new, "g_id", "full")
        stays = F.coalesce(F.col("price") == F.col("new_price"), F.lit(False))
        ended = both.filter(F.col("valid_from").isNotNull() & ~stays).select("g_id", "valid_from", F.lit(day).alias("valid_to"), "price")
        now = both.filter(F.col("new_price").isNotNull())
        valid_from = F.when(stays, F.col("valid_from")).otherwise(F.lit(day)).alias("valid_from")
        self.store.write(ended, self.ENDED, run=run)
        self.store.write(now.select("g_id", valid_from, F.col("new_price").alias("price")), self.CURRENT, run=run)

    def read(self) -> DataFrame:
        """g_id, valid_from, valid_to (null while the price is in force) and price."""
        taken = {snap.run for snap in self.store.committed(self.CURRENT)}
        if not taken:
            raise FileNotFoundError("no catalogue has been taken in yet")
        current = self.store.read(self.CURRENT).select("g_id", "valid_from", F.lit(None).cast("date").alias("valid_to"), "price")
        complete = [snap.path for snap in self.store.committed(self.ENDED) if snap.run in taken]
        return current.unionByName(self.spark.read.schema("g_id bigint, valid_from date, valid_to date, price decimal(9,2)").parquet(*complete))
