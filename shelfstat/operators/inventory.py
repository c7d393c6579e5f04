"""Stock and sell-through reports, all built on the per-product ledger.

Stock is units received minus units sold, over all time. The ledger is read
over three populations: all products, supplied products (at least one
lot) and products both supplied and sold. Best and worst products are
picked with one aggregate of `max`/`min` over a (measure, tie-break)
struct, which combines map-side, instead of an aggregate joined back.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.functions.columns import amount, as_date, day_start, is_value, ratio, zero_if_null
from shelfstat.functions.duckdb_sql import LEDGER, LINES, rounded_div
from shelfstat.plans.frames import ledger, line_times, lines_by_receipt
from shelfstat.sources.schema import DEFAULT_AS_OF
from shelfstat.sources.tables import StoreTables

BUSINESS_START = dt.date(2011, 1, 1)
BUSINESS_END = dt.date(2017, 12, 31)


def product_ledger(t: StoreTables) -> DataFrame:
    """Per product: received, sold, stock, sell-through and movement flags."""
    return ledger(t).select("g_id", "received", "sold", "stock", "sell_through", "has_supply", "has_sale")


PRODUCT_LEDGER_SQL = f"""
SELECT g_id, received, sold, stock, sell_through, has_supply, has_sale FROM {LEDGER}
"""


def stock_on_hand(t: StoreTables, product_id: int | None = None) -> DataFrame:
    """Current stock of every product, or of one (0 without movements, negatives kept)."""
    return ledger(t).filter(is_value("g_id", product_id)).select("g_id", "stock")


STOCK_ON_HAND_SQL = f"SELECT g_id, stock FROM {LEDGER}"


def _supplied(t: StoreTables) -> DataFrame:
    return ledger(t).filter("has_supply")


def product_sell_through(t: StoreTables) -> DataFrame:
    """Sold over received for every supplied product, with its manufacturer."""
    m = t.manufacturers
    return _supplied(t).join(m, F.col("g_m_id") == m.m_id).select("m_id", "m_name", "g_id", "g_name", "sell_through")


PRODUCT_SELL_THROUGH_SQL = f"""
SELECT m_id, m_name, g_id, g_name, sell_through
FROM {LEDGER} l JOIN manufacturers ON g_m_id = m_id WHERE has_supply
"""


def top_product_by_department(t: StoreTables) -> DataFrame:
    """Per department, the supplied product with the highest sell-through (ties: lowest g_id)."""
    best = (
        _supplied(t)
        .filter(F.col("sell_through").isNotNull())
        .groupBy("g_d_id")
        .agg(F.max(F.struct("sell_through", (-F.col("g_id")).alias("neg_id"), "g_name")).alias("b"))
    )
    d = t.departments
    return best.join(d, best.g_d_id == d.d_id).select(
        "d_id",
        "d_name",
        (-F.col("b.neg_id")).alias("g_id"),
        F.col("b.g_name").alias("g_name"),
        F.col("b.sell_through").alias("sell_through"),
    )


TOP_PRODUCT_BY_DEPARTMENT_SQL = f"""
SELECT d_id, d_name, g_id, g_name, sell_through FROM (
  SELECT d_id, d_name, g_id, g_name, sell_through,
         row_number() OVER (PARTITION BY d_id ORDER BY sell_through DESC, g_id) AS rn
  FROM {LEDGER} l JOIN departments ON g_d_id = d_id
  WHERE has_supply AND sell_through IS NOT NULL) WHERE rn = 1
"""


def reorder_list(t: StoreTables, threshold: int = 5, include_unsold: bool = False) -> DataFrame:
    """Supplied and sold products whose stock is at or below the threshold.

    include_unsold=True also lists supplied products that never sold.
    """
    return (
        ledger(t)
        .filter(F.col("has_supply") & (F.col("has_sale") | F.lit(include_unsold)) & (F.col("stock") <= threshold))
        .select("g_id", "g_name", "g_barcode", "stock")
    )


REORDER_LIST_SQL = f"""
SELECT g_id, g_name, g_barcode, stock FROM {LEDGER} WHERE has_supply AND has_sale AND stock <= 5
"""


def manufacturer_best_worst(t: StoreTables) -> DataFrame:
    """Per manufacturer, its supplied products with the highest and lowest sell-through."""
    ext = (
        _supplied(t)
        .filter(F.col("sell_through").isNotNull())
        .groupBy("g_m_id")
        .agg(
            F.max(F.struct("sell_through", (-F.col("g_id")).alias("neg_id"), "g_name")).alias("b"),
            F.min(F.struct("sell_through", "g_id", "g_name")).alias("w"),
        )
    )
    m = t.manufacturers
    return ext.join(m, ext.g_m_id == m.m_id).select(
        "m_id",
        "m_name",
        (-F.col("b.neg_id")).alias("best_g_id"),
        F.col("b.g_name").alias("best_product"),
        F.col("b.sell_through").alias("best_sell_through"),
        F.col("w.g_id").alias("worst_g_id"),
        F.col("w.g_name").alias("worst_product"),
        F.col("w.sell_through").alias("worst_sell_through"),
    )


MANUFACTURER_BEST_WORST_SQL = f"""
WITH c AS (SELECT * FROM {LEDGER} WHERE has_supply AND sell_through IS NOT NULL),
b AS (SELECT g_m_id, g_id, g_name, sell_through,
             row_number() OVER (PARTITION BY g_m_id ORDER BY sell_through DESC, g_id) AS rb,
             row_number() OVER (PARTITION BY g_m_id ORDER BY sell_through ASC, g_id) AS rw FROM c)
SELECT m_id, m_name, x.g_id AS best_g_id, x.g_name AS best_product, x.sell_through AS best_sell_through,
       y.g_id AS worst_g_id, y.g_name AS worst_product, y.sell_through AS worst_sell_through
FROM manufacturers JOIN b x ON x.g_m_id = m_id AND x.rb = 1 JOIN b y ON y.g_m_id = m_id AND y.rw = 1
"""


def stock_by_manufacturer(t: StoreTables) -> DataFrame:
    """Total stock of each manufacturer's supplied products."""
    per = _supplied(t).groupBy("g_m_id").agg(F.sum("stock").cast("bigint").alias("stock"))
    m = t.manufacturers
    return per.join(m, per.g_m_id == m.m_id).select("m_id", "m_name", "stock")


STOCK_BY_MANUFACTURER_SQL = f"""
SELECT m_id, m_name, CAST(sum(stock) AS BIGINT) AS stock
FROM {LEDGER} l JOIN manufacturers ON g_m_id = m_id WHERE has_supply GROUP BY m_id, m_name
"""


def slowest_product(t: StoreTables) -> DataFrame:
    """The supplied product with the lowest sell-through (ties: lowest g_id)."""
    low = (
        _supplied(t)
        .filter(F.col("sell_through").isNotNull())
        .agg(F.min(F.struct("sell_through", "g_id", "g_name")).alias("w"))
    )
    return low.filter(F.col("w").isNotNull()).select("w.g_id", "w.g_name", "w.sell_through")


SLOWEST_PRODUCT_SQL = f"""
SELECT g_id, g_name, sell_through FROM {LEDGER}
WHERE has_supply AND sell_through IS NOT NULL ORDER BY sell_through, g_id LIMIT 1
"""


def department_stock_value(t: StoreTables, department: str | None = None) -> DataFrame:
    """Retail value of each department's stock, or of one by name (NULL for a department without products)."""
    per = (
        ledger(t)
        .groupBy("g_d_id")
        .agg(F.sum(amount("stock", "g_retail_price")).cast("decimal(38,2)").alias("value"))
    )
    d = t.departments.filter(is_value("d_name", department))
    return d.join(per, d.d_id == per.g_d_id, "left").select("d_id", "d_name", "value")


DEPARTMENT_STOCK_VALUE_SQL = f"""
SELECT d_id, d_name, v.value FROM departments
LEFT JOIN (SELECT g_d_id, sum(stock * g_retail_price) AS value FROM {LEDGER} GROUP BY 1) v ON v.g_d_id = d_id
"""


def stock_by_shelving(t: StoreTables, shelving: str | None = None) -> DataFrame:
    """Total stock of the products kept on each shelving type present in departments, or on one type."""
    per = ledger(t).groupBy("g_d_id").agg(F.sum("stock").alias("stock"))
    d = t.departments.filter(is_value("d_shelving_type", shelving))
    return (
        d.join(per, d.d_id == per.g_d_id, "left")
        .groupBy("d_shelving_type")
        .agg(F.sum(zero_if_null("stock")).cast("bigint").alias("stock"))
    )


STOCK_BY_SHELVING_SQL = f"""
SELECT d_shelving_type, CAST(sum(coalesce(stock, 0)) AS BIGINT) AS stock FROM departments
LEFT JOIN (SELECT g_d_id, sum(stock) AS stock FROM {LEDGER} GROUP BY 1) v ON v.g_d_id = d_id
GROUP BY d_shelving_type
"""


def flow_by_unit(t: StoreTables) -> DataFrame:
    """Units received and sold per unit of measurement, over supplied products."""
    sup = F.col("has_supply")
    return (
        ledger(t)
        .groupBy(F.col("g_unit_of_measurement").alias("unit"))
        .agg(
            F.sum(F.when(sup, F.col("received")).otherwise(0)).cast("bigint").alias("received"),
            F.sum(F.when(sup, F.col("sold")).otherwise(0)).cast("bigint").alias("sold"),
        )
    )


FLOW_BY_UNIT_SQL = f"""
SELECT g_unit_of_measurement AS unit,
       CAST(sum(CASE WHEN has_supply THEN received ELSE 0 END) AS BIGINT) AS received,
       CAST(sum(CASE WHEN has_supply THEN sold ELSE 0 END) AS BIGINT) AS sold
FROM {LEDGER} GROUP BY 1
"""


def department_stock(t: StoreTables, department: str | None = None) -> DataFrame:
    """Stock of each supplied product per department; `department` limits it to one d_name."""
    d = t.departments
    if department is not None:
        d = d.filter(F.col("d_name") == department)
    return (
        _supplied(t)
        .join(d, F.col("g_d_id") == d.d_id)
        .select("d_id", "d_name", "g_id", "g_name", "g_barcode", "g_category", "stock")
    )


DEPARTMENT_STOCK_SQL = f"""
SELECT d_id, d_name, g_id, g_name, g_barcode, g_category, stock
FROM {LEDGER} l JOIN departments ON g_d_id = d_id WHERE has_supply
"""


def department_category_stock(t: StoreTables, department: str | None = None) -> DataFrame:
    """Stock of supplied products per department and category."""
    d = t.departments
    if department is not None:
        d = d.filter(F.col("d_name") == department)
    return (
        _supplied(t)
        .join(d, F.col("g_d_id") == d.d_id)
        .groupBy("d_id", "d_name", F.col("g_category").alias("category"))
        .agg(F.sum("stock").cast("bigint").alias("stock"))
    )


DEPARTMENT_CATEGORY_STOCK_SQL = f"""
SELECT d_id, d_name, g_category AS category, CAST(sum(stock) AS BIGINT) AS stock
FROM {LEDGER} l JOIN departments ON g_d_id = d_id WHERE has_supply GROUP BY 1, 2, 3
"""


def price_band_by_department(
    t: StoreTables, price: Decimal | float = Decimal("10.00"), width: Decimal | float = Decimal("2.00")
) -> DataFrame:
    """Products per department priced within price +/- width, both ends inclusive."""
    lo = Decimal(str(price)) - Decimal(str(width))
    hi = Decimal(str(price)) + Decimal(str(width))
    g = t.goods.filter(F.col("g_retail_price").between(F.lit(lo), F.lit(hi)))
    d = t.departments
    return (
        g.join(d, g.g_d_id == d.d_id)
        .groupBy("d_id", "d_name")
        .agg(F.count(F.lit(1)).alias("products"))
    )


PRICE_BAND_BY_DEPARTMENT_SQL = """
SELECT d_id, d_name, count(*) AS products FROM goods JOIN departments ON g_d_id = d_id
WHERE g_retail_price BETWEEN 8.00 AND 12.00 GROUP BY 1, 2
"""


def product_catalog(t: StoreTables) -> DataFrame:
    """Products with their manufacturer's name, exactly as stored."""
    m = t.manufacturers
    return t.goods.join(m, t.goods.g_m_id == m.m_id).select("g_id", "g_name", "m_name")


PRODUCT_CATALOG_SQL = "SELECT g_id, g_name, m_name FROM goods JOIN manufacturers ON g_m_id = m_id"


def sold_share_by_country(t: StoreTables, denominator: str = "global") -> DataFrame:
    """Units sold of each country's supplied products as a percent of all units received.

    denominator='country' divides by the country's own received units instead.
    """
    m = t.manufacturers
    per = (
        _supplied(t)
        .join(m, F.col("g_m_id") == m.m_id)
        .groupBy(F.col("m_country").alias("country"))
        .agg(F.sum("sold").alias("sold"), F.sum("received").alias("own"))
    )
    if denominator == "country":
        return per.select("country", ratio(F.col("sold").cast("decimal(20,0)") * 100, F.col("own").cast("decimal(20,0)")).alias("percent"))
    total = t.supplies.agg(F.sum("s_units_amount").alias("total"))
    return per.crossJoin(F.broadcast(total)).select(
        "country",
        ratio(F.col("sold").cast("decimal(20,0)") * 100, F.col("total").cast("decimal(20,0)")).alias("percent"),
    )


SOLD_SHARE_BY_COUNTRY_SQL = f"""
SELECT m_country AS country, {rounded_div('100 * sum(sold)', '(SELECT sum(s_units_amount) FROM supplies)', 4)} AS percent
FROM {LEDGER} l JOIN manufacturers ON g_m_id = m_id WHERE has_supply GROUP BY 1
"""


def department_inventory_health(t: StoreTables, threshold: int = 5) -> DataFrame:
    """Per department: products, supplied, never sold, negative stock, due for reorder, stock."""
    l = ledger(t)
    per = l.groupBy("g_d_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("has_supply"), 1)).alias("supplied"),
        F.count(F.when(~F.col("has_sale"), 1)).alias("never_sold"),
        F.count(F.when(F.col("stock") < 0, 1)).alias("negative"),
        F.count(F.when(F.col("has_supply") & F.col("has_sale") & (F.col("stock") <= threshold), 1)).alias("reorder"),
        F.sum("stock").alias("stock"),
    )
    d = t.departments
    cols = ["products", "supplied", "never_sold", "negative", "reorder", "stock"]
    return d.join(per, d.d_id == per.g_d_id, "left").select(
        "d_id", "d_name", *[zero_if_null(c).cast("bigint").alias(c) for c in cols]
    )


DEPARTMENT_INVENTORY_HEALTH_SQL = f"""
SELECT d_id, d_name, coalesce(products, 0) AS products, coalesce(supplied, 0) AS supplied,
       coalesce(never_sold, 0) AS never_sold, coalesce(negative, 0) AS negative,
       coalesce(reorder, 0) AS reorder, CAST(coalesce(stock, 0) AS BIGINT) AS stock
FROM departments LEFT JOIN (
  SELECT g_d_id, count(*) AS products, count(*) FILTER (has_supply) AS supplied,
         count(*) FILTER (NOT has_sale) AS never_sold, count(*) FILTER (stock < 0) AS negative,
         count(*) FILTER (has_supply AND has_sale AND stock <= 5) AS reorder, sum(stock) AS stock
  FROM {LEDGER} GROUP BY 1) v ON v.g_d_id = d_id
"""


def manufacturer_scorecard(t: StoreTables) -> DataFrame:
    """Per manufacturer: products, deliveries, units received and sold, stock and gross sales."""
    l = ledger(t)
    per = l.groupBy("g_m_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("received").alias("received"),
        F.sum("sold").alias("sold"),
        F.sum(amount("sold", "g_retail_price")).alias("gross"),
    )
    lots = t.supplies.join(
        t.goods.select("g_id", F.col("g_m_id").alias("maker")), F.col("s_g_id") == F.col("g_id")
    )
    deliveries = lots.groupBy("maker").agg(F.countDistinct("s_i_id").alias("deliveries"))
    m = t.manufacturers
    out = m.join(per, m.m_id == per.g_m_id, "left").join(deliveries, m.m_id == deliveries.maker, "left")
    return out.select(
        "m_id",
        "m_name",
        zero_if_null("products").cast("bigint").alias("products"),
        zero_if_null("deliveries").cast("bigint").alias("deliveries"),
        zero_if_null("received").cast("bigint").alias("received"),
        zero_if_null("sold").cast("bigint").alias("sold"),
        (zero_if_null("received") - zero_if_null("sold")).cast("bigint").alias("stock"),
        F.coalesce(F.col("gross"), F.lit(Decimal("0.00"))).cast("decimal(38,2)").alias("gross"),
    )


MANUFACTURER_SCORECARD_SQL = f"""
SELECT m_id, m_name, coalesce(p.products, 0) AS products, coalesce(d.deliveries, 0) AS deliveries,
       CAST(coalesce(p.received, 0) AS BIGINT) AS received, CAST(coalesce(p.sold, 0) AS BIGINT) AS sold,
       CAST(coalesce(p.received, 0) - coalesce(p.sold, 0) AS BIGINT) AS stock, coalesce(p.gross, 0) AS gross
FROM manufacturers
LEFT JOIN (SELECT g_m_id, count(*) AS products, sum(received) AS received, sum(sold) AS sold,
                  sum(sold * g_retail_price) AS gross FROM {LEDGER} GROUP BY 1) p ON p.g_m_id = m_id
LEFT JOIN (SELECT g_m_id, count(DISTINCT s_i_id) AS deliveries FROM supplies JOIN goods ON s_g_id = g_id
           GROUP BY 1) d ON d.g_m_id = m_id
"""


def monthly_stock_by_department(
    t: StoreTables, first_month: dt.date = BUSINESS_START, last_month: dt.date = BUSINESS_END
) -> DataFrame:
    """Closing stock of each department at the end of every month of the span.

    Movements are summed per (department, month) first, with anything dated
    before the span folded into its first month; the running total then
    runs over at most one row per month and department.
    """
    first = dt.date(first_month.year, first_month.month, 1)
    last = dt.date(last_month.year, last_month.month, 1)
    g = t.goods.select("g_id", "g_d_id")
    lots = (
        t.supplies.join(t.invoice, F.col("s_i_id") == F.col("i_id"))
        .join(g, F.col("s_g_id") == F.col("g_id"))
        .select("g_d_id", F.col("i_date_time").alias("ts"), zero_if_null("s_units_amount").cast("bigint").alias("delta"))
    )
    lines = lines_by_receipt(t)
    sold = (
        lines.join(t.receipts, F.col("sel_t_id") == F.col("t_id"))
        .join(g, F.col("sel_g_id") == F.col("g_id"))
        .select("g_d_id", F.col("t_date_time").alias("ts"), (-zero_if_null("sel_units_amount")).cast("bigint").alias("delta"))
    )
    month = F.greatest(F.trunc(F.to_date("ts"), "month"), F.lit(first))
    moves = (
        lots.unionByName(sold)
        .withColumn("month", month)
        .filter(F.col("month") <= F.lit(last))
        .groupBy("g_d_id", "month")
        .agg(F.sum("delta").alias("delta"))
    )
    depts = t.departments.join(g, F.col("d_id") == F.col("g_d_id"), "left_semi").select("d_id")
    months = depts.select(
        "d_id",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    grid = months.join(moves, (months.d_id == moves.g_d_id) & (months.month == moves.month), "left").select(
        months.d_id, months.month, zero_if_null(moves.delta).alias("delta")
    )
    w = Window.partitionBy("d_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select("month", "d_id", F.sum("delta").over(w).cast("bigint").alias("stock"))


MONTHLY_STOCK_BY_DEPARTMENT_SQL = f"""
WITH g AS (SELECT g_id, g_d_id FROM goods),
moves AS (
  SELECT g_d_id, i_date_time AS ts, coalesce(s_units_amount, 0) AS delta
  FROM supplies JOIN invoice ON s_i_id = i_id JOIN g ON s_g_id = g_id
  UNION ALL
  SELECT g_d_id, t_date_time, -coalesce(sel_units_amount, 0)
  FROM {LINES} l JOIN receipts ON sel_t_id = t_id JOIN g ON sel_g_id = g_id),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2011-01-01', DATE '2018-01-01', INTERVAL 1 MONTH) r(m)),
depts AS (SELECT d_id FROM departments WHERE d_id IN (SELECT g_d_id FROM goods))
SELECT month, d_id, CAST(coalesce((SELECT sum(delta) FROM moves
        WHERE moves.g_d_id = d_id AND moves.ts < month + INTERVAL 1 MONTH), 0) AS BIGINT) AS stock
FROM depts, months
"""


def stock_cover_days(t: StoreTables, as_of: dt.date = DEFAULT_AS_OF, window_days: int = 28) -> DataFrame:
    """Days of stock left per supplied product at its recent daily sales rate.

    daily_units = units of distinct sale lines on receipts dated in the
    `window_days` days ending on as_of, divided by window_days, at 4
    decimals; cover_days = stock / daily_units at 1 decimal, NULL when the
    product sold nothing in the window. Negative stock gives negative cover.
    """
    end = as_date(as_of)
    start = end - dt.timedelta(days=window_days - 1)
    recent = (
        line_times(t)
        .filter((F.col("t_date_time") >= day_start(start)) & (F.col("t_date_time") < day_start(end + dt.timedelta(days=1))))
        .groupBy(F.col("sel_g_id").alias("_g"))
        .agg(F.sum(zero_if_null("sel_units_amount")).cast("bigint").alias("_recent"))
    )
    stock = _supplied(t).select("g_id", "g_name", "stock")
    joined = stock.join(recent, stock.g_id == recent._g, "left").withColumn("_recent", zero_if_null("_recent"))
    days = F.lit(int(window_days))
    return joined.select(
        "g_id",
        "g_name",
        "stock",
        ratio("_recent", days, 4).alias("daily_units"),
        ratio(F.col("stock") * days, "_recent", 1).alias("cover_days"),
    )


STOCK_COVER_DAYS_SQL = f"""
WITH r AS (SELECT sel_g_id AS g, sum(coalesce(sel_units_amount, 0)) AS recent
           FROM {LINES} l JOIN receipts ON sel_t_id = t_id
           WHERE t_date_time >= TIMESTAMP '2017-12-04 00:00:00' AND t_date_time < TIMESTAMP '2018-01-01 00:00:00'
           GROUP BY 1)
SELECT g_id, g_name, stock, {rounded_div('coalesce(recent, 0)', '28', 4)} AS daily_units,
       {rounded_div('stock * 28', 'coalesce(recent, 0)', 1)} AS cover_days
FROM {LEDGER} LEFT JOIN r ON g = g_id WHERE has_supply
"""
