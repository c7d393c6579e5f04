"""One entry point per job, taking (spark, source folder).

Each function reads the nine typed tables from `source` (one Parquet file
or folder per table) and returns the job's result as a lazy DataFrame; the
caller decides whether to collect it, write it or stream it. Jobs that
change a table also publish the new table as a snapshot in the shared
folder named by the session's spark.checkpoint.dir, and return the rows
read back from that snapshot.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Collection
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfstat.operators import audits, estimates, ingest, insights, inventory, maintenance, offers, procurement, purchasing, sales, segments, workforce
from shelfstat.sources.buckets import store_by_receipt
from shelfstat.sources.files import files_version
from shelfstat.sources.schema import TABLE_NAMES
from shelfstat.sources.snapshots import SnapshotStore, shared_folder
from shelfstat.sources.tables import StoreTables, load_report, read_tables, register_views, table_path


def _tables(spark: SparkSession, source: str) -> StoreTables:
    return read_tables(spark, source)


def snapshot_store(spark: SparkSession, source: str) -> SnapshotStore:
    """The snapshot store kept for one source folder, under the shared checkpoint folder."""
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return SnapshotStore(spark, shared_folder(spark, f"shelfstat-snapshots/{key}"))


def _code_fingerprint() -> str:
    """A digest of the source files of the store jobs: it changes whenever the code that computes results does."""
    global _CODE
    if _CODE is None:
        digest = hashlib.sha1()
        root = os.path.dirname(os.path.abspath(__file__))
        for folder, dirs, files in sorted(os.walk(root)):
            dirs[:] = sorted(name for name in dirs if name != "llm")
            for name in sorted(files):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    digest.update(os.path.relpath(path, root).encode())
                    with open(path, "rb") as handle:
                        digest.update(handle.read())
        _CODE = digest.hexdigest()[:16]
    return _CODE


_CODE: str | None = None


def run_key(spark: SparkSession, source: str, run: str) -> str:
    """A run name qualified by the code and the source files that its rows are computed from.

    A rerun of the same job over the same files, in any process, finds its
    committed snapshot. Changed code, or a file replaced under the same name,
    writes a new one.
    """
    digest = hashlib.sha1(_code_fingerprint().encode())
    for table in TABLE_NAMES:
        digest.update(files_version(spark, table_path(source, table)).encode())
    return f"{run}@{digest.hexdigest()[:16]}"


def publish_table(spark: SparkSession, source: str, table: str, rows: DataFrame, run: str) -> DataFrame:
    """Write `rows` as a new snapshot of `table` (once per run) and return the rows read back."""
    snap = snapshot_store(spark, source).write(rows, table, run=run_key(spark, source, run))
    return spark.read.parquet(snap.path)


def tables_by_receipt(spark: SparkSession, source: str) -> StoreTables:
    """The tables of a source folder with receipts and sale lines in matching buckets, stored once per version of the files."""
    return store_by_receipt(snapshot_store(spark, source), _tables(spark, source), run_key(spark, source, "by_receipt"))


def change_table(spark: SparkSession, source: str, table: str, change: Callable[[StoreTables], DataFrame], run: str | None, name: str, by_receipt: bool = False) -> DataFrame:
    """Publish a changed `table`.

    Without `run`, the change is applied to the source table, once for each
    version of the source files. With `run`, it is applied to the table's newest
    snapshot, so each new run changes the table again. A retry of a run starts
    from the snapshot that the run started from, never from its own output.
    """
    tables = tables_by_receipt(spark, source) if by_receipt else _tables(spark, source)
    if run is None:
        return publish_table(spark, source, table, change(tables), run=name)
    snap = snapshot_store(spark, source).derive(table, lambda rows: change(tables.replace(**{table: rows})), f"{name}:{run}", seed=tables.table(table))
    return spark.read.parquet(snap.path)


def job(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """An entry point that applies `operator`, and the parameters given, to the tables of a source folder."""

    def run(spark: SparkSession, source: str, **parameters) -> DataFrame:
        return operator(_tables(spark, source), **parameters)

    run.__name__, run.__doc__ = operator.__name__, operator.__doc__
    return run


product_ledger = job(inventory.product_ledger)
stock_on_hand = job(inventory.stock_on_hand)
product_sell_through = job(inventory.product_sell_through)
top_product_by_department = job(inventory.top_product_by_department)
reorder_list = job(inventory.reorder_list)
manufacturer_best_worst = job(inventory.manufacturer_best_worst)
stock_by_manufacturer = job(inventory.stock_by_manufacturer)
slowest_product = job(inventory.slowest_product)
department_stock_value = job(inventory.department_stock_value)
stock_by_shelving = job(inventory.stock_by_shelving)
flow_by_unit = job(inventory.flow_by_unit)
department_stock = job(inventory.department_stock)
department_category_stock = job(inventory.department_category_stock)
price_band_by_department = job(inventory.price_band_by_department)
product_catalog = job(inventory.product_catalog)
sold_share_by_country = job(inventory.sold_share_by_country)
department_inventory_health = job(inventory.department_inventory_health)
manufacturer_scorecard = job(inventory.manufacturer_scorecard)
monthly_stock_by_department = job(inventory.monthly_stock_by_department)
stock_cover_days = job(inventory.stock_cover_days)

daily_product_sales = job(sales.daily_product_sales)
department_daily_sales = job(sales.department_daily_sales)
receipt_pricing = job(sales.receipt_pricing)
discount_cost = job(sales.discount_cost)
top_receipt_lines = job(sales.top_receipt_lines)
latest_sales = job(sales.latest_sales)
customer_ranking = job(sales.customer_ranking)
peak_sales_products = job(sales.peak_sales_products)
card_top_products = job(sales.card_top_products)
weekend_sales_share = job(sales.weekend_sales_share)
days_since_last_sale = job(sales.days_since_last_sale)
daily_department_sales = job(sales.daily_department_sales)

manufacturers_by_supply = job(procurement.manufacturers_by_supply)
largest_delivery = job(procurement.largest_delivery)
average_delivery_size = job(procurement.average_delivery_size)
department_delivery_ranking = job(procurement.department_delivery_ranking)
most_perishable_by_delivery = job(procurement.most_perishable_by_delivery)
delivery_value_log = job(procurement.delivery_value_log)
category_deliveries = job(procurement.category_deliveries)
delivery_weekdays = job(procurement.delivery_weekdays)
discounted_share_of_last_lot = job(procurement.discounted_share_of_last_lot)
expired_stock = job(procurement.expired_stock)
sales_since_last_delivery = job(procurement.sales_since_last_delivery)
period_profit = job(procurement.period_profit)
monthly_profit_by_department = job(procurement.monthly_profit_by_department)

average_age_by_job = job(workforce.average_age_by_job)
cashier_throughput = job(workforce.cashier_throughput)
cashier_top_product = job(workforce.cashier_top_product)
cashier_customer_by_visits = job(workforce.cashier_customer_by_visits)
best_cashier = job(workforce.best_cashier)

check_worker_dates = job(audits.check_worker_dates)
check_delivery_receiver = job(audits.check_delivery_receiver)
check_receipt_cashier = job(audits.check_receipt_cashier)
check_lot_expiry = job(audits.check_lot_expiry)
check_delivery_sequence = job(audits.check_delivery_sequence)
check_duplicate_lots = job(audits.check_duplicate_lots)
check_receipt_sequence = job(audits.check_receipt_sequence)
check_domains = job(audits.check_domains)
check_unique_keys = job(audits.check_unique_keys)
check_foreign_keys = job(audits.check_foreign_keys)
check_stock_available = job(audits.check_stock_available)

trace_sales_to_lots = job(insights.trace_sales_to_lots)
products_bought_together = job(insights.products_bought_together)
card_retention = job(insights.card_retention)
predict_card_return = job(insights.predict_card_return)

recommend_products = job(offers.recommend_products)
lots_to_mark_down = job(offers.lots_to_mark_down)

approx_distinct_cards_by_month = job(estimates.approx_distinct_cards_by_month)
approx_receipt_value_quantiles = job(estimates.approx_receipt_value_quantiles)
approx_top_products = job(estimates.approx_top_products)
forecast_daily_units = job(estimates.forecast_daily_units)


def cashier_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """One line per receipt-issuing worker id, from tables stored by receipt."""
    return workforce.cashier_scorecard(tables_by_receipt(spark, source))


def segment_cards(spark: SparkSession, source: str) -> DataFrame:
    """Every used card's figures and segment, from tables stored by receipt."""
    return segments.segment_cards(tables_by_receipt(spark, source))


def draft_purchase_orders(spark: SparkSession, source: str) -> DataFrame:
    """Lines of the draft orders for products that run out; orders and unassigned products are written too."""
    return purchasing.draft_orders(snapshot_store(spark, source), _tables(spark, source), run_key(spark, source, "draft_purchase_orders"))


def retire_workers(spark: SparkSession, source: str) -> DataFrame:
    """The workers table with every active worker of retirement age fired on as_of. Published as a new workers snapshot."""
    rows = workforce.retire_workers(_tables(spark, source))
    return publish_table(spark, source, "workers", rows, run="retire_workers")

def seniority_raise(spark: SparkSession, source: str, run: str | None = None) -> DataFrame:
    """The workers table with the longest-serving active worker's salary raised by percent; see `change_table` for `run`."""
    return change_table(spark, source, "workers", workforce.seniority_raise, run, "seniority_raise")

def loyalty_upgrade(spark: SparkSession, source: str, run: str | None = None) -> DataFrame:
    """The cards table with one more discount point for clients who spent above min_spend; see `change_table` for `run`."""
    return change_table(spark, source, "discount_cards", workforce.loyalty_upgrade, run, "loyalty_upgrade", by_receipt=True)

def publish_tables(spark: SparkSession, source: str, frames: dict[str, DataFrame], run: str) -> dict[str, str]:
    """Write each frame as a new snapshot of its table; returns table -> snapshot path."""
    store = snapshot_store(spark, source)
    return {name: store.write(frame, name, run=run_key(spark, source, run)).path for name, frame in frames.items()}


def update_where(spark: SparkSession, source: str) -> DataFrame:
    """Raise the retail price of every milk product by 10 %, published as a new goods snapshot."""
    goods = _tables(spark, source).goods
    price = F.round(F.col("g_retail_price") * F.lit(Decimal("1.10")), 2)
    rows = maintenance.update_where(goods, F.col("g_category") == F.lit("milk"), {"g_retail_price": price})
    return publish_table(spark, source, "goods", rows, run="update_where:milk+10%")


UPDATE_WHERE_SQL = """
SELECT g_id, g_name, g_barcode, g_category, g_unit_of_measurement,
       CASE WHEN g_category = 'milk' THEN round(g_retail_price * 1.10, 2) ELSE g_retail_price END AS g_retail_price,
       g_d_id, g_m_id FROM goods
"""


def delete_where(spark: SparkSession, source: str) -> DataFrame:
    """Remove loyalty cards whose percent lies outside 0 to 100, published as a new cards snapshot."""
    cards = _tables(spark, source).discount_cards
    p = F.col("dc_percentage")
    rows = maintenance.delete_where(cards, (p > F.lit(Decimal("100.0"))) | (p < F.lit(Decimal("0"))))
    return publish_table(spark, source, "discount_cards", rows, run="delete_where:percent-out-of-range")


DELETE_WHERE_SQL = "SELECT * FROM discount_cards WHERE NOT coalesce(dc_percentage > 100.0 OR dc_percentage < 0, false)"


def cascade_delete(spark: SparkSession, source: str, d_id: int = 7) -> DataFrame:
    """Delete department d_id with everything depending on it; every affected table gets a new snapshot.

    Returns one row per deleted row (table, id).
    """
    t = _tables(spark, source)
    deleted, after = maintenance.cascade_delete(t, "departments", F.col("d_id") == F.lit(int(d_id)))
    run = f"cascade_delete:departments:{int(d_id)}"
    store = snapshot_store(spark, source)
    log = store.write(deleted, "_deleted_rows", run=run_key(spark, source, run))
    affected = [row.table for row in spark.read.parquet(log.path).select("table").distinct().collect()]
    publish_tables(spark, source, {name: after.table(name) for name in affected}, run=run)
    return spark.read.parquet(log.path)


CASCADE_DELETE_SQL = """
WITH d AS (SELECT d_id FROM departments WHERE d_id = 7),
w AS (SELECT w_id FROM workers WHERE w_d_id IN (SELECT d_id FROM d)),
g AS (SELECT g_id FROM goods WHERE g_d_id IN (SELECT d_id FROM d)),
i AS (SELECT i_id FROM invoice WHERE i_w_id IN (SELECT w_id FROM w)),
r AS (SELECT t_id FROM receipts WHERE t_w_id IN (SELECT w_id FROM w)),
s AS (SELECT s_id FROM supplies WHERE s_i_id IN (SELECT i_id FROM i) OR s_g_id IN (SELECT g_id FROM g)),
l AS (SELECT sel_id FROM selling WHERE sel_g_id IN (SELECT g_id FROM g) OR sel_t_id IN (SELECT t_id FROM r))
SELECT DISTINCT * FROM (
  SELECT 'departments' AS "table", d_id AS id FROM d UNION ALL SELECT 'workers', w_id FROM w
  UNION ALL SELECT 'goods', g_id FROM g UNION ALL SELECT 'invoice', i_id FROM i
  UNION ALL SELECT 'receipts', t_id FROM r UNION ALL SELECT 'supplies', s_id FROM s
  UNION ALL SELECT 'selling', sel_id FROM l)
"""


def add_column(spark: SparkSession, source: str) -> DataFrame:
    """Widen manufacturers with a nullable m_website column; stored rows read it as NULL."""
    t = _tables(spark, source)
    store = snapshot_store(spark, source)
    base = store.write(t.manufacturers, "manufacturers", run=run_key(spark, source, "add_column:m_website:base"))
    store.record_schema("manufacturers", maintenance.widen_schema(t.manufacturers.schema, "m_website", StringType()))
    return store.read_merged("manufacturers", versions=[base.version])


ADD_COLUMN_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS m_website FROM manufacturers"


def write_snapshot(spark: SparkSession, source: str, table: str = "selling") -> DataFrame:
    """Persist a table as a new immutable snapshot and return the rows read back from it."""
    rows = _tables(spark, source).table(table)
    return publish_table(spark, source, table, rows, run=f"write_snapshot:{table}")


WRITE_SNAPSHOT_SQL = "SELECT * FROM selling"


def publish_judged(
    spark: SparkSession, source: str, judged: dict[str, DataFrame], run: str, keep: Collection[str] = ()
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Write judged rows once per table, then publish the accepted rows and the quarantine from that write.

    Of the tables in `keep`, rejected rows are published too, and are listed
    with their rule in a table of flagged rows in place of the quarantine.
    Returns the judged rows and the published ones, per table. A rerun of the
    same run finds every committed step and writes only what is missing.
    """
    store = snapshot_store(spark, source)
    key = run_key(spark, source, run)
    written, published = {}, {}
    for table, frame in judged.items():
        written[table] = spark.read.parquet(store.write(frame, f"{table}_judged", run=key).path)
        columns = [c for c in frame.columns if c not in ("status", "rule")]
        accepted, rejected = ingest.split(written[table], columns)
        if table in keep:
            accepted = written[table].select(*columns)
        published[table] = spark.read.parquet(store.write(accepted, table, run=key).path)
        store.write(rejected, f"{table}_{'flagged' if table in keep else 'quarantine'}", run=key)
    return written, published


def ingest_sale_lines(spark: SparkSession, source: str) -> DataFrame:
    """Validate the sale-line feed; accepted lines become a selling snapshot, rejects its quarantine."""
    judged, _ = publish_judged(spark, source, ingest.ingest_sale_lines(_tables(spark, source)), run="ingest_sale_lines")
    return judged["selling"]


def ingest_receipts(spark: SparkSession, source: str) -> DataFrame:
    """Validate receipt headers; accepted receipts become a receipts snapshot, rejects its quarantine."""
    judged, _ = publish_judged(spark, source, ingest.ingest_receipts(_tables(spark, source)), run="ingest_receipts")
    return judged["receipts"]


def ingest_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Validate delivery headers and lots; accepted rows become invoice and supplies snapshots."""
    judged, _ = publish_judged(spark, source, ingest.ingest_deliveries(_tables(spark, source)), run="ingest_deliveries")
    return ingest.status_by_table(judged, {"invoice": "i_id", "supplies": "s_id"})


def ingest_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Validate departments, manufacturers and products; accepted rows become snapshots of the three."""
    judged, _ = publish_judged(spark, source, ingest.ingest_catalog(_tables(spark, source)), run="ingest_catalog")
    return ingest.status_by_table(judged, {"departments": "d_id", "manufacturers": "m_id", "goods": "g_id"})


def ingest_staff(spark: SparkSession, source: str) -> DataFrame:
    """Validate worker records; accepted workers become a workers snapshot, rejects its quarantine."""
    judged, _ = publish_judged(spark, source, ingest.ingest_staff(_tables(spark, source)), run="ingest_staff")
    return judged["workers"].select("w_id", "status", "rule")


def ingest_discount_cards(spark: SparkSession, source: str) -> DataFrame:
    """Validate loyalty cards; accepted cards become a discount_cards snapshot, rejects its quarantine."""
    judged, _ = publish_judged(spark, source, ingest.ingest_discount_cards(_tables(spark, source)), run="ingest_discount_cards")
    return judged["discount_cards"].select("dc_id", "status", "rule")


def load_tables(spark: SparkSession, source: str) -> DataFrame:
    """Read the nine tables with their declared schemas, register them as views, report what was read.

    One row per table: rows, declared columns and values that could not be
    conformed. A missing file or declared column fails.
    """
    register_views(read_tables(spark, source))
    return load_report(spark, source)


LOAD_TABLES_SQL = """
SELECT 'departments' AS "table", count(*) AS rows, 3 AS columns, 0 AS bad_values FROM departments
UNION ALL SELECT 'workers', count(*), 9, 0 FROM workers
UNION ALL SELECT 'manufacturers', count(*), 7, 0 FROM manufacturers
UNION ALL SELECT 'goods', count(*), 8, 0 FROM goods
UNION ALL SELECT 'discount_cards', count(*), 3, 0 FROM discount_cards
UNION ALL SELECT 'invoice', count(*), 3, 0 FROM invoice
UNION ALL SELECT 'supplies', count(*), 6, 0 FROM supplies
UNION ALL SELECT 'receipts', count(*), 4, 0 FROM receipts
UNION ALL SELECT 'selling', count(*), 4, 0 FROM selling
"""


