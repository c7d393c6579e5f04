"""Shared frames that most jobs are built from.

Every fact is aggregated before it meets another fact: lots and sale lines
are summed per product separately and only then joined, so that a product
with many lots never multiplies its sales. Sums per product use partial
(map-side) aggregation, so the checkout bag, which sits on about a tenth of
all sale lines, is combined inside each input task before any shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.functions.columns import ratio, zero_if_null
from shelfstat.sources.snapshots import shared_folder
from shelfstat.sources.tables import StoreTables

#: Sale lines for one task, which then takes about 250 MB to join them, and the parts from which on they are counted out.
TASK_LINES, FEW_PARTS = 500_000, 32


def materialize(df: DataFrame) -> DataFrame:
    """`df` computed once and read back, for a plan that reads it several times.

    Each call writes a new folder in the cluster's shared checkpoint storage,
    so the rows survive lost executors and are never those of older files.
    """
    path = shared_folder(df.sparkSession, f"shelfstat-intermediate/{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(lines: DataFrame, key: str) -> DataFrame:
    """Stored sale lines partitioned by `key`, so that no task gets more of them as the table grows.

    Spark chooses the partitions of small tables. Those of large ones are
    counted out, as Spark would join them into fewer and larger ones.
    """
    parts = lines.count() // TASK_LINES
    if parts < FEW_PARTS:
        return lines.repartition(key)
    return lines.repartition(max(parts, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))), key)


def distinct_lines(selling: DataFrame) -> DataFrame:
    """Sale lines once per sel_id; re-sent copies are identical rows."""
    return dealt(selling, "sel_id").dropDuplicates(["sel_id"])


def lines_by_receipt(t: StoreTables) -> DataFrame:
    """Distinct sale lines, hash-partitioned by receipt id.

    Copies of a line are identical rows, so they share their receipt id.
    Partitioning by sel_t_id puts them in one partition, and the de-duplication
    on (sel_t_id, sel_id) then needs no shuffle of its own. A join with
    receipts on that key reuses the same partitioning, so one shuffle of
    the lines serves both. The receipt id spreads evenly: no receipt holds
    more than a handful of lines. Tables stored by receipt have all this already.
    """
    return t.selling if t.by_receipt else dealt(t.selling, "sel_t_id").dropDuplicates(["sel_t_id", "sel_id"])


def received_per_product(supplies: DataFrame) -> DataFrame:
    """g_id, received (null units count 0), lots, deliveries (distinct s_i_id)."""
    return supplies.groupBy(F.col("s_g_id").alias("g_id")).agg(
        F.sum(zero_if_null("s_units_amount")).cast("bigint").alias("received"),
        F.count(F.lit(1)).alias("lots"),
    )


def sold_per_product(t: StoreTables) -> DataFrame:
    """g_id, sold (null units count 0), lines; each sel_id counted once. Tables stored by receipt have no copies to remove."""
    lines = t.selling if t.by_receipt else distinct_lines(t.selling)
    return (
        lines.groupBy(F.col("sel_g_id").alias("g_id"))
        .agg(
            F.sum(zero_if_null("sel_units_amount")).cast("bigint").alias("sold"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def ledger(t: StoreTables) -> DataFrame:
    """The stock ledger: one row per goods row.

    Columns: the goods columns, received, sold, stock = received - sold
    (negatives kept), sell_through = sold / received at 4 decimals (NULL
    when nothing was received), has_supply, has_sale. Movements of product
    ids missing from goods are ignored.
    """
    rec = received_per_product(t.supplies)
    sold = sold_per_product(t)
    return (
        t.goods.join(rec, t.goods.g_id == rec.g_id, "left")
        .drop(rec.g_id)
        .join(sold, t.goods.g_id == sold.g_id, "left")
        .drop(sold.g_id)
        .select(
            *[t.goods[c] for c in t.goods.columns],
            zero_if_null("received").cast("bigint").alias("received"),
            zero_if_null("sold").cast("bigint").alias("sold"),
            (zero_if_null("received") - zero_if_null("sold")).cast("bigint").alias("stock"),
            ratio(zero_if_null("sold").cast("decimal(20,0)"), F.col("received").cast("decimal(20,0)")).alias(
                "sell_through"
            ),
            F.col("lots").isNotNull().alias("has_supply"),
            F.col("lines").isNotNull().alias("has_sale"),
        )
    )


def sale_lines(t: StoreTables, card: str = "none") -> DataFrame:
    """Distinct sale lines joined to their receipt and product (inner joins).

    card='left' adds the receipt's card columns (NULL when there is no card
    or it does not exist); card='inner' keeps only receipts whose card exists.
    """
    lines = lines_by_receipt(t)
    out = lines.join(t.receipts, lines.sel_t_id == t.receipts.t_id).join(
        t.goods, lines.sel_g_id == t.goods.g_id
    )
    if card in ("left", "inner"):
        out = out.join(t.discount_cards, F.col("t_dc_id") == t.discount_cards.dc_id, card)
    return out


def supply_lines(t: StoreTables) -> DataFrame:
    """Lots joined to their delivery and product (inner joins)."""
    return t.supplies.join(t.invoice, t.supplies.s_i_id == t.invoice.i_id).join(
        t.goods, t.supplies.s_g_id == t.goods.g_id
    )


def latest_lot_by_invoice_id(t: StoreTables) -> DataFrame:
    """Each product's newest lot: highest s_i_id, then lowest s_id.

    Columns: g_id, s_id, s_i_id, s_units_amount, s_expiration_date,
    delivered_at (NULL when the delivery does not exist).
    """
    best = t.supplies.groupBy(F.col("s_g_id").alias("g_id")).agg(
        F.max(
            F.struct(
                F.col("s_i_id"),
                (-F.col("s_id")).alias("neg_s_id"),
                F.col("s_units_amount"),
                F.col("s_expiration_date"),
            )
        ).alias("lot")
    )
    best = best.select(
        "g_id",
        F.col("lot.s_i_id").alias("s_i_id"),
        (-F.col("lot.neg_s_id")).alias("s_id"),
        F.col("lot.s_units_amount").alias("s_units_amount"),
        F.col("lot.s_expiration_date").alias("s_expiration_date"),
    )
    return best.join(t.invoice, best.s_i_id == t.invoice.i_id, "left").select(
        best["*"], F.col("i_date_time").alias("delivered_at")
    )


def latest_lot_by_time(t: StoreTables) -> DataFrame:
    """Each product's lot with the latest delivery time among lots whose
    delivery exists; ties to the highest i_id, then the lowest s_id.

    Columns: g_id, s_id, i_id, s_units_amount, delivered_at.
    """
    lots = t.supplies.join(t.invoice, t.supplies.s_i_id == t.invoice.i_id)
    best = lots.groupBy(F.col("s_g_id").alias("g_id")).agg(
        F.max(
            F.struct(
                F.col("i_date_time"),
                F.col("i_id"),
                (-F.col("s_id")).alias("neg_s_id"),
                F.col("s_units_amount"),
            )
        ).alias("lot")
    )
    return best.select(
        "g_id",
        (-F.col("lot.neg_s_id")).alias("s_id"),
        F.col("lot.i_id").alias("i_id"),
        F.col("lot.s_units_amount").alias("s_units_amount"),
        F.col("lot.i_date_time").alias("delivered_at"),
    )


def line_times(t: StoreTables) -> DataFrame:
    """Distinct sale lines with their receipt's time and card (inner join to receipts)."""
    lines = lines_by_receipt(t)
    return lines.join(t.receipts, lines.sel_t_id == t.receipts.t_id).select(
        "sel_id", "sel_units_amount", "sel_t_id", "sel_g_id", "t_date_time", "t_dc_id", "t_w_id"
    )


def discounted_receipts(t: StoreTables) -> DataFrame:
    """Receipts with the percent of their card, which is 0 without a card, and `copies`, how many such cards there are.

    Receipts whose card or its percent is unknown are left out. Those without
    a card, often most of them, take no part in the join with the cards, which would
    bring them all to one task.
    """
    cards = t.discount_cards.filter(F.col("dc_percentage").isNotNull()).groupBy("dc_id", "dc_percentage").agg(F.count(F.lit(1)).alias("copies"))
    plain = t.receipts.filter(F.col("t_dc_id").isNull()).select("t_id", "t_date_time", "t_dc_id", F.lit(0).cast("decimal(5,1)").alias("percent"), F.lit(1).cast("bigint").alias("copies"))
    held = t.receipts.join(cards, F.col("t_dc_id") == F.col("dc_id")).select("t_id", "t_date_time", "t_dc_id", F.col("dc_percentage").alias("percent"), "copies")
    return plain.unionByName(held)
