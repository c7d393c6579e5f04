"""Lookups of a few receipts' lines, and joins that split busy products only."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfstat.plans import parts

NOON = dt.datetime(2017, 11, 30, 12)


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def shop(store):
    """Receipts 0 to 399, an hour apart, each with one line of product 1 + (its id % 4); the newest 30 have none."""
    return store(
        manufacturers=[{"m_id": n, "m_name": f"maker {n}"} for n in (1, 2)],
        goods=[{"g_id": n, "g_name": f"g{n}", "g_m_id": 1 + n % 2, "g_retail_price": Decimal(2)} for n in range(1, 5)],
        receipts=[{"t_id": n, "t_date_time": NOON + dt.timedelta(hours=n)} for n in range(400)],
        selling=[{"sel_id": n, "sel_t_id": n, "sel_g_id": 1 + n % 4, "sel_units_amount": 1 + (n == 77)} for n in range(370)],
        supplies=[{"s_id": n, "s_g_id": n, "s_i_id": 1, "s_units_amount": 100} for n in range(1, 5)],
        invoice=[{"i_id": 1, "i_date_time": NOON + dt.timedelta(hours=10)}],
    )


def test_a_part_stays_the_same_size_when_a_product_sells_more(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_LINES", 1000)
    for bags in (5_000, 50_000):
        product = F.when(F.col("id") < bags, F.lit(1)).otherwise(F.col("id"))
        lines = spark.range(bags + 2000).select(F.col("id").alias("sel_t_id"), product.alias("sel_g_id"))
        busy = parts.busy_products(lines)
        assert [r.busy_id for r in busy.collect()] == [1]
        lots = lines.select(F.col("sel_g_id").alias("g_id")).distinct()
        joined = parts.join_in_parts(lines.withColumnRenamed("sel_g_id", "g_id"), lots, busy)
        assert joined.count() == bags + 2000
        sizes = lines.filter("sel_g_id = 1").groupBy(F.pmod(F.xxhash64("sel_t_id"), F.lit(busy.first().parts))).count()
        assert sizes.agg({"count": "max"}).first()[0] < 1200
