"""Large tables of sale lines are dealt to more tasks, not to larger ones. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfstat.operators import maintenance
from shelfstat.operators.insights import revenue_at_sale_price
from shelfstat.plans import frames


def test_tasks_get_no_more_lines_as_a_table_grows(store, monkeypatch):
    t = store(selling=[{"sel_id": n, "sel_t_id": n, "sel_g_id": 1} for n in (*range(400), *range(100))])
    monkeypatch.setattr(frames, "TASK_LINES", 10)
    for lines in (frames.lines_by_receipt(t), frames.distinct_lines(t.selling)):
        assert lines.rdd.getNumPartitions() == 50
        assert lines.count() == 400


def test_price_histories_are_dropped_before_cards_are_joined(spark, store):
    prices = spark.createDataFrame([(1, dt.date(2017, 1, 1), Decimal(2))], "g_id bigint, valid_from date, price decimal(9,2)")
    plan = revenue_at_sale_price(store(), prices)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    cards = next(n for n, line in enumerate(plan) if "Join LeftOuter" in line and "dc_id" in line)
    assert "history" not in plan[cards + 1] and "price" in plan[cards + 1]


NOON = dt.datetime(2016, 5, 5, 12)


def test_a_cascade_deals_large_tables_to_more_tasks(store, monkeypatch):
    monkeypatch.setattr(frames, "TASK_LINES", 10)
    t = store(departments=[{"d_id": 1}], goods=[{"g_id": 1, "g_d_id": 1}], selling=[{"sel_id": n, "sel_t_id": n, "sel_g_id": n % 2} for n in range(500)])
    deleted, after = maintenance.cascade_delete(t, "departments", F.col("d_id") == 1)
    assert after.selling.count() == 250 and deleted.count() == 252
    assert "REPARTITION_BY_NUM" in after.selling._jdf.queryExecution().executedPlan().toString()
