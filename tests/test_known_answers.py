"""Results worked out by hand over a few made-up rows."""

from __future__ import annotations

import dataclasses
import datetime as dt
import shutil
import threading
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shelfstat import jobs
from shelfstat.operators import estimates, inventory
from shelfstat.sources.schema import TABLE_NAMES
from shelfstat.sources.snapshots import SnapshotStore

from .conftest import data_dir

NOON = dt.datetime(2017, 11, 30, 12)


def line(sel_id, receipt, product, units):
    return {"sel_id": sel_id, "sel_t_id": receipt, "sel_g_id": product, "sel_units_amount": units}


def test_a_countrys_share_is_rounded_once(store):
    t = store(
        manufacturers=[{"m_id": 1, "m_country": "Ukraine"}],
        goods=[{"g_id": 1, "g_m_id": 1}],
        supplies=[{"s_id": 1, "s_g_id": 1, "s_units_amount": 1_000_005}],
        selling=[line(1, 1, 1, 300_002)],
    )
    # 30.00004999...: rounded to six places first it would become 30.0001
    assert inventory.sold_share_by_country(t).first().percent == Decimal("30.0000")


def test_old_sales_count_in_the_forecast(store):
    days = [NOON - dt.timedelta(days=n) for n in range(400)]
    receipts = [{"t_id": n, "t_date_time": day} for n, day in enumerate(days)]
    recent, old = range(20), range(60, 400)
    forecast = lambda dates: estimates.forecast_daily_units(store(receipts=receipts, selling=[line(n, n, 1, 4) for n in dates])).first().forecast
    assert forecast(recent) == 0  # less than half of all days, by weight
    assert forecast([*recent, *old]) == 4


@pytest.fixture()
def source(scratch):
    """A copy of the odd tables, whose files a test may replace."""
    for name in TABLE_NAMES:
        shutil.copyfile(f"{data_dir('odd')}/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def test_replaced_files_give_new_results(spark, source):
    before = jobs.delete_where(spark, source).count()
    overdrafts = jobs.check_stock_available(spark, source).count()
    versions = lambda: len(jobs.snapshot_store(spark, source).committed("discount_cards"))
    assert jobs.delete_where(spark, source).count() == before > 10 and versions() == 1
    cards = spark.read.parquet(f"{source}/discount_cards.parquet").limit(10).toArrow()
    lines = spark.read.parquet(f"{source}/selling.parquet").limit(5).toArrow()
    pq.write_table(cards, f"{source}/discount_cards.parquet")
    pq.write_table(lines, f"{source}/selling.parquet")
    assert jobs.delete_where(spark, source).count() <= 10 and versions() == 2
    assert jobs.check_stock_available(spark, source).count() <= 5 < overdrafts


def test_snapshots_committed_at_once_are_both_readable(spark, scratch):
    one, two = SnapshotStore(spark, scratch), SnapshotStore(spark, scratch)
    two._commit = lambda snap: SnapshotStore._commit(two, dataclasses.replace(snap, version=1))  # it looked before the other one committed
    one.write(spark.range(1), "t", run="a")
    two.write(spark.range(2), "t", run="b")
    assert [s.version for s in one.committed("t")] == [1, 2]
    assert [one.read("t", version).count() for version in (1, 2)] == [1, 2]


def test_one_run_in_several_processes_leaves_one_snapshot(spark, scratch):
    started = threading.Barrier(4)

    def attempt(n):
        store = SnapshotStore(spark, scratch)
        look = store.committed
        store.committed = lambda table: (started.wait(60), setattr(store, "committed", look), look(table))[2]  # all look before one writes
        return store.write(spark.range(100).repartition(2), "t", run="night")

    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(attempt, range(4)))
    store = SnapshotStore(spark, scratch)
    assert len({snap.path for snap in found}) == len(store.committed("t")) == 1
    assert store.read("t").count() == 100


def test_each_run_raises_again_and_a_retry_does_not(spark, source):
    pay = lambda frame: frame.agg({"w_salary": "sum"}).first()[0]
    first = pay(jobs.seniority_raise(spark, source, run="may"))
    assert pay(jobs.seniority_raise(spark, source, run="may")) == first
    assert pay(jobs.seniority_raise(spark, source, run="june")) > first > pay(spark.read.parquet(f"{source}/workers.parquet"))
