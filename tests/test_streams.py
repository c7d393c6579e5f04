"""Streams over arriving files: restarts, late rows and rows sent again change nothing. All rows are made up."""

from __future__ import annotations

import datetime as dt
import pathlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfstat.sources.schema import TABLE_SCHEMAS
from shelfstat.streaming import streams

NOON = dt.datetime(2017, 5, 5, 12)
#: sel_id, units, receipt, product. In each round lines of the round before are sent again.
ROUNDS = [
    [(n, n % 3, n % 7, n % 5) for n in range(0, 60)],
    [(n, n % 3, n % 7, n % 5) for n in range(40, 90)] + [(n, 1, 3, 9) for n in range(100, 140)],
    [(n, 1, 3, 9) for n in range(100, 145)],
]
LINES = {line[0]: line for part in ROUNDS for line in part}.values()


@pytest.fixture()
def arrive(spark, scratch):
    """Run a stream to the end of its input after each of several rounds of arriving rows."""

    def run(table, rounds, start):
        folder = f"{scratch}/in"
        for rows in rounds:
            spark.createDataFrame(rows, TABLE_SCHEMAS[table]).repartition(2).write.mode("append").parquet(folder)
            start(folder).awaitTermination()

    return run


def test_top_products(spark, scratch, arrive):
    out = f"{scratch}/out"
    arrive("selling", ROUNDS, lambda folder: streams.stream_top_products(spark, folder, f"{scratch}/check", out, n=3, files_per_batch=1))
    found = [(r.g_id, r.lines) for r in streams.read_output(spark, out).collect()]
    assert sorted(found) == sorted(sorted(Counter(line[3] for line in LINES).items(), key=lambda one: (-one[1], one[0]))[:3])


@pytest.mark.parametrize("merge_every", [2, 20])
def test_stock_levels_write_what_changed(spark, scratch, arrive, monkeypatch, merge_every):
    monkeypatch.setattr(streams, "MERGE_EVERY", merge_every)
    lots, out = f"{scratch}/lots", f"{scratch}/out"
    spark.createDataFrame([(g, 50, None, None, 1, g) for g in (0, 1, 9)], TABLE_SCHEMAS["supplies"]).coalesce(1).write.parquet(lots)
    arrive("selling", ROUNDS, lambda folder: streams.stream_stock_levels(spark, lots, folder, f"{scratch}/check", out))
    sold = Counter()
    for _, units, _, product in LINES:
        sold[product] += units
    found = {r.g_id: (r.received, r.sold, r.stock) for r in streams.read_output(spark, out).collect()}
    assert found == {g: (r := 50 * (g in (0, 1, 9)), sold[g], r - sold[g]) for g in sold}
    last = spark.read.parquet(f"{out}/changes").groupBy("batch_id").agg(F.collect_set("g_id").alias("g")).orderBy("batch_id").collect()[-1]
    assert last.g == [9]  # the last round sold nothing else


def test_stock_levels_keep_many_seen_ids_in_a_row(spark, scratch, arrive):
    lots, check = f"{scratch}/lots", f"{scratch}/check"
    spark.createDataFrame([(1, 50, None, None, 1, 0)], TABLE_SCHEMAS["supplies"]).write.parquet(lots)
    arrive("selling", ROUNDS, lambda folder: streams.stream_stock_levels(spark, lots, folder, check, f"{scratch}/out"))
    seen = spark.read.parquet(f"{check}/seen").filter("kind = 'line'").groupBy("batch_id").count().collect()
    assert sorted(r["count"] for r in seen) == [1, 2, 3]  # of 60, 90 and 45 lines
    assert not list(pathlib.Path(check).glob("state/*"))


def test_hourly_sales_of_late_lines(spark, scratch, arrive):
    receipts = spark.createDataFrame([(n, NOON - dt.timedelta(days=20 * n), None, 1) for n in range(7)], TABLE_SCHEMAS["receipts"])
    out = f"{scratch}/out"
    arrive("selling", ROUNDS, lambda folder: streams.stream_hourly_sales(spark, folder, receipts, f"{scratch}/check", f"{scratch}/state", out))
    found = {r.hour_start: (r.lines, r.units, r.receipts) for r in streams.read_output(spark, out).collect()}
    by_hour = lambda n: [line[1] for line in LINES if line[2] == n]
    assert found == {NOON - dt.timedelta(days=20 * n): (len(by_hour(n)), sum(by_hour(n)), 1) for n in range(7)}


def test_alerts_are_raised_once(spark, scratch, arrive):
    workers = spark.createDataFrame([(1, "A", dt.date(2015, 1, 1), None, dt.date(1990, 1, 1), "cashier", None, None, None)], TABLE_SCHEMAS["workers"])
    far = streams.ID_BUCKET * streams.BUCKETS
    first = [(1, NOON, None, 1), (3, NOON, None, 1), (far + 1, NOON + dt.timedelta(hours=1), None, 8)]
    second = [*first, (2, NOON + dt.timedelta(hours=2), None, 1), (far + 2, NOON, None, 8)]
    start = lambda folder: streams.stream_receipt_alerts(spark, folder, workers, f"{scratch}/check", f"{scratch}/state", f"{scratch}/alerts")
    arrive("receipts", [first, second], start)
    assert sorted(map(tuple, streams.read_alerts(spark, f"{scratch}/alerts").collect())) == [
        (3, "out_of_sequence"),
        (3, "same_instant"),
        (far + 1, "unknown_worker"),
        (far + 2, "out_of_sequence"),
        (far + 2, "unknown_worker"),
    ]


def test_state_may_outgrow_memory(spark, scratch, arrive):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    arrive("selling", ROUNDS[:1], lambda folder: streams.stream_top_products(spark, folder, f"{scratch}/check", f"{scratch}/out"))
    assert list(pathlib.Path(f"{scratch}/check/state").rglob("*.zip"))  # only RocksDB packs its state
    assert spark.conf.get(name) == before


def test_hourly_state_has_few_files_a_month(spark, scratch, arrive):
    receipts = spark.createDataFrame([(n, NOON, None, 1) for n in range(200)], TABLE_SCHEMAS["receipts"])
    lines = [[(n, 1, n, 1) for n in range(200)]]
    start = lambda folder: streams.stream_hourly_sales(spark, folder, receipts, f"{scratch}/check", f"{scratch}/state", f"{scratch}/out")
    arrive("selling", lines, start)
    assert len(list(pathlib.Path(f"{scratch}/state").rglob("*.parquet"))) == 1
    assert [(r.lines, r.receipts) for r in streams.read_output(spark, f"{scratch}/out").collect()] == [(200, 200)]
