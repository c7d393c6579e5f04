"""Table maintenance functions and the snapshot store on small tables built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfstat.operators import maintenance as mt
from shelfstat.sources.schema import TABLE_SCHEMAS
from shelfstat.sources.snapshots import SnapshotStore
from shelfstat.sources.tables import StoreTables


def frame(spark, table, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table])


def tiny_store(spark) -> StoreTables:
    ts = dt.datetime(2016, 5, 1, 10)
    return StoreTables(
        departments=frame(spark, "departments", [(1, "Milk", "refrigerated"), (2, "Bread", "open")]),
        workers=frame(
            spark,
            "workers",
            [
                (10, "Ann", dt.date(2012, 1, 1), None, dt.date(1980, 1, 1), "cashier", None, Decimal("3200.00"), 1),
                (11, "Bob", dt.date(2012, 1, 1), None, dt.date(1980, 1, 1), "purchasing_manager", None, None, 2),
                (12, "Cid", dt.date(2012, 1, 1), None, dt.date(1980, 1, 1), "cashier", None, None, None),
            ],
        ),
        manufacturers=frame(spark, "manufacturers", [(5, "M", "UA", "Kyiv", "a", "1", None)]),
        goods=frame(
            spark,
            "goods",
            [
                (100, "milk", "2000000000001", "milk", "l", Decimal("1.00"), 1, 5),
                (200, "bread", "2000000000002", "bread", "pcs", Decimal("2.00"), 2, 5),
            ],
        ),
        discount_cards=frame(spark, "discount_cards", [(7, "Dan", Decimal("5.0"))]),
        invoice=frame(spark, "invoice", [(1000, ts, 11), (1001, ts, 10)]),
        supplies=frame(
            spark,
            "supplies",
            [(1, 10, Decimal("0.50"), None, 1000, 200), (2, 10, Decimal("0.50"), None, 1000, 100), (3, 5, None, None, 1001, 200)],
        ),
        receipts=frame(spark, "receipts", [(500, ts, 7, 10), (501, ts, None, 12), (502, ts, None, None)]),
        selling=frame(
            spark,
            "selling",
            [(1, 1, 500, 200), (1, 1, 500, 200), (2, 1, 501, 200), (3, 2, 501, 100), (4, None, 502, 200)],
        ),
    )


def test_apply_defaults_fills_only_missing_columns(spark):
    batch = spark.createDataFrame([(1, 5, 9), (2, 6, 9)], "sel_id bigint, sel_t_id bigint, sel_g_id bigint")
    out = mt.apply_defaults(batch, "selling")
    assert out.columns == ["sel_id", "sel_units_amount", "sel_t_id", "sel_g_id"]
    assert [r.sel_units_amount for r in out.collect()] == [1, 1]
    present = frame(spark, "selling", [(1, None, 5, 9)])
    assert mt.apply_defaults(present, "selling").collect()[0].sel_units_amount is None
    workers = spark.createDataFrame([(1, "x")], "w_id bigint, w_name string")
    assert mt.apply_defaults(workers, "workers").collect()[0].w_salary == Decimal("3200.00")


def test_assign_ids_consecutive_across_chunks(spark):
    ids = [3, 4, 900, 901, 5000, 70000, 70001, 123456]
    batch = spark.createDataFrame([(i,) for i in ids], "sel_id bigint")
    table = spark.createDataFrame([(i,) for i in ids + [200000]], "sel_id bigint")
    placed = mt.positions(batch, "sel_id", "k", chunk_width=1000)
    assert sorted((r.sel_id, r.k) for r in placed.collect()) == [(i, n + 1) for n, i in enumerate(ids)]
    out = mt.assign_ids(batch, table, "sel_id", "sel_id")
    assert sorted((r.sel_id, r.new_id) for r in out.collect()) == [(i, 200000 + n + 1) for n, i in enumerate(ids)]


def test_update_and_delete_leave_unknown_conditions_alone(spark):
    cards = frame(spark, "discount_cards", [(1, "a", Decimal("150.0")), (2, "b", None), (3, "c", Decimal("5.0"))])
    kept = mt.delete_where(cards, (F.col("dc_percentage") > 100) | (F.col("dc_percentage") < 0))
    assert sorted(r.dc_id for r in kept.collect()) == [2, 3]
    up = mt.update_where(cards, F.col("dc_percentage") < 10, {"dc_percentage": F.col("dc_percentage") + 1})
    assert {r.dc_id: r.dc_percentage for r in up.collect()} == {1: Decimal("150.0"), 2: None, 3: Decimal("6.0")}


def test_cascade_delete_reaches_every_dependent(spark):
    t = tiny_store(spark)
    deleted, after = mt.cascade_delete(t, "departments", F.col("d_id") == 1)
    got = sorted((r.table, r.id) for r in deleted.collect())
    # Department 1 -> worker 10 and product 100; worker 10 -> invoice 1001, receipt 500;
    # invoice 1001 -> lot 3; product 100 -> lot 2, line 3; receipt 500 -> line 1 (sent twice).
    assert got == sorted(
        [
            ("departments", 1),
            ("workers", 10),
            ("goods", 100),
            ("invoice", 1001),
            ("receipts", 500),
            ("supplies", 2),
            ("supplies", 3),
            ("selling", 1),
            ("selling", 3),
        ]
    )
    assert sorted(r.sel_id for r in after.selling.collect()) == [2, 4]
    assert sorted(r.w_id for r in after.workers.collect()) == [11, 12]


def test_cascade_rekey_keeps_references_matching(spark):
    t = tiny_store(spark)
    mapping = spark.createDataFrame([(10, 1000010), (12, 1000012)], "old bigint, new bigint")
    changes, after = mt.cascade_rekey(t, "workers", mapping)
    got = sorted(tuple(r) for r in changes.collect())
    assert got == sorted(
        [
            ("workers", 1000010, "w_id", 10, 1000010),
            ("workers", 1000012, "w_id", 12, 1000012),
            ("invoice", 1001, "i_w_id", 10, 1000010),
            ("receipts", 500, "t_w_id", 10, 1000010),
            ("receipts", 501, "t_w_id", 12, 1000012),
        ]
    )
    names = {r.w_id: r.w_name for r in after.workers.collect()}
    assert {r.t_id: names.get(r.t_w_id) for r in after.receipts.collect()} == {500: "Ann", 501: "Cid", 502: None}


def test_upsert_is_idempotent(spark):
    goods = tiny_store(spark).goods
    batch = frame(
        spark,
        "goods",
        [(200, "bread", "2000000000002", "bread", "pcs", Decimal("2.50"), 2, 5), (300, "new", "2000000000003", "tea", "pcs", Decimal("3.00"), 2, 5)],
    )
    once = mt.upsert(goods, batch, "g_id")
    twice = mt.upsert(once, batch, "g_id")
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect())
    assert {r[0]: r[5] for r in rows} == {100: Decimal("1.00"), 200: Decimal("2.50"), 300: Decimal("3.00")}


def test_append_sale_batch_rules_and_order(spark):
    t = tiny_store(spark)
    stored = t.selling.filter(F.col("sel_id") <= 2)
    # Product 200 received 15 and has 2 stored units sold, so 13 remain.
    batch = frame(
        spark,
        "selling",
        [(10, 8, 500, 200), (11, 6, 500, 200), (12, 5, 500, 200), (13, None, 500, 200), (14, 0, 500, 200), (15, 1, 999, 200), (16, 1, 500, 999), (2, 1, 500, 200)],
    )
    status, new_lines, quarantine = mt.append_sale_batch(t, stored, batch)
    got = {r.sel_id: (r.status, r.rule) for r in status.collect()}
    assert got == {
        10: ("accepted", None),
        11: ("rejected", "no_stock"),
        12: ("accepted", None),
        13: ("rejected", "units_null"),
        14: ("rejected", "units_not_positive"),
        15: ("rejected", "unknown_receipt"),
        16: ("rejected", "unknown_product"),
        2: ("rejected", "already_stored"),
    }
    assert sorted(r.sel_id for r in new_lines.collect()) == [1, 1, 2, 10, 12]
    assert quarantine.count() == 6


def test_snapshot_store_reruns_and_widened_schema(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "snaps"))
    t = tiny_store(spark)
    first = store.write(t.selling, "selling", run="copy")
    again = store.write(t.selling, "selling", run="copy")
    assert first == again and len(store.committed("selling")) == 1
    assert sorted(tuple(r) for r in store.read("selling").collect()) == sorted(tuple(r) for r in t.selling.collect())
    # A stopped run leaves an uncommitted folder that the rerun of that run replaces.
    t.goods.write.parquet(f"{store.root}/selling/snapshot=stopped")
    assert len(store.committed("selling")) == 1
    second = store.write(t.selling.limit(1), "selling", run="next")
    assert second.version == 2 and store.read("selling", 2).count() == 1
    assert store.read("selling", 2).columns == t.selling.columns

    old = store.write(t.manufacturers, "manufacturers")
    wide = mt.widen_schema(t.manufacturers.schema, "m_website", StringType())
    store.record_schema("manufacturers", wide)
    new_rows = mt.add_column(t.manufacturers, "m_website", StringType()).withColumn("m_website", F.lit("https://m.example"))
    new = store.write(new_rows.withColumn("m_id", F.lit(6).cast("bigint")), "manufacturers")
    both = store.read_merged("manufacturers", [old.version, new.version])
    assert both.columns[-1] == "m_website"
    assert sorted((r.m_id, r.m_website) for r in both.collect()) == [(5, None), (6, "https://m.example")]
