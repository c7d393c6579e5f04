"""Draft orders, the price history and card segments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from shelfstat.operators import purchasing, segments
from shelfstat.operators.purchasing import PriceHistory
from shelfstat.sources.snapshots import SnapshotStore

from .conftest import data_dir
from .oracle import assert_same, duck

NOON = dt.datetime(2017, 12, 30, 12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_lines_match_sql(spark, request, scratch, folder):
    tables = request.getfixturevalue({"sf0.01": "sf001"}.get(folder, folder))
    lines = purchasing.draft_orders(SnapshotStore(spark, scratch), tables, "now")
    assert_same(lines, duck(data_dir(folder)), purchasing.DRAFT_ORDERS_SQL)


def test_orders_have_totals_and_a_rerun_replaces_them(spark, store, scratch):
    sale = lambda n, product, units: {"sel_id": n, "sel_t_id": 1, "sel_g_id": product, "sel_units_amount": units}
    lot = lambda n, product, price: {"s_id": n, "s_i_id": n, "s_g_id": product, "s_units_amount": 4, "s_purchase_price": price}
    tables = store(
        manufacturers=[{"m_id": 1}],
        goods=[{"g_id": 1, "g_m_id": 1}, {"g_id": 2, "g_m_id": 1}, {"g_id": 3, "g_m_id": 9}],
        supplies=[lot(1, 1, Decimal("2.50")), lot(2, 1, None), lot(3, 2, None), lot(4, 3, Decimal(1))],
        receipts=[{"t_id": 1, "t_date_time": NOON}],
        selling=[sale(1, 1, 6), sale(2, 2, 4), sale(3, 3, 5)],
    )
    kept = SnapshotStore(spark, scratch)
    for run in ("first", "first", "second"):
        lines = purchasing.draft_orders(kept, tables, run)
        assert {(r.g_id, r.units, r.amount) for r in lines.collect()} == {(1, 4, 10), (2, 4, None)}
    assert [tuple(r) for r in kept.read("orders_2017-12-31").collect()] == [(1, 2, 8, 10, 1)]
    assert [r.g_id for r in kept.read("unknown_manufacturer_2017-12-31").collect()] == [3]
    assert len(kept.committed("orders_2017-12-31")) == 2


def test_price_history_of_changes_gaps_and_reruns(spark, scratch):
    history = PriceHistory(SnapshotStore(spark, scratch))
    day = lambda month: dt.date(2017, month, 1)
    catalogue = lambda prices: spark.createDataFrame([(g, Decimal(p)) for g, p in prices.items()], "g_id bigint, price decimal(9,2)")
    months = [{1: 5, 2: 7}, {1: 5}, {1: 6, 2: 7}]
    for month, prices in enumerate(months, 1):
        if month == 3:  # stopped after it stored the periods that end
            write, history.store.write = history.store.write, lambda rows, table, run: write(rows, table, run=run) if table == history.ENDED else 1 / 0
            with pytest.raises(ZeroDivisionError):
                history.take(catalogue(prices), day(month))
            assert history.read().count() == 2
            history.store.write = write
        for _ in range(2):
            history.take(catalogue(prices), day(month))
    periods = {(1, day(1), day(3), 5), (1, day(3), None, 6), (2, day(1), day(2), 7), (2, day(3), None, 7)}
    assert {tuple(r) for r in history.read().collect()} == periods and history.read().count() == 4
    with pytest.raises(ValueError):
        history.take(catalogue({1: 1}), dt.date(2016, 1, 1))


def test_segments_are_tight_and_ordered(sf001, store):
    cards = segments.segment_cards(sf001).toPandas()
    assert cards.dc_id.is_unique and len(cards) == sf001.receipts.filter("t_dc_id IS NOT NULL AND t_date_time < '2018-01-01'").select("t_dc_id").distinct().count()
    points = np.log1p(cards[["days", "receipts", "gross"]].astype(float).clip(lower=0))
    points = ((points - points.mean()) / points.std(ddof=0)).to_numpy()
    cost = lambda labels: sum(((points[labels == k] - points[labels == k].mean(0)) ** 2).sum() for k in set(labels))
    lowest, dice = np.inf, np.random.default_rng(1)
    for _ in range(20):  # plain k-means from many starts
        centers = points[dice.choice(len(points), 5, replace=False)]
        for _ in range(60):
            labels = ((points[:, None] - centers) ** 2).sum(2).argmin(1)
            centers = np.array([points[labels == k].mean(0) if (labels == k).any() else centers[k] for k in range(5)])
        lowest = min(lowest, cost(labels))
    assert cost(cards.segment.to_numpy()) <= 1.1 * lowest
    means = cards.astype({"gross": float}).groupby("segment").gross.mean()
    assert list(means.index) == [1, 2, 3, 4, 5] and means.is_monotonic_decreasing
    assert cards.groupby(["days", "receipts", "gross"]).segment.nunique().max() == 1
    assert segments.segment_cards(store()).count() == 0
    two = store(receipts=[{"t_id": n, "t_dc_id": n % 2, "t_date_time": NOON} for n in range(5)])
    assert sorted(r.segment for r in segments.segment_cards(two).collect()) == [1, 2]
