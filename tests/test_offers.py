"""Recommended products and lots to mark down, against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from shelfstat.operators import offers

from .conftest import data_dir
from .oracle import assert_same, duck

LAST = dt.date(2017, 12, 31)


def at(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, 12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lots_match_sql(request, folder):
    tables = request.getfixturevalue({"sf0.01": "sf001"}.get(folder, folder))
    assert_same(offers.lots_to_mark_down(tables), duck(data_dir(folder)), offers.LOTS_TO_MARK_DOWN_SQL)


def left_on_the_shelf(lots: list[dict], sold: int, pace: Fraction) -> dict[int, tuple[int, int]]:
    """s_id: units left and units unsold, by selling day after day."""
    stock = {}
    for lot in sorted(lots, key=lambda lot: (lot["s_i_id"], lot["s_id"])):
        used = min(sold, lot["s_units_amount"] or 0)
        sold -= used
        stock[lot["s_id"]] = Fraction((lot["s_units_amount"] or 0) - used)
    left, out = dict(stock), {}
    dated = sorted((lot for lot in lots if lot["s_expiration_date"] and lot["s_expiration_date"] > LAST), key=lambda lot: (lot["s_expiration_date"], lot["s_id"]))
    for n in range(1, 40):
        day, wanted = LAST + dt.timedelta(days=n), pace
        for lot in dated:
            if lot["s_expiration_date"] >= day:
                taken = min(wanted, stock[lot["s_id"]])
                stock[lot["s_id"]] -= taken
                wanted -= taken
            if lot["s_expiration_date"] == day and stock[lot["s_id"]] >= 1:
                out[lot["s_id"]] = (int(left[lot["s_id"]]), int(stock[lot["s_id"]]))
    return out


def test_lots_sell_day_after_day(store):
    rng = random.Random(5)
    lots, lines, receipts, want = [], [], [{"t_id": 1, "t_date_time": at(dt.date(2017, 12, 3))}, {"t_id": 2, "t_date_time": at(LAST)}], {}
    for product in range(60):
        own = [
            {"s_id": product * 10 + n, "s_g_id": product, "s_i_id": rng.randrange(4), "s_units_amount": rng.choice([None, 0, 3, 9, 20])}
            | {"s_expiration_date": rng.choice([None, LAST, *(LAST + dt.timedelta(days=d) for d in (1, 1, 2, 9, 30))])}
            for n in range(rng.randrange(1, 8))
        ]
        old, recent = rng.randrange(12), rng.choice([0, 1, 13, 28, 75])
        lines += [{"sel_id": product * 2 + n, "sel_g_id": product, "sel_t_id": 1 + n, "sel_units_amount": u} for n, u in enumerate((old, recent))]
        lots += own
        want |= left_on_the_shelf(own, old + recent, Fraction(recent, 28))
    found = offers.lots_to_mark_down(store(supplies=lots, selling=lines + lines[:9], receipts=receipts)).collect()
    assert len(want) > 20
    assert {row.s_id: (row.units_left, row.units_unsold) for row in found} == want


def best_products(goods: dict[int, str], baskets: list[tuple[int, int | None, int]], n: int = 10, prior: int = 10) -> set[tuple[int, int, int]]:
    """(card, product, rank) by scoring every product for every card."""
    on = Counter(g for _, g in {(t, g) for t, _, g in baskets})
    bought = defaultdict(set)
    for _, card, g in baskets:
        if card is not None:
            bought[card].add(g)
    by_all = Counter(goods[g] for own in bought.values() for g in own if g in goods)
    out = set()
    for card, own in bought.items():
        here = Counter(goods[g] for g in own if g in goods)

        def score(g: int) -> float:
            k = goods[g]
            usual = len(own) * by_all[k] / by_all.total() if by_all[k] else 0
            return on[g] * max(1.0, (here[k] + prior) / (usual + prior))

        best = sorted((g for g in goods if g not in own), key=lambda g: (-score(g), -on[g], g))[:n]
        out |= {(card, g, place) for place, g in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("best_rows", [0, 20, 100_000])
def test_best_products_of_each_card(store, monkeypatch, best_rows):
    monkeypatch.setattr(offers, "BEST_ROWS", best_rows)
    rng = random.Random(8)
    goods = {g: rng.choice(["milk", "bread", "tea"]) for g in range(40)}
    # Card 1 buys nearly everything, card 2 only a product that isn't in the catalogue.
    baskets = [(t, 1, t) for t in range(35)] + [(99, 2, 777)]
    baskets += [(t, rng.choice([None, 3, 4, 5, 6]), 0) for t in range(100, 160)]
    baskets += [(t, card, min(int(rng.expovariate(0.1)), 39)) for t, card, _ in baskets[-60:] for _ in range(4)]
    late = at(dt.date(2017, 12, 1))
    tables = store(
        goods=[{"g_id": g, "g_category": k} for g, k in goods.items()],
        receipts=[{"t_id": t, "t_dc_id": card, "t_date_time": at(dt.date(2017, 11, 30))} for t, card in {(t, card) for t, card, _ in baskets}]
        + [{"t_id": 1000, "t_dc_id": 3, "t_date_time": late}, {"t_id": 1001, "t_dc_id": 9, "t_date_time": late}],
        selling=[{"sel_id": n, "sel_t_id": t, "sel_g_id": g} for n, (t, _, g) in enumerate(baskets + [(1000, 3, 38), (1001, 9, 38)])],
    )
    found = [tuple(row) for row in offers.recommend_products(tables).collect()]
    assert len(found) == len(set(found)) and set(found) == best_products(goods, baskets)


def test_offers_are_taken_as_often_as_the_best_sellers(sf001):
    con = duck(data_dir("sf0.01"))
    con.execute(
        """CREATE TABLE b AS SELECT t_dc_id AS c, sel_g_id AS g, t_id, t_date_time < '2017-12-01' AS past
           FROM selling JOIN receipts ON sel_t_id = t_id WHERE t_date_time < '2018-01-01'"""
    )
    taken = set(con.execute("SELECT DISTINCT c, g FROM b WHERE NOT past AND c IS NOT NULL").fetchall())
    usual = con.execute(
        """WITH p AS (SELECT g_id AS g, count(DISTINCT t_id) AS n FROM goods LEFT JOIN b ON g = g_id AND past GROUP BY 1),
           o AS (SELECT DISTINCT c, g FROM b WHERE past AND c IS NOT NULL)
           SELECT c, g FROM (SELECT c, p.g, n FROM (SELECT DISTINCT c FROM o), p) ANTI JOIN o USING (c, g)
           QUALIFY row_number() OVER (PARTITION BY c ORDER BY n DESC, g) <= 10"""
    ).fetchall()
    found = [(row.dc_id, row.g_id) for row in offers.recommend_products(sf001).collect()]
    assert len(found) == len(usual)
    assert len(taken.intersection(found)) >= 0.9 * len(taken.intersection(usual)) > 0


def test_rows_read_for_a_card_stay_with_it(store):
    t = store(
        goods=[{"g_id": n, "g_category": "tea"} for n in range(20)],
        receipts=[{"t_id": 1, "t_dc_id": 5, "t_date_time": at(dt.date(2017, 5, 5))}],
        selling=[{"sel_id": 1, "sel_t_id": 1, "sel_g_id": 3}],
    )
    found = offers.recommend_products(t)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan
    assert "Exchange hashpartitioning" not in plan.split("Generate explode")[0]
    assert sorted(map(tuple, found.collect())) == [(5, g, rank) for rank, g in enumerate((0, 1, 2, 4, 5, 6, 7, 8, 9, 10), 1)]
