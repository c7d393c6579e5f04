"""Approximate reports within their stated error of the exact answers, and the
forecast against the naive same-weekday forecast on December actuals."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from shelfstat.operators import estimates, insights

from .conftest import data_dir
from .oracle import duck

LINES = "(SELECT DISTINCT ON (sel_id) * FROM selling)"


def folder_name(fixture):
    return "sf0.01" if fixture == "sf001" else "odd"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_cards_within_five_percent(request, folder):
    t = request.getfixturevalue(folder)
    con = duck(data_dir(folder_name(folder)))
    exact = dict(
        con.execute(
            "SELECT CAST(date_trunc('month', t_date_time) AS DATE), count(DISTINCT t_dc_id) FROM receipts "
            "WHERE t_dc_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.month: r.cards for r in estimates.approx_distinct_cards_by_month(t).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_receipt_quantiles_within_two_percent(request, folder):
    t = request.getfixturevalue(folder)
    con = duck(data_dir(folder_name(folder)))
    rows = con.execute(
        f"SELECT CAST(date_trunc('month', t_date_time) AS DATE) AS m, sum(sel_units_amount * g_retail_price) AS v "
        f"FROM {LINES} l JOIN goods ON sel_g_id = g_id JOIN receipts ON sel_t_id = t_id GROUP BY t_id, m"
    ).fetchall()
    by_month = {}
    for m, v in rows:
        if v is not None:
            by_month.setdefault(m, []).append(float(v))
    got = {r.month: (r.p50, r.p90, r.p99) for r in estimates.approx_receipt_value_quantiles(t).collect()}
    assert set(got) == set(by_month)
    for m, values in by_month.items():
        values.sort()
        for q, est in zip((0.5, 0.9, 0.99), got[m]):
            exact = values[max(math.ceil(q * len(values)) - 1, 0)]
            assert abs(est - exact) <= 0.02 * abs(exact) + 1e-9, (m, q, est, exact)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_products_exact(request, folder):
    t = request.getfixturevalue(folder)
    con = duck(data_dir(folder_name(folder)))
    want = con.execute(estimates.APPROX_TOP_PRODUCTS_SQL).fetchall()
    got = [(r.g_id, r.lines) for r in estimates.approx_top_products(t).orderBy("lines", ascending=False).collect()]
    assert sorted(got) == sorted(want)
    assert 1 in {g for g, _ in got}


def test_forecast_beats_naive(sf001):
    con = duck(data_dir("sf0.01"))
    daily = con.execute(
        f"SELECT sel_g_id, CAST(t_date_time AS DATE) AS d, sum(coalesce(sel_units_amount, 0)) "
        f"FROM {LINES} l JOIN receipts ON sel_t_id = t_id GROUP BY 1, 2"
    ).fetchall()
    units = {(g, d): float(u) for g, d, u in daily}
    active = {g for g, d in units if dt.date(2017, 11, 1) <= d <= dt.date(2017, 11, 30)}
    horizon = [dt.date(2017, 12, 1) + dt.timedelta(days=i) for i in range(31)]
    fc = {(r.g_id, r.sale_date): r.forecast for r in estimates.forecast_daily_units(sf001).collect()}
    assert set(fc) == {(g, d) for g in active for d in horizon}
    assert all(v >= 0 for v in fc.values())

    def naive(g, d):
        last_week = [dt.date(2017, 11, 24) + dt.timedelta(days=i) for i in range(7)]
        same = next(x for x in last_week if x.weekday() == d.weekday())
        return units.get((g, same), 0.0)

    err = sum(abs(units.get(k, 0.0) - v) for k, v in fc.items())
    base = sum(abs(units.get((g, d), 0.0) - naive(g, d)) for g in active for d in horizon)
    assert err <= base


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_card_return_beats_one_constant(request, folder):
    days = duck(data_dir(folder_name(folder))).execute(
        "SELECT t_dc_id, list(CAST(t_date_time AS DATE)) FROM receipts WHERE t_dc_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    november, december = dt.date(2017, 11, 1), dt.date(2017, 12, 1)
    known = {card: any(december <= day <= dt.date(2017, 12, 31) for day in used) for card, used in days if min(used) < december}
    old = [any(november <= day < december for day in used) for _, used in days if min(used) < november]
    constant = sum(old) / len(old)
    found = {r.dc_id: r.probability for r in insights.predict_card_return(request.getfixturevalue(folder)).collect()}
    assert set(found) == set(known) and all(0 <= p <= 1 for p in found.values())
    error = sum((p - known[card]) ** 2 for card, p in found.items())
    assert error <= 0.95 * sum((constant - came) ** 2 for came in known.values())
