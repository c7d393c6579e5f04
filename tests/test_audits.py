"""The stock replay audit against a plain sequential replay."""

from __future__ import annotations

import pytest

from shelfstat.operators.audits import check_stock_available


def sequential_replay(lines, lots):
    stock = {}
    for g, units in lots:
        stock[g] = stock.get(g, 0) + (units or 0)
    seen, out = set(), {}
    for sel_id, units, g in sorted(lines, key=lambda r: r[0]):
        if sel_id in seen:
            continue
        seen.add(sel_id)
        if units is None or units <= 0:
            continue
        left = stock.get(g, 0)
        if units > left:
            out[sel_id] = (g, units, left)
        else:
            stock[g] = left - units
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stock_replay_matches_sequential(request, folder):
    t = request.getfixturevalue(folder)
    lines = [(r.sel_id, r.sel_units_amount, r.sel_g_id) for r in t.selling.collect()]
    lots = [(r.s_g_id, r.s_units_amount) for r in t.supplies.collect()]
    want = sequential_replay(lines, lots)
    got = {r.sel_id: (r.sel_g_id, r.units, r.stock_before) for r in check_stock_available(t).collect()}
    assert got == want
