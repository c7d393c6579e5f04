"""Fragments for the plain-SQL statements of what jobs compute.

Each report keeps a DuckDB statement of its result beside its code. DuckDB
divides decimals in DOUBLE, so exact rounded quotients are written in
integer arithmetic here: half away from zero, NULL on a zero divisor.
"""

from __future__ import annotations


def rounded_div(a: str, b: str, scale: int) -> str:
    """SQL for round(a / b, scale) half away from zero, a and b integers."""
    k = 10**scale
    return (
        f"(CASE WHEN ({b}) IS NULL OR ({b}) = 0 THEN NULL ELSE "
        f"CAST(sign({a}) * sign({b}) * ((2 * abs(CAST({a} AS HUGEINT)) * {k} + abs({b})) // (2 * abs({b}))) AS DOUBLE) / {k} END)"
    )


# Distinct sale lines, the way every sales report counts them.
LINES = "(SELECT DISTINCT ON (sel_id) * FROM selling)"

# Per-product ledger over all goods rows.
LEDGER = f"""(
  SELECT g.*,
         CAST(coalesce(r.received, 0) AS BIGINT) AS received,
         CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
         CAST(coalesce(r.received, 0) - coalesce(s.sold, 0) AS BIGINT) AS stock,
         {rounded_div('coalesce(s.sold, 0)', 'r.received', 4)} AS sell_through,
         r.g IS NOT NULL AS has_supply,
         s.g IS NOT NULL AS has_sale
  FROM goods g
  LEFT JOIN (SELECT s_g_id AS g, sum(coalesce(s_units_amount, 0)) AS received FROM supplies GROUP BY 1) r ON r.g = g.g_id
  LEFT JOIN (SELECT sel_g_id AS g, sum(coalesce(sel_units_amount, 0)) AS sold FROM {LINES} GROUP BY 1) s ON s.g = g.g_id
)"""
