"""Approximate summaries against exact values, within their error bounds."""

from __future__ import annotations

import bisect

from churnlens.plans import approximate, quality

from .conftest import duck_views

CURRENT = """
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1
"""


def test_monthly_buyers_within_five_percent(spark, sf001):
    got = {r["month"]: (r["orders"], r["buyers"]) for r in approximate.approx_monthly_buyers(spark, sf001).collect()}
    exact = duck_views(sf001).execute(
        f"SELECT CAST(date_trunc('month', order_date) AS DATE), count(*), count(DISTINCT customer_id) FROM ({CURRENT}) GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for month, orders, buyers in exact:
        assert got[month][0] == orders
        assert abs(got[month][1] - buyers) <= 0.05 * buyers


def test_top_spend_threshold_rank_and_count(spark, sf001):
    row = approximate.approx_top_spend_threshold(spark, sf001).first()
    totals = sorted(
        float(v)
        for (v,) in duck_views(sf001).execute(
            f"SELECT sum(order_value) FROM ({CURRENT}) WHERE customer_id IS NOT NULL AND order_value IS NOT NULL GROUP BY customer_id"
        ).fetchall()
    )
    n = len(totals)
    t = float(row["threshold"])
    assert row["buyers"] == n
    assert t in totals
    lo, hi = bisect.bisect_left(totals, t), bisect.bisect_right(totals, t) - 1
    target = 0.9 * (n - 1)
    assert min(abs(lo - target), abs(hi - target)) <= 0.005 * n or lo <= target <= hi
    assert row["buyers_above"] == n - lo


def test_heavy_hitters_bounds(spark, sf001):
    got = {r["product_id"]: r["lines"] for r in approximate.approx_product_heavy_hitters(spark, sf001).collect()}
    con = duck_views(sf001)
    n = con.execute("SELECT count(*) FROM order_lines").fetchone()[0]
    counts = dict(con.execute("SELECT product_id, count(*) FROM order_lines GROUP BY 1").fetchall())
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, lines in got.items():
        assert abs(lines - counts[pid]) <= 0.001 * n


def test_approximate_quartiles_are_close_in_rank(spark, sf001):
    exact = {r["column_name"]: r for r in quality.numeric_summary(spark, sf001).collect()}
    approx = {r["column_name"]: r for r in quality.approx_numeric_summary(spark, sf001).collect()}
    features = quality.build_customer_features(spark, sf001)
    for name, row in approx.items():
        e = exact[name]
        assert (row["count"], row["min"], row["max"]) == (e["count"], e["min"], e["max"])
        assert abs(row["mean"] - e["mean"]) <= 1e-9 * max(1.0, abs(e["mean"]))
        values = sorted(float(v[0]) for v in features.select(name).where(f"{name} IS NOT NULL").collect())
        n = len(values)
        for q, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo = bisect.bisect_left(values, row[key])
            hi = bisect.bisect_right(values, row[key]) - 1
            target = q * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
