"""Hand-built cases for boundaries, ties, NULLs and empty input.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from churnlens.operators import approximate, churn_reports, customer_reports, profiling, quality, sales_reports
from churnlens.functions.current import current_orders
from churnlens.plans.context import ShopContext
from churnlens.operators.features import customer_order_totals, customer_profile

AS_OF = dt.date(2025, 7, 1)
ORDERS = "order_id bigint, customer_id bigint, order_date date, payment_method string, order_value decimal(10,2), ingested_at timestamp_ntz"
CUSTOMERS = "customer_id bigint, name string, gender string, age int, city string, signup_date date"
SCORES = "customer_id bigint, churn_prediction int, churn_probability decimal(5,4), prediction_date timestamp_ntz"
T0 = dt.datetime(2025, 7, 1)


def days_ago(n: int) -> dt.date:
    return AS_OF - dt.timedelta(days=n)


def customers_df(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS)


def orders_df(spark, rows):
    """rows: (order_id, customer_id, order_date, value)."""
    return spark.createDataFrame(
        [(o, c, d, "UPI", Decimal(str(v)) if v is not None else None, T0) for o, c, d, v in rows], ORDERS
    )


def profile_of(spark, customers, orders):
    return customer_profile(customers_df(spark, customers), customer_order_totals(orders_df(spark, orders)), AS_OF)


def test_churn_horizon_and_non_buyers(spark):
    people = [(i, f"c{i}", "Male", 30, "A", days_ago(400)) for i in (1, 2, 3, 4)]
    orders = [(1, 1, days_ago(89), 10), (2, 2, days_ago(90), 10), (3, 3, days_ago(91), 10)]
    people[3] = (4, "c4", "Male", 30, "A", days_ago(200))
    prof = {r["customer_id"]: r for r in profile_of(spark, people, orders).collect()}
    assert [prof[i]["churn"] for i in (1, 2, 3)] == [0, 0, 1]
    assert prof[4]["total_orders"] == 0 and prof[4]["total_spent"] == Decimal("0.00")
    assert prof[4]["days_since_last_order"] == 200 and prof[4]["churn"] == 1
    inactive = customer_reports.inactive_customers(profile_of(spark, people, orders)).collect()
    assert sorted(r["customer_id"] for r in inactive) == [3, 4]


def test_frequency_segments(spark):
    counts = {1: 1, 2: 2, 3: 5, 4: 6, 5: 10, 6: 11}
    rows, oid = [], 0
    for cust, n in counts.items():
        for _ in range(n):
            oid += 1
            rows.append((oid, cust, days_ago(5), 1))
    seg = {r["customer_segment"]: r["customers"] for r in customer_reports.purchase_frequency_segments(orders_df(spark, rows)).collect()}
    assert seg == {"One-time": 1, "Occasional (2-5)": 2, "Regular (6-10)": 2, "Loyal (10+)": 1}


def test_half_cent_rounds_away_from_zero(spark):
    people = [(1, "a", "Male", 30, "A", days_ago(10))]
    rows = customer_reports.top_percent_customers(
        customers_df(spark, people), customer_order_totals(orders_df(spark, [(1, 1, days_ago(1), "1.00"), (2, 1, days_ago(2), "1.01")]))
    ).collect()
    assert rows[0]["avg_order_value"] == Decimal("1.01")


def test_growth_over_previous_month_with_orders(spark):
    rows = sales_reports.monthly_revenue_trend(
        orders_df(spark, [(1, 1, dt.date(2025, 1, 5), 100), (2, 1, dt.date(2025, 3, 5), 150)])
    ).collect()
    assert [r["month_label"] for r in rows] == ["Jan 2025", "Mar 2025"]
    assert rows[0]["mom_growth_pct"] is None and rows[1]["mom_growth_pct"] == Decimal("50.00")


def test_negative_growth_rounds_away_from_zero(spark):
    rows = sales_reports.monthly_revenue_trend(
        orders_df(spark, [(1, 1, dt.date(2025, 1, 5), 200), (2, 1, dt.date(2025, 2, 5), "199.99")])
    ).collect()
    assert rows[1]["mom_growth_pct"] == Decimal("-0.01")


def test_monthly_value_span(spark):
    people = [(1, "a", "Male", 30, "A", days_ago(100)), (2, "b", "Male", 30, "A", days_ago(100))]
    orders = [(1, 1, days_ago(5), 100), (2, 1, days_ago(5), 50), (3, 2, days_ago(20), 100), (4, 2, days_ago(10), 200)]
    rows = {r["customer_id"]: r for r in customer_reports.customer_lifetime_value(profile_of(spark, people, orders)).collect()}
    assert rows[1]["estimated_monthly_value"] is None
    assert rows[2]["estimated_monthly_value"] == Decimal("900.00")


def test_ties_in_percent_rank_dense_rank_and_tiles(spark):
    people = [(i, f"c{i}", "Male", 30, "A", days_ago(100)) for i in range(1, 12)]
    spend = {1: 1000, 2: 900, 3: 900, 4: 800, 5: 700, 6: 600, 7: 500, 8: 400, 9: 300, 10: 200, 11: 100}
    orders = [(i, i, days_ago(3), v) for i, v in spend.items()]
    custs, totals = customers_df(spark, people), customer_order_totals(orders_df(spark, orders))
    top = customer_reports.top_percent_customers(custs, totals).collect()
    assert sorted(r["customer_id"] for r in top) == [1, 2, 3]
    ranking = customer_reports.customer_revenue_ranking(custs, totals).collect()
    assert [r["revenue_rank"] for r in ranking[:4]] == [1, 2, 2, 3]
    assert [r["decile_group"] for r in ranking[:4]] == [1, 1, 2, 3]


def test_age_bands(spark):
    people = [(i, f"c{i}", "Male", a, "A", days_ago(100)) for i, a in enumerate([25, 26, 55, 56, None], start=1)]
    rows = customer_reports.demographic_segments(profile_of(spark, people, [])).collect()
    bands = {r["age_group"]: r["customer_count"] for r in rows}
    assert bands == {"18-25": 1, "26-35": 1, "46-55": 1, "56+": 2}
    assert all(r["total_revenue"] is None and r["avg_order_value"] is None for r in rows)


def scores_df(spark, rows):
    return spark.createDataFrame([(c, p, Decimal(str(q)) if q is not None else None, T0) for c, p, q in rows], SCORES)


def test_risk_tiers(spark):
    people = [(i, f"c{i}", "Male", 30, "A", days_ago(200)) for i in (1, 2, 3)]
    prof = profile_of(spark, people, [])
    rows = churn_reports.high_risk_customers(prof, scores_df(spark, [(1, 1, "0.5999"), (2, 1, "0.6000"), (3, 1, "0.8000")])).collect()
    assert {r["customer_id"]: r["risk_level"] for r in rows} == {1: "Medium Risk", 2: "High Risk", 3: "Critical Risk"}


def test_campaign_priorities(spark):
    cases = {1: ("50000.01", "0.7001"), 2: ("50000", "0.9"), 3: ("60000", "0.6"), 4: ("10000", "0.9")}
    people = [(i, f"c{i}", "Male", 30, "A", days_ago(200)) for i in cases]
    orders = [(i, i, days_ago(100), v) for i, (v, _) in cases.items()]
    rows = churn_reports.retention_priority_list(
        profile_of(spark, people, orders), scores_df(spark, [(i, 1, p) for i, (_, p) in cases.items()])
    ).collect()
    got = {r["customer_id"]: r["campaign_priority"][:10] for r in rows}
    assert got == {1: "Priority 1", 2: "Priority 2", 3: "Priority 3", 4: "Priority 4"}


def test_no_predicted_churners(spark):
    people = [(1, "a", "Male", 30, "A", days_ago(10))]
    prof = profile_of(spark, people, [(1, 1, days_ago(1), 100)])
    scores = scores_df(spark, [(1, 0, "0.1")])
    risk = {r["metric"]: r["amount"] for r in churn_reports.revenue_at_risk(prof, scores).collect()}
    assert risk["Revenue from Churning Customers"] is None and risk["Percentage at Risk"] == Decimal("0.00")
    assert churn_reports.churner_total_spend(prof, scores).first()["total_spent"] is None
    city = churn_reports.churn_risk_by_city(prof, scores).first()
    assert city["avg_value_at_risk"] is None and city["churn_rate_pct"] == Decimal("0.00")


def test_revenue_at_risk_share_of_scored(spark):
    people = [(i, f"c{i}", "Male", 30, "A", days_ago(10)) for i in (1, 2, 3)]
    prof = profile_of(spark, people, [(1, 1, days_ago(1), 100), (2, 2, days_ago(1), 100), (3, 3, days_ago(1), 200)])
    risk = {r["metric"]: r["amount"] for r in churn_reports.revenue_at_risk(prof, scores_df(spark, [(1, 1, "0.9"), (2, 0, "0.1")])).collect()}
    assert risk == {
        "Total Revenue": Decimal("400.00"),
        "Revenue from Churning Customers": Decimal("100.00"),
        "Percentage at Risk": Decimal("50.00"),
    }


def test_quartiles_and_constant_column(spark):
    df = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 7)], "x int, k int")
    row = profiling.numeric_summary(df, ["x"]).first()
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 2.5, 3.25)
    corr = {(r["column_a"], r["column_b"]): r["correlation"] for r in profiling.correlation_matrix(df, ["x", "k"]).collect()}
    assert corr[("x", "k")] is None and corr[("k", "k")] is None and corr[("x", "x")] == 1.0


def test_empty_column_summary(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    row = profiling.numeric_summary(df, ["x"]).first()
    assert row["count"] == 0 and row["q50"] is None


def test_rule_key_and_orphan_violations(spark):
    custs = customers_df(spark, [(1, "a", "Male", 17, "A", days_ago(1)), (2, "b", "Male", None, "A", days_ago(1)), (2, "b", "Male", None, "A", days_ago(1))])
    tables = {"customers": custs}
    rules = {(r["rule"]): r["violations"] for r in quality.check_row_rules(tables, {"customers": quality.ROW_RULES["customers"]}).collect()}
    assert rules["age_range"] == 1
    keys = quality.check_unique_keys(tables, [("customers", "customer_id")]).first()
    assert (keys["null_keys"], keys["surplus_rows"], keys["repeated_values"]) == (0, 1, 1)
    orders = orders_df(spark, [(1, 1, days_ago(1), 5), (2, 9, days_ago(1), 5)])
    fk = quality.check_foreign_keys({"customers": custs, "shop_orders": orders}, [("shop_orders", "customer_id", "customers", "customer_id")]).first()
    assert (fk["orphan_rows"], fk["orphan_values"]) == (1, 1)


def test_cascade_delete_and_refused_product_delete(spark):
    custs = customers_df(spark, [(1, "a", "Male", 30, "A", days_ago(1)), (2, "b", "Male", 30, "A", days_ago(1))])
    orders = orders_df(spark, [(10, 1, days_ago(1), 5), (20, 2, days_ago(1), 5)])
    lines = spark.createDataFrame([(100, 10, 7, 1), (200, 20, 8, 1)], "order_item_id bigint, order_id bigint, product_id bigint, quantity int")
    activity = spark.createDataFrame([(1, 1, days_ago(1), 0), (2, 2, days_ago(1), 0)], "activity_id bigint, customer_id bigint, last_login date, support_tickets int")
    scores = scores_df(spark, [(1, 1, "0.9"), (2, 0, "0.1")])
    tables = {"customers": custs, "shop_orders": orders, "order_lines": lines, "customer_activity": activity, "churn_predictions": scores}
    out = quality.cascade_delete_customers(tables, spark.createDataFrame([(1,)], "customer_id bigint"))
    assert {name: df.count() for name, df in out.items()} == {name: 1 for name in tables}
    assert out["order_lines"].first()["order_id"] == 20
    with pytest.raises(quality.ReferencedProductError):
        quality.delete_products({"order_lines": lines}, spark.createDataFrame([(7,)], "product_id bigint"))
    products = spark.createDataFrame([(7, "p", "c", Decimal("1.00")), (9, "q", "c", Decimal("1.00"))], "product_id bigint, product_name string, category string, price decimal(10,2)")
    kept = quality.delete_products({"order_lines": lines, "products": products}, spark.createDataFrame([(9,)], "product_id bigint"))
    assert [r["product_id"] for r in kept["products"].collect()] == [7]


def test_relisted_products_merge_in_top_products(spark):
    products = spark.createDataFrame(
        [(1, "Lamp", "Home", Decimal("10.00")), (2, "Lamp", "Home", Decimal("10.00")), (3, "Desk", "Home", Decimal("50.00"))],
        "product_id bigint, product_name string, category string, price decimal(10,2)",
    )
    lines = spark.createDataFrame([(1, 1, 1, 2), (2, 2, 2, 3)], "order_item_id bigint, order_id bigint, product_id bigint, quantity int")
    top = sales_reports.top_products(lines, products).collect()
    assert len(top) == 1 and top[0]["total_units_sold"] == 5 and top[0]["product_revenue"] == Decimal("50.00")
    cat = sales_reports.category_performance(lines, products).first()
    assert cat["products_in_category"] == 2


def test_results_do_not_depend_on_partitioning(spark, sf001):
    ctx = ShopContext(spark, sf001)
    a = customer_reports.revenue_by_city(ctx.tables.customers, ctx.totals).collect()
    reshuffled = current_orders(ctx.tables.shop_orders.repartition(17))
    b = customer_reports.revenue_by_city(ctx.tables.customers.repartition(3), customer_order_totals(reshuffled)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_high_risk_customer_without_orders_has_zero_average(spark):
    people = [(1, "a", "Male", 30, "A", days_ago(200)), (2, "b", "Male", 30, "A", days_ago(200))]
    scores = spark.createDataFrame([(1, 1, Decimal("0.9000"), T0), (2, 1, Decimal("0.7000"), T0)], SCORES)
    rows = churn_reports.high_risk_customers(profile_of(spark, people, [(1, 2, days_ago(100), 10)]), scores).collect()
    assert [(r["customer_id"], r["avg_order_value"]) for r in rows] == [(1, Decimal("0.00")), (2, Decimal("10.00"))]


def test_missing_value_report_without_missing_values_has_a_total(spark):
    rows = profiling.missing_value_report(spark.createDataFrame([(1, "a")], "x int, y string")).collect()
    assert [tuple(r) for r in rows] == [("TOTAL", 0, None)]


def test_heavy_hitters_are_exact(spark):
    rows = spark.createDataFrame([(i % 3 if i % 2 else 9,) for i in range(600)] + [(77,)], "k long")
    got = {r["k"]: r["lines"] for r in approximate.heavy_hitters(rows, "k", 0.01).collect()}
    assert got == {9: 300, 0: 100, 1: 100, 2: 100}
