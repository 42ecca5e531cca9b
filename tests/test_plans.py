"""Physical plans of the report jobs: no all-pairs joins, no Python in the hot path, pruned scans."""

from __future__ import annotations

import pytest

from churnlens.plans import reports

JOBS = [
    "revenue_by_city",
    "inactive_customers",
    "purchase_frequency_segments",
    "monthly_revenue_trend",
    "top_products",
    "category_performance",
    "customer_lifetime_value",
    "payment_method_mix",
    "signup_cohort_activation",
    "demographic_segments",
    "monthly_cohort_retention",
    "category_revenue_by_month",
    "order_revenue_reconciliation",
    "churn_rate_backtest",
    "late_arrival_report",
    "customer_360",
    "support_tickets_vs_churn",
    "high_risk_customers",
    "churn_risk_by_city",
    "revenue_at_risk",
    "retention_priority_list",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_python(spark, sf001, name):
    plan = plan_text(getattr(reports, name)(spark, sf001))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_scans_prune_columns_and_current_orders_limit_early(spark, sf001):
    plan = plan_text(reports.payment_method_mix(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,payment_method:string,order_value:decimal(10,2),ingested_at:timestamp_ntz>" in plan
    assert plan.count("WindowGroupLimit") >= 2


def test_catalog_join_is_broadcast(spark, sf001):
    plan = plan_text(reports.top_products(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
