"""Whole-flow jobs that run many reports in one go."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from churnlens.operators import churn_reports, customer_reports, generate, quality, sales_reports
from churnlens.plans.context import DEFAULT_AS_OF, ShopContext
from churnlens.session import fresh_work_path, materialize
from churnlens.sources.schemas import SCHEMAS
from churnlens.sources.tables import table_path
from churnlens.sources.writers import conform


def run_business_reports(
    spark: SparkSession,
    location: str,
    as_of: dt.date = DEFAULT_AS_OF,
    output: str | None = None,
    concurrent_jobs: int = 4,
) -> DataFrame:
    """Run the eighteen business reports and write each to its own folder under ``output``.

    The current orders, per-customer totals, customer profile and current
    scores are written once to ``output`` and every report reads those
    copies, so the raw extracts are deduplicated and aggregated a single
    time. The reports are independent, so up to ``concurrent_jobs`` of them
    are submitted to the cluster at once. Returns (report, path, rows) per
    report.
    """
    output = output or fresh_work_path(spark, "business-reports")
    ctx = ShopContext(spark, location, as_of)
    orders = materialize(ctx.orders, f"{output}/shared/current_orders")
    totals = materialize(ctx.totals, f"{output}/shared/customer_totals")
    profile = materialize(ctx.profile, f"{output}/shared/customer_profile")
    scores = materialize(ctx.scores, f"{output}/shared/current_scores")
    customers, lines, products = ctx.tables.customers, ctx.lines, ctx.tables.products
    reports = {
        "top_percent_customers": lambda: customer_reports.top_percent_customers(customers, totals),
        "revenue_by_city": lambda: customer_reports.revenue_by_city(customers, totals),
        "inactive_customers": lambda: customer_reports.inactive_customers(profile),
        "purchase_frequency_segments": lambda: customer_reports.purchase_frequency_segments(orders),
        "monthly_revenue_trend": lambda: sales_reports.monthly_revenue_trend(orders),
        "top_products": lambda: sales_reports.top_products(lines, products),
        "category_performance": lambda: sales_reports.category_performance(lines, products),
        "customer_lifetime_value": lambda: customer_reports.customer_lifetime_value(profile),
        "customer_revenue_ranking": lambda: customer_reports.customer_revenue_ranking(customers, totals),
        "payment_method_mix": lambda: sales_reports.payment_method_mix(orders),
        "signup_cohort_activation": lambda: customer_reports.signup_cohort_activation(profile),
        "demographic_segments": lambda: customer_reports.demographic_segments(profile),
        "prediction_summary": lambda: churn_reports.prediction_summary(scores),
        "high_risk_customers": lambda: churn_reports.high_risk_customers(profile, scores),
        "churn_risk_by_city": lambda: churn_reports.churn_risk_by_city(profile, scores),
        "prediction_vs_actual": lambda: churn_reports.prediction_vs_actual(profile, scores),
        "revenue_at_risk": lambda: churn_reports.revenue_at_risk(profile, scores),
        "retention_priority_list": lambda: churn_reports.retention_priority_list(profile, scores),
    }

    def write(item):
        name, build = item
        path = f"{output}/{name}"
        return name, path, materialize(build(), path).count()

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        rows = list(pool.map(write, reports.items()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


def generate_demo_dataset(
    spark: SparkSession,
    location: str,
    seed: int = 42,
    as_of: dt.date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Generate a seeded demo shop as large as the shop under ``location`` and validate it.

    Sizes follow the location's distinct customers and catalog; the tables
    are written under ``output`` with their declared schemas, then checked
    against the row rules and relationships. Returns per table: rows, rule
    violations and orphan rows (both 0 for a valid data set).
    """
    ctx = ShopContext(spark, location, as_of)
    n_customers = ctx.tables.customers.select("customer_id").distinct().count()
    n_products = ctx.tables.products.count()
    output = output or fresh_work_path(spark, "demo-shop")
    tables = {}
    for name, df in generate.generate_dataset(spark, n_customers, seed, as_of, n_products=n_products).items():
        tables[name] = materialize(conform(df, SCHEMAS[name]), table_path(output, name))
    violations = {
        r["table_name"]: r["v"]
        for r in quality.check_row_rules(tables).groupBy("table_name").agg(F.sum("violations").alias("v")).collect()
    }
    orphans = {}
    for r in quality.check_foreign_keys({**tables, "churn_predictions": tables["customers"].limit(0)}).collect():
        child = r["child"].split(".")[0]
        orphans[child] = orphans.get(child, 0) + r["orphan_rows"]
    rows = [(name, df.count(), int(violations.get(name, 0)), int(orphans.get(name, 0))) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint, rule_violations bigint, orphan_rows bigint")
