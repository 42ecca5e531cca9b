"""Report jobs: each reads the shop tables under ``location`` and returns one report.

Every job has the signature ``job(spark, location, ...)`` with the business
defaults as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import baskets, churn_reports, customer_reports, sales_reports
from churnlens.plans.context import DEFAULT_AS_OF, ShopContext
from churnlens.session import fresh_work_path, materialize


def revenue_by_city(spark: SparkSession, location: str) -> DataFrame:
    """Revenue, buyers, orders and per-buyer ratios for each city."""
    ctx = ShopContext(spark, location)
    return customer_reports.revenue_by_city(ctx.tables.customers, ctx.totals)


def top_percent_customers(spark: SparkSession, location: str, fraction: float = 0.10) -> DataFrame:
    """Buyers in the top ``fraction`` by total spend, ties kept."""
    ctx = ShopContext(spark, location)
    return customer_reports.top_percent_customers(ctx.tables.customers, ctx.totals, fraction)


def inactive_customers(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Customers idle for more than ``days`` at ``as_of``, including those who never ordered."""
    return customer_reports.inactive_customers(ShopContext(spark, location, as_of).profile, days)


def purchase_frequency_segments(spark: SparkSession, location: str) -> DataFrame:
    """Buyers grouped by how many orders they placed."""
    return customer_reports.purchase_frequency_segments(ShopContext(spark, location).orders)


def monthly_revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue and growth over the previous month with orders."""
    return sales_reports.monthly_revenue_trend(ShopContext(spark, location).orders)


def top_products(spark: SparkSession, location: str, k: int = 15) -> DataFrame:
    """Best-selling products by line revenue."""
    ctx = ShopContext(spark, location)
    return sales_reports.top_products(ctx.lines, ctx.tables.products, k)


def category_performance(spark: SparkSession, location: str) -> DataFrame:
    """Units, revenue, product count and average prices per category."""
    ctx = ShopContext(spark, location)
    return sales_reports.category_performance(ctx.lines, ctx.tables.products)


def customer_lifetime_value(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The highest-spending buyers with lifetime value, recency and monthly value."""
    return customer_reports.customer_lifetime_value(ShopContext(spark, location, as_of).profile, k)


def customer_revenue_ranking(spark: SparkSession, location: str, k: int = 25, tiles: int = 10) -> DataFrame:
    """Dense revenue rank and spend decile over all buyers; the first ``k``."""
    ctx = ShopContext(spark, location)
    return customer_reports.customer_revenue_ranking(ctx.tables.customers, ctx.totals, k, tiles)


def payment_method_mix(spark: SparkSession, location: str) -> DataFrame:
    """Orders and revenue per payment method with shares."""
    return sales_reports.payment_method_mix(ShopContext(spark, location).orders)


def signup_cohort_activation(spark: SparkSession, location: str) -> DataFrame:
    """Per signup month, cohort size and the share that ever ordered."""
    return customer_reports.signup_cohort_activation(ShopContext(spark, location).profile)


def demographic_segments(spark: SparkSession, location: str) -> DataFrame:
    """Customers, revenue and order rates by gender and age band."""
    return customer_reports.demographic_segments(ShopContext(spark, location).profile)


def monthly_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Retention of first-order-month cohorts in each later month."""
    return customer_reports.monthly_cohort_retention(ShopContext(spark, location).orders)


def churn_rate_backtest(spark: SparkSession, location: str) -> DataFrame:
    """Churn as it stood at each month end from 2024-01-31 to 2025-06-30."""
    ctx = ShopContext(spark, location)
    return customer_reports.churn_rate_backtest(ctx.tables.customers, ctx.tables.shop_orders)


def category_revenue_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Line revenue, units and orders per category per order month."""
    ctx = ShopContext(spark, location)
    return sales_reports.category_revenue_by_month(ctx.lines, ctx.orders_beside_lines, ctx.tables.products)


def order_revenue_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Recorded order value against the list-price value of the order's lines."""
    ctx = ShopContext(spark, location)
    return sales_reports.order_revenue_reconciliation(ctx.lines, ctx.orders_beside_lines, ctx.tables.products)


def late_arrival_report(spark: SparkSession, location: str) -> DataFrame:
    """Delivery delay of the order feed per delay band."""
    return sales_reports.late_arrival_report(ShopContext(spark, location).tables.shop_orders)


def canonical_payment_mix(spark: SparkSession, location: str) -> DataFrame:
    """Orders and revenue per canonical payment method, folding stored spellings."""
    return sales_reports.canonical_payment_mix(ShopContext(spark, location).orders)


def purchase_cadence(spark: SparkSession, location: str) -> DataFrame:
    """Buyers per band of mean days between their orders."""
    return customer_reports.purchase_cadence(ShopContext(spark, location).totals)


def revenue_by_town(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customers, buyers, orders and revenue per town, folding case, accent and space variants of city names."""
    return customer_reports.revenue_by_town(ShopContext(spark, location, as_of).profile)


# Reports over current churn scores.


def current_predictions(spark: SparkSession, location: str) -> DataFrame:
    """The current churn score per customer."""
    return ShopContext(spark, location).scores


def prediction_summary(spark: SparkSession, location: str) -> DataFrame:
    """Count and share of customers per predicted churn class."""
    return churn_reports.prediction_summary(ShopContext(spark, location).scores)


def high_risk_customers(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Predicted churners tiered into Critical, High and Medium risk."""
    ctx = ShopContext(spark, location, as_of)
    return churn_reports.high_risk_customers(ctx.profile, ctx.scores)


def churn_risk_by_city(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Predicted churn rate per city and mean spend of its churners."""
    ctx = ShopContext(spark, location, as_of)
    return churn_reports.churn_risk_by_city(ctx.profile, ctx.scores)


def prediction_vs_actual(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Churn label against predicted class over scored customers."""
    ctx = ShopContext(spark, location, as_of)
    return churn_reports.prediction_vs_actual(ctx.profile, ctx.scores)


def revenue_at_risk(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Total revenue, churner revenue and the share of scored revenue at risk."""
    ctx = ShopContext(spark, location, as_of)
    return churn_reports.revenue_at_risk(ctx.profile, ctx.scores)


def retention_priority_list(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF, k: int = 50) -> DataFrame:
    """Highest-spending predicted churners with a campaign priority."""
    ctx = ShopContext(spark, location, as_of)
    return churn_reports.retention_priority_list(ctx.profile, ctx.scores, k)


def predicted_churners(spark: SparkSession, location: str) -> DataFrame:
    """Current score rows of customers predicted to churn."""
    return churn_reports.predicted_churners(ShopContext(spark, location).scores)


def churner_total_spend(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Total lifetime spend of customers predicted to churn."""
    ctx = ShopContext(spark, location, as_of)
    return churn_reports.churner_total_spend(ctx.profile, ctx.scores)


def city_churn_rate(spark: SparkSession, location: str) -> DataFrame:
    """Scored customers and mean predicted class per city."""
    ctx = ShopContext(spark, location)
    return churn_reports.city_churn_rate(ctx.tables.customers, ctx.scores)


def top_risk_scores(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The customers with the highest current churn probability."""
    return churn_reports.top_risk_scores(ShopContext(spark, location).scores, k)


def verify_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Records, predicted churners and churn rate of the current scores."""
    return churn_reports.verify_predictions(ShopContext(spark, location).scores)


def customer_360(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One profile row per customer with activity, score and risk tier."""
    ctx = ShopContext(spark, location, as_of)
    return churn_reports.customer_360(ctx.profile, ctx.activity, ctx.scores, as_of)


def support_tickets_vs_churn(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Churn label rate per support-ticket band."""
    ctx = ShopContext(spark, location, as_of)
    return churn_reports.support_tickets_vs_churn(ctx.profile, ctx.activity)


def rfm_scores(spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every buyer scored from 1 to 5 on recency, frequency and spend, to choose campaign audiences."""
    ctx = ShopContext(spark, location, as_of)
    totals = customer_reports.buyers(ctx.tables.customers, ctx.totals).select("customer_id", "total_orders", "total_spent", "last_order_date")
    return customer_reports.rfm_scores(materialize(totals, fresh_work_path(spark, "buyers")), as_of)


def frequently_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Every pair of products bought in one order, with confidence and lift, for bundles and recommendations."""
    tables = ShopContext(spark, location).tables
    return baskets.bought_together(tables.order_lines, tables.products)
