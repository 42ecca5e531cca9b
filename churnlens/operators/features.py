"""Per-customer order totals and the churn feature table.

Nearly every customer report needs the same per-customer aggregate of the
current orders. It is computed once, with a partial (map-side) aggregation,
so a customer that places a large share of all orders is reduced to one row
per task before the shuffle; the joins that follow are one row per customer
on each side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.current import current_orders, unique_customers
from churnlens.functions.numeric import MONEY_TOTAL, exact_mean_double, exact_quotient

CHURN_HORIZON_DAYS = 90

FEATURE_COLUMNS = (
    "customer_id",
    "age",
    "gender",
    "city",
    "total_orders",
    "total_spent",
    "avg_order_value",
    "last_order_date",
    "days_since_last_order",
    "churn",
)


def customer_order_totals(orders: DataFrame) -> DataFrame:
    """Per non-null customer_id of ``orders``: order count, value total and dates.

    Columns: customer_id, total_orders, total_spent (NULL when every value is
    NULL), valued_orders (orders with a value), first_order_date,
    last_order_date. ``orders`` should already be the current versions.
    """
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("order_value").cast(MONEY_TOTAL).alias("total_spent"),
            F.count("order_value").alias("valued_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def customer_profile(
    customers: DataFrame,
    totals: DataFrame,
    as_of: dt.date,
    horizon_days: int = CHURN_HORIZON_DAYS,
) -> DataFrame:
    """One row per distinct customer with demographics, order measures, recency and churn.

    Non-buyers get zero totals and their signup date as last activity.
    Besides the feature columns it keeps ``name``, ``valued_orders``,
    ``first_order_date`` and ``avg_order_value_exact`` (a decimal) for
    reports that round from exact values.
    """
    as_of_col = F.lit(as_of).cast("date")
    last_activity = F.coalesce(F.col("o.last_order_date"), F.col("c.signup_date"))
    days = F.datediff(as_of_col, last_activity)
    return (
        unique_customers(customers)
        .alias("c")
        .join(totals.alias("o"), F.col("c.customer_id") == F.col("o.customer_id"), "left")
        .select(
            F.col("c.customer_id").alias("customer_id"),
            F.col("c.name").alias("name"),
            F.col("c.age").alias("age"),
            F.col("c.gender").alias("gender"),
            F.col("c.city").alias("city"),
            F.col("c.signup_date").alias("signup_date"),
            F.coalesce(F.col("o.total_orders"), F.lit(0).cast("bigint")).alias("total_orders"),
            F.coalesce(F.col("o.total_spent"), F.lit(0).cast(MONEY_TOTAL)).alias("total_spent"),
            F.coalesce(F.col("o.valued_orders"), F.lit(0).cast("bigint")).alias("valued_orders"),
            F.coalesce(
                exact_mean_double(F.col("o.total_spent"), F.col("o.valued_orders")), F.lit(0.0)
            ).alias("avg_order_value"),
            exact_quotient(F.col("o.total_spent"), F.col("o.valued_orders").cast("decimal(20,0)")).alias(
                "avg_order_value_exact"
            ),
            F.col("o.first_order_date").alias("first_order_date"),
            last_activity.alias("last_order_date"),
            F.coalesce(days, F.lit(0)).cast("int").alias("days_since_last_order"),
            churn_flag(days, horizon_days).alias("churn"),
        )
    )


def churn_flag(days_since_activity, horizon_days: int = CHURN_HORIZON_DAYS):
    """1 when the last activity is more than ``horizon_days`` before the as-of date, else 0."""
    return F.when(days_since_activity > F.lit(horizon_days), 1).otherwise(0).cast("int")


def churn_label(features: DataFrame, horizon_days: int = CHURN_HORIZON_DAYS, days: str = "days_since_last_order") -> DataFrame:
    """``features`` with ``churn`` set to 1 when recency exceeds ``horizon_days``, else 0."""
    return features.withColumn("churn", churn_flag(F.col(days), horizon_days))


def customer_features(profile: DataFrame) -> DataFrame:
    """The feature table columns of a customer profile."""
    return profile.select(*FEATURE_COLUMNS)


def build_profile(
    customers: DataFrame,
    shop_orders: DataFrame,
    as_of: dt.date,
    horizon_days: int = CHURN_HORIZON_DAYS,
) -> DataFrame:
    """Customer profile straight from the raw customer and order extracts."""
    return customer_profile(customers, customer_order_totals(current_orders(shop_orders)), as_of, horizon_days)


def build_customer_features(
    customers: DataFrame,
    shop_orders: DataFrame,
    as_of: dt.date,
    horizon_days: int = CHURN_HORIZON_DAYS,
) -> DataFrame:
    """The churn feature table: one row per customer, see :func:`customer_profile`."""
    return customer_features(build_profile(customers, shop_orders, as_of, horizon_days))
