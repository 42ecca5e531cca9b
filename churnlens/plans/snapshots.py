"""Jobs over the past: training snapshots, drift between them and the history of orders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import order_history, snapshots
from churnlens.plans.context import ShopContext
from churnlens.session import fresh_work_path, materialize

TRAINING_DAYS = tuple(snapshots.month_ends(dt.date(2024, 6, 30), dt.date(2025, 3, 31)))


def build_churn_training_snapshots(
    spark: SparkSession, location: str, days: Sequence[dt.date] = TRAINING_DAYS, horizon_days: int = 90, output: str | None = None
) -> DataFrame:
    """Write a churn training set that is free of look-ahead; returns it.

    A row per customer and snapshot day, with features as known that day and
    whether the customer stayed away in the ``horizon_days`` after it.
    """
    tables = ShopContext(spark, location).tables
    rows = snapshots.customer_snapshots(tables.customers, tables.shop_orders, days, horizon_days)
    return materialize(rows, output or fresh_work_path(spark, "training-snapshots"))


def feature_drift_report(
    spark: SparkSession, location: str, baseline: dt.date = dt.date(2025, 3, 31), current: dt.date = dt.date(2025, 6, 30)
) -> DataFrame:
    """Population stability index of every model input between two days, as customers were known on each."""
    tables = ShopContext(spark, location).tables
    rows = snapshots.customer_snapshots(tables.customers, tables.shop_orders, (baseline, current))
    rows = materialize(rows.selectExpr("* except (avg_order_value)", "round(avg_order_value, 2) as avg_order_value"), fresh_work_path(spark, "drift"))
    return snapshots.feature_drift(rows.where(rows.as_of == baseline), rows.where(rows.as_of == current))


def build_order_history(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write every version of every order with the time in which it was the known one; returns the history."""
    versions = order_history.order_versions(ShopContext(spark, location).tables.shop_orders)
    return materialize(versions, output or fresh_work_path(spark, "order-history"))
