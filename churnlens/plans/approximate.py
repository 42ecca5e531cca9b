"""Approximate summary jobs for fast trends at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import approximate
from churnlens.plans.context import ShopContext


def approx_monthly_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Exact orders and estimated distinct buyers per order month."""
    return approximate.approx_monthly_buyers(ShopContext(spark, location).orders)


def approx_top_spend_threshold(spark: SparkSession, location: str, quantile: float = 0.9) -> DataFrame:
    """Estimated top-decile spend cut-off and the buyers at or above it."""
    return approximate.approx_top_spend_threshold(ShopContext(spark, location).orders, quantile)


def approx_product_heavy_hitters(spark: SparkSession, location: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all order lines as stored."""
    lines = ShopContext(spark, location).tables.order_lines
    return approximate.heavy_hitters(lines, "product_id", min_share)
