"""Shared inputs of the jobs: tables, the reporting date and derived frames.

The shop extracts were taken around 2025-07-01, so that is the default
reporting date; every job takes ``as_of`` to report at another date.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from churnlens.functions.current import (
    current_orders,
    current_predictions,
    latest_activity,
    lines_by_order,
)
from churnlens.functions.partitions import partitions_by_key
from churnlens.operators.features import customer_features, customer_order_totals, customer_profile
from churnlens.sources.tables import ShopTables

DEFAULT_AS_OF = dt.date(2025, 7, 1)


class ShopContext:
    """Tables of one location plus the derived frames most jobs share.

    Derived frames are plain lazy DataFrames; a job that reuses one several
    times materialises it itself.
    """

    def __init__(self, spark: SparkSession, location: str, as_of: dt.date = DEFAULT_AS_OF):
        self.spark = spark
        self.location = location
        self.as_of = as_of
        self.tables = ShopTables(spark, location)

    @cached_property
    def orders(self) -> DataFrame:
        """Current version of every order."""
        return current_orders(self.tables.shop_orders)

    @cached_property
    def lines(self) -> DataFrame:
        """Order lines once per order_item_id, partitioned by order."""
        return lines_by_order(self.tables.order_lines)

    @cached_property
    def orders_beside_lines(self) -> DataFrame:
        """Current version of every order, partitioned like the order lines."""
        return current_orders(partitions_by_key(self.tables.shop_orders, "order_id", beside=self.tables.order_lines))

    @cached_property
    def totals(self) -> DataFrame:
        """Per-customer totals of current orders."""
        return customer_order_totals(self.orders)

    @cached_property
    def profile(self) -> DataFrame:
        """Customer profile at ``as_of``."""
        return customer_profile(self.tables.customers, self.totals, self.as_of)

    @cached_property
    def features(self) -> DataFrame:
        return customer_features(self.profile)

    @cached_property
    def scores(self) -> DataFrame:
        """Current churn score per customer."""
        return current_predictions(self.tables.churn_predictions)

    @cached_property
    def activity(self) -> DataFrame:
        """Latest activity snapshot per customer."""
        return latest_activity(self.tables.customer_activity)
