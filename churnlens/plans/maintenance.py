"""Table maintenance jobs: merging order corrections and refreshing features incrementally."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.maintenance import FeatureRefresher, merge_order_batch
from churnlens.plans.context import DEFAULT_AS_OF, ShopContext
from churnlens.streaming.orders import OrderFeedState


def merge_order_corrections(spark: SparkSession, orders_root: str, batch: DataFrame) -> DataFrame:
    """Upsert new and corrected order rows into the orders table kept under ``orders_root``.

    The table keeps the latest delivered version of each order; only the
    orders that the batch changes are written. Returns every
    current order with what it underwent: inserted, updated or unchanged.
    """
    state = OrderFeedState(spark, orders_root)
    return merge_order_batch(state, batch)


def incremental_feature_refresh(
    spark: SparkSession,
    location: str,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Bring the feature table under ``root`` up to date with the order feed.

    Applies the feed rows (default: the location's ``shop_orders``) that
    arrived after the high-water mark recorded by the previous run, records
    the new mark and rewrites the feature table; returns it.
    """
    ctx = ShopContext(spark, location, as_of)
    refresher = FeatureRefresher(spark, root)
    return refresher.run(ctx.tables.customers, ctx.tables.shop_orders if feed is None else feed, as_of)
