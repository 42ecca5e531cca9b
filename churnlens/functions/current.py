"""Reducing raw extracts to one current row per key.

The order feed delivers at least once and re-sends corrected orders; the
score table keeps every scoring run; activity snapshots repeat. Each helper
keeps one row per key. They use ``row_number() = 1`` over a window, which
Spark plans with a partial group limit before the shuffle, so a key that
repeats many times is cut down on the map side before it is moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.partitions import partitions_by_key


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first row in ``order``.

    Rows that tie on every ordering column must be copies of one another for
    the result to be deterministic.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(window)).where(F.col("_pick") == 1).drop("_pick")


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """Per order_id the row with the latest ``ingested_at``: the current version of each order."""
    return latest_per_key(shop_orders, ["order_id"], [F.col("ingested_at").desc()])


def unique_customers(customers: DataFrame) -> DataFrame:
    """Customers once per customer_id, hash-partitioned by customer_id.

    Rows repeating an id are exact copies, so dropping repeated rows keeps one
    per id. The rows are shuffled once, by id; the de-duplication (a hash
    aggregation, no sort) and the joins on customer_id that follow reuse
    that partitioning.
    """
    return customers.repartition("customer_id").distinct()


def unique_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines once per order_item_id; rows repeating an id are exact copies."""
    return order_lines.distinct()


def current_predictions(churn_predictions: DataFrame) -> DataFrame:
    """Per customer the churn score with the latest ``prediction_date``."""
    return latest_per_key(churn_predictions, ["customer_id"], [F.col("prediction_date").desc()])


def latest_activity(customer_activity: DataFrame) -> DataFrame:
    """Per customer the activity snapshot with the latest login.

    A null login counts as the oldest; the larger activity_id wins a tie.
    """
    return latest_per_key(
        customer_activity,
        ["customer_id"],
        [F.col("last_login").desc_nulls_last(), F.col("activity_id").desc()],
    )


def lines_by_order(order_lines: DataFrame) -> DataFrame:
    """Order lines once per order_item_id, hash-partitioned by order_id.

    The lines are shuffled once, by order; repeated lines are then dropped
    per (order_id, order_item_id) inside those partitions, so aggregations
    and joins on order_id that follow need no further shuffle of the lines.
    Their partitions grow in number, not in size.
    """
    return (
        partitions_by_key(order_lines, "order_id")
        .groupBy("order_id", "order_item_id")
        .agg(F.first("product_id").alias("product_id"), F.first("quantity").alias("quantity"))
    )
