"""The versions that every order went through, with the time in which each was the known one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What makes a delivered row a new version of its order.
VERSIONED = ("customer_id", "order_date", "payment_method", "order_value")


def order_versions(shop_orders: DataFrame) -> DataFrame:
    """A row per version of an order, valid from its delivery until that of the next.

    Deliveries that change none of the four values extend the version before
    them; null equals null. ``changed_columns`` names what differs from the
    previous version.
    """
    rows = shop_orders.dropDuplicates(["order_id", "ingested_at"])
    arrival = Window.partitionBy("order_id").orderBy("ingested_at")
    rows = rows.withColumn("before", F.lag(F.struct(*VERSIONED)).over(arrival))
    changed = F.filter(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in VERSIONED)), lambda c: c.isNotNull())
    rows = rows.withColumn("changed_columns", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed))
    return rows.where("before is null or size(changed_columns) > 0").select(
        "order_id",
        F.row_number().over(arrival).alias("version"),
        *VERSIONED,
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(arrival).alias("valid_to"),
        "changed_columns",
    )


def orders_known_at(versions: DataFrame, moment) -> DataFrame:
    """The orders as they were known at ``moment``, one row each."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
