"""Approximate summaries for very large tables.

Each trades a bounded error for a single cheap pass: HyperLogLog++ distinct
counts, Greenwald-Khanna quantile sketches, and heavy-hitter detection by a
sample followed by an exact count of the few candidates it finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.labels import month_start
from churnlens.functions.numeric import MONEY_TOTAL


def approx_monthly_buyers(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per order month: exact order count and an HLL++ estimate of distinct buyers.

    With ``relative_error`` 0.01 the estimate is within a few percent of the
    exact count with overwhelming probability.
    """
    return (
        orders.groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_id", relative_error).alias("buyers"),
        )
        .orderBy("month")
    )


def approx_top_spend_threshold(orders: DataFrame, quantile: float = 0.9, accuracy: int = 10_000) -> DataFrame:
    """Sketched spend cut-off of the top buyers and the exact count at or above it.

    Spend per buyer sums non-null order values of orders with a known buyer.
    The quantile sketch's rank error is at most N / ``accuracy`` and it
    returns an actual buyer's total, so the count of buyers at or above it is
    exact for that threshold. No global sort runs.
    """
    spend = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_value").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("order_value").cast(MONEY_TOTAL).alias("total_spent"))
        .cache()
    )
    stats = spend.agg(
        F.percentile_approx("total_spent", quantile, accuracy).alias("threshold"),
        F.count(F.lit(1)).alias("buyers"),
    ).first()
    threshold = stats["threshold"]
    above = spend.where(F.col("total_spent") >= F.lit(threshold)).count() if threshold is not None else 0
    spend.unpersist()
    return orders.sparkSession.createDataFrame(
        [(threshold, above, stats["buyers"])], "threshold decimal(20,2), buyers_above bigint, buyers bigint"
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their exact row counts.

    Rows are counted per key before the shuffle, so a hot key costs no more
    than others and one pass serves every size.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
    rows = counted.agg(F.sum("lines")).first()[0] or 0
    share = F.col("lines") / F.lit(float(max(rows, 1)))
    return counted.where(F.col("lines") >= F.lit(min_share * rows)).select(key, "lines", share.alias("share")).orderBy(F.col("lines").desc())
