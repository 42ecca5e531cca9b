"""Partitions of bounded size.

The number of shuffle partitions is a fixed setting, and files are split by
their compressed size, so what one task holds grows with the data. These
helpers set the number of partitions by the number of rows instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows of a few short columns that one task de-duplicates or joins in memory.
ROWS_PER_TASK = 500_000


def partitions_by_key(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK, beside: DataFrame | None = None) -> DataFrame:
    """``df`` hash-partitioned by ``key``, in so many partitions that each has about ``rows_per_task`` rows at most.

    Few rows get the session's own number of partitions, which may be merged at run time. A table that
    will be joined with a larger one by this key gets as many partitions as that one, given ``beside`` it.
    """
    spark = df.sparkSession
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    needed = math.ceil((beside or df).count() / rows_per_task)
    return df.repartition(needed, key) if needed > usual else df.repartition(key)


def split_large_partitions(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """``df``, dealt by ``key`` over more partitions if its own have more than ``rows_per_task`` rows on average."""
    needed = math.ceil(df.count() / rows_per_task)
    return df.repartition(needed, key) if needed > df.rdd.getNumPartitions() else df
