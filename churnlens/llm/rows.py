"""Rows that can be told apart even if they share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compact_copy(df: DataFrame, path: str) -> DataFrame:
    """``df`` written at ``path`` and read back, compressed more than tables usually are: for copies of whole texts."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered_rows(docs: DataFrame, key: str, path: str) -> DataFrame:
    """``(own, rank)``: each row's columns, and a struct that orders rows by key, null keys last, and then by a number of their own.

    The table is written, so that each row keeps its ``rank.row`` however often it is read.
    """
    rank = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"))
    return compact_copy(docs.select(F.struct("*").alias("own"), rank.alias("rank")), path)
