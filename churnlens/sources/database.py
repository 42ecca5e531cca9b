"""Relational databases over JDBC: parallel reads and schema-keeping writes.

The caller supplies the connection URL and options (user, password,
driver); nothing is hard-coded. Reads are split into ``partitions`` range
queries over a numeric column, so each executor pulls its own slice.
Writes go through executors in batches; ``overwrite`` truncates the target
instead of dropping it, so its declared column types and constraints stay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    partitions: int = 8,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a table, or a query given as ``(SELECT ...) alias``, in parallel.

    With ``partition_column`` the key range is split into ``partitions``
    equal slices; missing bounds are read from the database first with one
    small min/max query.
    """
    opts = dict(options or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**opts)
    if partition_column is None:
        return reader.load()
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.format("jdbc")
            .option("url", url)
            .option("dbtable", f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b")
            .options(**opts)
            .load()
            .first()
        )
        lower_bound = bounds["lo"] if lower_bound is None else lower_bound
        upper_bound = bounds["hi"] if upper_bound is None else upper_bound
    if lower_bound is None or upper_bound is None:
        return reader.load()
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(int(lower_bound)))
        .option("upperBound", str(int(upper_bound) + 1))
        .option("numPartitions", str(partitions))
        .load()
    )


def write_database(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 10_000,
    writers: int | None = None,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to ``table``, replacing (``overwrite``) or adding to (``append``) its rows.

    ``overwrite`` truncates rather than recreates the table, keeping its
    declared schema. ``writers`` caps the number of concurrent connections.
    """
    out = df.coalesce(writers) if writers else df
    (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
        .options(**dict(options or {}))
        .mode(mode)
        .save()
    )


def export_tables(
    tables: Mapping[str, DataFrame], url: str, modes: Mapping[str, str], options: Mapping[str, str] | None = None
) -> None:
    """Write several tables (features, predictions, model runs) with a mode each."""
    for name, df in tables.items():
        write_database(df, url, name, modes.get(name, "append"), options=options)
