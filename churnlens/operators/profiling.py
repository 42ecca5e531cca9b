"""Profiling of a table: column overview, summaries, missing values, balance, correlation.

Every profile is one or a few distributed aggregations whose small results
are reshaped with ``stack``. Exact quartiles come from
:func:`churnlens.functions.order_stats.order_statistics`, which never holds a
whole column in one task; the approximate summary uses Spark's quantile
sketch instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnlens.functions.numeric import percent
from churnlens.functions.order_stats import order_statistics

SUMMARY_SCHEMA = (
    "column_name string, count bigint, mean double, std double, min double, "
    "q25 double, q50 double, q75 double, max double"
)
QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def _stack_rows(df: DataFrame, rows: list[tuple[str, list[str]]], out: list[str]) -> DataFrame:
    """Turn one wide row into one row per entry: (label, expressions...)."""
    parts = []
    for label, exprs in rows:
        parts.append(f"'{label}', " + ", ".join(exprs))
    return df.selectExpr(f"stack({len(rows)}, {', '.join(parts)}) as ({', '.join(out)})")


def column_overview(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-null count and row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    rows = [(c, [f"'{df.schema[c].dataType.simpleString()}'", f"_nn{i}", "_rows"]) for i, c in enumerate(df.columns)]
    return _stack_rows(counts, rows, ["column_name", "data_type", "non_null", "rows"])


def _moments(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    row = df.agg(*aggs).first()
    return {
        c: {k: row[f"{k}{i}"] for k in ("n", "mean", "std", "min", "max")} for i, c in enumerate(columns)
    }


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, linearly interpolated quartiles and max per column.

    The q quantile of sorted values x_0..x_(n-1) is x_i + f (x_(i+1) - x_i)
    with i + f = q (n - 1); the two order statistics it needs are found
    exactly without sorting the column.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    stats = _moments(df, columns)
    requests, where = [], []
    for c in columns:
        n = stats[c]["n"]
        for q in QUARTILES:
            if n == 0:
                continue
            pos = q * (n - 1)
            lo = math.floor(pos)
            for rank in {lo, min(lo + 1, n - 1)}:
                where.append((c, rank))
                requests.append((F.col(c).cast("double"), rank))
    values = dict(zip(where, order_statistics(df, requests)))
    rows = []
    for c in columns:
        s = stats[c]
        n = s["n"]
        qs = []
        for q in QUARTILES:
            if n == 0:
                qs.append(None)
                continue
            pos = q * (n - 1)
            lo = math.floor(pos)
            a, b = values[(c, lo)], values[(c, min(lo + 1, n - 1))]
            qs.append(a + (pos - lo) * (b - a))
        rows.append((c, int(n), s["mean"], s["std"], s["min"], *qs, s["max"]))
    return df.sparkSession.createDataFrame(rows, SUMMARY_SCHEMA)


def approx_numeric_summary(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """As :func:`numeric_summary`, with quartiles from Spark's quantile sketch.

    One pass: the sketch's rank error is at most n / ``accuracy``, and every
    quartile it returns is a value of the column.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            F.percentile_approx(x, list(QUARTILES), accuracy).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    parts = []
    for i, c in enumerate(columns):
        parts.append(
            wide.select(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"q{i}")[0].alias("q25"),
                F.col(f"q{i}")[1].alias("q50"),
                F.col(f"q{i}")[2].alias("q75"),
                F.col(f"max{i}").alias("max"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_value_report(df: DataFrame) -> DataFrame:
    """Null count and share per column with nulls, plus a 'TOTAL' row of all missing cells, which is there even if none is.

    Empty or blank strings are values, not missing.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    rows = [(c, [f"_m{i}", "_rows"]) for i, c in enumerate(df.columns)]
    total = " + ".join(f"_m{i}" for i in range(len(df.columns)))
    long = _stack_rows(counts.withColumn("_total", F.expr(total)), rows + [("TOTAL", ["_total", "CAST(-1 AS BIGINT)"])], ["column_name", "missing", "rows"])
    return long.where((F.col("missing") > 0) | (F.col("rows") < 0)).select(
        "column_name",
        F.col("missing").cast("bigint").alias("missing"),
        F.when(F.col("rows") >= 0, percent(F.col("missing"), F.col("rows"))).alias("missing_pct"),
    )


def class_balance(df: DataFrame, label: str = "churn", min_pct: float = 30.0) -> DataFrame:
    """Count and share per class; ``imbalanced`` when the smallest share is below ``min_pct``."""
    grouped = df.groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    everyone = Window.partitionBy()
    total = F.sum("customers").over(everyone)
    smallest = F.min("customers").over(everyone)
    return grouped.select(
        label,
        "customers",
        percent(F.col("customers"), total).alias("pct"),
        (smallest * F.lit(100.0) < F.lit(min_pct) * total).alias("imbalanced"),
    ).orderBy(label)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise Pearson correlation over rows where both values are present.

    NULL when fewer than two such rows or either column is constant over
    them. The diagonal is exactly 1 where defined, and the matrix symmetric.
    """
    columns = list(columns)
    aggs = []
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    for i, j in pairs:
        a, b = F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")
        both = a.isNotNull() & b.isNotNull()
        aggs += [
            F.covar_samp(F.when(both, a), F.when(both, b)).alias(f"c{i}_{j}"),
            F.stddev_samp(F.when(both, a)).alias(f"sa{i}_{j}"),
            F.stddev_samp(F.when(both, b)).alias(f"sb{i}_{j}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        sd = f"(sa{i}_{j} * sb{i}_{j})"
        valid = f"sa{i}_{j} > 0 AND sb{i}_{j} > 0"
        value = "CAST(1.0 AS DOUBLE)" if i == j else f"greatest(-1.0D, least(1.0D, c{i}_{j} / {sd}))"
        expr = f"CASE WHEN {valid} THEN {value} END"
        rows.append((columns[i], columns[j], expr))
        if i != j:
            rows.append((columns[j], columns[i], expr))
    stack = ", ".join(f"'{a}', '{b}', {e}" for a, b, e in rows)
    return wide.selectExpr(f"stack({len(rows)}, {stack}) as (column_a, column_b, correlation)")
