"""Global order without a global sort.

A window with no partition moves every row to a single task. These helpers
answer the questions such windows are usually asked for — the value at a
given rank, a running total, a row's position — with aggregations that stay
distributed:

* :func:`order_statistics` finds exact values at given ranks by narrowing an
  approximate-quantile bracket with exact counts until the bracket is small
  enough to count its distinct values in order.
* :func:`running_totals` assigns rows to value buckets with approximately
  equal row counts, totals each bucket, and runs the window inside each
  bucket with the totals of the buckets before it as an offset.
* :func:`strictly_below` counts, for every row, the rows with a smaller value.
* :func:`broadcast_if_small` hints a broadcast join only for a side whose row
  count has been checked.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 20_000
DEFAULT_MAX_BAND = 20_000
DEFAULT_MAX_COLLECT = 1_000_000


@dataclass
class _Target:
    value: Column  # NULL excludes a row from the population
    rank: int  # 0-based ascending rank among non-null values
    lo: object = None  # band bounds, inclusive; None is unbounded
    hi: object = None
    below: int = 0  # population values below the band
    size: int = 0  # population values inside the band
    answer: object = None
    done: bool = False

    def in_band(self) -> Column:
        cond = self.value.isNotNull()
        if self.lo is not None:
            cond = cond & (self.value >= F.lit(self.lo))
        if self.hi is not None:
            cond = cond & (self.value <= F.lit(self.hi))
        return cond


def order_statistics(
    df: DataFrame,
    requests: Sequence[tuple[Column, int]],
    accuracy: int = DEFAULT_ACCURACY,
    max_band: int = DEFAULT_MAX_BAND,
    max_rounds: int = 8,
    max_collect: int = DEFAULT_MAX_COLLECT,
) -> list[object]:
    """Exact values at 0-based ascending ranks.

    Each request is ``(value, rank)``: the population is the non-null values
    of the column expression ``value`` over ``df``; the answer is the value at
    ``rank`` in ascending order (ties repeat a value), or None when the rank
    is outside the population. All requests are served by the same passes.
    Every pass is a single distributed aggregation; only bracket bounds,
    counts and the answers reach the driver. Brackets are narrowed until they
    hold at most ``max_collect`` values together, each bracket being cut below
    ``max_band`` values if needed; then the different values of each bracket
    are counted and ranked by one task.
    """
    targets = [_Target(value=v, rank=int(r)) for v, r in requests]
    if not targets:
        return []
    sizes = df.agg(*[F.count(t.value).alias(f"n{i}") for i, t in enumerate(targets)]).first()
    for i, t in enumerate(targets):
        t.size = int(sizes[i])
        if t.rank < 0 or t.rank >= t.size:
            t.done = True
    for _ in range(max_rounds):
        pending = [t for t in targets if not t.done]
        collected = sum({_band_key(t): t.size for t in pending}.values())
        large = [t for t in pending if t.size > max_band]
        if collected <= max_collect or not large:
            break
        _narrow(df, large, accuracy)
    _finish(df, [t for t in targets if not t.done])
    return [t.answer for t in targets]


def _narrow(df: DataFrame, targets: list[_Target], accuracy: int) -> None:
    slack = 4.0 / accuracy
    fractions: dict[tuple, list[float]] = {}  # targets in one band share its sketch, the largest part of a pass
    bands, places = {}, []
    for t in targets:
        j = t.rank - t.below
        centre = (j + 0.5) / t.size
        lo_f, hi_f = max(0.0, centre - slack), min(1.0, centre + slack)
        key = _band_key(t)
        bands.setdefault(key, F.when(t.in_band(), t.value))
        asked = fractions.setdefault(key, [])
        places.append((key, len(asked)))
        asked += [lo_f, hi_f]
    sketches = df.agg(*[F.percentile_approx(bands[k], asked, accuracy).alias(f"q{i}") for i, (k, asked) in enumerate(fractions.items())]).first()
    quantiles = dict(zip(fractions, sketches))
    counts = []
    for i, t in enumerate(targets):
        key, place = places[i]
        a, b = quantiles[key][place : place + 2]
        band = t.in_band()
        counts.append(F.count_if(band & (t.value < F.lit(a))).alias(f"lt{i}"))
        counts.append(F.count_if(band & (t.value <= F.lit(b))).alias(f"le{i}"))
        t._a, t._b = a, b
    row = df.agg(*counts).first()
    for i, t in enumerate(targets):
        j = t.rank - t.below
        lt, le = int(row[2 * i]), int(row[2 * i + 1])
        lo, hi, below_add, new_le = t.lo, t.hi, 0, t.size
        if lt <= j:
            lo, below_add = t._a, lt
        if j < le:
            hi, new_le = t._b, le
        if lo is not None and hi is not None and lo == hi:
            t.answer, t.done = lo, True
            continue
        t.lo, t.hi = lo, hi
        t.below += below_add
        t.size = new_le - below_add


def _band_key(t: _Target) -> tuple:
    return (str(t.value), repr(t.lo), repr(t.hi))


def _finish(df: DataFrame, targets: list[_Target]) -> None:
    if not targets:
        return
    bands: dict[tuple, list[_Target]] = {}
    for t in targets:
        bands.setdefault(_band_key(t), []).append(t)
    groups = list(bands.values())
    cols = [F.when(g[0].in_band(), g[0].value).alias(f"b{i}") for i, g in enumerate(groups)]
    any_band = None
    for g in groups:
        any_band = g[0].in_band() if any_band is None else (any_band | g[0].in_band())
    names = [f"b{i}" for i in range(len(groups))]
    # A row per band and value; the columns of other bands are null, so that values of any types sort together.
    split = df.where(any_band).select(*cols).withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(len(groups) - 1))))
    split = split.select("band", *(F.when(F.col("band") == i, F.col(n)).alias(n) for i, n in enumerate(names)))
    counts = split.where(" or ".join(f"{n} is not null" for n in names)).groupBy("band", *names).agg(F.count(F.lit(1)).alias("times"))
    upto = F.sum("times").over(Window.partitionBy("band").orderBy(*names).rowsBetween(Window.unboundedPreceding, 0))
    asked = " or ".join(f"(band = {i} and upto - times <= {t.rank - t.below} and upto > {t.rank - t.below})" for i, g in enumerate(groups) for t in g)
    answers = counts.withColumn("upto", upto).where(asked).collect()
    for i, g in enumerate(groups):
        for t in g:
            j = t.rank - t.below
            t.answer = next((r[names[i]] for r in answers if r["band"] == i and r["upto"] - r["times"] <= j < r["upto"]), None)
            t.done = True


def nth_largest(df: DataFrame, value: Column, position: int, nulls_largest: bool = True) -> tuple[bool, object]:
    """The value at 1-based ``position`` in descending order of ``value``.

    With ``nulls_largest`` NULLs sort first. Returns ``(found, value)``;
    ``value`` is None when the position falls among the NULLs.
    """
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count(value).alias("valued")).first()
    rows, valued = int(counts["rows"]), int(counts["valued"])
    nulls = rows - valued if nulls_largest else 0
    if position < 1 or position > (rows if nulls_largest else valued):
        return False, None
    if position <= nulls:
        return True, None
    k = position - nulls  # 1-based among non-null values, descending
    (answer,) = order_statistics(df, [(value, valued - k)])
    return True, answer


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    The row count is checked first (a metadata-only count for a plain
    Parquet scan), so a side that grows with the data falls back to a
    shuffle join instead of overwhelming executors.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def _bucket_expr(value: Column, boundaries: list) -> Column:
    """Bucket index of ``value``: the number of boundaries below it, as a balanced CASE tree."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value <= F.lit(boundaries[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(boundaries))


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    rows_per_bucket: int = 1_000_000,
    max_buckets: int = 4096,
) -> DataFrame:
    """Adds ``position`` and ``cum_<col>`` in ascending order of ``order_col``.

    ``order_col`` must be distinct and non-null (aggregate to one row per
    value first). ``position`` is 1-based; ``cum_<col>`` includes the row.
    The rows are split into value buckets at approximate quantiles; each
    bucket runs its own window, offset by the totals of earlier buckets,
    which are few and broadcast.
    """
    n = df.count()
    buckets = max(1, min(max_buckets, math.ceil(n / rows_per_bucket)))
    if buckets > 1:
        fractions = [i / buckets for i in range(1, buckets)]
        cuts = df.agg(F.percentile_approx(order_col, fractions, 10 * buckets).alias("q")).first()["q"]
        boundaries = sorted(set(cuts))
    else:
        boundaries = []
    with_bucket = df.withColumn("_bucket", _bucket_expr(F.col(order_col), boundaries))
    sums = [F.sum(c).alias(c) for c in sum_cols]
    totals = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"), *sums).collect()
    totals.sort(key=lambda r: r["_bucket"])
    offsets, run_n, run = [], 0, {c: 0 for c in sum_cols}
    for r in totals:
        offsets.append((r["_bucket"], run_n, *[run[c] for c in sum_cols]))
        run_n += r["_n"]
        for c in sum_cols:
            run[c] += r[c] or 0
    spark = df.sparkSession
    offset_schema = "_bucket int, _off_n long, " + ", ".join(f"_off_{c} long" for c in sum_cols)
    offset_df = spark.createDataFrame(offsets, offset_schema)
    window = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = with_bucket.join(F.broadcast(offset_df), "_bucket").withColumn(
        "position", F.col("_off_n") + F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col))
    )
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.sum(c).over(window))
    return out.drop("_bucket", "_off_n", *[f"_off_{c}" for c in sum_cols])


def strictly_below(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """``df`` with a column per measure: how many rows have a strictly smaller value than this one.

    Equal values get equal counts, so that ranks, deciles and other scores
    that must not part ties follow from them. Rows are counted per value
    before any order matters; no task holds a whole column. Measures must not
    be null. ``df`` is read several times: pass a written table.
    """
    for name, value in measures.items():
        times = df.groupBy(value.alias("_value")).agg(F.count(F.lit(1)).alias("times"))
        below = running_totals(times, "_value", ["times"]).select("_value", (F.col("cum_times") - F.col("times")).alias(name))
        df = df.withColumn("_value", value).join(broadcast_if_small(below), "_value").drop("_value")
    return df
