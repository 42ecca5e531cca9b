"""Exact weighted L2 logistic regression by distributed Newton iterations.

The churn model minimises

    0.5 * |w|^2 + C * sum_i weight_i * log(1 + exp(-s_i (w.x_i + b)))

on unscaled inputs with an unpenalised intercept. Recency nearly separates
the classes and the intercept is free, which leaves this objective so badly
conditioned that first-order solvers stall far from the optimum. Newton's
method converges in a few dozen steps: each step is one pass over the
training rows in which every partition sums its gradient and Hessian with
NumPy. Most inputs are indicators and zero, so rows hold, and passes read, only
the others. Spark adds the per-partition sums (1 + d + d^2 numbers each, for d
inputs) in a grouped aggregation. Only those sums reach the driver, which
solves the d x d system.

Scoring needs no Python: the probability is a Spark SQL expression over the
encoded input vector, so a saved model scores at full JVM speed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class NewtonResult:
    coefficients: np.ndarray
    intercept: float
    iterations: int
    converged: bool
    objective: float


@dataclass(frozen=True)
class Objective:
    """One fit: its ``c``, and the part of the rows that it leaves out, if any."""

    c: float
    left_out: int | None = None


class _Batch:
    """Training rows in memory: for each row its inputs that are not zero, and a last input that is always 1."""

    def __init__(self, places: np.ndarray, x: np.ndarray, counts: np.ndarray, y: np.ndarray, w: np.ndarray, part: np.ndarray, d: int):
        n, width = len(counts), int(counts.max(initial=0)) + 1
        row = np.repeat(np.arange(n), counts)
        slot = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.at, self.value = np.full((width, n), d - 1), np.zeros((width, n))
        self.at[slot, row], self.value[slot, row] = places, x
        self.value[-1] = 1.0
        self.y, self.w, self.part, self.d = y, w, part, d

    def sums(self, fit: Objective, beta: np.ndarray) -> np.ndarray:
        """Objective, gradient and Hessian of the weighted log-loss at ``beta``, one after the other."""
        at, value, y, w = self.at, self.value, self.y, fit.c * self.w
        if fit.left_out is not None:
            kept = np.flatnonzero(self.part != fit.left_out)
            at, value, y, w = at[:, kept], value[:, kept], y[kept], w[kept]
        z = np.sum(value * beta[at], axis=0)
        p = 0.5 * (1.0 + np.tanh(0.5 * z))
        obj = float(np.sum(w * (np.logaddexp(0.0, z) - y * z)))
        g = np.bincount(at.ravel(), (value * (w * (p - y))).ravel(), minlength=self.d)
        weight = w * p * (1.0 - p)
        bent = np.flatnonzero(weight)  # the others add exactly nothing to the Hessian
        return np.concatenate([[obj], g, _products(at[:, bent], value[:, bent], weight[bent], self.d).ravel()])


def _products(at: np.ndarray, value: np.ndarray, weight: np.ndarray, d: int) -> np.ndarray:
    """Weighted sum over all rows of the products of each two of their ``d`` inputs, the last of which is always 1."""
    width, n = at.shape
    if 3 * width > d:  # few zeros
        dense = np.zeros((n, d))
        dense[np.arange(n), at] = value
        dense[:, -1] = 1.0
        return (dense * weight[:, None]).T @ dense
    half = np.zeros(d * d)
    for k in range(width):
        products = value[k:] * (value[k] * weight)
        products[0] *= 0.5  # an input with itself, which the transposed half has as well
        half += np.bincount((at[k] * d + at[k:]).ravel(), products.ravel(), minlength=d * d)
    half = half.reshape(d, d)
    return half + half.T


Sums = tuple[float, np.ndarray, np.ndarray]


def _apart(flat: np.ndarray, d: int) -> Sums:
    """Objective, gradient and Hessian from one array."""
    return float(flat[0]), flat[1 : 1 + d], flat[1 + d :].reshape(d, d)


def _partition_sums(points: list[tuple[Objective, np.ndarray]]):
    """Per partition: the sums of all ``points``, one after the other."""
    d = len(points[0][1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(points), 1 + d + d * d))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            counts = pc.list_value_length(batch.column("x")).to_numpy()
            places, x = (batch.column(name).flatten().to_numpy() for name in ("places", "x"))
            rows = _Batch(places, x, counts, *(batch.column(name).to_numpy() for name in ("y", "w", "part")), d)
            for i, (fit, beta) in enumerate(points):
                total[i] += rows.sums(fit, beta)
        yield pa.RecordBatch.from_pydict({"v": [total.ravel()]})

    return run


def _add_arrays(batches):
    """Element-wise sum of the arrays in one partition, as a single row."""
    total = None
    for pdf in batches:
        for v in pdf["v"]:
            total = np.asarray(v, dtype=float) if total is None else total + v
    if total is not None:
        yield pd.DataFrame({"v": [total]})


def _pass(rows: DataFrame, points: list[tuple[Objective, np.ndarray]]) -> list[Sums]:
    """For each point its sums over all ``rows(places, x, y, w, part)``, added up by Spark in one pass.

    The per-partition sums are first added within about sqrt(partitions)
    groups, so the final element-wise aggregation shuffles sqrt(partitions)
    rather than partitions arrays.
    """
    parts = rows.mapInArrow(_partition_sums(points), "v array<double>")
    partitions = rows.rdd.getNumPartitions()
    parts = parts.repartition(int(math.ceil(math.sqrt(partitions)))).mapInPandas(_add_arrays, "v array<double>")
    totals = parts.select(F.posexplode("v").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).toArrow()
    d = len(points[0][1])
    flat = np.zeros(len(points) * (1 + d + d * d))
    flat[totals.column("i").to_numpy()] = totals.column("v").to_numpy()
    return [_apart(v, d) for v in flat.reshape(len(points), -1)]


def _sums(rows: DataFrame, beta: np.ndarray, c: float) -> Sums:
    """The sums of one fit over all ``rows(x, y, w)``.

    Inputs ``x`` lie at ``places``, or are all there if the rows have no such column.
    """
    places = "places" if "places" in rows.columns else F.sequence(F.lit(0), F.size("x") - 1).alias("places")
    return _pass(rows.select(places, "x", "y", "w", F.lit(0).alias("part")), [(Objective(c), beta)])[0]


class _Descent:
    """Damped Newton steps of one fit, which asks for the sums at ``candidate`` until it is ``done``."""

    def __init__(self, fit: Objective, start: np.ndarray, max_iter: int, tol: float):
        self.fit, self.max_iter, self.tol = fit, max_iter, tol
        self.penalty = np.ones(len(start))
        self.penalty[-1] = 0.0
        self.beta, self.candidate, self.obj = start, start, math.inf
        self.step, self.t = np.zeros(len(start)), 1.0
        self.iterations, self.converged, self.done = -1, False, False

    def take(self, loss: float, g: np.ndarray, h: np.ndarray) -> None:
        """Accept the candidate with these sums, or halve the step if the objective has grown."""
        obj = loss + 0.5 * float(np.sum(self.penalty * self.candidate**2))
        if self.iterations >= 0 and not (obj <= self.obj + 1e-12 * max(1.0, abs(self.obj)) or self.t < 1e-8):
            self.t *= 0.5
        else:
            moved = np.max(np.abs(self.candidate - self.beta))
            self.beta, self.obj, self.t = self.candidate, obj, 1.0
            self.iterations += 1
            self.converged = self.iterations > 0 and bool(moved <= self.tol * max(1.0, float(np.max(np.abs(self.beta)))))
            self.done = self.converged or self.iterations >= self.max_iter
            hess = h + np.diag(self.penalty) + np.diag(np.full(len(g), 1e-12))
            self.step = np.linalg.solve(hess, g + self.penalty * self.beta)
        self.candidate = self.beta - self.t * self.step


def _descend(sums: Callable, fits: list[Objective], starts: list[np.ndarray], max_iter: int, tol: float) -> list[_Descent]:
    """Minimise all objectives together: every call of ``sums`` serves each fit that is not done."""
    descents = [_Descent(fit, start, max_iter, tol) for fit, start in zip(fits, starts)]
    while left := [f for f in descents if not f.done]:
        for descent, found in zip(left, sums([(f.fit, f.candidate) for f in left])):
            descent.take(*found)
    return descents


def _warm_starts(rows: DataFrame, d: int, fits: list[Objective], sample_rows: int, seed: int) -> list[np.ndarray]:
    """Per fit, coefficients fitted locally on a sample of at most about ``sample_rows`` rows.

    The sample's loss is scaled by 1 / fraction, so its optimum approximates
    the full objective's; the distributed iterations then finish exactly.
    """
    cold = [np.zeros(d) for _ in fits]
    n = rows.count()
    if n == 0:
        return cold
    fraction = min(1.0, sample_rows / n)
    sample = (rows.sample(fraction=fraction, seed=seed) if fraction < 1.0 else rows).toPandas()
    if len(sample) == 0:
        return cold
    counts = sample["x"].str.len().to_numpy()
    batch = _Batch(np.concatenate(sample["places"]), np.concatenate(sample["x"]), counts, *(sample[c].to_numpy() for c in ("y", "w", "part")), d)
    scaled = [Objective(fit.c / fraction, fit.left_out) for fit in fits]
    found = _descend(lambda points: [_apart(batch.sums(*p), d) for p in points], scaled, cold, max_iter=100, tol=1e-12)
    return [f.beta if np.all(np.isfinite(f.beta)) else zeros for f, zeros in zip(found, cold)]


def newton_l2_logistic(
    df: DataFrame,
    features: str = "features",
    label: str = "churn",
    weight: str = "weight",
    c: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-10,
    warm_start_rows: int = 10_000,
    seed: int = 42,
) -> NewtonResult:
    """Minimise 0.5 |w|^2 + C * sum(weight * log-loss) by damped Newton steps.

    ``df`` holds a vector column ``features``, a 0/1 ``label`` and a row
    ``weight``. The iterations start from a fit on a bounded sample
    (``warm_start_rows``; 0 starts from zero) and then run over all rows,
    which stay cached for the passes. Converged when the largest step is
    below ``tol`` relative to the coefficients. The starting point changes
    only the number of passes, not the optimum.
    """
    return newton_l2_logistics(df, [Objective(c)], None, features, label, weight, max_iter, tol, warm_start_rows, seed)[0]


def newton_l2_logistics(
    df: DataFrame,
    fits: list[Objective],
    part: str | None = None,
    features: str = "features",
    label: str = "churn",
    weight: str = "weight",
    max_iter: int = 1000,
    tol: float = 1e-10,
    warm_start_rows: int = 10_000,
    seed: int = 42,
) -> list[NewtonResult]:
    """Several fits as by :func:`newton_l2_logistic`, which share every pass over the rows.

    A fit leaves out the rows whose integer column ``part`` equals its ``left_out``.
    """
    vector = F.unwrap_udt(features)  # a dense vector has neither size nor indices
    places = F.coalesce(vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1))
    rows = df.select(
        places.alias("places"),
        vector["values"].alias("x"),
        F.col(label).cast("double").alias("y"),
        F.col(weight).cast("double").alias("w"),
        (F.col(part) if part else F.lit(0)).cast("int").alias("part"),
    ).persist()
    first = df.select(F.coalesce(vector["size"], F.size(vector["values"])).alias("d")).first()
    d = (first["d"] if first else 0) + 1
    starts = _warm_starts(rows, d, fits, warm_start_rows, seed) if warm_start_rows > 0 else [np.zeros(d) for _ in fits]
    alone = len(fits) == 1 and fits[0].left_out is None
    found = _descend(lambda points: [_sums(rows, points[0][1], fits[0].c)] if alone else _pass(rows, points), fits, starts, max_iter, tol)
    rows.unpersist()
    return [NewtonResult(f.beta[:-1].copy(), float(f.beta[-1]), f.iterations, f.converged, f.obj) for f in found]


def probability(features: str, coefficients, intercept: float) -> Column:
    """Probability of class 1 as a Spark SQL expression over the encoded vector."""
    x = vector_to_array(F.col(features))
    w = F.array(*[F.lit(float(v)) for v in coefficients])
    dot = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(dot + F.lit(float(intercept)))))


@dataclass
class LogisticModel:
    """A fitted input encoding plus logistic-regression coefficients."""

    encoding: PipelineModel
    names: list[str]
    coefficients: np.ndarray
    intercept: float
    iterations: int = 0
    converged: bool = True
    extra: dict = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``probability_1``, the probability of class 1."""
        return self.encoding.transform(df).withColumn(
            "probability_1", probability("features", self.coefficients, self.intercept)
        )

    def save(self, path: str) -> None:
        """Store encoding and coefficients under ``path``, replacing an earlier model."""
        self.encoding.write().overwrite().save(f"{path}/encoding")
        spark = SparkSession.getActiveSession()
        rows = [(i, n, float(v)) for i, (n, v) in enumerate(zip(self.names, self.coefficients))]
        rows.append((-1, "intercept", float(self.intercept)))
        spark.createDataFrame(rows, "position int, name string, value double").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{path}/coefficients")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        encoding = PipelineModel.load(f"{path}/encoding")
        rows = sorted(spark.read.parquet(f"{path}/coefficients").collect(), key=lambda r: r["position"])
        intercept = next(r["value"] for r in rows if r["position"] == -1)
        body = [r for r in rows if r["position"] >= 0]
        return cls(encoding, [r["name"] for r in body], np.array([r["value"] for r in body]), intercept)
