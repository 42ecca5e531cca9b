"""Comparing a Spark result with rows from DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if a == b or (math.isnan(a) and math.isnan(b)):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, tol=1e-9):
    """Assert two row lists hold the same rows, in any order, values within ``tol``."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        for name, x, y in zip(columns, a, b):
            assert _close(x, y, tol), f"column {name}: {x!r} != {y!r}\nspark: {a}\nduck:  {b}"
