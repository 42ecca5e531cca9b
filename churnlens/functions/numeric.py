"""Exact ratios and rounding.

Reports round money, averages and percentages half away from zero to two
places, from exact values. Spark's ``avg`` of a decimal keeps only a few
extra digits and integer division yields doubles, either of which can round
a value on the wrong side of a half cent. These helpers divide decimals of
bounded precision, so the quotient keeps enough digits to round once and
exactly. Division by zero gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TOTAL = DecimalType(20, 2)
LINE_TOTAL = DecimalType(22, 2)
PERCENT = DecimalType(5, 2)

_COUNT = DecimalType(20, 0)


def exact_quotient(num: Column, den: Column) -> Column:
    """``num / den`` as a decimal with at least 16 fractional digits; NULL for a zero divisor.

    ``num`` should be a money total (scale 2, at most 22 digits) or a count;
    ``den`` a count or a money total.
    """
    return F.try_divide(num, den)


def as_count(col: Column) -> Column:
    """A count or integer as decimal(20,0), for exact division."""
    return col.cast(_COUNT)


def round_money(value: Column, out: DecimalType = MONEY_TOTAL) -> Column:
    """Round half away from zero to 2 places and cast to ``out``."""
    return F.round(value, 2).cast(out)


def money_ratio(total: Column, count: Column, out: DecimalType = MONEY_TOTAL) -> Column:
    """``total / count`` rounded to cents; ``total`` is a sum of money."""
    return round_money(exact_quotient(total.cast(MONEY_TOTAL), as_count(count)), out)


def count_ratio(num: Column, den: Column, out: DecimalType = MONEY_TOTAL) -> Column:
    """Ratio of two counts rounded to 2 places."""
    return round_money(exact_quotient(as_count(num), as_count(den)), out)


def percent(part: Column, whole: Column, out: DecimalType = PERCENT) -> Column:
    """``100 * part / whole`` for counts, rounded to 2 places; NULL if ``whole`` is 0."""
    return round_money(exact_quotient(as_count(part) * F.lit(100), as_count(whole)), out)


def money_percent(part: Column, whole: Column, out: DecimalType = PERCENT) -> Column:
    """``100 * part / whole`` for money totals, rounded to 2 places; NULL if ``whole`` is 0."""
    return round_money(
        exact_quotient(part.cast(LINE_TOTAL) * F.lit(100), whole.cast(LINE_TOTAL)), out
    )


def exact_mean_double(total: Column, count: Column) -> Column:
    """Unrounded mean of money values as a double, from the exact decimal quotient."""
    return exact_quotient(total.cast(MONEY_TOTAL), as_count(count)).cast("double")
