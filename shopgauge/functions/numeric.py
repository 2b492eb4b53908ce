"""Exact decimal arithmetic: money parsing, half-up rounding and exact means.

Spark's decimal ``avg`` rounds to six places before the caller can round, and
double arithmetic drifts; every figure here is computed from exact decimal
sums and counts and rounded half up once, at the end. Quotients keep at least
12 decimal places, so the final rounding to cents is exact for any realistic
row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# A decimal number without non-zero digits after the second place, which the money type can't hold.
MONEY_TEXT = r"^[+-]?(\d+(\.\d{0,2}0*)?|\.\d{1,2}0*)\z"
# Type of exact integer sums (counts, scores, seconds) before division.
INTEGRAL = "decimal(20,0)"
# Type of exact money sums.
SUM_TYPE = "decimal(28,2)"


def money(col: Column) -> Column:
    """Cast an exact numeric expression to the stored money type."""
    return col.cast(MONEY)


def to_money(col: Column, name: str = "value") -> Column:
    """Strictly parse money text to decimal(18,2).

    Null stays null; any other text that is not a decimal number in cents fails the job,
    independent of the session's ANSI setting.
    """
    text = F.trim(col.cast("string"))
    parsed = text.try_cast(MONEY)
    bad = col.isNotNull() & (parsed.isNull() | ~text.rlike(MONEY_TEXT))
    return F.when(
        bad, F.raise_error(F.concat(F.lit(f"invalid money text in {name}: "), text))
    ).otherwise(parsed)


def round2(col: Column) -> Column:
    """Round half up to two places and return decimal(18,2)."""
    return F.round(col, 2).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Exact decimal quotient of a decimal numerator and an integer denominator.

    The numerator is held as decimal(28,2) and the denominator as decimal(20,0),
    which leaves 12 decimal places in the quotient. Null when the denominator
    is zero or null.
    """
    return F.try_divide(numerator.cast(SUM_TYPE), denominator.cast(INTEGRAL))


def exact_sum(col: Column, integral: bool = False) -> Column:
    """Aggregate: exact sum; integer inputs are summed as decimals."""
    return F.sum(col.cast(INTEGRAL) if integral else col)


def exact_mean(col: Column, integral: bool = False) -> Column:
    """Aggregate: exact mean of the non-null values, rounded half up to 2 places."""
    return round2(ratio(exact_sum(col, integral), F.count(col)))


def percent(part: Column, whole: Column) -> Column:
    """Exact ``100 * part / whole`` for integer counts; null when ``whole`` is 0."""
    return ratio(part.cast(INTEGRAL) * F.lit(100), whole)


def share(part: Column, whole: Column) -> Column:
    """Unrounded percentage share as a double; 0 when the whole is 0 or null."""
    return F.coalesce(F.try_divide(part.cast("double") * 100, whole.cast("double")), F.lit(0.0))
