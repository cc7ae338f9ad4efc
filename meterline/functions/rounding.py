"""Exact means and sums, rounded once, half away from zero.

Averages of doubles depend on summation order, and Spark's decimal ``avg``
rounds at an intermediate scale before any final rounding.  Here measures
are carried as decimals with enough scale to hold every value exactly as
written, summed exactly, and divided with an integral quotient and
remainder, so the result is rounded exactly once and never depends on how
the rows were partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Type that carries a measure exactly: seventeen decimals hold every digit of
#: a double from 1 up, and eleven integer digits exceed every stored column.
#: A sum has ten digits more, so it fits Spark's widest decimal at full scale.
EXACT = T.DecimalType(28, 17)
_EXACT_SUM = T.DecimalType(37, 17)


def exact(value: Column) -> Column:
    """A double measure as an exact decimal of the digits it was written with.

    Spark converts a double to decimal through its shortest decimal text, so
    2.71 becomes exactly 2.71 rather than the binary neighbour.  A value of
    10**11 or more raises.
    """
    return value.cast(EXACT)


def round_half_up(value: Column, target: T.DecimalType) -> Column:
    """Round an exact decimal to ``target``'s scale, half away from zero.

    Spark's decimal cast rounds half up (away from zero) and raises, under
    ANSI mode, when the value does not fit ``target``.
    """
    return value.cast(target)


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded once, half away from zero, to ``scale`` places.

    ``total`` must be an exact decimal sum and ``count`` the number of
    non-null values it summed; a zero count gives null.  With ``u`` the unit
    ``10**-scale``, the rounded magnitude is the integral quotient
    ``(abs(total) + n * u / 2) div (n * u)``.  The types leave room for all
    digits of the sum, so nothing is rounded before the division.  The result is a wide ``decimal(38, scale)``; a
    stored type is applied later by :func:`round_half_up`, which is where a
    value too large for its column raises.
    """
    n = count.cast(T.DecimalType(15, 0))
    unit = Decimal(1).scaleb(-scale)
    magnitude = F.call_function("div", F.abs(total.cast(_EXACT_SUM)) + n * F.lit(unit / 2),
                                F.when(count > 0, n * F.lit(unit)))
    signed = F.when(total < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, (signed.cast(T.DecimalType(38, 0)) * F.lit(unit))
                  .cast(T.DecimalType(38, scale)))


def sum_to(total: Column, target: T.DecimalType) -> Column:
    """An exact decimal sum in ``target``, rounded half away from zero."""
    return round_half_up(total, target)
