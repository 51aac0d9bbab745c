"""Exact money arithmetic.

Money arrives as binary doubles. It is rounded to whole cents once, at load,
and held as ``decimal(18,2)`` from then on; sums are ``decimal(28,2)``. Means
and ratios are computed on decimals and rounded half away from zero, so the
result is the same on every engine and for every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
_COUNT = DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Round a double amount to the nearest cent as ``decimal(18,2)``."""
    return _col(c).cast(MONEY)


def rounded_ratio(numerator: Column | str, denominator: Column | str,
                  scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero.

    The numerator is narrowed to ``decimal(28,2)`` first so that the quotient
    keeps twelve decimal places before the final rounding (a wider numerator
    would let Spark cut the quotient to six places and round twice). A zero or
    NULL denominator gives NULL.
    """
    q = F.try_divide(_col(numerator).cast(MONEY_SUM), _col(denominator).cast(_COUNT))
    return F.round(q, scale).cast(MONEY)


def weighted(value: Column | str, weight: Column | str) -> Column:
    """``value * weight`` for a multiplicity ``weight`` (a row standing for
    that many identical rows).

    Nearly every weight is 1, and multiplying a decimal always takes Spark's
    arbitrary-precision path; skipping it for weight 1 keeps the following
    sums on the fast 64-bit path.
    """
    v, w = _col(value), _col(weight)
    return F.when(w == 1, v).otherwise(v * w)
