"""Exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def decimal_ratio(total: Column, count: Column, precision: int = 20, scale: int = 6,
                  safe: bool = False) -> Column:
    """``total / count`` as DECIMAL(precision, scale), rounded half away from zero.

    ``total`` is a decimal and ``count`` an integer column. The quotient is
    computed as an exact decimal (scale 23 for a DECIMAL(18,3) total) before it
    is rounded, so no binary floating point is involved. NULL in either input
    gives NULL. Under ANSI mode a zero count raises and fails the job; with
    ``safe=True`` it gives NULL instead.
    """
    divisor = count.cast(T.DecimalType(20, 0))
    quotient = F.try_divide(total, divisor) if safe else total / divisor
    return quotient.cast(T.DecimalType(precision, scale))

