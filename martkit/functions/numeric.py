"""Exact rounding helpers on decimals and integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(values: Column, scale: int, dtype: str) -> Column:
    """Mean of the non-NULL ``values``, rounded half-up to ``scale`` places.

    The values are averaged as wide decimals, so the mean keeps enough digits
    for the final rounding to be exact.
    """
    return F.round(F.avg(values.cast("decimal(28,10)")), scale).cast(dtype)


def floor_div(numerator: Column, denominator: Column) -> Column:
    """``floor(numerator / denominator)`` for non-negative integers, as a long.

    The remainder is taken off first, so the division is exact and no floating
    point rounding can move the result.  NULL when the denominator is 0.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    return F.when(d != 0, ((n - F.pmod(n, d)) / d).cast("long"))


def ratio_percent(new: Column, old: Column, scale: int = 2) -> Column:
    """``100 * (new - old) / old`` rounded half away from zero to ``scale`` places.

    Computed in integers from the one-decimal inputs, so the rounding is exact.
    NULL when ``old`` is NULL or zero.
    """
    a = (new * 10).cast("decimal(38,0)")
    b = (old * 10).cast("decimal(38,0)")
    num = F.abs(a - b) * F.lit(2 * 10 ** (scale + 2)) + F.abs(b)
    den = F.abs(b) * F.lit(2)
    magnitude = ((num - F.pmod(num, den)) / den).cast("decimal(38,0)")
    negative = (a < b) != (b < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(b != 0, (signed / F.lit(10 ** scale)).cast(f"decimal(10,{scale})"))
