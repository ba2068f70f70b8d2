"""Calendar arithmetic as native column expressions.

Spark has no function for calendar age (years, months and days between two
dates, as SQL's ``age`` gives it) and its interval type can be neither sorted
nor averaged, so the parts are computed from day, month and year numbers.
``days30`` expresses the whole age in days counting every month as 30 days,
which is how interval ages are compared and averaged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_age(start: Column, end: Column) -> Column:
    """Struct (years, months, days, days30) of calendar time from ``start`` to ``end``.

    For ``end >= start`` a day is borrowed when the end day-of-month is before
    the start day-of-month; the borrowed month contributes the length of the
    start month.  For ``end < start`` the same is computed with the dates
    swapped and every part negated.  NULL in either date gives NULL parts.
    """
    forward = end >= start
    lo = F.when(forward, start).otherwise(end)
    hi = F.when(forward, end).otherwise(start)
    sign = F.when(forward, F.lit(1)).otherwise(F.lit(-1))
    borrow = (F.dayofmonth(hi) < F.dayofmonth(lo)).cast("int")
    total_months = (
        (F.year(hi) - F.year(lo)) * 12 + (F.month(hi) - F.month(lo)) - borrow
    )
    days = F.dayofmonth(hi) - F.dayofmonth(lo) + borrow * F.dayofmonth(F.last_day(lo))
    return F.struct(
        (sign * F.floor(total_months / 12)).cast("int").alias("years"),
        (sign * F.pmod(total_months, F.lit(12))).cast("int").alias("months"),
        (sign * days).cast("int").alias("days"),
        (sign * (total_months * 30 + days)).cast("int").alias("days30"),
    )


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole calendar years from ``birth`` to ``as_of``.

    The year difference, less one when ``as_of``'s (month, day) comes before the
    birthday's; a 29 February birthday is therefore reached on 1 March in other
    years.
    """
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth))
    )
    return (F.year(as_of) - F.year(birth) - before_birthday.cast("int")).cast("int")


def rounded_years(birth: Column, as_of: Column) -> Column:
    """Days from ``birth`` to ``as_of`` over 365, rounded half away from zero.

    This is the simple age rule: it reaches a new year about half a year before
    the birthday.
    """
    return F.round(F.datediff(as_of, birth) / F.lit(365.0)).cast("int")


def epoch_date(epoch_s: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.to_date(F.timestamp_seconds(epoch_s))


def day_span(start_date: Column, epoch_s: Column) -> Column:
    """Whole days from ``start_date`` to the UTC date of ``epoch_s`` (may be negative)."""
    return F.datediff(epoch_date(epoch_s), start_date)
