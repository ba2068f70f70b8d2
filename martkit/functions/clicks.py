"""Column expressions for clickstream events and visitor accounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_DAY_PART = "Unknown"

# Surname endings that mark a man's surname, and patronymic endings that mark a
# man's patronymic, for the name-based gender guess.
MALE_SURNAME_ENDINGS = ("ов", "ев")
MALE_PATRONYMIC_ENDINGS = ("ич", "ыч")


def event_time(epoch_s: Column) -> Column:
    """Event time as a timestamp from epoch seconds."""
    return F.timestamp_seconds(epoch_s)


def day_part(ts: Column, hours: int = 4) -> Column:
    """Label ``'<a> - <b>'`` of the ``hours``-long slice of the day holding ``ts``.

    ``a`` is ``hours * floor(hour / hours)`` and ``b = a + hours``; the lower
    bound is inclusive.  A NULL time is labelled ``'Unknown'``.
    """
    start = (F.floor(F.hour(ts) / F.lit(hours)) * F.lit(hours)).cast("int")
    label = F.concat(start.cast("string"), F.lit(" - "), (start + F.lit(hours)).cast("string"))
    return F.coalesce(label, F.lit(UNKNOWN_DAY_PART))


def second_of_hour(epoch_s: Column) -> Column:
    """``minute * 60 + second`` of the UTC time of ``epoch_s`` (0..3599)."""
    return F.pmod(epoch_s, F.lit(3600))


def _ends_with_any(token: Column, endings: tuple[str, ...]) -> Column:
    cond = None
    for ending in endings:
        test = token.endswith(ending)
        cond = test if cond is None else (cond | test)
    return cond


def gender_guess(full_name: Column) -> Column:
    """Guess ``'m'`` or ``'w'`` from a "surname given-name patronymic" name.

    The name is split on every single space (empty pieces are tokens).  It is
    ``'m'`` when the first token ends like a man's surname and the third like a
    man's patronymic, otherwise ``'w'``.  Fewer than three tokens, or a NULL
    name, give NULL; tokens after the third are ignored.  Matching is exact and
    case-sensitive.  This is a heuristic: it reads every other name as a woman's.
    """
    tokens = F.split(full_name, " ", -1)
    male = F.coalesce(
        _ends_with_any(F.get(tokens, 0), MALE_SURNAME_ENDINGS)
        & _ends_with_any(F.get(tokens, 2), MALE_PATRONYMIC_ENDINGS),
        F.lit(False),
    )
    return F.when(full_name.isNull() | (F.size(tokens) < 3), F.lit(None).cast("string")).otherwise(
        F.when(male, F.lit("m")).otherwise(F.lit("w"))
    )
