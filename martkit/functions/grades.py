"""Grade weights, bonus coefficients and indexation rates as exact decimals.

Weights and rates stay decimal so that sums compare exactly against the tier
edges (a float sum of 0.1 steps can land just above or below 1.2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTERS = ("q1", "q2", "q3", "q4")
GRADES = ("A", "B", "C", "D", "E")

# Bonus weight of each quarterly grade, best to worst.
GRADE_WEIGHTS = {"A": "0.2", "B": "0.1", "C": "0.0", "D": "-0.1", "E": "-0.2"}

# Weight the original filling rule gives to any grade outside A..E, NULL included.
UNMATCHED_GRADE_WEIGHT = "1.0"

WEIGHT_TYPE = "decimal(2,1)"
BONUS_TYPE = "decimal(4,1)"

# Indexation tiers: a coefficient above 1.2 gets 0.2, above 1.0 gets 0.1, else 0.
RATE_TIERS = (("1.2", "0.2"), ("1.0", "0.1"))


def _dec(value: str, dtype: str = WEIGHT_TYPE) -> Column:
    return F.lit(value).cast(dtype)


def grade_weight(grade: Column, unmatched: str) -> Column:
    """Bonus weight of one grade cell; values outside A..E get ``unmatched``."""
    expr = None
    for letter, weight in GRADE_WEIGHTS.items():
        expr = (F.when(grade == letter, _dec(weight)) if expr is None
                else expr.when(grade == letter, _dec(weight)))
    return expr.otherwise(_dec(unmatched))


def bonus_coefficient(cols: dict[str, Column], unmatched: str) -> Column:
    """1 plus the weights of the four quarterly grades, as ``decimal(4,1)``."""
    total = _dec("1.0", BONUS_TYPE)
    for q in QUARTERS:
        total = total + grade_weight(cols[q], unmatched)
    return total.cast(BONUS_TYPE)


def original_bonus(cols: dict[str, Column]) -> Column:
    """Coefficient where any grade outside A..E, NULL included, adds 1."""
    return bonus_coefficient(cols, UNMATCHED_GRADE_WEIGHT)


def exact_bonus(cols: dict[str, Column]) -> Column:
    """Coefficient where only exact grades A..E add a weight; anything else adds 0."""
    return bonus_coefficient(cols, "0.0")


def indexation_rate(bonus: Column) -> Column:
    """Raise rate for a bonus coefficient; NULL coefficients get 0."""
    expr = None
    for edge, rate in RATE_TIERS:
        cond = bonus > _dec(edge, BONUS_TYPE)
        expr = F.when(cond, _dec(rate)) if expr is None else expr.when(cond, _dec(rate))
    return expr.otherwise(_dec("0.0"))


def grade_count(letter: str) -> Column:
    """Number of the four quarter cells of a score row equal to ``letter`` exactly."""
    total = None
    for q in QUARTERS:
        hit = F.coalesce((F.col(q) == letter).cast("long"), F.lit(0).cast("long"))
        total = hit if total is None else total + hit
    return total
