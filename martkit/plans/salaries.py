"""Salary history as periods of validity, and what pay cost month by month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.prefix import with_next

MONTHS = (dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1))


def salary_starts(changes: DataFrame) -> DataFrame:
    """``employee_id, changed_at, change_id, new_salary, until``: one row per instant with changes.

    Of changes at one instant the one with the highest id counts, even if it clears the
    salary.  ``until`` is the employee's next instant.  Repeated rows change nothing.
    """
    last = F.max(F.struct("change_id", "salary")).alias("last")
    starts = changes.groupBy("employee_id", "changed_at").agg(last).select(
        "employee_id", "changed_at", "last.change_id", F.col("last.salary").alias("new_salary"),
        F.unix_micros("changed_at").alias("_at"),
    )
    return with_next(starts, "_at", [], "changed_at", ["employee_id"], "until").drop("_at")


def salary_periods(employees: DataFrame, changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every employee's salary as periods without gaps or overlaps, with the ``keep`` columns.

    The opening period has no ``valid_from`` and the last one no ``valid_to``.
    """
    starts = salary_starts(changes)
    first = changes.groupBy("employee_id").agg(F.min("changed_at").alias("valid_to"))
    opening = employees.join(first, "employee_id", "left").select(
        "employee_id", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", "salary",
        F.lit(None).cast("long").alias("change_id"), *keep,
    )
    later = starts.join(employees.select("employee_id", *keep), "employee_id").select(
        "employee_id", F.col("changed_at").alias("valid_from"), F.col("until").alias("valid_to"),
        F.col("new_salary").alias("salary"), "change_id", *keep,
    )
    return opening.unionByName(later)


def unknown_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Salary changes that name no employee, once each."""
    return changes.distinct().join(employees.select("employee_id"), "employee_id", "left_anti").select(changes.columns)


def monthly_payroll(
    employees: DataFrame, departments: DataFrame, changes: DataFrame, months: Sequence[dt.date] = MONTHS
) -> DataFrame:
    """Staff and cost of pay per month and department, every change counting from its day.

    ``months`` are first days.  An employee costs each day's salary, from the day of
    hiring, over the number of days in the month; the last change made on a day sets that
    day's salary.  The cost is summed exactly and rounded once.
    """
    periods = salary_periods(employees, changes, ("department_id", "start_date"))
    month, after = F.col("month"), F.add_months("month", 1)
    start = F.greatest(F.to_date("valid_from"), F.col("start_date"), month)  # skips NULL
    end = F.least(F.to_date("valid_to"), after)
    days = F.greatest(F.datediff(end, start), F.lit(0))
    monthly = periods.withColumn("month", F.explode(F.array(*map(F.lit, months)))).filter(F.col("start_date") < after)
    summed = monthly.groupBy("month", "department_id").agg(
        F.count_if(F.col("valid_from").isNull()).alias("staff"),
        F.coalesce(F.sum(F.col("salary").cast("long") * days), F.lit(0)).cast("decimal(20,0)").alias("paid"),
    )
    cost = F.round(F.col("paid") / F.datediff(after, month).cast("decimal(2,0)"), 2).cast("decimal(20,2)")
    names = departments.select("department_id", F.col("name").alias("department"))
    return summed.join(names, "department_id", "left").select(
        "month", "department_id", "department", "staff", cost.alias("cost")
    )
