"""Workforce reporting over departments, employees and quarterly grades.

Inputs: ``departments(department_id, name, manager, declared_headcount)``,
``employees(employee_id, full_name, birth_date, start_date, post, level,
salary, department_id, driver_license)`` and ``scores(score_id, employee_id,
q1..q4)``.

Money and coefficients are exact decimals.  One department may hold a large
share of the staff, so per-department results come from aggregates with
partial aggregation, and "best in the department" is a join of each employee to
the department's maximum on ``(department_id, salary)`` rather than a window
over the department.

Two bonus coefficients exist.  ``bonus_coefficient`` keeps the original
filling rule: the score row matched is the one whose *own* id equals the
employee id, and any grade outside A..E (NULL included) adds 1.
``bonus_coefficient_by_employee`` matches grades by the graded employee (the
row with the highest ``score_id``) and lets unknown grades add nothing.  The
pay and department figures use the first, as the original reports do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.calendar import calendar_age
from martkit.functions.grades import (
    GRADES, QUARTERS, exact_bonus, grade_count, indexation_rate, original_bonus,
)
from martkit.functions.numeric import exact_mean, ratio_percent
from martkit.operators.ranking import rows_at_max, with_position

AS_OF = dt.date(2024, 4, 1)

# Job levels, most senior first.
LEVELS = ("lead", "senior", "middle", "jun")

EMPLOYEE_COLUMNS = (
    "employee_id", "full_name", "birth_date", "start_date", "post", "level", "salary",
    "department_id", "driver_license",
)


def employee_tenure(emp: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Calendar time each employee has worked: years, months, days and days30."""
    age = calendar_age(F.col("start_date"), F.lit(as_of))
    return emp.select(
        "employee_id", "full_name",
        age["years"].alias("years"), age["months"].alias("months"),
        age["days"].alias("days"), age["days30"].alias("days30"),
    )


def first_employees_tenure(emp: DataFrame, as_of: dt.date = AS_OF, k: int = 3) -> DataFrame:
    """Tenure of the ``k`` employees with the lowest ids."""
    first = emp.orderBy("employee_id").limit(k)
    return employee_tenure(first, as_of)


def licensed_drivers(emp: DataFrame) -> DataFrame:
    """Employees whose licence flag is true."""
    return emp.filter(F.col("driver_license")).select("employee_id")


def low_graded_employees(scores: DataFrame, grades: tuple[str, ...] = ("D", "E")) -> DataFrame:
    """Score rows with one of ``grades`` in any quarter (exact match)."""
    cond = None
    for q in QUARTERS:
        hit = F.col(q).isin(*grades)
        cond = hit if cond is None else (cond | hit)
    return scores.filter(F.coalesce(cond, F.lit(False))).select("score_id", "employee_id")


def max_salary(emp: DataFrame) -> DataFrame:
    """The company's greatest non-NULL salary."""
    return emp.agg(F.max("salary").alias("max_salary"))


def first_department(dept: DataFrame) -> DataFrame:
    """The smallest department name by code point, as stored."""
    return dept.agg(F.min("name").alias("name"))


def largest_departments(dept: DataFrame) -> DataFrame:
    """Departments with the greatest declared headcount; ties kept."""
    return rows_at_max(dept, "declared_headcount").select("department_id", "name", "declared_headcount")


def staff_counts(emp: DataFrame) -> DataFrame:
    """Employees per department id (NULL ids form a group)."""
    return emp.groupBy("department_id").agg(F.count(F.lit(1)).alias("staff"))


def largest_departments_by_staff(dept: DataFrame, emp: DataFrame) -> DataFrame:
    """Departments with the most employees actually counted; ties kept."""
    counted = dept.join(staff_counts(emp), "department_id", "inner")
    return rows_at_max(counted, "staff").select("department_id", "name", "staff")


def department_headcount_gap(dept: DataFrame, emp: DataFrame) -> DataFrame:
    """Declared against counted headcount for every department.

    ``staff`` counts the employees pointing at the department (0 when none);
    ``gap = staff - declared_headcount`` (NULL when nothing is declared).
    Employees are counted per department before the join, so a large
    department adds one row to it.
    """
    counted = dept.join(staff_counts(emp), "department_id", "left")
    staff = F.coalesce(F.col("staff"), F.lit(0)).cast("long")
    return counted.select(
        "department_id", "name", "declared_headcount", staff.alias("staff"),
        (staff - F.col("declared_headcount")).cast("long").alias("gap"),
    )


def level_rank(level) -> F.Column:
    """1 for lead, 2 senior, 3 middle, 4 jun; NULL for anything else."""
    expr = None
    for i, name in enumerate(LEVELS, start=1):
        expr = F.when(level == name, F.lit(i)) if expr is None else expr.when(level == name, F.lit(i))
    return expr


def employees_by_level(emp: DataFrame) -> DataFrame:
    """Employees with their level rank, lead first; levels without a rank come last."""
    ranked = emp.select("employee_id", "level", level_rank(F.col("level")).alias("level_rank"))
    return ranked.orderBy(F.asc_nulls_last("level_rank"), "employee_id")


def employees_by_tenure(emp: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Employees ordered by tenure (days30), longest first, with their position."""
    tenure = employee_tenure(emp, as_of).select("employee_id", "days30")
    order = [F.desc_nulls_last("days30"), F.asc("employee_id")]
    return with_position(tenure, order, rows_hint=emp.count()).select("employee_id", "days30", "position")


def employees_alphabetical(emp: DataFrame, collation: str | None = None) -> DataFrame:
    """Employees with their place in name order, NULL names last.

    By default names compare by Unicode code point as stored; with
    ``collation`` (for example ``'ru'``) they compare by that language's rules.
    """
    name = F.col("full_name") if collation is None else F.collate("full_name", collation)
    rows = emp.select("employee_id", "full_name", name.alias("_sort_name"))
    order = [F.asc_nulls_last("_sort_name"), F.asc("employee_id")]
    return with_position(rows, order, rows_hint=emp.count()).select("employee_id", "full_name", "position")


def mean_salary_by_level(emp: DataFrame) -> DataFrame:
    """Exact mean salary per stored level value, rounded half-up to 2 places, highest first."""
    means = emp.groupBy("level").agg(exact_mean(F.col("salary"), 2, "decimal(20,2)").alias("mean_salary"))
    return means.orderBy(F.desc_nulls_last("mean_salary"), "level")


def mean_tenure_by_level(emp: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Mean tenure in 30-day-month days per stored level value, shortest first."""
    age = calendar_age(F.col("start_date"), F.lit(as_of))
    means = emp.groupBy("level").agg(F.avg(age["days30"]).cast("double").alias("mean_days30"))
    return means.orderBy(F.asc_nulls_last("mean_days30"), "level")


def with_bonus(emp: DataFrame, scores: DataFrame) -> DataFrame:
    """Employees with ``bonus`` by the original rule (score row with the same id)."""
    s = scores.select(
        F.col("score_id").alias("_score_id"),
        original_bonus({q: F.col(q) for q in QUARTERS}).alias("bonus"),
    )
    return emp.join(s, emp["employee_id"] == s["_score_id"], "left").drop("_score_id")


def bonus_coefficient(emp: DataFrame, scores: DataFrame) -> DataFrame:
    """Bonus coefficient per employee by the original matching rule."""
    return with_bonus(emp, scores).select("employee_id", "bonus")


def bonus_coefficient_by_employee(emp: DataFrame, scores: DataFrame) -> DataFrame:
    """Bonus coefficient per employee from their own latest score row."""
    latest = (
        scores.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.max_by(F.struct(*QUARTERS), F.col("score_id")).alias("g"))
    )
    bonus = exact_bonus({q: F.col(f"g.{q}") for q in QUARTERS})
    return emp.select("employee_id").join(
        latest.select("employee_id", bonus.alias("bonus")), "employee_id", "left"
    )


def top_earners(emp: DataFrame) -> DataFrame:
    """Employees paid the company's highest salary; ties kept."""
    return rows_at_max(emp, "salary").select("employee_id", "full_name")


def employee_departments(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Every employee with their department's name (NULL when unknown)."""
    names = dept.select("department_id", F.col("name").alias("department"))
    return emp.join(names, "department_id", "left").select("employee_id", "full_name", "department")


def top_earner_departments(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Company-wide top earners with their department's name."""
    names = dept.select("department_id", F.col("name").alias("department"))
    top = rows_at_max(emp, "salary")
    return top.join(names, "department_id", "left").select(
        "employee_id", "department", "full_name", "salary"
    )


def top_earner_per_department(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Each known department's highest-paid employees; ties kept."""
    paid = emp.filter(F.col("salary").isNotNull())
    best = paid.groupBy("department_id").agg(F.max("salary").alias("salary"))
    known = best.join(dept.select("department_id", F.col("name").alias("department")), "department_id")
    return paid.join(known, ["department_id", "salary"], "inner").select(
        "department_id", "department", "employee_id", "full_name", "salary"
    )


def top_bonus_departments(emp: DataFrame, dept: DataFrame, scores: DataFrame) -> DataFrame:
    """Department of every employee with the greatest (original-rule) coefficient."""
    names = dept.select("department_id", F.col("name").alias("department"))
    top = rows_at_max(with_bonus(emp, scores), "bonus")
    return top.join(names, "department_id", "left").select("employee_id", "department")


def indexed_pay(emp: DataFrame, scores: DataFrame) -> DataFrame:
    """Employees with bonus, rate and the pay amounts derived from them."""
    b = with_bonus(emp, scores)
    salary = F.col("salary").cast("decimal(10,0)")
    rate = indexation_rate(F.col("bonus"))
    bonus_amount = (salary * F.col("bonus")).cast("decimal(18,1)")
    raise_amount = (salary * rate).cast("decimal(18,1)")
    return b.select(
        *EMPLOYEE_COLUMNS,
        F.col("bonus").alias("bonus_coef"),
        rate.alias("rate"),
        bonus_amount.alias("bonus_amount"),
        raise_amount.alias("raise_amount"),
        (salary + raise_amount).cast("decimal(18,1)").alias("indexed_salary"),
        (salary + raise_amount + bonus_amount).cast("decimal(18,1)").alias("total_pay"),
    )


def salary_indexation(emp: DataFrame, scores: DataFrame) -> DataFrame:
    """Per employee: bonus, indexation raise and total pay."""
    return indexed_pay(emp, scores).select(
        "employee_id", "full_name", "salary", "bonus_coef", "bonus_amount", "raise_amount",
        "indexed_salary", "total_pay",
    )


def _indexed_payroll_expr() -> F.Column:
    salary = F.col("salary").cast("decimal(10,0)")
    return F.sum(salary * (F.lit(1).cast("decimal(2,1)") + F.col("rate"))).cast("decimal(38,1)")


def department_indexed_payroll(emp: DataFrame, scores: DataFrame) -> DataFrame:
    """Per department id: payroll after indexation raises."""
    return indexed_pay(emp, scores).groupBy("department_id").agg(
        _indexed_payroll_expr().alias("indexed_payroll")
    )


def _level_counts() -> list[F.Column]:
    return [F.count_if(F.col("level") == lvl).alias(lvl) for lvl in ("jun", "middle", "senior", "lead")]


def department_level_counts(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Headcount per exact level value in each known department with staff."""
    counts = emp.groupBy("department_id").agg(*_level_counts())
    return counts.join(dept.select("department_id"), "department_id", "left_semi")


def grades_per_employee(scores: DataFrame) -> DataFrame:
    """Per graded employee: how many quarter cells hold each grade, and score rows."""
    return (
        scores.filter(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            *[F.sum(grade_count(g)).alias(f"grade_{g.lower()}") for g in GRADES],
            F.count(F.lit(1)).alias("score_rows"),
        )
    )


def _grade_sums() -> list[F.Column]:
    any_rows = F.sum("score_rows") > 0
    return [
        F.when(any_rows, F.sum(f"grade_{g.lower()}")).cast("long").alias(f"grade_{g.lower()}")
        for g in GRADES
    ]


def department_grade_counts(emp: DataFrame, scores: DataFrame) -> DataFrame:
    """Per department id: how often each grade was given to its staff."""
    graded = emp.select("employee_id", "department_id").join(
        grades_per_employee(scores), "employee_id", "left"
    )
    return graded.groupBy("department_id").agg(*_grade_sums())


def _bonus_total_exprs() -> list[F.Column]:
    salary = F.col("salary").cast("decimal(10,0)")
    qualifies = F.col("salary").isNotNull() & F.col("bonus_coef").isNotNull()
    return [
        F.sum(F.when(qualifies, salary * F.col("bonus_coef"))).cast("decimal(38,1)").alias("bonus_total"),
        F.sum(F.when(qualifies, salary + salary * F.col("bonus_coef"))).cast("decimal(38,1)").alias("total_pay"),
    ]


def department_bonus_totals(emp: DataFrame, scores: DataFrame) -> DataFrame:
    """Per department id: sums of bonus and of salary plus bonus."""
    return indexed_pay(emp, scores).groupBy("department_id").agg(*_bonus_total_exprs())


def top_bonus_total_department(emp: DataFrame, dept: DataFrame, scores: DataFrame) -> DataFrame:
    """Departments whose staff receive the largest total bonus; ties kept."""
    totals = department_bonus_totals(emp, scores).filter(
        F.col("department_id").isNotNull() & F.col("bonus_total").isNotNull()
    )
    names = dept.select("department_id", F.col("name").alias("department"))
    return rows_at_max(totals, "bonus_total").join(names, "department_id", "left").select(
        "department_id", "department", "bonus_total"
    )


def department_report(
    emp: DataFrame, dept: DataFrame, scores: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Per-department report of staff, pay, grades, bonuses and indexation uplift.

    One row per department id found on employees (NULL included); empty
    departments are absent.  Everything comes from a single aggregate over
    employees enriched with their coefficient, tenure and grade counts, and
    one join to ``departments`` for the descriptive columns.  Level counts
    cover known departments only; the figures that the original report takes
    by joining on the department id (indexed payroll, grade counts, bonus
    totals) are NULL for staff without a department.
    """
    rows = (
        indexed_pay(emp, scores)
        .withColumn("days30", calendar_age(F.col("start_date"), F.lit(as_of))["days30"])
        .join(grades_per_employee(scores), "employee_id", "left")
    )
    agg = rows.groupBy("department_id").agg(
        F.avg("days30").cast("double").alias("mean_days30"),
        exact_mean(F.col("salary"), 2, "decimal(20,2)").alias("mean_salary"),
        *_level_counts(),
        F.sum("salary").cast("long").alias("payroll"),
        _indexed_payroll_expr().alias("indexed_payroll"),
        *_grade_sums(),
        exact_mean(F.col("bonus_coef"), 2, "decimal(10,2)").alias("mean_bonus_coef"),
        *_bonus_total_exprs(),
    )
    has_id = F.col("department_id").isNotNull()
    nulled = ["indexed_payroll", *[f"grade_{g.lower()}" for g in GRADES], "bonus_total", "total_pay"]
    for c in nulled:
        agg = agg.withColumn(c, F.when(has_id, F.col(c)))
    agg = agg.withColumn(
        "indexed_total_pay", (F.col("indexed_payroll") + F.col("bonus_total")).cast("decimal(38,1)")
    ).withColumn("uplift_pct", ratio_percent(F.col("indexed_total_pay"), F.col("total_pay")))
    described = dept.select(
        "department_id", F.col("name").alias("department"), "manager", "declared_headcount",
        F.lit(True).alias("_known"),
    )
    known_counts = [
        F.when(F.col("_known"), F.col(lvl)).otherwise(F.lit(0)).alias(lvl)
        for lvl in ("jun", "middle", "senior", "lead")
    ]
    return agg.join(described, "department_id", "left").select(
        "department_id", "department", "manager", "declared_headcount", "mean_days30",
        "mean_salary", *known_counts, "payroll", "indexed_payroll",
        *[f"grade_{g.lower()}" for g in GRADES], "mean_bonus_coef", "bonus_total", "total_pay",
        "indexed_total_pay", "uplift_pct",
    )


def apply_bonus_coefficients(emp: DataFrame, scores: DataFrame) -> DataFrame:
    """All employee columns plus the (original-rule) bonus coefficient."""
    return with_bonus(emp, scores).select(*EMPLOYEE_COLUMNS, "bonus")
