"""Workforce jobs over ``departments``, ``employees`` and ``scores``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.jobs.common import inputs
from martkit.plans import salaries
from martkit.plans import workforce as w
from martkit.session import work_dir
from martkit.sources.sinks import write_table, write_version


def employee_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    (emp,) = inputs(spark, data_dir, "employees")
    return w.employee_tenure(emp)


def first_employees_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    (emp,) = inputs(spark, data_dir, "employees")
    return w.first_employees_tenure(emp, k=3)


def licensed_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    (emp,) = inputs(spark, data_dir, "employees")
    return w.licensed_drivers(emp)


def low_graded_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    (scores,) = inputs(spark, data_dir, "scores")
    return w.low_graded_employees(scores, ("D", "E"))


def max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    (emp,) = inputs(spark, data_dir, "employees")
    return w.max_salary(emp)


def first_department(spark: SparkSession, data_dir: str) -> DataFrame:
    (dept,) = inputs(spark, data_dir, "departments")
    return w.first_department(dept)


def largest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    (dept,) = inputs(spark, data_dir, "departments")
    return w.largest_departments(dept)


def largest_departments_by_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    dept, emp = inputs(spark, data_dir, "departments", "employees")
    return w.largest_departments_by_staff(dept, emp)


def department_headcount_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    dept, emp = inputs(spark, data_dir, "departments", "employees")
    return w.department_headcount_gap(dept, emp)


def employees_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    (emp,) = inputs(spark, data_dir, "employees")
    return w.employees_by_level(emp)


def employees_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    (emp,) = inputs(spark, data_dir, "employees")
    return w.employees_by_tenure(emp)


def employees_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    (emp,) = inputs(spark, data_dir, "employees")
    return w.employees_alphabetical(emp)


def employees_alphabetical_ru(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee names in Russian alphabetical order."""
    (emp,) = inputs(spark, data_dir, "employees")
    return w.employees_alphabetical(emp, collation="ru")


def mean_salary_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    (emp,) = inputs(spark, data_dir, "employees")
    return w.mean_salary_by_level(emp)


def mean_tenure_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    (emp,) = inputs(spark, data_dir, "employees")
    return w.mean_tenure_by_level(emp)


def bonus_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, scores = inputs(spark, data_dir, "employees", "scores")
    return w.bonus_coefficient(emp, scores)


def bonus_coefficient_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, scores = inputs(spark, data_dir, "employees", "scores")
    return w.bonus_coefficient_by_employee(emp, scores)


def top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    (emp,) = inputs(spark, data_dir, "employees")
    return w.top_earners(emp)


def employee_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, dept = inputs(spark, data_dir, "employees", "departments")
    return w.employee_departments(emp, dept)


def top_earner_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, dept = inputs(spark, data_dir, "employees", "departments")
    return w.top_earner_departments(emp, dept)


def top_earner_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, dept = inputs(spark, data_dir, "employees", "departments")
    return w.top_earner_per_department(emp, dept)


def top_bonus_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, dept, scores = inputs(spark, data_dir, "employees", "departments", "scores")
    return w.top_bonus_departments(emp, dept, scores)


def top_bonus_total_department(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, dept, scores = inputs(spark, data_dir, "employees", "departments", "scores")
    return w.top_bonus_total_department(emp, dept, scores)


def salary_indexation(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, scores = inputs(spark, data_dir, "employees", "scores")
    return w.salary_indexation(emp, scores)


def department_indexed_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, scores = inputs(spark, data_dir, "employees", "scores")
    return w.department_indexed_payroll(emp, scores)


def department_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, dept = inputs(spark, data_dir, "employees", "departments")
    return w.department_level_counts(emp, dept)


def department_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, scores = inputs(spark, data_dir, "employees", "scores")
    return w.department_grade_counts(emp, scores)


def department_bonus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, scores = inputs(spark, data_dir, "employees", "scores")
    return w.department_bonus_totals(emp, scores)


def build_department_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Compute the department report and write it as a new version of the table at ``target``."""
    emp, dept, scores = inputs(spark, data_dir, "employees", "departments", "scores")
    return write_version(w.department_report(emp, dept, scores), target or work_dir(spark, "department_report"))


def apply_bonus_coefficients(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the employee table, then the table with bonus, as new versions of the table at ``target``.

    The version before stays readable after the change.
    """
    emp, scores = inputs(spark, data_dir, "employees", "scores")
    root = target or work_dir(spark, "employees")
    before = write_version(emp, root)
    return write_version(w.apply_bonus_coefficients(before, scores), root)


def build_salary_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write everyone's salary periods as a new version of the table at ``target``.

    Changes that name unknown employees are written to a report table.
    """
    emp, changes = inputs(spark, data_dir, "employees", "salary_changes")
    write_table(salaries.unknown_changes(emp, changes), work_dir(spark, "unknown_salary_changes"))
    return write_version(salaries.salary_periods(emp, changes), target or work_dir(spark, "salary_history"))


def report_monthly_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, dept, changes = inputs(spark, data_dir, "employees", "departments", "salary_changes")
    return salaries.monthly_payroll(emp, dept, changes)
