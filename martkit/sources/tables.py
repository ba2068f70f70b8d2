"""Declared schemas of the input tables and a Parquet reader that applies them.

Reading with a declared schema (instead of inferring it from the files) keeps
the column types fixed across files and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEB_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("page_id", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("signed_in", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("created_date", T.DateType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("declared_headcount", T.ShortType()),
])

EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("post", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("salary", T.IntegerType()),
    T.StructField("department_id", T.LongType()),
    T.StructField("driver_license", T.BooleanType()),
])

SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("q1", T.StringType()),
    T.StructField("q2", T.StringType()),
    T.StructField("q3", T.StringType()),
    T.StructField("q4", T.StringType()),
])

SALARY_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("salary", T.IntegerType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

LEDGER_LINES = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LEDGER_RUNS = T.StructType([
    T.StructField("ledger_id", T.LongType()),
    T.StructField("runs", T.IntegerType()),
])

LEDGER_ENTRIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ledger_id", T.LongType()),
    T.StructField("col1", T.IntegerType()),
    T.StructField("col2", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS = {
    "web_events": WEB_EVENTS,
    "accounts": ACCOUNTS,
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "scores": SCORES,
    "salary_changes": SALARY_CHANGES,
    "ledger_lines": LEDGER_LINES,
    "ledger_runs": LEDGER_RUNS,
    "ledger_entries": LEDGER_ENTRIES,
    "documents": DOCUMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
