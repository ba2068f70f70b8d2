"""Runnable jobs: one function per query, taking ``(spark, data_dir)``.

Each job configures the session, reads its input tables from ``data_dir``
with their declared schemas, runs the plan and returns the result as a lazy
DataFrame.  Jobs whose purpose is to produce a table write it under the
session's checkpoint folder and return the table read back.
"""
