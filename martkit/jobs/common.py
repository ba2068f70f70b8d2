"""Shared helpers for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.session import configure
from martkit.sources.tables import read_table


def inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Configure the session and read the named input tables from ``data_dir``."""
    configure(spark)
    return [read_table(spark, data_dir, n) for n in names]
