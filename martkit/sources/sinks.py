"""Table sinks: plain Parquet tables and versioned Parquet tables.

A versioned table keeps every version in its own ``version=<n>`` folder under
one root.  Writing never touches an older version, so readers of the previous
version are unaffected and a failed write leaves the table as it was.  The
latest version is found from the folder names alone (partition discovery), so
no data files are opened to find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSION = "version"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def latest_version(spark: SparkSession, root: str) -> int:
    """Highest version number stored under ``root``; 0 when there is none yet."""
    try:
        versions = spark.read.parquet(root).select(F.max(VERSION)).first()[0]
    except AnalysisException:
        return 0
    return int(versions or 0)


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """One version of a versioned table, by default the latest; None if it does not exist."""
    version = latest_version(spark, root) if version is None else version
    if version <= 0:
        return None
    path = f"{root.rstrip('/')}/{VERSION}={version}"
    return spark.read.parquet(path)


def write_version(df: DataFrame, root: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root`` and return it read back.

    With ``version`` given, that version is written (or rewritten, which makes
    replays of the same step idempotent); otherwise the next free number is used.
    """
    spark = df.sparkSession
    if version is None:
        version = latest_version(spark, root) + 1
    path = f"{root.rstrip('/')}/{VERSION}={version}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
