"""Append rows to a table, creating it when missing, and verify the read-back.

Parquet files are immutable, so the rows added by one append are exactly the
files that appear in the table during it.  Those files are read back and
compared with the input as multisets (``exceptAll`` both ways), which is a
distributed comparison of every value, NULLs included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class EmptyTableError(RuntimeError):
    """The target table holds no rows after the append."""


class RoundTripError(RuntimeError):
    """The rows read back differ from the rows written."""


def _files(spark, path: str) -> set[str]:
    try:
        return set(spark.read.parquet(path).inputFiles())
    except AnalysisException:
        return set()


def ensure_table(df: DataFrame, path: str) -> None:
    """Create an empty Parquet table with ``df``'s schema at ``path`` if none exists."""
    spark = df.sparkSession
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        df.limit(0).write.mode("ignore").parquet(path)


def append_and_verify(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` and check it; one row ``(row_count, ready)``.

    Raises :class:`RoundTripError` when the appended rows differ from ``df``
    and :class:`EmptyTableError` when the table is empty afterwards.
    """
    spark = df.sparkSession
    ensure_table(df, path)
    before = _files(spark, path)
    df.write.mode("append").parquet(path)
    added = sorted(_files(spark, path) - before)
    if added:
        back = spark.read.schema(df.schema).parquet(*added)
        mismatch = back.exceptAll(df).limit(1).count() + df.exceptAll(back).limit(1).count()
    else:
        mismatch = df.limit(1).count()
    if mismatch:
        raise RoundTripError(f"rows read back from {path} differ from the rows appended")
    row_count = spark.read.parquet(path).count()
    if row_count == 0:
        raise EmptyTableError(f"table {path} is empty")
    return spark.createDataFrame([(row_count, row_count > 0)], "row_count bigint, ready boolean")
