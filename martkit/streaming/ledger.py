"""Incremental ledger load with a running balance carried across batches.

Entries are stored in ranges of ``seq`` (``floor(seq / width)``), each with the sums of
its own range up to it.  The totals of the ranges are kept apart and are added on reading.
A batch drops entries that are already stored (replays), and rewrites the ranges of its
new entries as version ``batch_id``.  So an entry that is loaded late restates one range;
the balances of all later entries follow from its total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.session import configure
from martkit.sources.buckets import BucketedTable
from martkit.sources.tables import LEDGER_ENTRIES
from martkit.streaming.common import file_stream, run_available, touched

ROWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ledger_id", T.LongType()),
    T.StructField("col1", T.IntegerType()),
    T.StructField("col2", T.IntegerType()),
    T.StructField("s1", T.LongType()),
    T.StructField("c1", T.LongType()),
    T.StructField("s2", T.LongType()),
    T.StructField("c2", T.LongType()),
])

TOTALS = T.StructType([
    T.StructField("range_no", T.LongType()),
    T.StructField("s1", T.LongType()),
    T.StructField("c1", T.LongType()),
    T.StructField("s2", T.LongType()),
    T.StructField("c2", T.LongType()),
])

SUMS = ("s1", "c1", "s2", "c2")  # sum and number of non-NULL values of both columns


class LedgerTable:
    """Running-balance table under ``root``: entries, and the totals of their ranges."""

    def __init__(self, spark: SparkSession, root: str, width: int = 100_000):
        self.spark = spark
        self.width = width
        self.rows = BucketedTable(spark, f"{root}/rows", ROWS)
        self.totals = BucketedTable(spark, f"{root}/totals", TOTALS)

    def range_of(self, seq: F.Column) -> F.Column:
        return F.floor(seq / F.lit(self.width)).cast("int")

    def result(self) -> DataFrame:
        """The table: ``seq, ledger_id, col1, col2, balance``."""
        earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
        carried = self.totals.read().select(
            "range_no", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in SUMS]
        )
        rows = self.rows.read().withColumn("range_no", self.range_of(F.col("seq")).cast("long"))
        s1, c1, s2, c2 = (F.col(c) + F.col(f"{c}_before") for c in SUMS)
        balance = F.when((c1 > 0) & (c2 > 0), s1 - s2).cast("long").alias("balance")
        return rows.join(carried, "range_no").select("seq", "ledger_id", "col1", "col2", balance)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add one batch of entries (``seq, ledger_id, col1, col2``) as version ``batch_id``."""
        entries = batch.select("seq", "ledger_id", "col1", "col2").dropDuplicates(["seq"])
        entries = entries.withColumn("_range", self.range_of(F.col("seq")))
        stored = self.rows.read(before=batch_id, buckets=touched(entries, "_range")).select("seq")
        new = entries.join(stored, "seq", "left_anti")
        affected = touched(new, "_range")
        if not affected:
            return
        old = self.rows.read(before=batch_id, buckets=affected).select("seq", "ledger_id", "col1", "col2")
        rows = old.unionByName(new.drop("_range")).withColumn("_range", self.range_of(F.col("seq")))
        upto = Window.partitionBy("_range").orderBy("seq")  # at most ``width`` entries
        values = (F.coalesce(F.sum("col1").over(upto), F.lit(0)), F.count("col1").over(upto),
                  F.coalesce(F.sum("col2").over(upto), F.lit(0)), F.count("col2").over(upto))
        summed = rows.select("*", *[v.cast("long").alias(c) for c, v in zip(SUMS, values)])
        self.rows.write(summed, self.range_of(F.col("seq")), batch_id, affected)
        last = self.rows.read(before=batch_id + 1, buckets=affected)
        range_no = self.range_of(F.col("seq")).cast("long").alias("range_no")
        totals = last.groupBy(range_no).agg(*[F.max_by(c, "seq").alias(c) for c in SUMS])
        self.totals.write(totals, F.col("range_no").cast("int"), batch_id, affected)


def incremental_ledger_load(
    spark: SparkSession,
    source: str,
    output_root: str,
    checkpoint: str,
    width: int = 100_000,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load every entry file available under ``source`` and return the balance table."""
    configure(spark)
    table = LedgerTable(spark, output_root, width)
    stream = file_stream(spark, source, LEDGER_ENTRIES, max_files_per_trigger)
    run_available(stream, table.apply, checkpoint)
    return table.result()
