"""A table stored as buckets with versions, for incremental writers.

Layout: ``<root>/_bucket=<k>/version=<v>/part-*.parquet``.  A bucket's current
contents are its highest version.  A writer that handles batch ``b`` reads
the current versions *below* ``b`` of the buckets it touches and writes
version ``b`` of exactly those buckets, with a dynamic partition overwrite.
Re-running batch ``b`` (after a failure or a replay) therefore reads the same
inputs and rewrites the same version: the table ends up the same.  Buckets a
batch does not touch are neither read nor written, so the work per batch
follows the size of the change, not of the table.

Versions are found from the table's file listing, which reads no data files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BUCKET = "_bucket"
VERSION = "version"


MARKER = "_marker"


class BucketedTable:
    """Versioned, bucketed Parquet table at ``root`` holding rows of ``schema``.

    Every write of a bucket version also stores one marker row for that
    bucket, so a bucket that a batch empties still gets its version.  The
    version map is listed once per object and kept up to date by its writes.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.stored = T.StructType([*schema.fields, T.StructField(MARKER, T.BooleanType())])
        self._versions: dict[int, set[int]] | None = None

    # -- listing -------------------------------------------------------------

    def versions(self) -> dict[int, list[int]]:
        """Bucket number to its sorted committed versions, from the file listing alone."""
        if self._versions is None:
            try:
                files = self.spark.read.schema(self.stored).parquet(self.root).inputFiles()
            except AnalysisException:
                files = []
            found: dict[int, set[int]] = {}
            for f in files:
                parts = dict(
                    seg.split("=", 1) for seg in f.split("/") if seg.startswith((f"{BUCKET}=", f"{VERSION}="))
                )
                if BUCKET in parts and VERSION in parts:
                    found.setdefault(int(parts[BUCKET]), set()).add(int(parts[VERSION]))
            self._versions = found
        return {k: sorted(v) for k, v in self._versions.items()}

    def current(self, before: int | None = None) -> dict[int, int]:
        """Bucket number to its current version (the highest one below ``before``)."""
        out = {}
        for bucket, vs in self.versions().items():
            usable = [v for v in vs if before is None or v < before]
            if usable:
                out[bucket] = usable[-1]
        return out

    def holding(self, version: int) -> list[int]:
        """The buckets that have ``version``, as a stopped writer may have left them."""
        return [bucket for bucket, vs in self.versions().items() if version in vs]

    # -- reading -------------------------------------------------------------

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self, before: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """Current rows of ``buckets`` (all by default), as of versions below ``before``."""
        current = self.current(before)
        wanted = current if buckets is None else {b: current[b] for b in buckets if b in current}
        if not wanted:
            return self.empty()
        paths = [f"{self.root}/{BUCKET}={b}/{VERSION}={v}" for b, v in sorted(wanted.items())]
        rows = self.spark.read.schema(self.stored).parquet(*paths)
        return rows.filter(~F.col(MARKER)).drop(MARKER)

    # -- writing -------------------------------------------------------------

    def write(self, df: DataFrame, bucket: F.Column, version: int, buckets: Iterable[int]) -> None:
        """Write ``df`` as version ``version`` of ``buckets``; ``bucket`` computes each row's bucket.

        Rows outside ``buckets`` are not written; every listed bucket gets the
        version, even when no row falls into it.
        """
        buckets = sorted(set(buckets))
        if not buckets:
            return
        rows = (
            df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            .withColumn(BUCKET, bucket)
            .filter(F.col(BUCKET).isin(*buckets))
            .withColumn(MARKER, F.lit(False))
        )
        markers = self.spark.createDataFrame([(b,) for b in buckets], f"{BUCKET} int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields],
            F.col(BUCKET), F.lit(True).alias(MARKER),
        )
        found, self._versions = self.versions(), None  # listed anew if the write fails
        (
            rows.unionByName(markers)
            .withColumn(VERSION, F.lit(version))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET, VERSION)
            .parquet(self.root)
        )
        self._versions = {b: set(vs) for b, vs in found.items()}
        for b in buckets:
            self._versions.setdefault(b, set()).add(version)
