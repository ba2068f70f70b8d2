"""Event-feed streams: visit counts, day-part counts and sessions.

The feed is read as a stream of Parquet files.  Copies of an event may arrive in
any later batch.  They carry the event's own time, so a batch is compared only
with the stored events of the days it covers, and no state outlives a batch.

A batch adds to a result and rewrites nothing: its new events are stored under
``events/day=<d>/batch=<b>``, and what they come to (counts, or sessions of their
own) under ``additions/batch=<b>``.  Reading a result sums the counts, or joins the
sessions that are close enough.  Older additions are merged now and then.  A replayed
batch overwrites what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from martkit.functions.clicks import day_part, event_time
from martkit.operators.prefix import islands
from martkit.operators.ranking import top_k_per_group
from martkit.plans.sessions import session_rows
from martkit.session import configure
from martkit.sources.sinks import latest_version, read_version, write_version
from martkit.sources.tables import WEB_EVENTS
from martkit.streaming.common import file_stream, run_available, touched

# Batches whose additions are merged into one table.
MERGE_EVERY = 32
BATCH = T.StructField("batch", T.LongType())
EVENTS = T.StructType([
    *[WEB_EVENTS[c] for c in ("event_id", "user_id", "epoch_s", "action")], T.StructField("day", T.LongType()), BATCH
])
VISITS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("visits", T.LongType()), BATCH])
DAY_PARTS = T.StructType([T.StructField("day_part", T.StringType()), T.StructField("events", T.LongType()), BATCH])
SESSIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("session_start", T.LongType()),
    T.StructField("session_end", T.LongType()),
    T.StructField("events", T.LongType()),
    BATCH,
])

PAGE_VISITORS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    *[WEB_EVENTS[c] for c in ("page_id", "user_id")],
    T.StructField("day", T.LongType()),
    BATCH,
])
TRENDING = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("page_id", T.IntegerType()),
    T.StructField("visitors", T.LongType()),
])


def read_stored(spark: SparkSession, root: str, schema: T.StructType, folders: str = "") -> DataFrame:
    """Rows of the table at ``root``, or of the ``folders`` pattern in it; none if nothing is there."""
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/{folders}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _in_days(days: Iterable[int], batch: str = "*") -> str:
    return f"day={{{','.join(map(str, days))}}}/batch={batch}"


def store_new_rows(rows: DataFrame, key: Sequence[str], root: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Store the ``rows`` whose ``key`` no earlier batch held on their ``day``, and return them read back."""
    spark = rows.sparkSession
    days = touched(rows, "day")
    earlier = read_stored(spark, root, schema, _in_days(days)).filter(F.col("batch") < batch_id)
    seen = earlier.select(*[F.col(c).alias(f"_{c}") for c in key])
    alike = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))
    new = rows.dropDuplicates(list(key)).join(seen, alike, "left_anti")
    (
        new.withColumn("batch", F.lit(batch_id))
        .select(schema.fieldNames())
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch")
        .parquet(root)
    )
    return read_stored(spark, root, schema, _in_days(days, str(batch_id)))


def store_new_events(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Store the events of ``batch`` that no earlier batch held, and return them read back.

    Events without a time are kept with those of day 0.
    """
    day = F.coalesce(F.floor(F.col("epoch_s") / 86_400), F.lit(0)).cast("long")
    return store_new_rows(batch.withColumn("day", day), ["event_id"], root, batch_id, EVENTS)


def _additions(
    spark: SparkSession, source: str, output_root: str, checkpoint: str, max_files_per_trigger: int | None,
    schema: T.StructType, reduced: Callable[[DataFrame], DataFrame], merged: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Process what has landed; what the ``reduced`` new events of all batches come to when ``merged``.

    After every ``MERGE_EVERY`` batches their additions are merged into one version, so
    reading the result never takes more folders than that.
    """
    configure(spark)
    root = output_root.rstrip("/")

    def current(merges: int) -> DataFrame:
        """All additions: those of so many merges in one table, later ones batch by batch."""
        later = read_stored(spark, f"{root}/additions", schema).filter(F.col("batch") >= merges * MERGE_EVERY)
        earlier = read_version(spark, f"{root}/merged", merges)
        return later if earlier is None else later.unionByName(earlier.select(schema.fieldNames()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = store_new_events(batch, f"{root}/events", batch_id)
        reduced(new).write.mode("overwrite").parquet(f"{root}/additions/batch={batch_id}")
        merges, left = divmod(batch_id + 1, MERGE_EVERY)
        if not left:
            upto = current(merges - 1).filter(F.col("batch") <= batch_id)
            write_version(merged(upto).withColumn("batch", F.lit(batch_id).cast("long")), f"{root}/merged", merges)

    run_available(file_stream(spark, source, WEB_EVENTS, max_files_per_trigger), handle, checkpoint)
    return merged(current(latest_version(spark, f"{root}/merged")))


def stream_visit_counts(
    spark: SparkSession, source: str, output_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep ``(user_id, visits)`` current: distinct events whose action is exactly ``visit``."""

    def visits(new: DataFrame) -> DataFrame:
        return new.filter(F.col("action") == "visit").groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))

    def summed(added: DataFrame) -> DataFrame:
        return added.groupBy("user_id").agg(F.sum("visits").alias("visits"))

    return _additions(spark, source, output_root, checkpoint, max_files_per_trigger, VISITS, visits, summed)


def stream_day_part_activity(
    spark: SparkSession, source: str, output_root: str, checkpoint: str,
    hours: int = 4, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep distinct events per day part (UTC, pooled over dates) current."""

    def activity(new: DataFrame) -> DataFrame:
        part = day_part(event_time(F.col("epoch_s")), hours).alias("day_part")
        return new.groupBy(part).agg(F.count(F.lit(1)).alias("events"))

    def summed(added: DataFrame) -> DataFrame:
        return added.groupBy("day_part").agg(F.sum("events").alias("events"))

    return _additions(spark, source, output_root, checkpoint, max_files_per_trigger, DAY_PARTS, activity, summed)


def merge_sessions(parts: DataFrame, tie: str, gap_s: int = 300) -> DataFrame:
    """Join the sessions of a visitor that lie at most ``gap_s`` seconds apart or overlap.

    ``parts`` has ``user_id, session_start, session_end, events``; a single event is a
    session that starts and ends with it.  ``tie`` tells parts with equal times apart.
    Parts can be merged in any order and grouping: a late event can extend a session,
    join two sessions, or open one of its own.
    """
    numbered = islands(parts, ["user_id"], "session_start", "session_end", [tie], gap_s, "_island")
    return numbered.groupBy("user_id", "_island").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").cast("long").alias("events"),
    ).drop("_island")


def stream_sessions(
    spark: SparkSession, source: str, output_root: str, checkpoint: str,
    gap_s: int = 300, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep elapsed-time sessions (``user_id, session_start, session_end, events``) current."""

    def own_sessions(new: DataFrame) -> DataFrame:
        return session_rows(new, gap_s)

    def joined(added: DataFrame) -> DataFrame:
        return merge_sessions(added, "batch", gap_s)

    return _additions(spark, source, output_root, checkpoint, max_files_per_trigger, SESSIONS, own_sessions, joined)


def stream_trending_pages(
    spark: SparkSession, source: str, output_root: str, checkpoint: str,
    hours: int = 4, k: int = 5, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the ``k`` pages with most distinct visitors of every window current.

    Windows are ``hours`` long and start at midnight UTC.  A batch stores only visitors
    that a page did not have in the window yet, so late and repeated rows count once, and
    then ranks the days it touched anew: ``trending/day=<d>`` is the table to read.
    Returns ``window_start, rank, page_id, visitors``.
    """
    configure(spark)
    root = output_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = F.col("epoch_s") - F.pmod(F.pmod("epoch_s", F.lit(86_400)), F.lit(hours * 3600))
        read = batch.filter("page_id is not null").select(
            F.timestamp_seconds(start).alias("window_start"), "page_id", "user_id",
            F.floor(F.col("epoch_s") / 86_400).cast("long").alias("day"),
        )
        visitors = f"{root}/page_visitors"
        days = touched(store_new_rows(read, ["window_start", "page_id", "user_id"], visitors, batch_id, PAGE_VISITORS), "day")
        if not days:
            return
        stored = read_stored(spark, visitors, PAGE_VISITORS, _in_days(days)).filter(F.col("batch") <= batch_id)
        counted = stored.groupBy("day", "window_start", "page_id").agg(F.count(F.lit(1)).alias("visitors"))
        ranked = top_k_per_group(counted, ["day", "window_start"], [F.desc("visitors"), F.asc("page_id")], k)
        (
            ranked.select(*TRENDING.fieldNames(), "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(f"{root}/trending")
        )

    run_available(file_stream(spark, source, WEB_EVENTS, max_files_per_trigger), handle, checkpoint)
    return read_stored(spark, f"{root}/trending", TRENDING).select(TRENDING.fieldNames())
