"""A table of daily site traffic that runs keep current, late events included.

Each run takes the events that arrived since the last one.  They are stored by day, and an
index keeps every visitor's first day.  Together these tell which days a run changes: those
of its new events, the day after where a session may now run past midnight, and the days
on which visitors were new until an earlier event of theirs turned up.  Only these days are
restated; the table is the same however the events are split into runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.plans.sessions import ELAPSED, session_marks
from martkit.session import configure
from martkit.sources.sinks import latest_version, read_version, write_version
from martkit.streaming.common import touched
from martkit.streaming.events import EVENTS, read_stored, store_new_events

DAY_S = 86_400
FIRST_DAYS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("day", T.LongType()),
    T.StructField("day_before", T.LongType()),
    T.StructField("batch", T.LongType()),
])
TRAFFIC = "day date, events bigint, visitors bigint, new_visitors bigint, sessions bigint"


def _moved_first_days(new: DataFrame, index: str, run: int) -> DataFrame:
    """Store the visitors whose first day is earlier than known, with the day it was before."""
    spark = new.sparkSession
    known = read_stored(spark, index, FIRST_DAYS).filter(F.col("batch") < run)
    known = known.groupBy("user_id").agg(F.min("day").alias("day_before"))
    first = new.groupBy("user_id").agg(F.min("day").alias("day")).join(known, "user_id", "left")
    moved = first.filter("day_before is null or day < day_before").select("user_id", "day", "day_before")
    path = f"{index}/batch={run}"
    moved.write.mode("overwrite").parquet(path)
    return spark.read.schema(T.StructType(FIRST_DAYS.fields[:-1])).parquet(path)


def publish_daily_traffic(arrived: DataFrame, target: str, state: str, gap_s: int = 300) -> DataFrame:
    """Add the ``arrived`` events to the traffic table at ``target`` and return it.

    The table has one row per UTC day with events: ``events``, distinct ``visitors``,
    ``new_visitors`` (whose first event of all falls on the day) and ``sessions`` that
    start on it.  A run that changes something writes a new version of the table; events
    seen before change nothing.  ``state`` is a folder that belongs to this table alone.
    After a run that stopped part-way, give the next one the same events again.
    """
    spark = configure(arrived.sparkSession)
    run = latest_version(spark, target) + 1
    stored = f"{state.rstrip('/')}/events"
    store_new_events(arrived, stored, run)
    new = read_stored(spark, stored, EVENTS, f"day=*/batch={run}")  # a stopped run may have left some
    moved = _moved_first_days(new, f"{state.rstrip('/')}/first_days", run)
    ends = F.explode(F.array("day", F.floor((F.col("epoch_s") + gap_s) / DAY_S)))
    changed = new.select(ends.alias("day")).union(moved.select("day_before").filter("day_before is not null"))
    days = touched(changed, "day")
    before = read_version(spark, target, run - 1)
    if before is None:
        before = spark.createDataFrame([], TRAFFIC)
    if not days:
        return before

    # A session that began the day before shows in that day's last events.
    near = sorted({*days, *(day - 1 for day in days)})
    events = read_stored(spark, stored, EVENTS, f"day={{{','.join(map(str, near))}}}/batch=*")
    events = events.filter(F.col("day").isin(days) | (F.pmod("epoch_s", F.lit(DAY_S)) >= DAY_S - gap_s))
    marked = session_marks(events, gap_s, ELAPSED, keep=("day",)).filter(F.col("day").isin(days))
    # By visitor first, so that one with many events does not weigh on a day's task.
    per_visitor = marked.groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("is_start").alias("sessions")
    )
    counted = per_visitor.groupBy("day").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("visitors"), F.sum("sessions").alias("sessions")
    )
    gained = moved.select("day", F.lit(1).alias("n")).union(moved.select("day_before", F.lit(-1)))
    gained = gained.groupBy("day").agg(F.sum("n").alias("gained"))
    as_date = F.date_from_unix_date(F.col("day").cast("int"))
    restated = counted.join(gained, "day", "left").withColumn("day", as_date)
    was_new = before.select("day", F.col("new_visitors").alias("was_new"))
    restated = restated.join(was_new, "day", "left").select(
        "day", "events", "visitors",
        (F.coalesce("was_new", F.lit(0)) + F.coalesce("gained", F.lit(0))).cast("long").alias("new_visitors"),
        "sessions",
    )
    return write_version(before.join(restated, "day", "left_anti").unionByName(restated), target, run)
