"""Keep the corrected visitor mart current with incremental runs.

Each run takes the events received since the previous run and the current
accounts, and recomputes only the mart rows that can have changed:

* accounts whose visitor has newly received events, those of the last run's final
  instant among them, as more rows can land with the same stamp (late events included:
  the visitor's features are recomputed from all of their events received so
  far, so a late event lands in the right session and day part);
* accounts that are new or whose row differs from the previous run's
  snapshot (compared by a hash of the row);
* accounts that disappeared, whose rows are removed.

The mart is a :class:`~martkit.sources.buckets.BucketedTable` keyed by a hash
of ``account_id``; a run reads and rewrites only the buckets of affected
accounts, as version ``run``.  The run number and the last ``received_at``
processed are kept in a small state table written last.  Readers see finished
runs only.  After a run that stopped part-way, the next one has its number and
also rewrites every bucket that it left.  A repeated run with nothing new leaves
the mart unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.plans.mart import AS_OF, mart_rows, visitor_features
from martkit.plans.sessions import ELAPSED
from martkit.sources.buckets import BucketedTable
from martkit.streaming.common import touched

MART = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("favorite_topic", T.StringType()),
    T.StructField("favorite_day_part", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("span_days", T.IntegerType()),
    T.StructField("visits", T.LongType()),
    T.StructField("mean_session_s", T.LongType()),
    T.StructField("mean_actions", T.LongType()),
])

SNAPSHOT = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("_row_hash", T.LongType()),
])

STATE = T.StructType([
    T.StructField("run", T.LongType()),
    T.StructField("received_through", T.TimestampType()),
])


class MartRefresher:
    """The mart, the account snapshot and the run state under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, as_of: dt.date = AS_OF):
        self.spark = spark
        self.buckets = buckets
        self.as_of = as_of
        self.mart = BucketedTable(spark, f"{root}/mart", MART)
        self.snapshot = BucketedTable(spark, f"{root}/accounts", SNAPSHOT)
        self.state = BucketedTable(spark, f"{root}/state", STATE)

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("account_id"), F.lit(self.buckets)).cast("int")

    def last_run(self) -> tuple[int, dt.datetime | None]:
        """Number of the last completed run (0 if none) and its ``received_through``."""
        row = self.state.read().first()
        return (0, None) if row is None else (row["run"], row["received_through"])

    def result(self) -> DataFrame:
        """The mart as of the last completed run."""
        return self.mart.read(before=self.last_run()[0] + 1)

    def run(self, accounts: DataFrame, events: DataFrame, until: dt.datetime | None = None) -> DataFrame:
        """One run over events received up to ``until`` (by default, all of them)."""
        done, since = self.last_run()
        run = done + 1
        if until is None:
            until = events.agg(F.max("received_at")).first()[0]
        received = events.filter(F.col("received_at") <= F.lit(until)) if until is not None else events
        arrived = received if since is None else received.filter(F.col("received_at") >= F.lit(since))

        now = accounts.select(
            "account_id", "user_id", F.xxhash64(*[F.col(c) for c in accounts.columns]).alias("_row_hash")
        )
        before = self.snapshot.read(before=run)
        changed = now.join(before, ["account_id", "_row_hash"], "left_anti").select("account_id")
        removed = before.join(now, "account_id", "left_anti").select("account_id")
        active_users = arrived.select("user_id").distinct()
        of_active = now.join(active_users, "user_id", "left_semi").select("account_id")
        affected = changed.unionByName(removed).unionByName(of_active).distinct().withColumn("_b", self.bucket())
        hit = sorted({*touched(affected, "_b"), *self.mart.holding(run)})
        moved = changed.unionByName(removed).withColumn("_b", self.bucket())
        snap_hit = sorted({*touched(moved, "_b"), *self.snapshot.holding(run)})

        if hit:
            current = accounts.join(affected.select("account_id"), "account_id", "left_semi")
            users = current.select("user_id").distinct()
            history = received.join(users, "user_id", "left_semi")
            fresh = mart_rows(current, visitor_features(history, ELAPSED), self.as_of)
            kept = self.mart.read(before=run, buckets=hit).join(affected.select("account_id"), "account_id", "left_anti")
            self.mart.write(kept.unionByName(fresh), self.bucket(), run, hit)
        if snap_hit:
            self.snapshot.write(now, self.bucket(), run, snap_hit)
        state = self.spark.createDataFrame([(run, until)], STATE)
        self.state.write(state, F.lit(0), run, [0])
        return self.result()


def refresh_in_steps(refresher: MartRefresher, accounts: DataFrame, events: DataFrame, steps: int = 3) -> DataFrame:
    """Catch the mart up in ``steps`` runs at quantiles of ``received_at``."""
    t = events.select(F.unix_micros("received_at").alias("_t"))
    probs = [i / steps for i in range(1, steps)]
    cuts = sorted(set(int(v) for v in t.approxQuantile("_t", probs, 0.001)))
    for micros in cuts:
        refresher.run(accounts, events, dt.datetime.fromtimestamp(micros / 1e6, dt.timezone.utc))
    return refresher.run(accounts, events, None)
