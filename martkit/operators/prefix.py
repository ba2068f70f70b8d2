"""Running sums and session marks over ordered rows, without one task per group.

A window partitioned only by a group key sends every row of a group to one
task, and a window with no partition key sends the whole table to one task.
Both break down when one group (a hot visitor, a long ledger) or the whole
table is large.  The operators here cut the order key into ranges ("buckets")
whose bounds are approximate quantiles of the key, computed once, so every
branch of the plan agrees on them:

1. rows are shuffled by ``(group, bucket)`` and the window runs inside each
   bucket;
2. a small table with one row per ``(group, bucket)`` carries each bucket's
   totals; a window over that table (at most ``buckets`` rows per group) turns
   them into the offsets of the earlier buckets;
3. the offsets are joined back on ``(group, bucket)``; the rows are already
   partitioned that way, so only the small table moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from martkit.session import checkpoint_root, shuffle_partitions

BUCKET = "_bucket"


# Rows per range bucket the automatic sizing aims at: a (group, bucket) slice
# of a hot group then stays within one task's memory whatever the table size.
TARGET_ROWS_PER_BUCKET = 1_000_000
# Rows that one task sorts.  They take some hundred bytes each in memory however small they
# are on disk, so shuffles of whole tables are cut by rows; Spark would join small partitions
# until they have a set size on disk, which can be millions of rows.
ROWS_PER_TASK = 500_000
# Only groups with more than this part of a task's rows are cut into ranges.  With small groups
# cut as well, there would be almost as many (group, range) pairs as rows.
LARGE_GROUP = 0.1
# Bounds written into a plan; where more ranges are needed, each of these is cut again.
MAX_PLAN_BOUNDS = 512


def bucket_of(value: Column, bounds: Sequence[float]) -> Column:
    """Index of the range holding ``value``: the number of bounds <= value.

    Built as a balanced tree of comparisons, so each row makes about
    log2(len(bounds)) of them.  NULL values fall into bucket 0.
    """

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value >= F.lit(bounds[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))

    return build(0, len(bounds))


def _cuts(ranges: int) -> list[float]:
    return [i / ranges for i in range(1, ranges)] or [0.5]


def _cut_again(df: DataFrame, column: str, ranges: int) -> DataFrame:
    """Cut every bucket of ``df`` into ``ranges`` by quantiles of its own.

    The bounds are a small table, one array a bucket, that is checkpointed, so that
    every branch of a plan agrees on them, and broadcast: its size is bounded by the
    square of ``MAX_PLAN_BOUNDS``.
    """
    checkpoint_root(df.sparkSession)
    bounds = df.groupBy(BUCKET).agg(F.percentile_approx(column, _cuts(ranges), 4 * ranges).alias("_bounds"))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(ranges.bit_length()))])
    place = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(
            (at + step <= F.size("_bounds")) & (F.col(column) >= F.get("_bounds", at + step - 1)), at + step
        ).otherwise(at),
    )
    found = df.join(F.broadcast(bounds.checkpoint()), BUCKET)
    return found.withColumn(BUCKET, F.col(BUCKET) * ranges + place).select(df.columns)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks to spread so many ``rows`` over: one per ``ROWS_PER_TASK``, and one per core at least."""
    return max(spark.sparkContext.defaultParallelism, -(-int(rows) // ROWS_PER_TASK))


def add_buckets(
    df: DataFrame, column: str, buckets: int | None = None, target_rows: int | None = None
) -> DataFrame:
    """Add the ``_bucket`` column; see :func:`add_counted_buckets`."""
    return add_counted_buckets(df, column, buckets, target_rows)[0]


def add_group_buckets(df: DataFrame, column: str, group: str, buckets: int | None = None) -> tuple[DataFrame, int]:
    """:func:`add_counted_buckets` for use within ``group``: groups of few rows stay in bucket 0.

    With ``buckets`` given, every group is cut.  The large groups are written into the plan;
    there are at most ``1 / LARGE_GROUP`` per task.
    """
    if buckets is not None:
        return add_counted_buckets(df, column, buckets)
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    large = F.collect_list(F.when(F.col("n") > LARGE_GROUP * ROWS_PER_TASK, F.col(group)))
    rows, groups, largest = sizes.agg(F.sum("n"), large, F.max_by(group, "n")).first()
    if largest is None:
        return add_counted_buckets(df, column)
    # The largest group is always cut: Spark would leave a constant range out of some keys and
    # then shuffle the rows again.
    groups = groups or [largest]
    # Rows without a key do not count for the bounds and fall into bucket 0.
    keyed = df.withColumn("_key", F.when(F.col(group).isin(groups), F.col(column)))
    bucketed, tasks = add_counted_buckets(keyed, "_key")
    return bucketed.drop("_key"), tasks


def add_counted_buckets(
    df: DataFrame, column: str, buckets: int | None = None, target_rows: int | None = None
) -> tuple[DataFrame, int]:
    """Add the ``_bucket`` column: the order-preserving range of numeric ``column``.

    The bounds are quantiles of ``column``, so the ranges hold about as many rows
    each however its values are spread.  Without ``buckets`` there are as many
    ranges as the session's shuffle width, or one per ``target_rows`` if that is
    more.  Up to ``MAX_PLAN_BOUNDS`` bounds are written into the plan as constants;
    more ranges are found in two steps, so a plan does not grow with the table.  Returns
    the number of tasks that suits the rows as well.
    """

    def measured(ranges: int) -> Row:
        cuts = _cuts(min(ranges, MAX_PLAN_BOUNDS))
        return df.agg(
            F.count(F.lit(1)).alias("rows"), F.count(column).alias("n"),
            F.percentile_approx(column, cuts, 4 * len(cuts) + 4).alias("qs"),
        ).first()

    planned = buckets or max(1, shuffle_partitions(df.sparkSession))
    stats = measured(planned)
    wanted = -(-int(stats["n"]) // (target_rows or TARGET_ROWS_PER_BUCKET))
    if buckets is None and wanted > planned:
        if planned < MAX_PLAN_BOUNDS:
            stats = measured(wanted)
        planned = wanted
    tasks = tasks_for(df.sparkSession, stats["rows"])
    if not stats["n"] or planned <= 1:
        return df.withColumn(BUCKET, F.lit(0)), tasks
    ranged = df.withColumn(BUCKET, bucket_of(F.col(column), sorted(set(stats["qs"]))))
    again = min(-(-planned // MAX_PLAN_BOUNDS), MAX_PLAN_BOUNDS)
    return (_cut_again(ranged, column, again) if again > 1 else ranged), tasks


def with_next(
    df: DataFrame, key: str, ties: Sequence[str], value: str, group: Sequence[str], next_col: str
) -> DataFrame:
    """Add ``next_col``: ``value`` of the following row in ``(key, *ties)`` order within ``group``.

    ``key`` must be numeric, ``(key, *ties)`` unique within a group, and group columns
    not NULL.  The last row of a range gets the first one of the group's next range, so a
    large group is spread over many tasks.  Ranges that :func:`add_buckets` has already
    added for ``key`` are used as they are, and are dropped.
    """
    bucketed = df if BUCKET in df.columns else add_buckets(df, key)
    part = [*group, BUCKET]
    row = F.struct(key, *ties, F.col(value).alias("_value"))
    inner = bucketed.withColumn("_next", F.lead(row).over(Window.partitionBy(*part).orderBy(key, *ties)))
    firsts = bucketed.groupBy(*part).agg(F.min(row).alias("_first"))
    later = F.lead("_first").over(Window.partitionBy(*group).orderBy(BUCKET)).alias("_later")
    out = inner.join(firsts.select(*part, later), part)
    following = F.coalesce("_next", "_later").getField("_value")
    return out.withColumn(next_col, following).drop("_next", "_later", BUCKET)


def running_sums(
    df: DataFrame,
    key: str,
    ties: Sequence[str],
    values: Sequence[str],
    group: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add, for every column in ``values``, ``<c>_sum`` and ``<c>_count``: the
    sum and number of non-NULL values over the rows up to and including this
    one, ordered by ``key`` then ``ties`` within each ``group``.

    ``key`` must be numeric; ``(key, *ties)`` must be unique within a group.
    Ranges that :func:`add_buckets` has already added for ``key`` are used as they are.
    """
    order = [F.col(key), *[F.col(t) for t in ties]]
    bucketed = df if BUCKET in df.columns else add_buckets(df, key, buckets)
    part = [*group, BUCKET]
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inner = bucketed
    for c in values:
        inner = inner.withColumn(f"_in_sum_{c}", F.sum(c).over(upto)).withColumn(
            f"_in_cnt_{c}", F.count(c).over(upto)
        )
    totals = bucketed.groupBy(*part).agg(
        *[F.sum(c).alias(f"_t_sum_{c}") for c in values],
        *[F.count(c).alias(f"_t_cnt_{c}") for c in values],
    )
    earlier = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        *[F.coalesce(F.sum(f"_t_sum_{c}").over(earlier), F.lit(0)).alias(f"_o_sum_{c}") for c in values],
        *[F.coalesce(F.sum(f"_t_cnt_{c}").over(earlier), F.lit(0)).alias(f"_o_cnt_{c}") for c in values],
    )
    if not group:
        offsets = F.broadcast(offsets)  # one row per bucket: bounded by ``buckets``
    out = inner.join(offsets, part, "inner")
    for c in values:
        out = out.withColumn(
            f"{c}_sum", F.col(f"_o_sum_{c}") + F.coalesce(F.col(f"_in_sum_{c}"), F.lit(0))
        ).withColumn(f"{c}_count", F.col(f"_o_cnt_{c}") + F.col(f"_in_cnt_{c}"))
    drop = [BUCKET] + [f"_{p}_{c}" for c in values for p in ("in_sum", "in_cnt", "o_sum", "o_cnt")]
    return out.drop(*drop)


def running_positions(
    df: DataFrame,
    key: str,
    ties: Sequence[str],
    group: Sequence[str] = (),
    position_col: str = "position",
    buckets: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row in ``(key, *ties)`` order within ``group``."""
    with_one = df.withColumn("_one", F.lit(1))
    out = running_sums(with_one, key, ties, ["_one"], group, buckets)
    return out.withColumn(position_col, F.col("_one_count").cast("long")).drop(
        "_one", "_one_sum", "_one_count"
    )


def islands(
    df: DataFrame,
    group: Sequence[str],
    start: str,
    end: str,
    ties: Sequence[str],
    gap: int,
    island_col: str = "island",
    buckets: int | None = None,
) -> DataFrame:
    """Number the islands of intervals ``[start, end]`` within each group.

    In ``(start, end, *ties)`` order, an interval opens a new island when its
    start is more than ``gap`` after the greatest end seen so far in the
    group; otherwise it joins the current one.  ``(start, end, *ties)`` must
    be unique within a group.  The greatest earlier end is a running maximum
    computed per range bucket of ``start`` and carried across buckets from a
    table with one row per (group, bucket); the island number is a running
    count of openings from :func:`running_sums`.
    """
    order = [F.col(start), F.col(end), *[F.col(t) for t in ties]]
    part = [*group, BUCKET]
    if len(group) == 1:
        ranged, tasks = add_group_buckets(df, start, group[0], buckets)
    else:
        ranged, tasks = add_counted_buckets(df, start, buckets)
    bucketed = ranged.repartition(tasks, *part)
    before = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = bucketed.withColumn("_max_in", F.max(end).over(before))
    per = inner.groupBy(*part).agg(F.max(end).alias("_bucket_max"))
    earlier = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(*part, F.max("_bucket_max").over(earlier).alias("_carry"))
    if not group:
        carry = F.broadcast(carry)  # one row per bucket: bounded by ``buckets``
    prev_max = F.greatest(F.col("_max_in"), F.col("_carry"))
    opens = (prev_max.isNull() | (F.col(start) > prev_max + F.lit(gap))).cast("long")
    marked = inner.join(carry, part, "inner").withColumn("_opens", opens).drop("_max_in", "_carry")
    counted = running_sums(marked, start, [end, *ties], ["_opens"], group, buckets)
    return counted.withColumn(island_col, F.col("_opens_sum")).drop("_opens", "_opens_sum", "_opens_count")
