"""Sessions per visitor.

Two rules decide where a session starts, each event compared with the
visitor's previous event in ``(epoch_s, event_id)`` order:

* ``'hour_seconds'``: the gap is the absolute difference of the events'
  seconds within their hour (0..3599); the first event has gap 0, and a gap of
  0 or above ``gap_s`` starts a session.  This is the original rule: events in
  the same second, or whole hours apart, start new sessions, and gaps between
  sessions count as session time in the mean length.
* ``'elapsed'``: the gap is the true time since the previous event (NULL for
  the first); the first event or a gap above ``gap_s`` starts a session.

A visitor may own a large share of all events, so the rows are not windowed by
visitor alone.  A busy visitor's timeline is cut into time ranges (quantiles of
``epoch_s``), the window runs inside each ``(visitor, range)``, and a small
table with one row per ``(visitor, range)`` carries the last event time and the
number of session starts across range boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.clicks import second_of_hour
from martkit.functions.numeric import floor_div
from martkit.operators.prefix import BUCKET, add_group_buckets, with_next
from martkit.operators.ranking import top_k_per_group

HOUR_SECONDS = "hour_seconds"
ELAPSED = "elapsed"


def _gap(epoch: Column, prev: Column, rule: str) -> Column:
    if rule == HOUR_SECONDS:
        return F.coalesce(
            F.abs(second_of_hour(epoch) - second_of_hour(prev)), F.lit(0)
        ).cast("long")
    return (epoch - prev).cast("long")


def _is_start(gap: Column, prev: Column, rule: str, gap_s: int) -> Column:
    if rule == HOUR_SECONDS:
        return (gap == 0) | (gap > gap_s)
    return prev.isNull() | (gap > gap_s)


def sessionize(
    events: DataFrame,
    gap_s: int = 300,
    rule: str = HOUR_SECONDS,
    keep: tuple[str, ...] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Mark session starts on every distinct event.

    Returns ``event_id, user_id, epoch_s, gap, is_start, session_no`` plus the
    ``keep`` columns, one row per distinct ``event_id``.  ``session_no`` counts
    the visitor's session starts up to and including the event (the first
    session is 1).  With ``_bucket`` in ``keep``, the events' time ranges are kept.
    """
    cols = ["event_id", "user_id", "epoch_s", *[c for c in keep if c != BUCKET]]
    bucketed, tasks = add_group_buckets(events.select(*cols), "epoch_s", "user_id", buckets)
    # Copies of an event share every column, so they meet in one (user, range)
    # partition and are removed there without a shuffle of their own.
    ev = bucketed.repartition(tasks, "user_id", BUCKET).distinct()

    w = Window.partitionBy("user_id", BUCKET).orderBy("epoch_s", "event_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_in = F.lag("epoch_s").over(w)
    inner = ev.withColumn("_prev_in", prev_in)
    start_in = F.when(
        F.col("_prev_in").isNotNull(),
        _is_start(_gap(F.col("epoch_s"), F.col("_prev_in"), rule), F.col("_prev_in"), rule, gap_s),
    )
    inner = inner.withColumn("_start_in", start_in).withColumn(
        "_starts_in", F.coalesce(F.sum(F.col("_start_in").cast("long")).over(upto), F.lit(0))
    )

    per_range = inner.groupBy("user_id", BUCKET).agg(
        F.min("epoch_s").alias("_first"),
        F.max("epoch_s").alias("_last"),
        F.max("_starts_in").alias("_starts_rest"),
    )
    by_range = Window.partitionBy("user_id").orderBy(BUCKET)
    prev_last = F.lag("_last").over(by_range)
    first_start = _is_start(
        _gap(F.col("_first"), F.col("_prev_last"), rule), F.col("_prev_last"), rule, gap_s
    ).cast("long")
    edges = (
        per_range.withColumn("_prev_last", prev_last)
        .withColumn("_first_start", first_start)
        .withColumn("_range_starts", F.col("_first_start") + F.col("_starts_rest"))
        .withColumn(
            "_starts_before",
            F.coalesce(
                F.sum("_range_starts").over(by_range.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("user_id", BUCKET, "_prev_last", "_first_start", "_starts_before")
    )

    out = inner.join(edges, ["user_id", BUCKET], "inner")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_last"))
    gap = _gap(F.col("epoch_s"), prev, rule)
    is_start = _is_start(gap, prev, rule, gap_s)
    session_no = F.col("_starts_before") + F.col("_first_start") + F.col("_starts_in")
    return out.select(
        "event_id", "user_id", "epoch_s",
        gap.alias("gap"), is_start.alias("is_start"), session_no.cast("long").alias("session_no"),
        *keep,
    )


def session_marks(
    events: DataFrame,
    gap_s: int = 300,
    rule: str = HOUR_SECONDS,
    keep: tuple[str, ...] = (),
    buckets: int | None = None,
) -> DataFrame:
    """``gap`` and ``is_start`` on every distinct event, without session numbers.

    Marks need only the previous event of each range's first event, which is
    the last event of the visitor's previous non-empty range: a minimum and
    maximum per (visitor, range) over the raw rows, with no de-duplication and
    no window.  So the event rows are shuffled and windowed once, unlike
    :func:`sessionize`, whose session numbers also need each range's count of
    starts.  Returns ``event_id, user_id, epoch_s, gap, is_start`` plus ``keep``.
    """
    cols = ["event_id", "user_id", "epoch_s", *keep]
    bucketed, tasks = add_group_buckets(events.select(*cols), "epoch_s", "user_id", buckets)
    ev = bucketed.repartition(tasks, "user_id", BUCKET).distinct()
    w = Window.partitionBy("user_id", BUCKET).orderBy("epoch_s", "event_id")
    inner = ev.withColumn("_prev_in", F.lag("epoch_s").over(w))
    ranges = bucketed.groupBy("user_id", BUCKET).agg(F.max("epoch_s").alias("_last"))
    by_range = Window.partitionBy("user_id").orderBy(BUCKET)
    edges = ranges.select("user_id", BUCKET, F.lag("_last").over(by_range).alias("_prev_last"))
    out = inner.join(edges, ["user_id", BUCKET], "inner")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_last"))
    gap = _gap(F.col("epoch_s"), prev, rule)
    return out.select(
        "event_id", "user_id", "epoch_s", gap.alias("gap"), _is_start(gap, prev, rule, gap_s).alias("is_start"),
        *keep,
    )


def session_summary(sessions: DataFrame, rule: str = HOUR_SECONDS) -> DataFrame:
    """Per visitor: ``mean_session_s`` and ``mean_actions`` from sessionized events.

    For the hour-seconds rule the mean length is the sum of all gaps over the
    number of starts; for the elapsed rule it is the summed length of the
    sessions (last minus first event) over their number.  ``mean_actions`` is
    the number of events with a non-NULL action over the number of sessions.
    Both are floored.  ``sessions`` must carry the ``action`` column.
    """
    return sessions.groupBy("user_id").agg(*session_means(rule))


def session_means(rule: str = HOUR_SECONDS) -> list[Column]:
    """Aggregate columns ``mean_session_s`` and ``mean_actions`` over sessionized rows."""
    starts = F.count_if(F.col("is_start"))
    if rule == HOUR_SECONDS:
        length = F.sum("gap")
    else:
        length = F.coalesce(F.sum(F.when(~F.col("is_start"), F.col("gap"))), F.lit(0))
    return [
        floor_div(length, starts).alias("mean_session_s"),
        floor_div(F.count("action"), starts).alias("mean_actions"),
    ]


def mean_session_length(events: DataFrame, gap_s: int = 300, rule: str = HOUR_SECONDS) -> DataFrame:
    """Floored mean session length per visitor under ``rule``."""
    s = session_marks(events, gap_s, rule, keep=("action",))
    return session_summary(s, rule).select("user_id", "mean_session_s")


def mean_session_actions(events: DataFrame, gap_s: int = 300, rule: str = HOUR_SECONDS) -> DataFrame:
    """Floored mean number of actions per session per visitor under ``rule``."""
    s = session_marks(events, gap_s, rule, keep=("action",))
    return session_summary(s, rule).select("user_id", "mean_actions")


def session_rows(events: DataFrame, gap_s: int = 300) -> DataFrame:
    """One row per elapsed-time session: ``user_id, session_start, session_end, events``."""
    s = sessionize(events, gap_s, ELAPSED)
    return s.groupBy("user_id", "session_no").agg(
        F.min("epoch_s").alias("session_start"),
        F.max("epoch_s").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    ).drop("session_no")


def recommend_next_pages(events: DataFrame, k: int = 5, gap_s: int = 300, buckets: int | None = None) -> DataFrame:
    """For every page the ``k`` pages that readers most often open next, to link below it.

    A move leads from one known page to the next different one within an elapsed-time
    session, whatever happened in between; staying on a page is no move.  Returns
    ``page_id, rank, next_page_id, n``; ties go to the smaller page.  A session may be
    as long as the table, so the next page is carried across time ranges.
    """
    read = sessionize(events, gap_s, ELAPSED, ("page_id", BUCKET), buckets).filter("page_id is not null")
    # The visitor's next page, whichever the session, so that the rows stay dealt out by visitor and range.
    opened = read.withColumn("opened", F.struct("session_no", "page_id"))
    moves = with_next(opened, "epoch_s", ["event_id"], "opened", ["user_id"], "next").filter(
        "next.session_no = session_no and next.page_id <> page_id"
    )
    counted = moves.groupBy("page_id", F.col("next.page_id").alias("next_page_id")).agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counted, ["page_id"], [F.desc("n"), F.asc("next_page_id")], k)
    return ranked.select("page_id", "rank", "next_page_id", "n")


def approx_session_length_quantiles(
    events: DataFrame, gap_s: int = 300, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of elapsed-rule session length in seconds.

    ``percentile_approx`` keeps a bounded summary per partition, so no task
    sees all sessions; with ``accuracy = 10000`` the rank error is at most
    0.01% of the sessions.
    """
    lengths = session_rows(events, gap_s).select(
        (F.col("session_end") - F.col("session_start")).alias("length_s")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = lengths.agg(F.percentile_approx("length_s", qs, accuracy).alias("values"))
    pairs = agg.select(F.arrays_zip(qs.alias("q"), F.col("values").alias("v")).alias("p"))
    return pairs.select(F.explode("p").alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.v").cast("double").alias("length_s")
    )
