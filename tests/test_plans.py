"""Physical plans: no Python evaluation, pushed-down filters, no single-task windows."""

from __future__ import annotations

import pytest

from martkit.jobs import clickstream


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_visit_filter_reaches_the_scan(spark, sf_small):
    text = plan(clickstream.visit_counts(spark, sf_small))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,visit)]" in text


def test_topic_reader_scan_reads_only_needed_columns(spark, sf_small):
    text = plan(clickstream.topic_readers(spark, sf_small))
    assert "ReadSchema: struct<user_id:bigint,topic:string>" in text


def test_session_windows_are_partitioned(spark, sf_small):
    text = plan(clickstream.sessionize_elapsed(spark, sf_small))
    # every window over event rows is partitioned by visitor and time range
    for line in text.splitlines():
        if "Window [" in line and "epoch_s" in line:
            assert "user_id" in line and "_bucket" in line


def test_top_k_avoids_a_full_sort(spark, sf_small):
    text = plan(clickstream.top_visitors(spark, sf_small))
    assert "TakeOrderedAndProject" in text


def test_hot_visitor_is_split_over_many_ranges(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from martkit.operators.prefix import BUCKET, add_buckets
    from martkit.plans import sessions
    from martkit.sources.tables import WEB_EVENTS

    base = 1_704_067_200
    # one visitor holds most of the rows
    rows = [(i, 1 if i % 3 else 2 + i % 50, base + i * 37, "visit", 1, "Sport", True, dt.datetime(2024, 1, 1))
            for i in range(3000)]
    ev = spark.createDataFrame(rows, WEB_EVENTS)
    spread = add_buckets(ev, "epoch_s", buckets=8).filter(F.col("user_id") == 1).groupBy(BUCKET).count()
    counts = [r["count"] for r in spread.collect()]
    assert len(counts) == 8 and max(counts) <= 2 * 2000 / 8
    # and the session numbers agree with a single range
    one = sorted(tuple(r) for r in sessions.sessionize(ev, rule=sessions.ELAPSED, buckets=1).collect())
    many = sorted(tuple(r) for r in sessions.sessionize(ev, rule=sessions.ELAPSED, buckets=8).collect())
    assert one == many
