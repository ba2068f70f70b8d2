"""Row order of ranked reports, and even ranges at sizes beyond the shuffle width."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.operators import prefix
from martkit.plans import clickstream, sessions, workforce


def test_visitors_come_most_active_first(spark):
    rows = [(i, u) for i, u in enumerate([5, 7, 7, 7, 3, 3, 9, 9])]
    events = spark.createDataFrame(rows, "event_id long, user_id long")
    got = [tuple(r) for r in clickstream.visitor_activity(events).collect()]
    assert got == [(7, 3), (3, 2), (9, 2), (5, 1)]


def test_levels_are_ordered(spark):
    day = dt.date
    emp = spark.createDataFrame(
        [(1, "jun", 10, day(2020, 1, 1)), (2, None, 90, day(2010, 1, 1)), (3, "lead", 50, day(2015, 1, 1)),
         (4, "senior", 70, day(2022, 1, 1)), (5, "lead", 70, day(2015, 1, 1))],
        "employee_id long, level string, salary int, start_date date",
    )
    assert [r.employee_id for r in workforce.employees_by_level(emp).collect()] == [3, 5, 4, 1, 2]
    assert [r.level for r in workforce.mean_salary_by_level(emp).collect()] == [None, "senior", "lead", "jun"]
    tenures = workforce.mean_tenure_by_level(emp, day(2024, 1, 1)).collect()
    assert [r.level for r in tenures] == ["senior", "jun", "lead", None]


def test_many_ranges_stay_even_with_a_stray_key(spark):
    """One far-off key must not push all others into one range, whatever the number of ranges."""
    df = spark.range(60_000).select(F.when(F.col("id") == 0, 0).otherwise(F.col("id") + 10**12).alias("k"))
    sizes = prefix.add_buckets(df, "k", target_rows=100).groupBy(prefix.BUCKET).count().toPandas()["count"]
    assert len(sizes) > prefix.MAX_PLAN_BOUNDS
    assert sizes.max() <= 200


def test_ranges_cut_twice_keep_order_and_plan_size(spark, monkeypatch):
    monkeypatch.setattr(prefix, "MAX_PLAN_BOUNDS", 8)
    df = spark.range(4000).select((F.col("id") * F.col("id")).alias("k"))
    got = prefix.add_buckets(df.union(spark.createDataFrame([(None,)], "k long")), "k", target_rows=70)
    pairs = sorted((r["k"], r[prefix.BUCKET]) for r in got.collect() if r["k"] is not None)
    assert [b for _, b in pairs] == sorted(b for _, b in pairs)
    assert 50 < len({b for _, b in pairs}) <= 64
    assert got.count() == 4001
    more = prefix.add_buckets(df, "k", target_rows=64)
    assert len(more._jdf.queryExecution().toString()) < 1.2 * len(got._jdf.queryExecution().toString())


def test_next_row_is_carried_over_ranges(spark):
    rows = [(g, k, k % 3, None if k % 5 == 0 else k) for g in (1, 2) for k in range(0, 60, g)]
    df = spark.createDataFrame(rows, "g long, k long, tie long, v long")
    for buckets in (1, 7):
        got = prefix.with_next(prefix.add_buckets(df, "k", buckets), "k", ["tie"], "v", ["g"], "after")
        after = {(r.g, r.k): r.after for r in got.collect()}
        assert after == {(g, k): None if k + g >= 60 or (k + g) % 5 == 0 else k + g for g, k, _, _ in rows}


@pytest.mark.parametrize("marked", [sessions.sessionize, sessions.session_marks])
def test_sessions_are_spread_by_rows(spark, monkeypatch, marked):
    monkeypatch.setattr(prefix, "ROWS_PER_TASK", 50)
    events = spark.range(4000).selectExpr("id as event_id", "id % 3 as user_id", "id * 40 as epoch_s")
    got = marked(events, rule=sessions.ELAPSED)
    assert got.rdd.getNumPartitions() >= 80
    assert got.filter("is_start").count() == 3


def test_only_busy_visitors_are_cut_into_ranges(spark, monkeypatch):
    monkeypatch.setattr(prefix, "ROWS_PER_TASK", 1000)
    # Visitor 0 has 2,000 events, visitors 1 to 50 have 20 each; every tenth event comes after a pause.
    events = spark.range(3000).selectExpr(
        "id as event_id", "if(id < 2000, 0, id % 50 + 1) as user_id", "id * 40 + floor(id / 10) * 400 as epoch_s"
    )
    bucketed, _ = prefix.add_group_buckets(events, "epoch_s", "user_id")
    ranges = dict(bucketed.groupBy("user_id").agg(F.count_distinct(prefix.BUCKET)).collect())
    assert ranges.pop(0) > 1 and set(ranges.values()) == {1} and len(ranges) == 50
    for marked in (sessions.sessionize, sessions.session_marks):
        got, whole = (marked(events, rule=sessions.ELAPSED, buckets=b).collect() for b in (None, 1))
        assert len(got) == 3000 and sorted(got) == sorted(whole)
    parts = events.selectExpr("user_id", "epoch_s", "epoch_s + event_id % 90 as until", "event_id")
    found = [
        prefix.islands(parts, ["user_id"], "epoch_s", "until", ["event_id"], 300, buckets=b).select("event_id", "island")
        for b in (None, 1)
    ]
    assert sorted(found[0].collect()) == sorted(found[1].collect())


def test_events_of_quiet_visitors_are_spread_by_rows(spark, monkeypatch):
    monkeypatch.setattr(prefix, "ROWS_PER_TASK", 50)
    events = spark.range(4000).selectExpr("id as event_id", "id % 1000 as user_id", "id * 40 as epoch_s")
    assert sessions.session_marks(events, rule=sessions.ELAPSED).rdd.getNumPartitions() >= 80
