"""Streaming jobs end equal to the batch results, survive replays and restarts.

Input files are built here, one per arrival, with late rows and copies.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from martkit.plans import clickstream, sessions
from martkit.sources.tables import LEDGER_ENTRIES, WEB_EVENTS
from martkit.streaming import events as stream_events
from martkit.streaming import ledger as stream_ledger

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def entry(seq, ledger_id, c1, c2, minutes):
    return (seq, ledger_id, c1, c2, at(minutes))


def test_ledger_batch_replay_leaves_table_unchanged(spark, tmp_path):
    table = stream_ledger.LedgerTable(spark, str(tmp_path / "t"), width=2)
    b0 = spark.createDataFrame([entry(1, 1, 1, 0, 0), entry(4, 1, 2, 0, 1)], LEDGER_ENTRIES)
    b1 = spark.createDataFrame([entry(2, 1, 3, 0, 2)], LEDGER_ENTRIES)
    table.apply(b0, 0)
    table.apply(b1, 1)
    once = spark_rows(table.result())
    table.apply(b1, 1)
    assert spark_rows(table.result()) == once
    assert {r["seq"]: r["balance"] for r in table.result().collect()} == {1: 1, 2: 4, 4: 6}


def event(event_id, user_id, epoch_s, action="visit", received=0):
    return (event_id, user_id, epoch_s, action, 1, "Sport", True, at(received))


def feed_batches():
    base = 1_704_067_200
    return [
        [event(1, 7, base), event(2, 7, base + 200, "click"), event(3, 8, base + 50)],
        # a copy of event 1, and an event far away for user 7
        [event(1, 7, base, received=1), event(4, 7, base + 1000, received=1)],
        # a late event that bridges user 7's two sessions (gaps of exactly 300)
        [event(5, 7, base + 500, "click", received=2), event(6, 7, base + 700, "visit", received=2)],
    ]


@pytest.mark.parametrize("job", ["sessions", "visits", "day_parts"])
def test_event_streams_match_batch_results(spark, tmp_path, job):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    batches = feed_batches()
    for i, rows in enumerate(batches):
        land(spark, rows, WEB_EVENTS, src)
        if i == 1:  # stop and restart from the checkpoint part-way
            run(spark, job, src, out, ck)
    got = run(spark, job, src, out, ck)
    everything = spark.createDataFrame([r for b in batches for r in b], WEB_EVENTS)
    if job == "sessions":
        expected = sessions.session_rows(everything)
    elif job == "visits":
        expected = clickstream.visit_counts(everything)
    else:
        expected = clickstream.day_part_activity(everything).drop("rank")
    assert spark_rows(got) == spark_rows(expected)


@pytest.mark.parametrize("job", ["sessions", "visits"])
def test_merged_additions_give_the_same_result(spark, tmp_path, monkeypatch, job):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    monkeypatch.setattr(stream_events, "MERGE_EVERY", 2)
    batches = [*feed_batches(), [event(7, 8, 1_704_067_200 + 90)], [event(2, 7, 1_704_067_400, "click")]]
    for rows in batches:
        land(spark, rows, WEB_EVENTS, src)
        got = run(spark, job, src, out, ck)
    everything = spark.createDataFrame([r for b in batches for r in b], WEB_EVENTS)
    expected = sessions.session_rows(everything) if job == "sessions" else clickstream.visit_counts(everything)
    assert spark_rows(got) == spark_rows(expected)
    assert {p.name for p in (tmp_path / "out" / "merged").glob("version=*")} == {"version=1", "version=2"}


def run(spark, job, src, out, ck):
    fn = {
        "sessions": stream_events.stream_sessions,
        "visits": stream_events.stream_visit_counts,
        "day_parts": stream_events.stream_day_part_activity,
    }[job]
    return fn(spark, src, out, ck, max_files_per_trigger=1)


def test_late_event_merges_two_sessions(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for rows in feed_batches():
        land(spark, rows, WEB_EVENTS, src)
    got = stream_events.stream_sessions(spark, src, out, ck, max_files_per_trigger=1)
    rows = sorted((r["user_id"], r["session_start"], r["session_end"], r["events"]) for r in got.collect())
    base = 1_704_067_200
    assert rows == [(7, base, base + 1000, 5), (8, base + 50, base + 50, 1)]


def test_merge_sessions_is_partition_independent(spark):
    base = 1_704_067_200
    parts = spark.createDataFrame(
        [(1, base, base + 100, 3, 0), (1, base + 1000, base + 1000, 1, 0), (1, base + 400, base + 400, 1, 1),
         (1, base + 700, base + 700, 1, 2)],
        "user_id long, session_start long, session_end long, events long, batch long",
    )
    for partitions in (1, 5):
        merged = stream_events.merge_sessions(parts.repartition(partitions), "batch")
        assert [tuple(r) for r in merged.collect()] == [(1, base, base + 1000, 6)]


def test_a_small_batch_on_a_large_table_writes_few_rows(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    base = 1_704_067_200
    land(spark, [event(i, i % 100, base + 400 * i) for i in range(2000)], WEB_EVENTS, src)
    stream_events.stream_sessions(spark, src, out, ck)
    land(spark, [event(7, 7, base + 2800, received=1), event(5000, 7, base + 2900, received=1)], WEB_EVENTS, src)
    got = stream_events.stream_sessions(spark, src, out, ck)
    assert spark.read.parquet(f"{out}/events").filter("batch = 1").count() == 1
    assert spark.read.parquet(f"{out}/additions").filter("batch = 1").count() == 1
    assert got.agg(F.sum("events")).first()[0] == 2001


def test_replayed_batch_of_events_is_stored_once(spark, tmp_path):
    root = str(tmp_path / "events")
    batch = spark.createDataFrame([event(1, 7, 100), event(1, 7, 100, received=5), event(2, 7, None)], WEB_EVENTS)
    for _ in range(2):
        assert sorted(r["event_id"] for r in stream_events.store_new_events(batch, root, 3).collect()) == [1, 2]
    assert stream_events.store_new_events(batch, root, 4).count() == 0
    assert spark.read.parquet(root).count() == 2


def test_stream_dedupes_copies_across_batches(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, [event(1, 7, 100)], WEB_EVENTS, src)
    land(spark, [event(1, 7, 100, received=5)], WEB_EVENTS, src)
    got = stream_events.stream_visit_counts(spark, src, out, ck, max_files_per_trigger=1)
    assert [tuple(r) for r in got.collect()] == [(7, 1)]
    assert got.filter(F.col("visits") > 1).count() == 0
