"""What readers do next, whether they come back, and whom to write to; all events are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martkit.operators import prefix
from martkit.plans import sessions, topic_readers, traffic
from martkit.sources.tables import ACCOUNTS, WEB_EVENTS

T0 = dt.datetime(2024, 1, 1)
CUTOFF = int(topic_readers.CUTOFF.timestamp())


def event(event_id, user_id, epoch_s, page_id=1, topic="Sport"):
    return (event_id, user_id, epoch_s, "visit", page_id, topic, True, T0)


@pytest.mark.parametrize("buckets", [1, 5])
def test_next_pages_equal_a_walk_through_the_sessions(spark, buckets):
    rng, t, rows = random.Random(1), 1_704_067_200, []
    for i in range(400):  # one visitor has nearly all events, in long sessions over many ranges
        t += rng.choice((0, 5, 100, 300, 300, 301))
        rows.append(event(i, 1 if i % 9 else 2, t, rng.choice((None, 1, 1, 2, 3, 4))))
    last, moves = {}, Counter()
    for _, user, epoch, _, page, *_ in rows:
        before, read = last.get(user, (None, None))
        if before is not None and epoch - before > 300:
            read = None
        if page is not None and read is not None and page != read:
            moves[read, page] += 1
        last[user] = epoch, page if page is not None else read
    expected, by_page = [], defaultdict(list)
    for (page, following), n in moves.items():
        by_page[page].append((-n, following))
    for page, found in by_page.items():
        expected += [(page, rank, following, -n) for rank, (n, following) in enumerate(sorted(found)[:2], 1)]
    got = sessions.recommend_next_pages(spark.createDataFrame(rows + rows[:50], WEB_EVENTS), 2, buckets=buckets)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_retention_adds_up_to_all_visitors(spark):
    week = 7 * 86_400
    monday = 1_704_067_200
    rows = [event(1, 1, monday), event(2, 1, monday + week), event(3, 2, monday + week - 1), event(4, 2, monday + 3 * week),
            event(5, 3, monday + week), event(5, 3, monday + week)]
    got = sorted(map(tuple, traffic.visitor_retention(spark.createDataFrame(rows, WEB_EVENTS)).collect()))
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert got == [(first, 0, 2, 2), (first, 1, 2, 1), (first, 3, 2, 1), (second, 0, 1, 1)]


def topic_feed(later_topic: str):
    rng, rows = random.Random(2), []
    for user in range(300):
        keen = user % 3 == 0
        for _ in range(12):
            ago = rng.randint(1, 60 * 86_400)
            rows.append(event(len(rows), user, CUTOFF - ago, topic="Sport" if rng.random() < (0.7 if keen else 0.05) else "Politics"))
        if rng.random() < (0.8 if keen else 0.2):
            rows.append(event(len(rows), user, CUTOFF + 5, topic=later_topic))
    return rows


def test_topic_scores_rank_readers_and_ignore_the_future(spark):
    accounts = spark.createDataFrame([(i, i // 2 * 2, None, None, None) for i in range(400)], ACCOUNTS)
    runs = [
        {r.user_id: r for r in topic_readers.topic_scores(accounts, spark.createDataFrame(topic_feed(t), WEB_EVENTS)).collect()}
        for t in ("Sport", "sport")
    ]
    assert set(runs[0]) == set(range(0, 300, 2))
    assert all(runs[0][u].score == pytest.approx(runs[1][u].score, abs=1e-9) for u in runs[0])
    assert not any(r.read_after for r in runs[1].values())
    readers = [r.score for r in runs[0].values() if r.read_after]
    others = [r.score for r in runs[0].values() if not r.read_after]
    assert sum((a > b) + (a == b) / 2 for a in readers for b in others) > 0.7 * len(readers) * len(others)


def test_topic_scores_without_examples(spark):
    accounts = spark.createDataFrame([(1, 1, None, None, None)], ACCOUNTS)
    events = spark.createDataFrame([event(1, 1, CUTOFF - 50 * 86_400, topic=None), event(2, 2, CUTOFF - 9)], WEB_EVENTS)
    assert [tuple(r) for r in topic_readers.topic_scores(accounts, events).collect()] == [(1, pytest.approx(1 / 3), False)]
    assert topic_readers.topic_scores(accounts, events.filter("false")).count() == 0


def test_breakdown_of_nothing_is_empty(spark):
    assert traffic.traffic_breakdown(spark.createDataFrame([], WEB_EVENTS)).count() == 0
    one = traffic.traffic_breakdown(spark.createDataFrame([event(1, 1, CUTOFF, topic=" Sport")], WEB_EVENTS))
    assert one.filter(F.col("day").isNull() & (F.col("topic") == "Unknown") & (F.col("day_part") == "All")).count() == 1
    assert one.count() == 8


def test_breakdown_is_spread_by_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(prefix, "ROWS_PER_TASK", 50)
    rows = [event(i, i % 7, CUTOFF + i * 3600, topic=("Sport", None)[i % 2]) for i in range(200)]
    got = traffic.traffic_breakdown(spark.createDataFrame(rows + rows[:50], WEB_EVENTS))
    got.explain()
    assert re.search(r"hashpartitioning\(user_id#\d+L, 40\)", capsys.readouterr().out)
    total = got.filter("day is null and day_part = 'All'").select("topic", "events", "visitors").collect()
    assert sorted(map(tuple, total)) == [("All", 200, 7), ("Sport", 100, 7), ("Unknown", 100, 7)]
