"""Tables that runs keep current: daily traffic, trending pages, the ledger database, salary history.

All events, ledgers and salaries here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from martkit.plans import salaries
from martkit.plans.daily_traffic import publish_daily_traffic
from martkit.sources.sinks import latest_version
from martkit.sources.tables import EMPLOYEES, LEDGER_LINES, LEDGER_RUNS, SALARY_CHANGES, WEB_EVENTS
from martkit.streaming.events import stream_trending_pages

DAY = 86_400
START = 1_704_067_200  # 2024-01-01
DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def event(event_id, user_id, epoch_s, page_id=1):
    return (event_id, user_id, epoch_s, "visit", page_id, "Sport", True, dt.datetime(2024, 1, 1))


def feed(rng: random.Random, n: int) -> list[tuple]:
    """Events of a few visitors, many of them close together or near midnight."""
    near = [START + d * DAY + rng.choice((-200, -90, 0, 100, 40_000)) for d in range(1, 6)]
    made = [event(i, rng.choice((1, 1, 1, 2, 3, 4)), rng.choice(near) + rng.randint(0, 400)) for i in range(n)]
    return [*made, *rng.sample(made, n // 10)]


def day_rows(df) -> dict:
    return {r.day.isoformat(): tuple(r)[1:] for r in df.collect()}


def test_daily_traffic_does_not_depend_on_the_runs(spark, tmp_path):
    rows = feed(random.Random(5), 90)
    once = publish_daily_traffic(spark.createDataFrame(rows, WEB_EVENTS), str(tmp_path / "once"), str(tmp_path / "s1"))
    target, state = str(tmp_path / "split"), str(tmp_path / "s2")
    random.Random(6).shuffle(rows)
    for part in (rows[:10], rows[10:60], rows[60:], rows[:30]):
        split = publish_daily_traffic(spark.createDataFrame(part, WEB_EVENTS), target, state)
    assert spark_rows(split) == spark_rows(once)
    assert latest_version(spark, target) == 3  # the repeated part wrote nothing
    assert publish_daily_traffic(spark.createDataFrame([], WEB_EVENTS), target, state).count() == once.count()


def test_late_events_change_the_days_they_touch(spark, tmp_path):
    def run(*rows):
        return day_rows(publish_daily_traffic(spark.createDataFrame(rows, WEB_EVENTS), str(tmp_path / "t"), str(tmp_path / "s")))

    midnight = START + 2 * DAY
    assert run(event(1, 7, midnight + 60), event(2, 8, START)) == {
        "2024-01-01": (1, 1, 1, 1), "2024-01-03": (1, 1, 1, 1)
    }
    # Visitor 7 was there before midnight, so the session and the first visit move to that day.
    assert run(event(3, 7, midnight - 60)) == {
        "2024-01-01": (1, 1, 1, 1), "2024-01-02": (1, 1, 1, 1), "2024-01-03": (1, 1, 0, 0)
    }


def test_stopped_run_is_taken_up_again(spark, tmp_path, monkeypatch):
    from martkit.plans import daily_traffic

    rows = spark.createDataFrame(feed(random.Random(8), 40), WEB_EVENTS)
    target, state = str(tmp_path / "t"), str(tmp_path / "s")
    with monkeypatch.context() as patched:
        patched.setattr(daily_traffic, "write_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish_daily_traffic(rows, target, state)
    again = publish_daily_traffic(rows, target, state)
    assert spark_rows(again) == spark_rows(publish_daily_traffic(rows, f"{target}2", f"{state}2"))


def test_trending_pages_end_equal_to_the_batch_result(spark, tmp_path):
    rng, paths = random.Random(9), [str(tmp_path / name) for name in ("src", "out", "ck")]
    hours = [START + h * 3600 for h in (0, 3, 4, 23, 24)]
    rows = [event(i, rng.randint(1, 12), rng.choice(hours), rng.choice((None, 1, 2, 3, 4))) for i in range(150)]
    batches = [rows[:60], [*rows[60:], *rows[:20]], [(10**6, *rows[3][1:]), event(999, 50, START)]]
    for i, batch in enumerate(batches):  # each run restarts from the checkpoint
        spark.createDataFrame(batch, WEB_EVENTS).coalesce(1).write.mode("append").parquet(paths[0])
        if i != 1:
            got = stream_trending_pages(spark, *paths, k=2, max_files_per_trigger=1)
    expected = []
    readers = {}
    for _, user, epoch, _, page, *_ in [*rows, event(999, 50, START)]:
        if page is not None:
            readers.setdefault((epoch - epoch % 14_400, page), set()).add(user)
    for window in {w for w, _ in readers}:
        best = sorted((-len(users), page) for (w, page), users in readers.items() if w == window)[:2]
        expected += [(window, rank, page, -n) for rank, (n, page) in enumerate(best, 1)]
    found = got.select(F.unix_timestamp("window_start"), "rank", "page_id", "visitors").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def ledgers(spark, folder, ledgers: dict[int, list[str]], runs: dict[int, int]) -> str:
    lines = [(i, n, line) for i, held in ledgers.items() for n, line in enumerate(held, 1)]
    spark.createDataFrame(lines, LEDGER_LINES).write.mode("overwrite").parquet(f"{folder}/ledger_lines.parquet")
    spark.createDataFrame(list(runs.items()), LEDGER_RUNS).write.mode("overwrite").parquet(f"{folder}/ledger_runs.parquet")
    return str(folder)


def test_monthly_payroll_counts_changes_from_their_day(spark):
    months = [dt.date(2024, 2, 1)]
    day = dt.date(2020, 1, 1)
    people = [(1, "a", day, day, "x", "jun", 2900, 1, True), (2, "b", day, dt.date(2024, 2, 29), "x", "jun", 290, 1, True)]
    changes = [(1, 1, 5800, dt.datetime(2024, 2, 29, 23), None), (2, 1, 0, dt.datetime(2024, 2, 29, 22), None)]
    departments = spark.createDataFrame([(1, "Sales", None, None)], "department_id long, name string, manager string, declared_headcount short")
    got = salaries.monthly_payroll(
        spark.createDataFrame(people, EMPLOYEES), departments, spark.createDataFrame(changes, SALARY_CHANGES), months
    )
    # 28 days at 2900, one at 5800 and one at 290, over 29 days
    assert [(r.department, r.staff, float(r.cost)) for r in got.collect()] == [("Sales", 2, 3010.0)]
