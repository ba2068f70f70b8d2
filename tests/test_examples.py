"""Small hand-built inputs for the rules and edge cases of each operator.

Names, ledgers and grades below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martkit.functions.calendar import calendar_age, completed_years
from martkit.functions.clicks import day_part, gender_guess
from martkit.operators.ranking import top_fraction
from martkit.plans import clickstream, sessions, workforce
from martkit.sources.tables import ACCOUNTS, EMPLOYEES, SCORES, WEB_EVENTS

D = dt.date


def test_calendar_age_borrows_the_start_month(spark):
    df = spark.createDataFrame(
        [(D(2020, 1, 31), D(2020, 3, 1)), (D(2020, 3, 15), D(2020, 1, 1)), (D(2019, 2, 28), D(2024, 2, 29))],
        "s date, e date",
    )
    got = [tuple(r[0]) for r in df.select(calendar_age(F.col("s"), F.col("e"))).collect()]
    assert got == [(0, 1, 1, 31), (0, -2, -14, -74), (5, 0, 1, 1801)]


def test_completed_years_counts_leap_birthdays_on_march_first(spark):
    df = spark.createDataFrame(
        [(D(2000, 2, 29), D(2023, 2, 28)), (D(2000, 2, 29), D(2023, 3, 1)), (D(2000, 4, 2), D(2024, 4, 1))],
        "b date, a date",
    )
    assert [r[0] for r in df.select(completed_years(F.col("b"), F.col("a"))).collect()] == [22, 23, 23]


def test_day_part_bounds_are_inclusive_below(spark):
    df = spark.createDataFrame([(14399,), (14400,), (86399,), (None,)], "e long")
    got = [r[0] for r in df.select(day_part(F.timestamp_seconds("e"))).collect()]
    assert got == ["0 - 4", "4 - 8", "20 - 24", "Unknown"]


def test_gender_guess_rules(spark):
    names = [
        "Иванов Пётр Сергеевич",     # man by both endings
        "Иванов Пётр Ильич",         # ич
        "Сидорова Анна Петровна",    # woman
        "Петров Иван",               # two tokens
        "Петров  Иван Ильич",        # doubled space: the third token is 'Иван'
        "IVANOV Petr Sergeevich",    # Latin falls to w
        None,
        "Кузнецов Олег Лукич Младший",
    ]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(gender_guess(F.col("n"))).collect()]
    assert got == ["m", "m", "w", None, "w", "w", None, "m"]


def test_top_fraction_rounds_half_to_even(spark):
    for n, kept_half_even in ((5, 0), (15, 2), (25, 2), (35, 4)):
        df = spark.range(n).withColumnRenamed("id", "k")
        assert top_fraction(df, [F.col("k")], 0.1, "half_even").count() == kept_half_even
    assert top_fraction(spark.range(7), [F.col("id")], 0.5, "floor").count() == 3


def _scores(spark, rows):
    return spark.createDataFrame(rows, SCORES)


def _employees(spark, ids):
    return spark.createDataFrame(
        [(i, f"Сотрудник {i}", D(1990, 1, 1), D(2020, 1, 1), "инженер", "jun", 100, 1, True) for i in ids],
        EMPLOYEES,
    )


def test_bonus_rules(spark):
    emp = _employees(spark, [10, 20, 30])
    scores = _scores(spark, [(10, 20, "C", "C", "C", None), (20, 10, "A", "a", "E", "B"), (31, 20, "A", "A", "A", "A")])
    own_id = {r[0]: r[1] for r in workforce.bonus_coefficient(emp, scores).collect()}
    by_employee = {r[0]: r[1] for r in workforce.bonus_coefficient_by_employee(emp, scores).collect()}
    assert {k: str(v) if v is not None else None for k, v in own_id.items()} == {10: "2.0", 20: "2.1", 30: None}
    assert {k: str(v) if v is not None else None for k, v in by_employee.items()} == {10: "1.1", 20: "1.8", 30: None}


def test_salary_indexation_tiers(spark):
    emp = _employees(spark, [1, 2, 3, 4])
    scores = _scores(spark, [(1, 1, "B", "B", "C", "C"), (2, 2, "A", "C", "C", "C"), (3, 3, "A", "B", "C", "C")])
    got = {r["employee_id"]: (str(r["bonus_coef"]), str(r["raise_amount"])) for r in
           workforce.salary_indexation(emp, scores).collect()}
    assert got == {1: ("1.2", "10.0"), 2: ("1.2", "10.0"), 3: ("1.3", "20.0"), 4: ("None", "0.0")}


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, u, e, a, 1, "Sport", True, dt.datetime(2024, 1, 1)) for i, u, e, a in rows], WEB_EVENTS
    )


def test_sessionize_rules(spark):
    base = 1_704_067_200  # 2024-01-01 00:00:00 UTC
    rows = [(1, 1, base, "visit"), (2, 1, base, "click"), (3, 1, base + 300, None),
            (4, 1, base + 601, "move"), (5, 1, base + 3600 + 601, "move"), (1, 1, base, "visit")]
    ev = _events(spark, rows)
    hour = {r["event_id"]: (r["gap"], r["is_start"], r["session_no"])
            for r in sessions.sessionize(ev, rule=sessions.HOUR_SECONDS, buckets=3).collect()}
    assert hour == {1: (0, True, 1), 2: (0, True, 2), 3: (300, False, 2), 4: (301, True, 3), 5: (0, True, 4)}
    elapsed = {r["event_id"]: (r["gap"], r["is_start"], r["session_no"])
               for r in sessions.sessionize(ev, rule=sessions.ELAPSED, buckets=3).collect()}
    assert elapsed == {1: (None, True, 1), 2: (0, False, 1), 3: (300, False, 1), 4: (301, True, 2),
                       5: (3600, True, 3)}
    means = sessions.mean_session_length(ev, rule=sessions.ELAPSED).collect()[0]
    assert means["mean_session_s"] == 100  # sessions of 300, 0 and 0 seconds


def test_sessions_do_not_depend_on_bucketing(spark):
    base = 1_704_067_200
    rows = [(i, 1 + i % 2, base + (i * 97) % 5000, "visit") for i in range(200)]
    ev = _events(spark, rows)
    results = {
        b: sorted(tuple(r) for r in sessions.sessionize(ev, rule=sessions.ELAPSED, buckets=b).collect())
        for b in (1, 4, 13)
    }
    assert results[1] == results[4] == results[13]
    sizes = sessions.session_rows(ev).agg(F.sum("events")).first()[0]
    assert sizes == 200


def test_favorite_day_part_mode_ties_to_lowest_label(spark):
    base = 1_704_067_200
    ev = _events(spark, [(1, 1, base + 5 * 3600, "visit"), (2, 1, base + 21 * 3600, "visit"),
                         (3, 1, base + 22 * 3600, "visit"), (4, 2, base + 5 * 3600, "visit"),
                         (5, 2, base + 13 * 3600, "visit")])
    got = {r[0]: r[1] for r in clickstream.favorite_day_part_mode(ev).collect()}
    assert got == {1: "20 - 24", 2: "12 - 16"}


def test_activity_span_example(spark):
    acc = spark.createDataFrame([(1, 5, "Иванов Иван Иванович", D(1990, 1, 1), D(2024, 1, 1)),
                                 (2, 6, "Петрова Анна Ивановна", D(1990, 1, 1), None),
                                 (3, 7, "Сидоров Олег Петрович", D(1990, 1, 1), D(2024, 1, 1))], ACCOUNTS)
    ev = spark.createDataFrame([
        (1, 5, 1_704_153_601, "visit", 1, "Sport", True, dt.datetime(2024, 1, 2)),
        (2, 6, 1_704_153_601, "visit", 1, "Sport", True, dt.datetime(2024, 1, 2)),
        (3, 7, 1_704_153_601, "visit", 1, "Sport", False, dt.datetime(2024, 1, 2)),
        (4, 7, 1_704_153_602, "visit", 1, "Sport", None, dt.datetime(2024, 1, 2)),
    ], WEB_EVENTS)
    got = {r[0]: r[2] for r in clickstream.account_activity_span_per_account(acc, ev).collect()}
    assert got == {1: 1, 2: None, 3: -1}
    per_flag = sorted((r[0], r[1], r[2]) for r in clickstream.account_activity_span(acc, ev).collect())
    assert per_flag == [(1, 5, 1), (2, 6, None), (3, 7, -1), (3, 7, -1)]


def test_many_buckets_give_the_same_running_sums(spark, monkeypatch):
    from martkit.operators import prefix

    rows = [(i, i % 3, (i * 7) % 11 if i % 17 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, g long, v long")
    exact = sorted(tuple(r) for r in prefix.running_sums(df, "k", [], ["v"], ["g"], buckets=1).collect())
    # 300 rows at 10 rows per bucket need more bounds than a plan may hold
    monkeypatch.setattr(prefix, "TARGET_ROWS_PER_BUCKET", 10)
    monkeypatch.setattr(prefix, "MAX_PLAN_BOUNDS", 6)
    wide = sorted(tuple(r) for r in prefix.running_sums(df, "k", [], ["v"], ["g"]).collect())
    assert wide == exact


def test_russian_collation_orders_yo_with_ye(spark):
    # made-up names for the test
    names = ["Ёлкин Пётр", "Яков Иван", "Абрамов Олег", "Ежов Илья", None]
    emp = _employees(spark, [1, 2, 3, 4, 5]).drop("full_name")
    named = emp.join(spark.createDataFrame(list(zip([1, 2, 3, 4, 5], names)), "employee_id long, full_name string"),
                     "employee_id")
    ru = {r["employee_id"]: r["position"] for r in workforce.employees_alphabetical(named, "ru").collect()}
    plain = {r["employee_id"]: r["position"] for r in workforce.employees_alphabetical(named).collect()}
    assert ru == {3: 1, 4: 2, 1: 3, 2: 4, 5: 5}
    assert plain == {1: 1, 3: 2, 4: 3, 2: 4, 5: 5}


def test_positions_do_not_depend_on_range_partitions(spark, monkeypatch):
    from martkit.operators import ranking

    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "k long, id long")
    order = [F.desc("k"), F.asc("id")]
    expected = sorted(tuple(r) for r in ranking.with_position(df, order, partitions=1).collect())
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 20)
    assert ranking.range_partitions(spark, 500) == 25
    sized = sorted(tuple(r) for r in ranking.with_position(df, order, rows_hint=500).collect())
    assert sized == expected
    assert [r[2] for r in sorted(expected, key=lambda r: r[2])] == list(range(1, 501))
