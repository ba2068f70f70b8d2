"""Approximate queries against exact counts; round trips through Parquet and JDBC."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from compare import reference_rows, spark_rows
from martkit.jobs import clickstream
from martkit.plans import refresh, sessions
from martkit.plans.sql import reference_sql
from martkit.sources.buckets import BucketedTable
from martkit.sources.roundtrip import append_and_verify
from martkit.sources.tables import ACCOUNTS, WEB_EVENTS, read_table


@pytest.mark.parametrize("tables_dir", ["sf_small", "odd_dir"])
def test_page_reach_within_tolerance(spark, request, tables_dir):
    data_dir = request.getfixturevalue(tables_dir)
    ev = read_table(spark, data_dir, "web_events")
    exact = {r[0]: r[1] for r in ev.filter(F.col("page_id").isNotNull()).groupBy("page_id")
             .agg(F.count_distinct("user_id")).collect()}
    got = {r[0]: r[1] for r in clickstream.approx_page_reach(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for page, n in exact.items():
        if n <= 100:
            assert got[page] == n
        else:
            assert abs(got[page] - n) <= 0.05 * n


@pytest.mark.parametrize("tables_dir", ["sf_small", "odd_dir"])
def test_session_length_quantiles_rank_rule(spark, request, tables_dir):
    data_dir = request.getfixturevalue(tables_dir)
    ev = read_table(spark, data_dir, "web_events")
    lengths = sorted(r[0] for r in sessions.session_rows(ev).select(
        F.col("session_end") - F.col("session_start")).collect())
    n = len(lengths)
    got = {r["q"]: r["length_s"] for r in clickstream.approx_session_length_quantiles(spark, data_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        lo = sum(1 for x in lengths if x < value)
        hi = sum(1 for x in lengths if x <= value)
        # some rank of the value lies within q*N +/- 0.01*N
        assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_probe_roundtrip_keeps_values_and_doubles_on_second_run(spark, tmp_path):
    # made-up names with quotes, spaces and NULLs for the test
    rows = [
        (1, 10, "О'Брайен  Анна \"Ивановна\"", dt.date(1990, 1, 1), dt.date(2020, 1, 1)),
        (2, 11, None, None, dt.date(2021, 2, 3)),
        (3, 12, "  Ёлкин Ёжик Ёжикович ", dt.date(1900, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, ACCOUNTS)
    target = str(tmp_path / "target")
    assert tuple(append_and_verify(df, target).first()) == (3, True)
    assert tuple(append_and_verify(df, target).first()) == (6, True)
    back = spark.read.parquet(target)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows * 2, key=str)


def test_refresh_result_does_not_depend_on_the_split_into_runs(spark, sf_small, tmp_path):
    acc = read_table(spark, sf_small, "accounts")
    ev = read_table(spark, sf_small, "web_events")
    two = refresh.refresh_in_steps(refresh.MartRefresher(spark, str(tmp_path / "a")), acc, ev, steps=2)
    one_refresher = refresh.MartRefresher(spark, str(tmp_path / "b"))
    one = one_refresher.run(acc, ev)
    assert spark_rows(two) == spark_rows(one)
    expected = reference_rows(sf_small, reference_sql()["build_visitor_mart_corrected"])
    assert spark_rows(one) == expected
    # a repeated run with nothing new leaves the mart unchanged
    assert spark_rows(one_refresher.run(acc, ev)) == expected


def test_refresh_follows_account_changes_and_removals(spark, sf_small, tmp_path):
    acc = read_table(spark, sf_small, "accounts")
    ev = read_table(spark, sf_small, "web_events")
    r = refresh.MartRefresher(spark, str(tmp_path / "m"))
    r.run(acc, ev)
    first = acc.orderBy("account_id").first()["account_id"]
    changed = acc.filter(F.col("account_id") != first).withColumn(
        "birth_date", F.when(F.col("account_id") == first + 1, F.lit(dt.date(2000, 1, 1))).otherwise(F.col("birth_date"))
    )
    got = r.run(changed, ev)
    assert got.filter(F.col("account_id") == first).count() == 0
    assert got.count() == acc.count() - 1


@pytest.mark.parametrize("finished", [1, 2])
def test_refresh_after_a_stopped_run_forgets_what_it_wrote(spark, tmp_path, monkeypatch, finished):
    def accounts(*born):
        rows = [(i, 10 + i, "Иванов Иван Иванович", b, dt.date(2020, 1, 1)) for i, b in enumerate(born)]
        made = spark.createDataFrame(rows, "account_id long, user_id long, full_name string, birth_date date, created_date date")
        return made.select([F.col(f.name).cast(f.dataType) for f in ACCOUNTS.fields])

    events = spark.createDataFrame(
        [(i, 10 + i, 1_704_067_200, "visit", 1, "Sport", True, dt.datetime(2024, 1, 1)) for i in range(3)], WEB_EVENTS
    )
    right, wrong = dt.date(1975, 5, 5), dt.date(1950, 5, 5)
    root = str(tmp_path / "m")
    before = spark_rows(refresh.MartRefresher(spark, root).run(accounts(right, right, right), events))
    write, done = BucketedTable.write, []

    def stopping(*args):
        if len(done) == finished:
            raise RuntimeError("stopped")
        write(*args)
        done.append(args)

    monkeypatch.setattr(BucketedTable, "write", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.MartRefresher(spark, root).run(accounts(right, wrong, right), events)
    monkeypatch.undo()
    assert spark_rows(refresh.MartRefresher(spark, root).result()) == before
    assert spark_rows(refresh.MartRefresher(spark, root).run(accounts(right, right, right), events)) == before
