"""Range-bucketed operators against brute-force Python on random inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martkit.operators.prefix import islands, running_sums
from martkit.plans import sessions

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 60), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]),
)


@SETTINGS
@given(rows=rows_strategy, buckets=st.integers(1, 7))
def test_running_sums_match_brute_force(spark, rows, buckets):
    df = spark.createDataFrame(rows, "g long, k long, v long")
    got = {(r["g"], r["k"]): (r["v_sum"], r["v_count"])
           for r in running_sums(df, "k", [], ["v"], ["g"], buckets).collect()}
    for g, k, _ in rows:
        upto = [v for gg, kk, v in rows if gg == g and kk <= k and v is not None]
        assert got[(g, k)] == (sum(upto), len(upto))


intervals_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 500), st.integers(0, 40)),
    min_size=1, max_size=30,
)


@SETTINGS
@given(raw=intervals_strategy, gap=st.integers(0, 30), buckets=st.integers(1, 6))
def test_islands_match_brute_force(spark, raw, gap, buckets):
    rows = [(g, s, s + length, i) for i, (g, s, length) in enumerate(raw)]
    df = spark.createDataFrame(rows, "g long, s long, e long, t long")
    got = {r["t"]: r["island"] for r in islands(df, ["g"], "s", "e", ["t"], gap, buckets=buckets).collect()}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2], r[3]))
        island, reach = 0, None
        for _, s, e, t in ordered:
            if reach is None or s > reach + gap:
                island += 1
            reach = e if reach is None else max(reach, e)
            assert got[t] == island


events_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 4000)), min_size=1, max_size=40
)


@SETTINGS
@given(raw=events_strategy, buckets=st.integers(1, 6))
def test_sessions_match_brute_force(spark, raw, buckets):
    import datetime as dt

    from martkit.sources.tables import WEB_EVENTS

    base = 1_704_067_200
    rows = [(i, u, base + t, "visit", 1, "Sport", True, dt.datetime(2024, 1, 1)) for i, (u, t) in enumerate(raw)]
    ev = spark.createDataFrame(rows, WEB_EVENTS)
    for rule in (sessions.ELAPSED, sessions.HOUR_SECONDS):
        got = {r["event_id"]: (r["gap"], r["is_start"], r["session_no"])
               for r in sessions.sessionize(ev, rule=rule, buckets=buckets).collect()}
        marks = {r["event_id"]: (r["gap"], r["is_start"])
                 for r in sessions.session_marks(ev, rule=rule, buckets=buckets).collect()}
        assert marks == {k: v[:2] for k, v in got.items()}
        for u in {r[1] for r in rows}:
            ordered = sorted((r for r in rows if r[1] == u), key=lambda r: (r[2], r[0]))
            prev, n = None, 0
            for r in ordered:
                e = r[2]
                if rule == sessions.ELAPSED:
                    gap = None if prev is None else e - prev
                    start = prev is None or gap > 300
                else:
                    gap = 0 if prev is None else abs(e % 3600 - prev % 3600)
                    start = gap == 0 or gap > 300
                n += start
                assert got[r[0]] == (gap, start, n)
                prev = e
