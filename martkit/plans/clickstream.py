"""Clickstream analytics over site events and visitor accounts.

Inputs are the raw event feed (``event_id, user_id, epoch_s, action, page_id,
topic, signed_in, received_at``) and personal accounts (``account_id,
user_id, full_name, birth_date, created_date``).  The feed may hold exact
copies of an event (same ``event_id``); every count here counts an event once.

Scale notes: one visitor can own a large share of all events, so nothing is
joined on ``user_id`` at event level.  Events are first reduced to one row per
visitor (or per visitor and page, day part, flag), with partial aggregation
before the shuffle, and only those reduced rows meet the accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.calendar import completed_years, day_span, rounded_years
from martkit.functions.clicks import day_part, event_time, gender_guess
from martkit.functions.numeric import floor_div
from martkit.operators.ranking import top_fraction, top_k, top_k_per_group

AS_OF = dt.date(2024, 4, 1)


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """One row per ``event_id`` with the given columns.

    Copies of an event are equal in every column, so a plain ``distinct`` of
    the selected columns keeps one row per event; it runs as a hash
    aggregate on the columns, with partial de-duplication before the shuffle.
    """
    cols = ["event_id", *[c for c in columns if c != "event_id"]]
    return events.select(*cols).distinct()


def visitor_activity(events: DataFrame) -> DataFrame:
    """Events per visitor, most active first, counting each event once, whatever its action."""
    return (
        distinct_events(events, "user_id")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), "user_id")
    )


def top_visitors(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most active visitors, ties broken by the lower ``user_id``."""
    ranked = top_k(visitor_activity(events), [F.desc("events"), F.asc("user_id")], k)
    return ranked.select("rank", "user_id", "events")


def signed_in_share(events: DataFrame) -> DataFrame:
    """Floored percentage of events made while signed in.

    Events with an unknown flag count in the total only; no events give NULL.
    """
    counts = distinct_events(events, "signed_in").agg(
        F.count_if(F.col("signed_in")).alias("signed"), F.count(F.lit(1)).alias("total")
    )
    return counts.select(floor_div(F.col("signed") * 100, F.col("total")).alias("pct"))


def signed_in_visitor_share(events: DataFrame) -> DataFrame:
    """Floored percentage of visitors signed in for at least one event."""
    per_user = events.groupBy("user_id").agg(F.max("signed_in").alias("ever"))
    counts = per_user.agg(
        F.count_if(F.col("ever")).alias("signed"), F.count(F.lit(1)).alias("total")
    )
    return counts.select(floor_div(F.col("signed") * 100, F.col("total")).alias("pct"))


def top_pages(events: DataFrame, action: str = "click", k: int = 5) -> DataFrame:
    """Pages ranked by their number of ``action`` events.

    Every page with any event is a candidate, so pages without such events
    can still rank (with ``n = 0``).  Ties go to the lower ``page_id``.
    """
    per_page = (
        distinct_events(events.filter(F.col("page_id").isNotNull()), "page_id", "action")
        .groupBy("page_id")
        .agg(F.count_if(F.col("action") == action).alias("n"))
    )
    return top_k(per_page, [F.desc("n"), F.asc("page_id")], k).select("rank", "page_id", "n")


def events_with_day_part(events: DataFrame, hours: int = 4) -> DataFrame:
    """Each distinct event with its UTC ``event_time`` and ``hours``-long day part."""
    ev = distinct_events(
        events, "user_id", "epoch_s", "action", "page_id", "topic", "signed_in"
    )
    t = event_time(F.col("epoch_s"))
    return ev.select(
        "event_id", "user_id", "epoch_s", "action", "page_id", "topic", "signed_in",
        t.alias("event_time"), day_part(t, hours).alias("day_part"),
    )


def day_part_activity(events: DataFrame, hours: int = 4) -> DataFrame:
    """Distinct events per day part pooled over all dates, ranked by count.

    The aggregate has at most ``24 / hours + 1`` rows, so ranking it needs no
    partitioning.
    """
    per_part = (
        distinct_events(events, "epoch_s")
        .select(day_part(event_time(F.col("epoch_s")), hours).alias("day_part"))
        .groupBy("day_part")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    w = Window.orderBy(F.desc("events"), F.asc("day_part"))
    return per_part.select(F.row_number().over(w).alias("rank"), "day_part", "events")


def topic_readers(accounts: DataFrame, events: DataFrame, topic: str = "Sport") -> DataFrame:
    """Distinct non-NULL account names of visitors with any event on ``topic``."""
    readers = events.filter(F.col("topic") == topic).select("user_id").distinct()
    return (
        accounts.join(readers, "user_id", "left_semi")
        .filter(F.col("full_name").isNotNull())
        .select("full_name")
        .distinct()
    )


def last_event(events: DataFrame) -> DataFrame:
    """Epoch seconds of each visitor's last event."""
    return events.groupBy("user_id").agg(F.max("epoch_s").alias("last_epoch_s"))


def longest_lived_accounts(
    accounts: DataFrame, events: DataFrame, fraction: float = 0.1
) -> DataFrame:
    """The top ``fraction`` of accounts by days from opening to the owner's last event.

    Accounts whose owner has no events (or with no opening date) sort last.
    The number kept is ``n * fraction`` rounded half to even.
    """
    spans = accounts.join(last_event(events), "user_id", "left").select(
        "account_id", day_span(F.col("created_date"), F.col("last_epoch_s")).alias("days")
    )
    order = [F.desc_nulls_last("days"), F.asc("account_id")]
    # one span per account: the account count bounds the rows to number
    return top_fraction(spans, order, fraction, "half_even", accounts.count()).select("account_id", "days")


def accounts_with_gender(accounts: DataFrame) -> DataFrame:
    """Accounts with the name-based gender guess (see ``gender_guess``)."""
    return accounts.select(
        "account_id", "user_id", "full_name", gender_guess(F.col("full_name")).alias("gender")
    )


def user_page_counts(events: DataFrame) -> DataFrame:
    """Distinct events per (visitor, page); a NULL page is its own group."""
    return (
        distinct_events(events, "user_id", "page_id")
        .groupBy("user_id", "page_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def _segment_page_counts(accounts: DataFrame, events: DataFrame, inner: bool) -> DataFrame:
    """Joined rows per (gender, page) between gendered accounts and events.

    With ``inner=False`` an account without events still yields one row with a
    NULL page, and events with a NULL page form their own group.  With
    ``inner=True`` only real events on known pages count.  Either way an event
    counts once per matching account of its visitor.
    """
    gendered = accounts_with_gender(accounts).filter(F.col("gender").isNotNull()).select(
        "user_id", "gender"
    )
    pages = user_page_counts(events)
    if inner:
        pages = pages.filter(F.col("page_id").isNotNull())
        joined = gendered.join(pages, "user_id", "inner")
    else:
        joined = gendered.join(pages, "user_id", "left")
    return joined.groupBy("gender", "page_id").agg(
        F.sum(F.coalesce(F.col("cnt"), F.lit(1))).cast("long").alias("n")
    )


def top_pages_for_segment(
    accounts: DataFrame, events: DataFrame, gender: str = "m", k: int = 5
) -> DataFrame:
    """Top ``k`` pages over all actions among accounts of one guessed gender,
    counting joined account-event rows (accounts without events count once
    for a NULL page)."""
    counts = _segment_page_counts(accounts, events, inner=False).filter(F.col("gender") == gender)
    order = [F.desc("n"), F.asc_nulls_last("page_id")]
    return top_k(counts, order, k).select("rank", "page_id", "n")


def top_pages_for_segment_inner(
    accounts: DataFrame, events: DataFrame, gender: str = "m", k: int = 5
) -> DataFrame:
    """Top ``k`` known pages among accounts of one guessed gender, counting only real events."""
    counts = _segment_page_counts(accounts, events, inner=True).filter(F.col("gender") == gender)
    return top_k(counts, [F.desc("n"), F.asc("page_id")], k).select("rank", "page_id", "n")


def top_pages_by_segment(accounts: DataFrame, events: DataFrame, k: int = 5) -> DataFrame:
    """Each gender's top ``k`` pages in one result, counted as ``top_pages_for_segment``."""
    counts = _segment_page_counts(accounts, events, inner=False)
    ranked = top_k_per_group(counts, ["gender"], [F.desc("n"), F.asc_nulls_last("page_id")], k)
    return ranked.select("gender", "rank", "page_id", "n")


def top_pages_by_segment_inner(accounts: DataFrame, events: DataFrame, k: int = 5) -> DataFrame:
    """Each gender's top ``k`` pages counting only real events on known pages."""
    counts = _segment_page_counts(accounts, events, inner=True)
    ranked = top_k_per_group(counts, ["gender"], [F.desc("n"), F.asc("page_id")], k)
    return ranked.select("gender", "rank", "page_id", "n")


def account_age(accounts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Owner age per account as days since birth over 365, rounded."""
    return accounts.select(
        "account_id", "user_id", rounded_years(F.col("birth_date"), F.lit(as_of)).alias("age")
    )


def account_age_years(accounts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Owner age per account in completed calendar years."""
    return accounts.select(
        "account_id", "user_id", completed_years(F.col("birth_date"), F.lit(as_of)).alias("age")
    )


def favorite_topic(events: DataFrame) -> DataFrame:
    """Per visitor, the greatest topic string by code point (NULL if all NULL)."""
    return events.groupBy("user_id").agg(F.max("topic").alias("favorite_topic"))


def favorite_topic_mode(events: DataFrame) -> DataFrame:
    """Per visitor, the topic of most distinct events; ties go to the lowest value."""
    return (
        distinct_events(events, "user_id", "topic")
        .groupBy("user_id")
        .agg(F.mode("topic", deterministic=True).alias("favorite_topic"))
    )


def _day_parts(events: DataFrame, hours: int) -> DataFrame:
    return distinct_events(events, "user_id", "epoch_s").select(
        "user_id", day_part(event_time(F.col("epoch_s")), hours).alias("day_part")
    )


def favorite_day_part(events: DataFrame, hours: int = 4) -> DataFrame:
    """Per visitor, the greatest day-part label by code point."""
    parts = events.select(
        "user_id", day_part(event_time(F.col("epoch_s")), hours).alias("day_part")
    )
    return parts.groupBy("user_id").agg(F.max("day_part").alias("favorite_day_part"))


def favorite_day_part_mode(events: DataFrame, hours: int = 4) -> DataFrame:
    """Per visitor, the day part of most distinct events; ties go to the lowest label."""
    return (
        _day_parts(events, hours)
        .groupBy("user_id")
        .agg(F.mode("day_part", deterministic=True).alias("favorite_day_part"))
    )


def flag_groups(events: DataFrame) -> DataFrame:
    """Last event time per (visitor, signed-in flag); a NULL flag is its own group."""
    return events.groupBy("user_id", "signed_in").agg(F.max("epoch_s").alias("last_epoch_s"))


def account_activity_span(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Days from opening to the last event, per account and flag group of its visitor.

    A group with the flag set gives the day count, any other group -1.  An
    account whose visitor has no events gives one row with a NULL ``user_id``
    and -1.
    """
    groups = flag_groups(events).withColumnRenamed("user_id", "group_user_id")
    joined = accounts.join(groups, accounts["user_id"] == groups["group_user_id"], "left")
    span = F.when(
        F.col("signed_in") == F.lit(True), day_span(F.col("created_date"), F.col("last_epoch_s"))
    ).otherwise(F.lit(-1))
    return joined.select(
        "account_id", F.col("group_user_id").alias("user_id"), span.cast("int").alias("span_days")
    )


def user_flag_summary(events: DataFrame) -> DataFrame:
    """Per visitor: ever signed in, and the last event time."""
    return events.groupBy("user_id").agg(
        F.max(F.col("signed_in") == F.lit(True)).alias("ever_signed_in"),
        F.max("epoch_s").alias("last_epoch_s"),
    )


def span_per_account(accounts: DataFrame, summary: DataFrame) -> DataFrame:
    """One span per account from a per-visitor summary (``ever_signed_in``, ``last_epoch_s``)."""
    span = F.when(
        F.coalesce(F.col("ever_signed_in"), F.lit(False)),
        day_span(F.col("created_date"), F.col("last_epoch_s")),
    ).otherwise(F.lit(-1))
    return accounts.join(summary, "user_id", "left").select(
        "account_id", "user_id", span.cast("int").alias("span_days")
    )


def account_activity_span_per_account(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """One span per account: opening to last event if ever signed in, else -1."""
    return span_per_account(accounts, user_flag_summary(events))


def visit_counts(events: DataFrame) -> DataFrame:
    """Distinct ``visit`` events per visitor; visitors without one have no row."""
    # Copies of an event are identical, so the filter can run before the
    # de-duplication and reach the Parquet scan.
    return (
        distinct_events(events.filter(F.col("action") == "visit"), "user_id")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def approx_page_reach(events: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct visitors per page, from one theta sketch a page.

    A sketch keeps up to about ``2**log_entries`` visitors, and is exact until
    then; beyond, its standard error is below 1% at the default size.  Sketches
    merge, so a busy page costs one sketch per task in the shuffle.
    """
    sketch = F.theta_sketch_agg("user_id", log_entries)
    return (
        events.filter(F.col("page_id").isNotNull())
        .groupBy("page_id")
        .agg(F.theta_sketch_estimate(sketch).cast("double").alias("visitors"))
    )


def segment_day_part_activity(accounts: DataFrame, events: DataFrame, hours: int = 4) -> DataFrame:
    """Distinct events per (guessed gender, day part).

    An event counts once for each distinct gender among its visitor's accounts.
    """
    genders = (
        accounts_with_gender(accounts)
        .filter(F.col("gender").isNotNull())
        .select("user_id", "gender")
        .distinct()
    )
    per_user = _day_parts(events, hours).groupBy("user_id", "day_part").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return (
        per_user.join(genders, "user_id", "inner")
        .groupBy("gender", "day_part")
        .agg(F.sum("cnt").cast("long").alias("events"))
    )
