"""The visitor mart and the target audience drawn from it.

The mart gives every account holder's visitor profile: age, guessed gender,
favourite topic and day part, activity span, visits and session habits.  All
event features come from one session-marking pass over the events and one
aggregate per visitor; only those per-visitor rows are joined to accounts.

Two assemblies exist:

* ``build_visitor_mart`` keeps the original feature rules: the rounded age,
  the greatest topic and day-part strings as "favourite", sessions by the
  hour-seconds rule, and one row per account and signed-in flag group of the
  visitor (so a visitor with two accounts or mixed flags has several rows, and
  an account whose visitor has no events has a NULL ``account_id``).
* ``build_visitor_mart_corrected`` has one row per account with completed
  years, the most frequent topic and day part, elapsed-time sessions and one
  activity span per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.calendar import completed_years, rounded_years
from martkit.functions.clicks import day_part, event_time, gender_guess
from martkit.operators.ranking import top_fraction, top_k
from martkit.plans import clickstream
from martkit.plans.sessions import ELAPSED, HOUR_SECONDS, session_marks, session_means

AS_OF = dt.date(2024, 4, 1)

MART_COLUMNS = (
    "user_id", "age", "gender", "favorite_topic", "favorite_day_part", "account_id",
    "span_days", "visits", "mean_session_s", "mean_actions",
)


def visitor_features(events: DataFrame, rule: str, gap_s: int = 300, hours: int = 4) -> DataFrame:
    """Per-visitor event features in one session-marking pass and one aggregate.

    ``rule`` selects both the session rule and the meaning of "favourite":
    the greatest value for the hour-seconds rule, the most frequent value (ties
    to the lowest) for the elapsed rule.
    """
    s = session_marks(events, gap_s, rule, keep=("action", "topic", "signed_in"))
    s = s.withColumn("day_part", day_part(event_time(F.col("epoch_s")), hours))
    if rule == HOUR_SECONDS:
        topic = F.max("topic")
        part = F.max("day_part")
    else:
        topic = F.mode("topic", deterministic=True)
        part = F.mode("day_part", deterministic=True)
    visits = F.count_if(F.col("action") == "visit")
    feats = s.groupBy("user_id").agg(
        topic.alias("favorite_topic"),
        part.alias("favorite_day_part"),
        F.when(visits > 0, visits).alias("visits"),
        F.max(F.col("signed_in") == F.lit(True)).alias("ever_signed_in"),
        F.max("epoch_s").alias("last_epoch_s"),
        *session_means(rule),
    )
    return feats


def build_visitor_mart(accounts: DataFrame, events: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The mart as originally assembled (see the module notes)."""
    spans = clickstream.account_activity_span(accounts, events).filter(F.col("user_id").isNotNull())
    spans = spans.withColumnRenamed("user_id", "span_user_id").withColumnRenamed(
        "account_id", "span_account_id"
    )
    feats = visitor_features(events, HOUR_SECONDS)
    a = accounts.select(
        "user_id",
        rounded_years(F.col("birth_date"), F.lit(as_of)).alias("age"),
        F.upper(gender_guess(F.col("full_name"))).alias("gender"),
    )
    joined = a.join(spans, a["user_id"] == spans["span_user_id"], "left").join(
        feats, "user_id", "left"
    )
    return joined.select(
        "user_id", "age", "gender", "favorite_topic", "favorite_day_part",
        F.col("span_account_id").alias("account_id"), "span_days",
        "visits", "mean_session_s", "mean_actions",
    )


def build_visitor_mart_corrected(
    accounts: DataFrame, events: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """One mart row per account with the corrected feature rules."""
    return mart_rows(accounts, visitor_features(events, ELAPSED), as_of)


def mart_rows(accounts: DataFrame, feats: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Corrected mart rows of ``accounts`` from per-visitor features."""
    joined = accounts.join(feats, "user_id", "left")
    span = F.when(
        F.coalesce(F.col("ever_signed_in"), F.lit(False)),
        F.datediff(F.to_date(F.timestamp_seconds(F.col("last_epoch_s"))), F.col("created_date")),
    ).otherwise(F.lit(-1))
    return joined.select(
        "user_id",
        completed_years(F.col("birth_date"), F.lit(as_of)).alias("age"),
        F.upper(gender_guess(F.col("full_name"))).alias("gender"),
        "favorite_topic", "favorite_day_part", "account_id",
        span.cast("int").alias("span_days"),
        "visits", "mean_session_s", "mean_actions",
    )


def select_target_audience(mart: DataFrame, fraction: float = 0.5) -> DataFrame:
    """The most engaged ``fraction`` (floored) of mart rows with a positive span.

    Rows are ordered by visits, mean session length and mean actions, each
    descending with NULLs last, then by ``user_id`` and ``account_id``.
    """
    active = mart.filter(F.col("span_days") > 0)
    order = [
        F.desc_nulls_last("visits"), F.desc_nulls_last("mean_session_s"),
        F.desc_nulls_last("mean_actions"), F.asc("user_id"), F.asc_nulls_last("account_id"),
    ]
    return top_fraction(active, order, fraction, "floor", mart.count()).select(*MART_COLUMNS)


def audience_top_pages(audience: DataFrame, events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages with most distinct events by the audience's visitors.

    Events are first reduced to counts per (visitor, page), so a very active
    visitor contributes one row per page to the join.
    """
    users = audience.select("user_id").distinct()
    per_user = clickstream.user_page_counts(events).filter(F.col("page_id").isNotNull())
    per_page = per_user.join(users, "user_id", "left_semi").groupBy("page_id").agg(
        F.sum("cnt").cast("long").alias("n")
    )
    return top_k(per_page, [F.desc("n"), F.asc("page_id")], k).select("rank", "page_id", "n")
