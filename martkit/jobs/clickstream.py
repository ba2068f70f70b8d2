"""Clickstream jobs over ``web_events`` and ``accounts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.jobs.common import inputs
from martkit.plans import clickstream as c
from martkit.plans import daily_traffic
from martkit.plans import mart as m
from martkit.plans import reading_circles
from martkit.plans import sessions as s
from martkit.plans import traffic as t
from martkit.plans.refresh import MartRefresher, refresh_in_steps
from martkit.plans.topic_readers import topic_scores
from martkit.session import work_dir
from martkit.sources.sinks import write_version


def visitor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.visitor_activity(ev)


def top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.top_visitors(ev, k=5)


def signed_in_share(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.signed_in_share(ev)


def signed_in_visitor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.signed_in_visitor_share(ev)


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.top_pages(ev, action="click", k=5)


def events_with_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.events_with_day_part(ev, hours=4)


def day_part_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.day_part_activity(ev, hours=4)


def topic_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return c.topic_readers(acc, ev, topic="Sport")


def longest_lived_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return c.longest_lived_accounts(acc, ev, fraction=0.1)


def accounts_with_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    (acc,) = inputs(spark, data_dir, "accounts")
    return c.accounts_with_gender(acc)


def top_pages_for_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return c.top_pages_for_segment(acc, ev, gender="m", k=5)


def top_pages_for_segment_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return c.top_pages_for_segment_inner(acc, ev, gender="m", k=5)


def top_pages_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return c.top_pages_by_segment(acc, ev, k=5)


def top_pages_by_segment_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return c.top_pages_by_segment_inner(acc, ev, k=5)


def account_age(spark: SparkSession, data_dir: str) -> DataFrame:
    (acc,) = inputs(spark, data_dir, "accounts")
    return c.account_age(acc)


def account_age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    (acc,) = inputs(spark, data_dir, "accounts")
    return c.account_age_years(acc)


def favorite_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.favorite_topic(ev)


def favorite_topic_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.favorite_topic_mode(ev)


def favorite_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.favorite_day_part(ev)


def favorite_day_part_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.favorite_day_part_mode(ev)


def account_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return c.account_activity_span(acc, ev)


def account_activity_span_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return c.account_activity_span_per_account(acc, ev)


def visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.visit_counts(ev)


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return c.approx_page_reach(ev)


def segment_day_part_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return c.segment_day_part_activity(acc, ev)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return s.sessionize(ev, gap_s=300, rule=s.HOUR_SECONDS)


def sessionize_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return s.sessionize(ev, gap_s=300, rule=s.ELAPSED)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per elapsed-time session: first and last event time and event count."""
    (ev,) = inputs(spark, data_dir, "web_events")
    return s.session_rows(ev, gap_s=300)


def recommend_next_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five pages most often opened after each page, to link below it."""
    (ev,) = inputs(spark, data_dir, "web_events")
    return s.recommend_next_pages(ev, k=5, gap_s=300)


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return t.visitor_retention(ev)


def find_signup_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return t.find_signup_pages(acc, ev)


def publish_traffic_breakdown(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the traffic breakdown as a new version of the table at ``target``."""
    (ev,) = inputs(spark, data_dir, "web_events")
    return write_version(t.traffic_breakdown(ev, hours=4), target or work_dir(spark, "traffic_breakdown"))


def publish_daily_traffic(
    spark: SparkSession, data_dir: str, target: str | None = None, state: str | None = None
) -> DataFrame:
    """Add the events of ``data_dir`` to the daily traffic table at ``target``; see :mod:`martkit.plans.daily_traffic`."""
    (ev,) = inputs(spark, data_dir, "web_events")
    target = target or work_dir(spark, "daily_traffic")
    return daily_traffic.publish_daily_traffic(ev, target, state or f"{target}_state")


def score_topic_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each account holder is to read about sport from 11 March 2024 on."""
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return topic_scores(acc, ev)


def recommend_pages_to_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five pages to offer each account holder who read anything before 11 March 2024."""
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return reading_circles.recommend_pages_to_readers(acc, ev, k=5)


def mean_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return s.mean_session_length(ev, 300, s.HOUR_SECONDS)


def mean_session_length_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return s.mean_session_length(ev, 300, s.ELAPSED)


def mean_session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return s.mean_session_actions(ev, 300, s.HOUR_SECONDS)


def mean_session_actions_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return s.mean_session_actions(ev, 300, s.ELAPSED)


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    (ev,) = inputs(spark, data_dir, "web_events")
    return s.approx_session_length_quantiles(ev)


def build_visitor_mart(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the visitor mart by the original rules, as a new version of the table at ``target``."""
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return write_version(m.build_visitor_mart(acc, ev), target or work_dir(spark, "visitor_mart"))


def build_visitor_mart_corrected(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the corrected visitor mart, as a new version of the table at ``target``."""
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    return write_version(
        m.build_visitor_mart_corrected(acc, ev), target or work_dir(spark, "visitor_mart_corrected")
    )


def select_target_audience(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the visitor mart, then the most engaged half of it as a new version of the table at ``target``."""
    mart = build_visitor_mart(spark, data_dir)
    return write_version(m.select_target_audience(mart, 0.5), target or work_dir(spark, "target_audience"))


def audience_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages most read by the target audience."""
    audience = select_target_audience(spark, data_dir)
    (ev,) = inputs(spark, data_dir, "web_events")
    return m.audience_top_pages(audience, ev, k=10)


def refresh_visitor_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corrected mart incrementally: three runs over the feed in arrival order."""
    acc, ev = inputs(spark, data_dir, "accounts", "web_events")
    refresher = MartRefresher(spark, work_dir(spark, "visitor_mart_refresh"))
    return refresh_in_steps(refresher, acc, ev, steps=3)
