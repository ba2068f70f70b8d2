"""Site traffic over time: returning visitors, pages that lead to accounts, and totals by day.

Events are first reduced to one row per visitor and the thing counted, with partial
aggregation before the shuffle, so a visitor with a large share of all events costs one
row per week, page or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.calendar import epoch_date
from martkit.functions.clicks import day_part, event_time
from martkit.operators.prefix import tasks_for
from martkit.plans.clickstream import distinct_events

TOPICS = ("Sport", "Politics", "Business")
OTHER_TOPIC = "Unknown"
ALL = "All"
SUBTOTALS = 8  # ways to take day, day part and topic singly or all together


def visitor_retention(events: DataFrame) -> DataFrame:
    """How many visitors of each starting week come back in later weeks.

    Weeks start on Monday, UTC.  A visitor's active weeks fit in one small array, whose
    first entry is the cohort.  Returns ``cohort_week, week_no, cohort_size, visitors``
    for every week in which someone of the cohort was active; week 0 holds all of it.
    """
    monday = F.date_trunc("week", event_time(F.col("epoch_s"))).cast("date")
    weeks = events.select("user_id", monday.alias("week")).groupBy("user_id").agg(
        F.array_sort(F.collect_set("week")).alias("weeks")
    )
    active = weeks.select(F.get("weeks", 0).alias("cohort_week"), F.explode("weeks").alias("week"))
    counted = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("visitors"))
    sizes = counted.filter("week = cohort_week").select("cohort_week", F.col("visitors").alias("cohort_size"))
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    return counted.join(sizes, "cohort_week").select("cohort_week", week_no, "cohort_size", "visitors")


def find_signup_pages(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Readers of each page before they had an account, and how many of them opened one.

    A visitor's accounts open on the earliest ``created_date``; events up to that day
    count, as do all events of visitors without an account.  Visitors with an account of
    unknown date are left out.  Returns ``page_id, readers, signups, signup_pct``.
    """
    opened = accounts.groupBy("user_id").agg(
        F.min("created_date").alias("opened"), F.count_if(F.col("created_date").isNull()).alias("undated")
    )
    reads = events.filter("page_id is not null").groupBy("page_id", "user_id").agg(F.min("epoch_s").alias("first"))
    joined = reads.join(opened, "user_id", "left")
    counting = joined.filter(F.col("undated").isNull() | ((F.col("undated") == 0) & (F.col("opened") >= epoch_date(F.col("first")))))
    pages = counting.groupBy("page_id").agg(F.count(F.lit(1)).alias("readers"), F.count("undated").alias("signups"))
    share = F.lit(100).cast("decimal(20,0)") * F.col("signups") / F.col("readers")
    return pages.withColumn("signup_pct", F.round(share, 2).cast("decimal(5,2)"))


def traffic_breakdown(events: DataFrame, hours: int = 4) -> DataFrame:
    """Events and distinct visitors by day, day part and topic, with every subtotal.

    In a subtotal row, ``day`` is NULL and ``day_part`` and ``topic`` are 'All' where the
    row takes all values together.  Topics other than the three known ones are 'Unknown'.
    """
    topic = F.when(F.col("topic").isin(*TOPICS), F.col("topic")).otherwise(OTHER_TOPIC)
    cell = ["user_id", "_day", "_part", "_topic"]
    labelled = events.select(
        "event_id",
        "user_id",
        epoch_date(F.col("epoch_s")).alias("_day"),
        day_part(event_time(F.col("epoch_s")), hours).alias("_part"),
        topic.alias("_topic"),
    )
    # Both shuffles are cut by rows, the second by those that the subtotals make of each.
    rows = events.count()
    dealt = labelled.repartition(tasks_for(events.sparkSession, rows), *cell)
    seen = distinct_events(dealt, *cell).groupBy(*cell).agg(F.count(F.lit(1)).alias("n"))
    # A visitor has at most one row per day, day part and topic, so all of them fit in one task,
    # which counts the visitor once in every row of the result.
    combined = seen.repartition(tasks_for(events.sparkSession, SUBTOTALS * rows), "user_id")
    for name in ("_day", "_part", "_topic"):
        own = F.struct(F.lit(False).alias("all"), F.col(name).alias("value"))
        every = F.struct(F.lit(True).alias("all"), F.lit(None).alias("value"))
        combined = combined.withColumn(name, F.explode(F.array(own, every)))
    per_visitor = combined.groupBy(*cell).agg(F.sum("n").alias("n"))
    totals = per_visitor.groupBy("_day", "_part", "_topic").agg(
        F.sum("n").alias("events"), F.count("user_id").alias("visitors")
    )
    return totals.select(
        F.col("_day.value").alias("day"),
        F.when(F.col("_part.all"), ALL).otherwise(F.col("_part.value")).alias("day_part"),
        F.when(F.col("_topic.all"), ALL).otherwise(F.col("_topic.value")).alias("topic"),
        "events",
        "visitors",
    )
