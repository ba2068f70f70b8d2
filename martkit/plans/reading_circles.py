"""Offer readers pages that they have not read yet, from the circle of pages that they read in.

Pages are parted into circles by who reads them.  Every page follows the favourite of
its readers: of all pages that rank above it, the one that is most often the most
visited page of a reader.  Pages that follow each other up to the same page are a
circle.  A site whose readers share their favourites has one circle, in which the
offers are its most visited pages; audiences that have nothing in common have their own.

A reader is offered the most visited unread pages of the circle that holds most of what
they read, and then those of the whole site.  Unread pages are the gaps between the ranks
of read ones, so readers are never paired with all pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.prefix import running_positions, with_next
from martkit.operators.ranking import with_position
from martkit.plans.topic_readers import CUTOFF
from martkit.session import checkpoint_root

# Share of a page's readers that must have a favourite in common for the page to follow it.
COMMON = 0.05


def _followed_to_the_end(follows: DataFrame) -> DataFrame:
    """``place`` and ``circle``, the last page reached from it; each step doubles the distance."""
    while True:
        onward = follows.select(F.col("place").alias("circle"), F.col("circle").alias("onward"))
        moved = follows.join(onward, "circle").select("place", F.col("onward").alias("circle"), "circle").toDF(
            "place", "circle", "before"
        ).checkpoint()
        follows = moved.select("place", "circle")
        if moved.filter("circle <> before").isEmpty():
            return follows


def page_circles(reads: DataFrame) -> DataFrame:
    """All read pages: ``page_id``, ``place`` by readers, ``circle``, ``circle_place`` and ``circle_size``.

    ``reads`` has one row per ``user_id`` and ``page_id``.  A circle is named by the
    place of its most visited page.
    """
    visited = reads.groupBy("page_id").agg(F.count(F.lit(1)).alias("readers"))
    pages = with_position(visited, [F.desc("readers"), F.col("page_id")], "place").checkpoint()
    placed = reads.join(pages, "page_id").select("user_id", "place", "readers")
    favorites = placed.groupBy("user_id").agg(F.min("place").alias("favorite"))
    common = placed.join(favorites, "user_id").filter("favorite < place").groupBy("place", "favorite").agg(
        F.count(F.lit(1)).alias("together"), F.first("readers").alias("readers")
    )
    followed = common.filter(F.col("together") > COMMON * F.col("readers")).groupBy("place").agg(
        F.max(F.struct("together", -F.col("favorite"))).alias("best")
    )
    follows = pages.join(followed.select("place", (-F.col("best.col2")).alias("followed")), "place", "left").select(
        "place", F.coalesce("followed", "place").alias("circle")
    )
    circles = _followed_to_the_end(follows.checkpoint())
    sizes = circles.groupBy("circle").agg(F.count(F.lit(1)).alias("circle_size"))
    return (
        running_positions(circles, "place", [], ["circle"], "circle_place")
        .join(sizes, "circle")
        .join(pages.select("page_id", "place"), "place")
        .select("page_id", "place", "circle", "circle_place", "circle_size")
        .checkpoint()
    )


def first_unread(reads: DataFrame, readers: DataFrame, k: int) -> DataFrame:
    """The first ``k`` places from 1 to a reader's ``size`` that are not among their ``reads``.

    ``reads`` has distinct pairs of ``user_id`` and ``place``, ``readers`` has ``user_id``
    and ``size``.  The result has ``user_id``, ``rank`` and ``place``.
    """
    starts = readers.select("user_id", F.lit(0).cast("long").alias("place"))
    rows = reads.select("user_id", "place").union(starts).checkpoint()
    rows = with_next(rows, "place", [], "place", ["user_id"], "next").checkpoint()
    rows = running_positions(rows, "place", [], ["user_id"]).join(readers, "user_id")
    passed = F.col("place") - F.col("position") + 1  # unread places before this one
    last = F.least(F.coalesce(F.col("next") - 1, "size"), F.col("place") + k - passed)
    gaps = rows.select("user_id", "place", passed.alias("passed"), last.alias("last")).filter("last > place")
    unread = gaps.withColumn("unread", F.explode(F.sequence(F.col("place") + 1, "last")))
    rank = F.col("passed") + F.col("unread") - F.col("place")
    return unread.select("user_id", rank.cast("int").alias("rank"), F.col("unread").alias("place"))


def recommend_pages_to_readers(
    accounts: DataFrame, events: DataFrame, k: int = 5, cutoff: dt.datetime = CUTOFF
) -> DataFrame:
    """``user_id, rank, page_id, read_after``: up to ``k`` unread pages for each account holder.

    Readers are account holders who read a page before ``cutoff``; any event on a page
    reads it.  ``read_after`` tells whether they read the page from then on.  Events
    without a visitor or a page are left out.
    """
    checkpoint_root(events.sparkSession)
    end = int(cutoff.timestamp())
    seen = (
        events.filter("user_id is not null and page_id is not null")
        .groupBy("user_id", "page_id")
        .agg((F.min("epoch_s") < end).alias("before"), (F.max("epoch_s") >= end).alias("after"))
        .checkpoint()
    )
    past = seen.filter("before").select("user_id", "page_id")
    pages = page_circles(past)
    owners = accounts.select("user_id").distinct()
    reads = past.join(owners, "user_id", "left_semi").join(pages, "page_id").drop("page_id").checkpoint()

    shares = reads.groupBy("user_id", "circle").agg(F.count(F.lit(1)).alias("read"), F.first("circle_size").alias("size"))
    home = F.max(F.struct("read", -F.col("circle"), "size")).alias("home")
    readers = shares.groupBy("user_id").agg(home).select(
        "user_id", (-F.col("home.col2")).alias("circle"), F.col("home.size").alias("size")
    ).checkpoint()
    at_home = reads.join(readers.select("user_id", "circle"), ["user_id", "circle"])
    offers = first_unread(at_home.select("user_id", F.col("circle_place").alias("place")), readers.drop("circle"), k)
    in_circle = pages.select("circle", F.col("circle_place"), F.col("place").alias("site_place"))
    offers = offers.join(readers.select("user_id", "circle"), "user_id").withColumnRenamed("place", "circle_place").join(
        in_circle, ["circle", "circle_place"]
    ).select("user_id", "rank", F.col("site_place").alias("place")).checkpoint()

    found = offers.groupBy("user_id").agg(F.count(F.lit(1)).alias("found"))
    short = readers.select("user_id").join(found, "user_id", "left").select(
        "user_id", F.coalesce("found", F.lit(0)).cast("int").alias("found"), F.lit(pages.count()).alias("size")
    ).filter(F.col("found") < k).checkpoint()
    if not short.isEmpty():
        known = reads.select("user_id", "place").union(offers.select("user_id", "place"))
        known = known.join(short, "user_id", "left_semi")
        more = first_unread(known, short.drop("found"), k).join(short, "user_id").select(
            "user_id", (F.col("rank") + F.col("found")).alias("rank"), "place"
        )
        offers = offers.union(more.filter(F.col("rank") <= k))

    later = seen.filter("after").select("user_id", "page_id", F.lit(True).alias("read_after"))
    return offers.join(pages.select("place", "page_id"), "place").join(
        later, ["user_id", "page_id"], "left"
    ).select("user_id", "rank", "page_id", F.coalesce("read_after", F.lit(False)).alias("read_after"))
