"""Connected components of an edge table, without collecting it.

Large and small stars alternate: every node's higher, then lower neighbours are
attached to the smallest node around it, until each component is one star
around its smallest member.  Edges lead from the higher node ``a`` to the lower
``b`` throughout.  Every round is two joins and three aggregates over them, and
its result is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest lower neighbour of every node that has one."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for every node that has an edge to another.

    ``edges`` has the columns ``a`` and ``b`` of any one orderable type; loops,
    repeated and reversed edges and nulls do no harm.  The result has ``node``
    and ``component``, one row per node.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = edges.filter("a <> b").select(high.alias("a"), low.alias("b")).distinct().checkpoint()
    before, now = None, _fingerprint(edges)
    while before != now:
        lower = _lowest(edges).withColumnRenamed("a", "b")
        large = edges.join(lower, "b", "left").select("a", F.coalesce("low", "b").alias("b"))
        centres = _lowest(large)
        small = large.join(centres, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.union(centres).distinct().checkpoint()
        before, now = now, _fingerprint(edges)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(centres)
