"""Mix sources to target weights by hash thresholds, without sorting.

Every row has a fixed hash.  A source that should give a part of its words gives
the rows whose hash lies below a threshold, so a larger budget always contains a
smaller one and reruns agree.  The threshold comes from histograms: words summed
by source and leading hash bits show in which bucket the budget runs out, and
only that bucket is then summed by the next bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.texts import WORD
from martkit.session import checkpoint_root

# Three histograms of 1,024 buckets: one row in a billion is told apart.
LEVELS, BITS = 3, 10
HASH_BITS = LEVELS * BITS


def source_targets(sources: DataFrame, weights: Sequence[float], most_passes: int) -> DataFrame:
    """Add ``target`` to a table with one row per source and its ``source_size``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the total size by them.  A target stops at ``most_passes`` times its
    source's size, and the excess is shared again until none is above.  Sorted
    by limit per weight, the sources at their limit come first, so running sums
    replace the repeated sharing.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(rank - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = sources.withColumn("_weight", weight.cast("double")).withColumn(
        "_limit", F.col("source_size") * F.lit(float(most_passes))
    )
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    level = left / F.sum("_weight").over(rest)
    levelled = weighed.withColumn("_level", level).withColumn(
        "_level", F.max(F.when(F.col("_weight") * F.col("_level") <= F.col("_limit"), F.col("_level"))).over(everything)
    )
    shared = F.coalesce(F.col("_weight") * F.col("_level"), F.col("_limit"))
    return levelled.withColumn("target", F.least("_limit", shared)).drop("_weight", "_limit", "_level")


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source in ``budgets`` (``source``, ``budget``) the hash ``threshold``
    below which its rows come nearest to the budget."""
    found = budgets.select(F.col("source").alias("_source"), F.col("budget").alias("_left"), F.lit(0).cast("long").alias("_prefix"))
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - level * BITS
        same = F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("hash", shift + BITS) == F.col("_prefix"))
        inside = rows.join(found, same).withColumn("_bucket", F.shiftright("hash", shift))
        sums = inside.groupBy("_source", "_left", "_bucket").agg(F.sum("size").alias("_size"))
        upto = Window.partitionBy("_source").orderBy("_bucket")  # at most 1,024 rows for each source
        reached = sums.withColumn("_upto", F.sum("_size").over(upto))
        boundary = F.when(F.col("_upto") > F.col("_left"), F.struct("_bucket", "_upto", "_size"))
        at = F.coalesce(F.min(boundary), F.max(F.struct("_bucket", "_upto", "_size"))).alias("_at")
        found = reached.groupBy("_source", "_left").agg(at).select(
            "_source",
            (F.col("_left") - F.col("_at._upto") + F.col("_at._size")).alias("_left"),
            F.col("_at._bucket").alias("_prefix"),
            F.col("_at._size").alias("_size"),
        )
    nearest = F.col("_prefix") + (F.col("_left") * 2 > F.col("_size")).cast("long")
    return found.select("_source", nearest.alias("threshold"))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_passes: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each row a mix with the given source weights takes.

    ``size`` is a row's number of words (null text: 0) and ``target`` what its
    source should give.  Whole passes over a source come first; a row is taken
    once more if its hash lies below the source's threshold, so ``taken`` is a
    multiple of ``size``, at most ``most_passes`` times.  Rows alike in id and
    text share a hash and are taken together.  A null source is a source of its
    own.  An empty table gives an empty result; other columns are left out.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(
        F.col(id_col).alias("_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - HASH_BITS).alias("hash"),
    ).checkpoint()  # the texts are read once
    sources = source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_passes
    )
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("_passes", passes).withColumn(
        "budget", F.col("target") - F.col("_passes") * F.col("source_size")
    )
    thresholds = _thresholds(rows, sources)
    plan = sources.join(thresholds, F.col("source").eqNullSafe(F.col("_source"))).drop("source")
    more = (F.col("hash") < F.col("threshold")).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("_id").alias(id_col),
        F.col("source").alias(source_col),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.least(F.col("_passes") + more, F.lit(most_passes))).cast("long").alias("taken"),
    )
