"""Ranking operators: top-k, top-k per group, rows at the maximum, global
positions and top fractions.

None of them sorts the whole input in one task:

* ``top_k`` becomes Spark's ``TakeOrderedAndProject``: every partition keeps
  its own k best rows and only those meet in the final task.
* ``top_k_per_group`` is a ``row_number`` filter, which Spark plans with a
  partial per-group limit before the shuffle, so a hot group sends at most k
  rows per partition.
* ``rows_at_max`` joins to a one-row aggregate; that single row is the only
  thing broadcast.
* ``with_position`` range-partitions the rows on the full sort key (Spark
  samples the bounds, so one hot key value is split over many partitions),
  numbers rows inside each partition, checkpoints that result to the shared
  checkpoint folder so the numbering is fixed, and adds each partition's
  offset from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import checkpoint_root, shuffle_partitions

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    ``order`` should end with a unique key so that the result is deterministic.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its greatest non-NULL value; ties are all kept."""
    top = df.agg(F.max(column).alias("_max_value"))
    return (
        df.join(F.broadcast(top), F.col(column) == F.col("_max_value"), "inner")
        .drop("_max_value")
    )


# Rows per range partition that global numbering aims at.
ROWS_PER_RANGE = 2_000_000


def range_partitions(spark, rows: int | None) -> int:
    """Range partitions for ``rows`` rows: the shuffle width, or more when the rows need them."""
    width = shuffle_partitions(spark)
    return width if rows is None else max(width, -(-int(rows) // ROWS_PER_RANGE))


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    total_col: str | None = None,
    partitions: int | None = None,
    rows_hint: int | None = None,
) -> DataFrame:
    """Add the 1-based position of every row in the total ``order`` of the whole table.

    ``order`` must end with a unique key.  With ``total_col`` the row count of
    the table is added as well, so fractions of the table can be taken without
    a separate count.  ``rows_hint``, an upper bound of the row count that the
    caller has cheaply (such as the count of the table the rows come from),
    sizes the range partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or range_partitions(spark, rows_hint)
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    numbered = numbered.withColumn("_part", part).withColumn(
        "_row_in_part", F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    out = numbered.join(F.broadcast(offsets), "_part").withColumn(
        position_col, F.col("_offset") + F.col("_row_in_part") + F.lit(1)
    )
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    return out.drop("_row_id", "_part", "_row_in_part", "_offset", "_total")


def top_fraction(
    df: DataFrame, order: Sequence[Column], fraction: float, rounding: str = "half_even",
    rows_hint: int | None = None,
) -> DataFrame:
    """The first ``n * fraction`` rows of ``df`` in ``order``.

    ``rounding`` is ``'half_even'`` (banker's rounding of ``n * fraction``) or
    ``'floor'``.  ``rows_hint`` is passed to :func:`with_position`.
    """
    ranked = with_position(df, order, "_position", "_n", rows_hint=rows_hint)
    # Exact decimal product: as a double, 25 * 0.1 is 2.5000000000000004 and
    # would round up instead of to the even neighbour.
    scaled = F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(str(fraction)))
    keep = F.bround(scaled, 0) if rounding == "half_even" else F.floor(scaled)
    return ranked.filter(F.col("_position") <= keep).drop("_position", "_n")
