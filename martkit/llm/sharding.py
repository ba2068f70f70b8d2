"""Minimax contiguous partition of atomic groups into shards.

Rows with equal texts form a group that no cut may part.  Groups are ordered by
a hash of their text, and the shards are contiguous stretches of that order.  A
binary search finds the smallest capacity for which greedy filling needs no more
shards than asked for; the cuts are then placed under that capacity, as near to
equal sizes as it allows.

The driver never sees all groups.  It works on a summary of the order: stretches
of groups with their total sizes.  Where a greedy run stops in front of a stretch
that holds several groups, that stretch is summed more finely, and the search is
repeated until every such stop is in front of a single group.  The capacity is
then the exact optimum.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.ranking import with_position
from martkit.session import checkpoint_root

# Bits of the group hash, of the first summary, and added by each refinement.
HASH_BITS, FIRST_BITS, MORE_BITS = 60, 12, 8


class Stretch(NamedTuple):
    """Neighbouring groups: the first ``bits`` bits of their hashes, and their sums."""

    first: int
    bits: int
    size: int
    rows: int
    groups: int


def _greedy(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Positions of the stretches that open a new shard when each is filled up to
    ``capacity``, or None if more than ``shards`` are needed; ``ends`` are running sums."""
    cuts, filled = [], 0
    while (at := bisect_right(ends, filled + capacity)) < len(ends):
        before = ends[at - 1] if at else 0
        if before == filled or len(cuts) == shards - 1:
            return None
        cuts.append(at)
        filled = before
    return cuts


def _stops(ends: list[int], capacity: int, shards: int) -> set[int]:
    """Stretches that a greedy run of ``capacity`` stops in front of."""
    stops, filled = set(), 0
    while len(stops) < shards and (at := bisect_right(ends, filled + capacity)) < len(ends):
        stops.add(at)
        before = ends[at - 1] if at else 0
        filled = before if before > filled else ends[at]
    return stops


def smallest_capacity(sizes: list[int], shards: int) -> tuple[int, set[int]]:
    """The smallest feasible capacity, and the stretches that barred smaller ones."""
    ends = list(accumulate(sizes))
    low, high = max(-(-ends[-1] // shards), 1), ends[-1]
    barred: set[int] = set()
    while low < high:
        middle = (low + high) // 2
        if _greedy(ends, middle, shards) is None:
            barred |= _stops(ends, middle, shards)
            low = middle + 1
        else:
            high = middle
    return high, barred


def even_cuts(sizes: list[int], capacity: int, shards: int) -> list[int]:
    """Opening positions of the shards after the first: as even as ``capacity`` allows.

    Each shard ends nearest to an equal share of what is left, but neither above
    the capacity nor so early that the remaining shards could not hold the rest.
    """
    ends = [0, *accumulate(sizes)]
    earliest, at = [len(sizes)], len(sizes)  # from where so many shards hold the rest
    for _ in range(shards):
        while at and ends[earliest[-1]] - ends[at - 1] <= capacity:
            at -= 1
        earliest.append(at)
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        wanted = ends[start] + (ends[-1] - ends[start]) / left
        stop = max(bisect_right(ends, wanted) - 1, start)
        if stop < len(sizes) and ends[stop + 1] - wanted < wanted - ends[stop]:
            stop += 1
        most = bisect_right(ends, ends[start] + capacity) - 1
        start = min(max(stop, earliest[left - 1]), most)
        cuts.append(start)
    return cuts


def _summarised(groups: DataFrame, bits: int, within: list[Stretch] = ()) -> list[Stretch]:
    """Sums of the groups by their first ``bits`` bits, of all or of some stretches."""
    if within:
        prefix = F.shiftright("group", HASH_BITS - within[0].bits)
        groups = groups.filter(prefix.isin([s.first for s in within]))
    sums = groups.groupBy(F.shiftright("group", HASH_BITS - bits).alias("first")).agg(
        F.sum("size"), F.sum("rows"), F.count(F.lit(1))
    )
    return [Stretch(first, bits, *rest) for first, *rest in sums.collect()]  # at most 2 ** MORE_BITS each


def plan_shards(groups: DataFrame, shards: int) -> list[Stretch]:
    """The first stretch of every shard after the first, with ``rows`` and ``size``
    holding the sums over everything before it.

    ``groups`` has one row per group: ``group`` (hash), ``size`` and ``rows``.
    """
    order = sorted(_summarised(groups, FIRST_BITS))
    while order:
        capacity, barred = smallest_capacity([s.size for s in order], shards)
        coarse = [order[i] for i in barred if order[i].groups > 1]
        if not coarse:
            break
        bits = min(s.bits for s in coarse)
        coarse = [s for s in coarse if s.bits == bits]
        finer = _summarised(groups, min(bits + MORE_BITS, HASH_BITS), coarse)
        order = sorted(
            [*(set(order) - set(coarse)), *finer], key=lambda s: s.first << (HASH_BITS - s.bits)
        )
    if not order:
        return []
    rows, size = [0, *accumulate(s.rows for s in order)], [0, *accumulate(s.size for s in order)]
    end = Stretch(1, 0, 0, 0, 0)
    return [
        (order[i] if i < len(order) else end)._replace(rows=rows[i], size=size[i])
        for i in even_cuts([s.size for s in order], capacity, shards)
    ]


def shard_documents(
    documents: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Assign every row to one of ``shards`` shards of nearly equal bytes.

    A row's ``size`` is the length of its text in UTF-8 bytes plus 1.  Rows with
    equal texts share a shard, so a group larger than a shard's share makes its
    shard larger.  Rows with a null text count 1 byte and are spread singly.
    ``slot`` numbers the rows of a shard from 0 without gaps; repeated rows get
    a slot each.  An empty table gives an empty result.  Other input columns are
    left out.
    """
    checkpoint_root(documents.sparkSession)
    text = F.col(text_col)
    key = F.when(text.isNull(), F.xxhash64(F.lit("no text"), F.col(id_col))).otherwise(F.xxhash64(text))
    slim = documents.select(
        F.col(id_col),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(key, 64 - HASH_BITS).alias("group"),
    ).checkpoint()  # the texts are read once
    ordered = with_position(slim, [F.col("group"), F.col(id_col), F.col("size")], "_position")
    groups = slim.groupBy("group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    cuts = plan_shards(groups, shards)
    shard, first = F.lit(0), F.lit(0)
    for number, cut in enumerate(cuts, 1):
        after = F.col("group") >= F.lit(cut.first << (HASH_BITS - cut.bits))
        shard, first = F.when(after, number).otherwise(shard), F.when(after, cut.rows).otherwise(first)
    return ordered.select(
        id_col,
        "size",
        "text_crc32",
        shard.cast("int").alias("shard"),
        (F.col("_position") - 1 - first).cast("long").alias("slot"),
    )
