"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its two-word shingles.  Independent trees branch the
sets recursively: every tree node selects one or two minwise tokens (1.25 on
average, one over the similarity sought), and a set follows the branches named by
its own values there.  Similar sets share a path in some tree with near
certainty.  Nodes that have become small are compared exhaustively on short
sketches, larger ones branch on as long as that parts their sets.

Candidate links are then confirmed on the full sets.  First only the nearest
candidates of every set are confirmed, in large nodes among random parts; what these
links connect needs no more links.  Afterwards all candidates between different
components are, in blocks that hold each full set once instead of once a pair.  Nodes
that stayed large are compared completely there, part by part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from martkit.llm.components import connected_components
from martkit.llm.texts import with_text_features
from martkit.session import checkpoint_root

# Links join sets of which the shared part is at least this percentage of their union.
SIMILARITY = 80
# Independent trees: a pair at the limit shares a node of depth 3 in one tree with
# probability 0.64.  The trees draw on the same minwise tokens, of which a pair shares a
# varying part; with so many trees, all but one in some thousands of such pairs meet.
TREES = 14
FIRST_DEPTH, LAST_DEPTH = 3, 6
# Sets in a node that are compared with each other.
NODE_SETS = 32
# Average similarity from which branching would not part the sets of a large node.
DENSE = 0.65
# Sets in a part of a large node; any two parts of different components are compared.
PART_SETS = 512
# Nearest candidates of a set that are confirmed before all others.
NEAREST = 3
# Minwise tokens of a set.  Two bits of each form the sketch; of 64 pairs of bits, 9.6
# differ on average at the limit, with a standard deviation of 2.9.  More than 24 differ
# for a few in a million such pairs.
TOKENS, MOST_DIFFERENT = 64, 24
# Documents whose ids are broadcast to pick out their texts; beyond, Spark joins by shuffle.
BROADCAST_IDS = 1_000_000

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_FACTORS, _TERMS = np.random.default_rng(7).integers(0, 2**64, (2, TOKENS), np.uint64) | np.uint64(1)
_PAIRS = np.uint64(0x5555555555555555)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct two-word shingles; a single word is its own shingle."""
    words = text.encode().lower().split() if text else []
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) > 1:
        hashes = hashes[:-1] * _MIX[0] + (hashes[1:] ^ (hashes[1:] >> np.uint64(31))) * _MIX[1]
    return np.unique(hashes ^ (hashes >> np.uint64(32)))


def set_id(shingle_set: np.ndarray) -> bytes | None:
    """An id that equal sets share; the empty set has none."""
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest() if len(shingle_set) else None


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets are similar enough for a link."""
    if 100 * min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILARITY * (len(a) + len(b) - shared)


def _summaries(texts: list[str | None]) -> list:
    """Columns of a batch: set size, set id, minwise tokens and the two halves of the sketch."""
    sets = [shingles(t) for t in texts]
    sizes = np.array(list(map(len, sets)), np.int64)
    minwise = np.zeros((len(sets), TOKENS), np.uint64)
    if len(filled := np.flatnonzero(sizes)):
        joined, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
        for i in range(TOKENS):
            minwise[filled, i] = np.minimum.reduceat(joined * _FACTORS[i] + _TERMS[i], starts)
    shifts = np.arange(0, 64, 2, dtype=np.uint64)
    bits = ((minwise * _MIX[0]) >> np.uint64(62)).reshape(-1, 2, 32)
    halves = np.bitwise_or.reduce(bits << shifts, axis=2).view(np.int64)
    tokens = (minwise >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return [sizes, list(map(set_id, sets)), list(tokens), halves[:, 0], halves[:, 1]]


def _branch(rows: DataFrame) -> DataFrame:
    """Replace every row by its children: the selected tokens of its ``node``."""
    first = F.pmod(F.xxhash64("node"), F.lit(TOKENS)).cast("int")

    def child(position) -> Column:
        return F.xxhash64("node", position, F.element_at("tokens", position + 1))

    second = F.when(F.pmod(F.xxhash64("node", F.lit(1)), F.lit(4)) == 0, child((first + TOKENS // 2) % TOKENS))
    return rows.withColumn("node", F.explode(F.array_compact(F.array(child(first), second))))


_SUMMARY = ["set_id", "n", "left", "right"]


def _with_likeness(rows: DataFrame) -> DataFrame:
    """Add how similar the sets of a node are on average, and the node's first set.

    The share p of sets with a given sketch bit tells how many pairs agree in it:
    p**2 + (1 - p)**2, which is half for unrelated sets and 1 for equal ones.
    """
    shares = [F.avg(F.shiftright("left", 2 * i).bitwiseAND(1)) for i in range(32)]
    agreeing = sum((p * p + (1 - p) * (1 - p) for p in shares), F.lit(0.0)) / len(shares)
    first = F.min(F.struct(*_SUMMARY))
    return rows.join(rows.groupBy("node").agg((2 * agreeing - 1).alias("alike"), first.alias("first")), "node")


def _dealt_out(rows: DataFrame) -> DataFrame:
    """Large nodes in random parts of about ``NODE_SETS``, each joined by the node's first set."""
    part = F.pmod(F.xxhash64("node", "set_id"), F.ceil(F.col("size") / (NODE_SETS - 1)))
    dealt = rows.withColumn("part", F.xxhash64("node", part))
    firsts = dealt.select("part", "first.*").distinct()
    return dealt.select(F.col("part").alias("node"), *_SUMMARY).union(firsts)


def split_nodes(sets: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Branch all sets until their nodes are small, or until branching does not help.

    Both results have rows of ``node`` and a set's summary: the small nodes, and those
    that stay large because their sets are alike on average or the last depth is reached.
    """
    rows = sets.withColumn("node", F.explode(F.array(*[F.lit(t).cast("long") for t in range(TREES)])))
    for _ in range(FIRST_DEPTH):
        rows = _branch(rows)
    small, large = [], []
    for depth in range(FIRST_DEPTH, LAST_DEPTH + 1):
        rows = rows.select("node", *_SUMMARY)
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        rows = rows.join(sizes, "node").checkpoint()
        small.append(rows.filter(F.col("size") <= NODE_SETS).drop("size"))
        rows = rows.filter(F.col("size") > NODE_SETS)
        if rows.isEmpty():
            break
        rows = _with_likeness(rows).checkpoint()
        dense = (F.col("alike") >= DENSE) | F.lit(depth == LAST_DEPTH)
        large.append(rows.filter(dense))
        rows = _branch(rows.filter(~dense).join(sets.select("set_id", "tokens"), "set_id"))
    return reduce(DataFrame.unionByName, small), large


def _paired_parts(rows: DataFrame) -> DataFrame:
    """Large nodes as pairs of parts, in which all sets of different components meet.

    The sets of a node's largest component need no comparison with each other, so its
    parts are paired only with those of the other sets.
    """
    same = rows.groupBy("node", "component").agg(F.count(F.lit(1)).alias("same"))
    nodes = same.groupBy("node").agg(F.sum("same").alias("all"), F.max(F.struct("same", "component")).alias("main"))
    n_main, n_other = F.ceil(F.col("main.same") / PART_SETS), F.ceil((F.col("all") - F.col("main.same")) / PART_SETS)
    nodes = nodes.filter("main.same < all").select("node", "main.component", n_main.alias("n_main"), n_other.alias("n_other"))
    rows = rows.join(nodes.withColumnRenamed("component", "main"), "node")
    in_main, place = F.col("component") == F.col("main"), F.xxhash64("set_id")
    part = F.when(in_main, F.col("n_other") + F.pmod(place, "n_main")).otherwise(F.pmod(place, "n_other"))
    last = F.when(in_main, F.col("n_other")).otherwise(F.col("n_other") + F.col("n_main")) - 1
    paired = rows.withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    pair = F.xxhash64("node", F.least("part", "with"), F.greatest("part", "with"))
    return paired.filter("part <> with").select(pair.alias("node"), *_SUMMARY, "component")


def _alike(node: np.ndarray, rows: pa.StructArray) -> np.ndarray:
    """Pairs of different components in a node that their sketches allow to be similar.

    ``node`` numbers the node of each row, in order.  The result has three rows: the
    positions of both sets and the number of sketch places in which they differ.
    """
    component = rows.field("component").dictionary_encode().indices.to_numpy()
    n = rows.field("n").to_numpy()
    halves = [rows.field(h).to_numpy().view(np.uint64) for h in ("left", "right")]
    pairs = [np.zeros((3, 0), np.int64)]
    for lag in range(1, np.unique(node, return_counts=True)[1].max(initial=0)):
        b = np.flatnonzero((node[lag:] == node[:-lag]) & (component[lag:] != component[:-lag])) + lag
        b = b[100 * np.minimum(n[b - lag], n[b]) >= SIMILARITY * np.maximum(n[b - lag], n[b])]
        different = np.zeros(len(b), np.int64)
        for half in halves:
            other = half[b - lag] ^ half[b]
            different += np.bitwise_count((other | (other >> np.uint64(1))) & _PAIRS)
        pairs.append(np.stack((b - lag, b, different))[:, different <= MOST_DIFFERENT])
    return np.concatenate(pairs, axis=1)


def _in_nodes(nodes: DataFrame, choose: Callable[[np.ndarray, pa.StructArray], pa.RecordBatch], made: str) -> DataFrame:
    """Apply ``choose`` to the pairs of :func:`_alike` and the rows, many whole nodes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("sets").value_lengths().to_numpy(zero_copy_only=False)
            small = sizes <= 2 * NODE_SETS
            for chosen in (np.flatnonzero(small), *np.flatnonzero(~small)[:, None]):  # large ones have many pairs
                rows = batch.column("sets").take(pa.array(chosen)).flatten()
                yield choose(_alike(np.repeat(np.arange(len(chosen)), sizes[chosen]), rows), rows)

    summary = F.struct(*_SUMMARY, "component")
    sets = F.array_sort(F.collect_list(summary)).alias("sets")  # at most two parts of a large node
    return nodes.groupBy("node").agg(sets).select("sets").mapInArrow(run, made).distinct()


def _nearest(nodes: DataFrame) -> DataFrame:
    """The ``NEAREST`` earlier candidates ``a`` of each set ``b``."""

    def choose(pairs: np.ndarray, rows: pa.StructArray) -> pa.RecordBatch:
        pairs = pairs[:, np.lexsort((pairs[0], pairs[2], pairs[1]))]
        a, b, different = pairs[:, np.unique(pairs[1], return_index=True)[1]]  # one a node
        ids = rows.field("set_id")
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(a)), ids.take(pa.array(b)), pa.array(different)], ["a", "b", "different"]
        )

    partners = F.array_sort(F.collect_list(F.struct("different", "a"))).alias("partners")
    pairs = _in_nodes(nodes, choose, "a binary, b binary, different long").groupBy("b").agg(partners)
    return pairs.select(F.explode(F.slice("partners.a", 1, NEAREST)).alias("a"), "b")


def _open_blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of sets that candidate links between different components connect in a node.

    A row is a set in a block, so there are never more rows than in ``nodes``, however
    many pairs they form.  Equal blocks of several nodes are one.
    """

    def choose(pairs: np.ndarray, rows: pa.StructArray) -> pa.RecordBatch:
        a, b, _ = pairs
        first = np.arange(len(rows))
        while (first[a] != first[b]).any():
            lower = np.minimum(first[a], first[b])
            np.minimum.at(first, a, lower)
            np.minimum.at(first, b, lower)
        members = np.union1d(a, b)
        members = members[np.argsort(first[members], kind="stable")]
        starts = np.flatnonzero(np.diff(first[members], prepend=-1))
        ids = rows.field("set_id").take(pa.array(members)).to_pylist()
        blocks = []
        for start, end in zip(starts, [*starts[1:], len(members)]):
            blocks += [hashlib.blake2b(b"".join(ids[start:end]), digest_size=16).digest()] * (end - start)
        columns = [rows.field(c).take(pa.array(members)) for c in (*_SUMMARY, "component")]
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary()), *columns], ["block", *_SUMMARY, "component"])

    return _in_nodes(nodes, choose, "block binary, set_id binary, n long, left long, right long, component binary")


def _full_sets(ids: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of the sets among ``ids``, each read from one document's text."""
    docs = sets.join(ids.distinct(), "set_id", "left_semi").select(F.col("doc").alias("wanted")).checkpoint()
    if docs.count() <= BROADCAST_IDS:
        docs = F.broadcast(docs)
    texts = documents.join(docs, F.col("doc").eqNullSafe(F.col("wanted")), "left_semi").select("text")

    def worker() -> Callable:
        def compute(batch: list[str | None]) -> list:
            found = [shingles(t) for t in batch]
            return [list(map(set_id, found)), [f.view(np.int64) for f in found]]

        return compute

    full = with_text_features(texts, "text", "set_id binary, shingles array<long>", worker)
    return full.filter("set_id is not null").groupBy("set_id").agg(F.first("shingles").alias("shingles")).checkpoint()


def _full(column: pa.Array, i: int) -> np.ndarray:
    return column[i].values.to_numpy().view(np.uint64)


def _confirmed_pairs(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` whose full sets are similar."""
    pairs = pairs.checkpoint()
    full = _full_sets(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")), sets, documents)
    for side in "ab":
        pairs = pairs.join(full.select(F.col("set_id").alias(side), F.col("shingles").alias(f"full_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("full_a"), batch.column("full_b")
            links = [similar(_full(a, i), _full(b, i)) for i in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    return pairs.select("a", "b", "full_a", "full_b").mapInArrow(run, "a binary, b binary")


def _confirmed_blocks(blocks: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Links between the components that similar full sets in a block connect."""
    blocks = blocks.checkpoint()
    full = _full_sets(blocks.select("set_id"), sets, documents)

    def run(block: pa.Table) -> pa.Table:
        rows = block.combine_chunks().to_batches()[0].to_struct_array()
        ids, full = rows.field("component"), rows.field("shingles")
        component = ids.dictionary_encode().indices.to_numpy().copy()
        n = full.value_lengths().to_numpy()
        distinct, places = np.unique(full.flatten().to_numpy(), return_inverse=True)
        sets, held = np.split(places, np.cumsum(n)[:-1]), np.zeros(len(distinct), bool)
        pairs = _alike(np.zeros(len(rows), np.int64), rows)
        pairs = pairs[:, np.argsort(pairs[0], kind="stable")]
        firsts, starts = np.unique(pairs[0], return_index=True)
        links = []
        for a, others in zip(firsts, np.split(pairs[1], starts[1:])):
            others = others[component[others] != component[a]]
            held[sets[a]] = True
            shared = np.array([np.count_nonzero(held[sets[b]]) for b in others], np.int64)
            held[sets[a]] = False
            linked = others[100 * shared >= SIMILARITY * (n[a] + n[others] - shared)]
            links += [(a, b) for b in linked]
            component[np.isin(component, component[linked])] = component[a]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    return blocks.join(full, "set_id").groupBy("block").applyInArrow(run, "a binary, b binary")


def find_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The component of near-duplicates that every document belongs to.

    The result has one row per input row: ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (the row has
    that id).  Texts without words, and null texts, are linked with nothing.
    Repeated rows are in one component; if the smallest id is repeated, all of
    its rows are kept.  Other input columns are left out.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    # Each of the many steps ends in a checkpoint; its shuffle files are then of no more use.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    texts = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def worker() -> Callable:
        return _summaries

    rows = with_text_features(
        texts, "text", "n long, set_id binary, tokens array<int>, left long, right long", worker
    ).checkpoint()
    summary = [F.first(c).alias(c) for c in ("n", "tokens", "left", "right")]
    sets = rows.filter("set_id is not null").groupBy("set_id").agg(F.min("doc").alias("doc"), *summary).checkpoint()
    small, large = split_nodes(sets)
    nodes = reduce(DataFrame.unionByName, map(_dealt_out, large), small)
    links = _confirmed_pairs(_nearest(nodes.withColumn("component", F.col("set_id"))), sets, texts).checkpoint()
    joined = connected_components(links).withColumnRenamed("node", "set_id")
    component = F.coalesce("component", "set_id").alias("component")
    regrouped = small.join(joined, "set_id", "left").select(*small.columns, component)
    if large:
        whole = reduce(DataFrame.unionByName, large).join(joined, "set_id", "left").select(*small.columns, component)
        regrouped = regrouped.unionByName(_paired_parts(whole))
    merged = connected_components(_confirmed_blocks(_open_blocks(regrouped), sets, texts))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("whole"))
    classes = sets.select("set_id", "doc").join(joined, "set_id", "left").select("set_id", "doc", component)
    classes = classes.join(merged, "component", "left").withColumn("component", F.coalesce("whole", "component"))
    lowest = classes.groupBy("component").agg(F.min("doc").alias("component_id"))
    classes = classes.join(lowest, "component").select("set_id", "component_id")
    found = rows.select("doc", "n", "set_id").join(classes, "set_id", "left")
    component_id = F.when(F.col("set_id").isNull(), F.col("doc")).otherwise(F.col("component_id"))
    return found.select(
        F.col("doc").alias(id_col),
        F.col("n").alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("doc").eqNullSafe(component_id).alias("kept"),
    )
