"""Find benchmark passages in training documents with an FM-index per shard.

Each shard of documents is indexed by its words, and every phrase of the
benchmark (thirteen consecutive words; a shorter item is one phrase) is searched
backwards in that index.  Occurrences are located and merged into removal spans.

Only stretches of words that could hold a phrase are indexed: a word outside the
benchmark can be in none, and neither can a stretch shorter than every phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from martkit.llm.fm_index import FMIndex

WINDOW = 13
# Benchmark items are searched in blocks of about so many bytes of text.
BLOCK_BYTES = 16 << 20
# Indexed words after which a task closes a shard.
SHARD_WORDS = 1 << 20

# Words are runs of digits, letters and all characters outside ASCII; A-Z count as a-z.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The lower-case words of a text; a null text has none."""
    return text.encode().translate(_WORDS).split() if text else []


class Phrases(NamedTuple):
    """The distinct phrases of some benchmark items, as numbers of words from 1."""

    vocabulary: dict[bytes, int]
    by_length: dict[int, np.ndarray]
    items: dict[int, list[list[int]]]

    @property
    def shortest(self) -> int:
        return min(self.by_length, default=0)


def phrases_of(items: list[tuple[int, str | None]], window: int = WINDOW) -> Phrases:
    """Cut (id, text) items into phrases of ``window`` words."""
    vocabulary: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[int]] = defaultdict(set)
    for item_id, text in items:
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        for at in range(max(1, len(numbers) - window + 1) if numbers else 0):
            holders[tuple(numbers[at : at + window])].add(item_id)
    lengths = sorted({len(p) for p in holders})
    phrases = {n: [p for p in holders if len(p) == n] for n in lengths}
    return Phrases(
        vocabulary,
        {n: np.array(ps, np.int64) for n, ps in phrases.items()},
        {n: [sorted(holders[p], key=str) for p in ps] for n, ps in phrases.items()},
    )


def _candidates(words: list[bytes], phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and places of the words in stretches that could hold a phrase."""
    numbers = np.fromiter(map(phrases.vocabulary.get, words, repeat(0)), np.int64, len(words))
    edges = np.flatnonzero(np.diff(np.concatenate(([0], numbers != 0, [0]))))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= phrases.shortest
    if not phrases.shortest or not long.any():
        return numbers[:0], numbers[:0]
    inside = np.zeros(len(words) + 1, np.int64)
    inside[starts[long]] += 1
    inside[ends[long]] -= 1
    places = np.flatnonzero(np.cumsum(inside)[:-1])
    return numbers[places], places


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]


class Found(NamedTuple):
    """What a search found in one text."""

    n_words: int
    places: np.ndarray
    items: set[int]


def search_texts(texts: Iterable[str | None], phrases: Phrases) -> list[Found]:
    """For each text its number of words, the places of hit words and the items in it."""
    found: list[Found] = []
    shard: list[tuple[int, np.ndarray, np.ndarray]] = []
    held = 0

    def close() -> None:
        numbers, places = [], []
        for _, own, at in shard:
            # A cut in front of every stretch; its place is never a hit.
            first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            numbers.append(np.insert(own, first, 0))
            places.append(np.insert(at, first, -1))
        owner = np.repeat([text for text, _, _ in shard], list(map(len, numbers)))
        symbols, place = np.concatenate(numbers), np.concatenate(places)
        index = FMIndex(symbols, len(phrases.vocabulary))
        hit = np.zeros(len(symbols), bool)
        for length, rows in phrases.by_length.items():
            which, at = index.locate(rows)
            for k in range(length):
                hit[at + k] = True
            for text, phrase in set(zip(owner[at].tolist(), which.tolist(), strict=True)):
                found[text].items.update(phrases.items[length][phrase])
        texts_hit, first = np.unique(owner[hit], return_index=True)
        for text, hits in zip(texts_hit.tolist(), np.split(place[hit], first[1:]), strict=bool(len(first))):
            found[text] = found[text]._replace(places=hits)

    for i, text in enumerate(texts):
        words = words_of(text)
        own, at = _candidates(words, phrases)
        found.append(Found(len(words), own[:0], set()))
        if len(own):
            shard.append((i, own, at))
            held += len(own)
        if held >= SHARD_WORDS:
            close()
            shard, held = [], 0
    if shard:
        close()
    return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    """The benchmark's items in blocks of bounded size."""
    block, held = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1] or "")
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Removal spans and benchmark items found in every document.

    ``benchmark`` has ``item_id`` and ``text``.  The result has one row per input
    row: ``n_words``, ``spans`` (merged [start, end) ranges of words), ``n_hit``
    (words in them) and ``items`` (ids of the items found, sorted as strings).
    A null or empty text has no words and no spans; a benchmark item without
    words occurs nowhere.  Repeated rows are judged alike; other input columns
    are left out.  The benchmark is searched in blocks, so it may be of any size.
    """
    context = documents.sparkSession.sparkContext
    found = documents.select(
        F.col(id_col),
        F.col(text_col),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans"),
        F.expr("cast(array() as array<long>)").alias("items"),
    )

    def searcher(phrases: Broadcast, schema: pa.Schema) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                texts = (text.as_py() for text in batch.column(text_col))
                n_words = []
                for i, (n, places, occurring) in enumerate(search_texts(texts, phrases.value)):
                    n_words.append(n)
                    if len(places):
                        hit = np.zeros(n, bool)
                        hit[places] = True
                        for s in spans[i]:
                            hit[s["start"] : s["end"]] = True
                        spans[i] = _spans(hit)
                        items[i] = sorted({*items[i], *occurring}, key=str)
                made = {"n_words": n_words, "spans": spans, "items": items}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[f.name], f.type) if f.name in made else batch.column(f.name) for f in schema],
                    schema=schema,
                )

        return run

    blocks = _blocks(benchmark.select(F.col("item_id").cast("long"), F.col("text")))
    block = next(blocks, [])
    while block is not None:
        following = next(blocks, None)
        out = found.schema if following else found.drop(text_col).schema  # the last search drops the text
        phrases = context.broadcast(phrases_of(block))  # of BLOCK_BYTES at most
        found = found.mapInArrow(searcher(phrases, to_arrow_schema(out)), out)
        block = following
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(id_col, "n_words", "spans", hit.alias("n_hit"), "items")

