"""Align the tokens of two tokenizers over a corpus, and count which tokens end together.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the two
are linked, and the tokens since the last such place form a group.  Tokens that end
together are suffixes of one another, so the vocabularies alone tell all pairs that can
ever be linked: a few per token, whatever the size of the corpus.

These pairs get a minimal perfect hash.  The first pass counts links in one dense vector
a task, indexed by the hash, and the vectors are summed in a tree.  The second pass
aligns the documents again and looks the counts up; every pair is checked against the
key stored at its place.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.texts import ROWS_PER_CALL, with_text_features
from martkit.llm.token_counts import merge_encoder

# How byte-level vocabularies cut a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUTS = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
# Characters of the pieces whose alignment a worker remembers.
REMEMBERED_CHARS = 2_000_000
# Levels of the tree that sums the tasks' vectors; the last level meets on Spark's driver.
TREE_DEPTH = 3


class PerfectHash:
    """Numbers distinct keys from 0 without gaps.

    Every level is a table of twice as many places as it has keys.  Keys alone at their
    place are numbered there, the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.keys = np.zeros(0, np.int64)
        while len(keys):
            places = self._places(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(places, minlength=2 * len(keys)) == 1
            numbers = np.where(alone, len(self.keys) + np.cumsum(alone) - 1, -1).astype(np.int32)
            self.levels.append(numbers)
            placed = alone[places]
            self.keys = np.concatenate((self.keys, keys[placed][np.argsort(places[placed])]))
            keys = keys[~placed]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key; a key that was not given is an error."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            at = numbers[self._places(keys[left], level, len(numbers))]
            found[left] = at
            left = left[at < 0]
        if len(left) or (len(keys) and (self.keys[found] != keys).any()):
            raise KeyError("unknown keys")
        return found


def linkable_pairs(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """Keys of all token pairs of which one is a suffix of the other."""
    pairs = set()
    for tokens, others, factors in ((first, second, (len(second), 1)), (second, first, (1, len(second)))):
        ids = defaultdict(list)
        for i, token in enumerate(others):
            ids[token].append(i)
        for i, token in enumerate(tokens):
            for start in range(len(token)):
                pairs.update(i * factors[0] + j * factors[1] for j in ids.get(token[start:], ()))
    return np.array(sorted(pairs), np.int64)


class Alignment(NamedTuple):
    """The tokens of many pieces of text in a row, and the places where tokens of both end together."""

    counts: list[np.ndarray]  # tokens of every piece, for each tokenizer
    ids: list[np.ndarray]  # tokens of all pieces
    last: list[np.ndarray]  # positions in ``ids`` of the tokens that end groups
    groups: np.ndarray  # groups up to and including every piece


class Aligner:
    """Encodes pieces of text with a byte-level vocabulary in JSON and a piece model."""

    def __init__(self, vocabulary_file: str, piece_model: bytes):
        encoding = merge_encoder(vocabulary_file, PRE_TOKENS)
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        if encoding is None:
            raise ValueError("the ids of the byte-level vocabulary must follow the order of its merges")
        if any("▁" in self._pieces.id_to_piece(i).lstrip("▁") for i in range(len(self._pieces))):
            raise ValueError("pieces must not run on across a blank")
        self._encode = encoding.encode_ordinary
        # Special tokens have no bytes: no text is encoded with them.
        size = max(json.loads(vocabulary_file)["model"]["vocab"].values()) + 1
        known = {encoding.encode_single_token(t): t for t in encoding.token_byte_values()}
        self.tokens = [[known.get(i, b"") for i in range(size)], list(map(self._bytes, range(len(self._pieces))))]
        self._lengths = [np.array(list(map(len, tokens)), np.int64) for tokens in self.tokens]

    def _bytes(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        if self._pieces.is_control(i) or self._pieces.is_unknown(i):
            return b""
        return bytes([int(piece[1:-1], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _joined(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens[1].__getitem__, ids))

    def linked(self, found: Alignment) -> np.ndarray:
        """Keys of the token pairs that end together, in order."""
        first, second = (ids[last] for ids, last in zip(found.ids, found.last))
        return first * len(self.tokens[1]) + second

    def align(self, pieces: list[str]) -> Alignment:
        """Align pieces that each start with a blank; those that the piece model changes have no tokens."""
        encoded = [list(map(self._encode, pieces)), self._pieces.encode([p[1:] for p in pieces], num_threads=1)]
        if self._joined(chain.from_iterable(encoded[1])) != "".join(pieces).encode():
            for i, piece in enumerate(pieces):
                if self._joined(encoded[1][i]) != piece.encode():
                    encoded[0][i] = encoded[1][i] = []
        counts = [np.array(list(map(len, ids)), np.int64) for ids in encoded]
        ids = [np.fromiter(chain.from_iterable(e), np.int64, n.sum()) for e, n in zip(encoded, counts)]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self._lengths, ids)]
        _, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        return Alignment(counts, ids, last, np.searchsorted(last[0], np.cumsum(counts[0])))


class _Remembered:
    """What ``describe`` makes of the pieces of texts; frequent pieces are described once.

    Texts are cut before a blank that follows a word.  Neither tokenizer has tokens that
    run on across such a place, so the pieces of a text can be aligned apart.
    """

    def __init__(self, describe: Callable[[list[str]], Iterable[object | None]]):
        self._describe, self._known, self._chars = describe, {}, 0

    def __call__(self, texts: list[str | None]) -> list[list | None]:
        """The described pieces of every text; None if a tokenizer changes the text."""
        cut = [_CUTS.split(f" {t}") if t else [] for t in texts]
        if self._chars > REMEMBERED_CHARS:
            self._known, self._chars = {}, 0
        new = list(set().union(*cut).difference(self._known))
        self._known.update(zip(new, self._describe(new), strict=True))
        self._chars += sum(map(len, new))
        found = [list(map(self._known.__getitem__, pieces)) for pieces in cut]
        return [None if None in pieces else pieces for pieces in found]


@lru_cache(maxsize=1)
def _aligner(vocabulary_file: str, piece_model: bytes) -> Aligner:
    return Aligner(vocabulary_file, piece_model)


def _cut(values: np.ndarray | bytes, ends: np.ndarray) -> Iterator:
    """The parts of ``values`` that end at ``ends``; None for empty parts."""
    return (values[a:b] if a < b else None for a, b in zip([0, *ends.tolist()], ends.tolist()))


def count_links(texts: DataFrame, shared: Broadcast, index: Broadcast) -> np.ndarray:
    """How often all texts link every pair of the perfect hash ``index``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, pairs = _aligner(*shared.value), index.value

        def links(pieces: list[str]) -> Iterator[bytes | None]:
            found = aligner.align(pieces)
            return _cut(pairs[aligner.linked(found)].tobytes(), 8 * found.groups)

        described, counts = _Remembered(links), np.zeros(len(pairs.keys), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_CALL):
                linked = described(batch.column(0).slice(at, ROWS_PER_CALL).to_pylist())
                numbers = np.frombuffer(b"".join(chain.from_iterable(filter(None, linked))), np.int64)
                counts += np.bincount(numbers, minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])

    vectors = texts.select("text").mapInArrow(run, "counts binary").rdd
    vectors = vectors.map(lambda row: np.frombuffer(row.counts, np.int64))
    return np.zeros(len(index.value.keys), np.int64) + vectors.treeAggregate(0, np.add, np.add, TREE_DEPTH)


class _Writer:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``: ids of both tokenizers in order."""

    def __init__(self, aligner: Aligner):
        self._sizes = list(map(len, aligner.tokens))
        self._words = [
            np.array([f"{i}{end}".encode() for end in ends for i in range(n)], object)
            for n, ends in zip(self._sizes, (",|", ",;"), strict=True)
        ]

    def __call__(self, found: Alignment) -> list[bytes]:
        words = np.empty(sum(map(len, found.ids)), object)
        for side, (table, ids, last) in enumerate(zip(self._words, found.ids, found.last)):
            closing = np.zeros(len(ids), np.int64)
            closing[last] = self._sizes[side]
            # Of a group, the first tokenizer's tokens stand before the second's.
            group = np.searchsorted(last, np.arange(len(ids)))
            others = np.append(0, found.last[1 - side] + 1)[group + side]
            words[np.arange(len(ids)) + others] = table[ids + closing]
        ends = np.cumsum(found.counts[0] + found.counts[1])
        return [b"".join(part)[:-1] if part is not None else b"" for part in _cut(words, ends)]


def align_tokenizers(
    documents: DataFrame, vocabulary_file: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers line up in every whole text.

    ``vocabulary_file`` is the content of a byte-level BPE vocabulary in JSON, which
    encodes the text after a space; ``piece_model`` is a piece model that adds the space
    itself.  One row per input row: tokens of both (``n_a``, ``n_b``), ``n_groups``,
    ``n_links``, ``n_best`` (links that are the most frequent of all that their second
    token has in the corpus, ties included), ``count_sum`` (corpus counts summed over
    the links) and ``groups_sha256``.  Null and empty texts, and those that a tokenizer
    changes, have no tokens: zeros and an empty digest.  Repeated rows count as often as
    they occur.  Other columns are left out.
    """
    context = documents.sparkSession.sparkContext
    aligner = _aligner(vocabulary_file, piece_model)
    shared = context.broadcast((vocabulary_file, piece_model))
    # Bounded by the suffixes of all vocabulary entries, not by the corpus.
    index = context.broadcast(PerfectHash(linkable_pairs(*aligner.tokens)))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = count_links(texts, shared, index)
    second = index.value.keys % len(aligner.tokens[1])
    highest = np.zeros(len(aligner.tokens[1]), np.int64)
    np.maximum.at(highest, second, counts)
    looked_up = context.broadcast((counts, counts == highest[second]))

    def worker() -> Callable:
        aligner, pairs, (counts, best) = _aligner(*shared.value), index.value, looked_up.value
        write = _Writer(aligner)

        def measured(pieces: list[str]) -> Iterator[tuple | None]:
            found = aligner.align(pieces)
            links = pairs[aligner.linked(found)]
            upto = [np.append(0, np.cumsum(values[links])) for values in (best, counts)]
            sums = [np.diff(total[found.groups], prepend=0) for total in upto]
            groups = np.diff(found.groups, prepend=0)
            columns = [c.tolist() for c in (*found.counts, groups, groups, *sums)]
            return (row if row[0] else None for row in zip(*columns, write(found)))

        described = _Remembered(measured)

        def compute(batch: list[str | None]) -> list:
            rows = []
            for pieces in described(batch):
                *numbers, groups = zip(*pieces) if pieces else [()] * 7
                digest = hashlib.sha256(b";".join(groups)).hexdigest() if groups else ""
                rows.append([*map(sum, numbers), digest])
            return list(zip(*rows))

        return compute

    columns = ["n_a long", "n_b long", "n_groups long", "n_links long", "n_best long", "count_sum long"]
    aligned = with_text_features(texts, "text", ", ".join([*columns, "groups_sha256 string"]), worker)
    return aligned.withColumnRenamed("id", id_col)
