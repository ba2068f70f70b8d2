"""Importance resampling: draw the documents that read most like a target set.

A document's features are its runs of one to three words, each hashed to one of
10,000 buckets by the CRC-32 of the run.  What a bucket's share in the target exceeds
its share in the corpus by, as a logarithm, is the bucket's gain; a document's weight
is the sum over its features.  Adding Gumbel noise to the weights and taking the
highest draws documents without replacement in proportion to their likelihood ratio.

No run is ever built as text.  The distinct words of a batch of texts, with the blanks
around them, form an Aho-Corasick automaton that carries each word's checksum and
length.  One scan emits these for all words in order, and neighbouring checksums are
then composed into those of the runs, many at a time.  A vocabulary grows with its
corpus, so every batch has a dictionary of its own.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.texts import ROWS_PER_CALL, with_text_features
from martkit.operators.ranking import with_position
from martkit.session import checkpoint_root

BUCKETS = 10_000
# Documents of fewer words are never drawn.
LEAST_WORDS = 20
SEED = 42

# ASCII letters in lower case, digits and all bytes of other characters; the rest is blank.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_BLANK = np.uint32(zlib.crc32(b" "))


def _zero_bytes() -> np.ndarray:
    """What appending 1, 2, 4, ... zero bytes makes of each of a checksum's four bytes."""
    values = np.arange(256, dtype=np.uint32)
    one = np.array([zlib.crc32(bytes([v ^ 255])) for v in range(256)], np.uint32) ^ np.uint32(255 << 24)
    tables = [np.stack([one, *(values << np.uint32(shift) for shift in (0, 8, 16))])]
    for _ in range(31):
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    parts = [table[i][(crc >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


_ZEROS = _zero_bytes()


def composed(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of two byte strings in a row, from those of both and the right one's length."""
    left = left.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        longer = np.flatnonzero(length >> power & 1)
        left[longer] = _through(_ZEROS[power], left[longer])
    return left ^ right


def word_payloads(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The checksum and length of every word of all texts in order, and the words per text."""
    folded = [t.encode().translate(_FOLD) if t else b"" for t in texts]
    words = [f.split() for f in folded]
    counts = np.array(list(map(len, words)), np.int64)
    distinct = set().union(*words)
    if not distinct:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), counts
    dictionary = ahocorasick.Automaton()
    for word in distinct:
        dictionary.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    dictionary.make_automaton()
    scanned = dictionary.iter(b" ".join([b"", *folded, b""]).decode("latin-1"))
    payloads = np.fromiter((payload for _, payload in scanned), np.int64, counts.sum())
    return payloads.astype(np.uint32), payloads >> 32, counts


def feature_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature and the text it belongs to, and the words per text."""
    crc, length, counts = word_payloads(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    owners, runs, run = [text], [crc], crc
    for words in (1, 2):
        one_less = composed(run[:-1], _BLANK, np.ones(max(len(run) - 1, 0), np.int64))
        run = composed(one_less, crc[words:], length[words:])
        whole = text[words:] == text[: len(text) - words]
        owners.append(text[words:][whole])
        runs.append(run[whole])
    return np.concatenate(runs) % BUCKETS, np.concatenate(owners), counts


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_CALL):
                buckets, _, _ = feature_buckets(batch.column(0).slice(at, ROWS_PER_CALL).to_pylist())
                counts += np.bincount(buckets, minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():  # one row a bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of every bucket's smoothed shares, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resample_towards(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """Weigh all documents by likeness to ``target`` and draw ``percent`` of the longer ones.

    One row per input row: the id, ``n_features``, ``weight``, ``score`` (the weight with
    noise that depends on the id alone) and ``rank``, the place in the draw, null for
    documents that are not drawn.  Documents under ``LEAST_WORDS`` words are neither
    drawn nor counted for the share.  Null and empty texts have no features and weight 0;
    a null id draws its noise as an empty one.  Repeated rows are drawn one by one, and an
    empty ``target`` leaves all gains to the corpus alone.  Other columns are left out.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts), bucket_counts(target.select(F.col(target_col).alias("text"))))

    def worker() -> Callable:
        def compute(batch: list[str | None]) -> list:
            buckets, owners, n_words = feature_buckets(batch)
            n_features = np.bincount(owners, minlength=len(batch))
            weights = np.bincount(owners, gains[buckets], len(batch)).astype(np.int64)
            return [n_words, n_features, weights]

        return compute

    key = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = (
        with_text_features(texts, "text", "n_words long, n_features long, weight long", worker)
        .withColumn("score", F.col("weight") + noise)
        .checkpoint()
    )
    long_enough = F.col("n_words") >= LEAST_WORDS
    rows, eligible = scored.agg(F.count(F.lit(1)), F.count_if(long_enough)).first()
    order = [long_enough.desc(), F.col("score").desc(), F.col("id").asc(), F.col("weight").asc(), F.col("n_features").asc()]
    placed = with_position(scored, order, "place", rows_hint=rows)
    rank = F.when(F.col("place") <= percent * eligible // 100, F.col("place"))
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
