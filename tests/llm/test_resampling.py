"""Importance resampling against a brute-force count of all word runs."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from martkit.llm.resampling import bucket_gains, feature_buckets, resample_towards

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " ", "one", "Hello, WÖRLD! É x1 一二  a_b a a a", "y" * 70_000 + " b c d", "\x80a \x7f b\x00c"]
SCHEMA = "doc_id long, text string, id string, weight int"


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = (" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_buckets_are_checksums_of_the_runs():
    buckets, texts, n_words = feature_buckets(ODD)
    for i, text in enumerate(ODD):
        words, expected = features(text)
        assert (n_words[i], sorted(buckets[texts == i])) == (words, sorted(expected))


def test_draw_equals_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(f"w{int(rng.paretovariate(0.8)) % 90}" for _ in range(rng.randint(5, 60))) for _ in range(200)]
    rows = list(enumerate([*texts, *ODD])) + [(None, texts[0]), (3, texts[3])]
    target = ["w1 w2 w3 w1", "w1 w5", None]
    corpus = Counter(b for _, t in rows for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    all_corpus, all_wanted = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    expected = []
    for i, text in rows:
        n_words, buckets = features(text)
        ratios = ((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted) for b in buckets)
        weight = sum(math.floor(1000 * math.log(r)) for r in ratios)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([n_words >= 20, i, len(buckets), weight, score, None])
    drawn = sorted((e for e in expected if e[0]), key=lambda e: (-e[4], -1 if e[1] is None else e[1]))
    for rank, row in enumerate(drawn[: 20 * len(drawn) // 100], 1):
        row[5] = rank
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = resample_towards(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    assert Counter(map(tuple, got.collect())) == Counter(tuple(e[1:]) for e in expected)


def test_empty_tables(spark):
    documents, none = spark.createDataFrame([(1, "a b", "", 1)], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert resample_towards(none, documents).count() == 0
    assert [r["rank"] for r in resample_towards(documents, none).collect()] == [None]


def test_equal_shares_have_no_gain():
    assert not bucket_gains(np.full(10_000, 3), np.full(10_000, 3)).any()
