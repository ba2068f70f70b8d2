"""Token alignment against a walk over both tokenizers' own output."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from martkit.llm.alignment import PerfectHash, align_tokenizers

SCHEMA = "doc_id long, text string, id string, n_a int"
ODD = [
    None, "", " ", "a ", "  x  ", "a \n  b", "▁x", "<s> <|endoftext|> x", "\x1c a\x00", "漢字 é ½ ﬁ b", "x" * 3000,
    "a\t b \r\n c ", "it's 12,5 %" * 900,
]


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, "byte_bpe_50k.json").read_text(), Path(folder, "piece_bpe_32k.model").read_bytes()


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**40, 5000))
    numbers = PerfectHash(keys)[keys]
    assert sorted(numbers) == list(range(len(keys)))
    with pytest.raises(KeyError):
        PerfectHash(keys)[np.array([2**41])]
    assert len(PerfectHash(keys[:0])[keys[:0]]) == 0


def groups_of(text: str | None, first: Tokenizer, second: sentencepiece.SentencePieceProcessor) -> list:
    """Groups of ids whose bytes end together, or none if the bytes are not those of the text."""
    spaced = f" {text}".encode()
    a = first.encode(f" {text}", add_special_tokens=False)
    pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
    b = [(i, bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    if b"".join(p for _, p in b) != spaced:
        return []
    lengths = [len(t) for t in a.tokens]  # one printable character a byte
    assert sum(lengths) == len(spaced)
    ends = [dict(zip(np.cumsum(n).tolist(), range(1, len(n) + 1))) for n in (lengths, [len(p) for _, p in b])]
    groups, at = [], (0, 0)
    for end in sorted(ends[0].keys() & ends[1].keys()):
        now = ends[0][end], ends[1][end]
        groups.append((a.ids[at[0] : now[0]], [i for i, _ in b[at[1] : now[1]]]))
        at = now
    return groups


def test_alignment_equals_the_libraries(spark, files):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["the", "Thing", "über", "x1", "unaligned,", "of"]) for _ in range(30)) for _ in range(30)]
    rows = [*enumerate([*texts, *ODD]), (0, texts[0]), (None, "the")]
    first, second = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    groups = [groups_of(t, first, second) if t else [] for _, t in rows]
    links = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    expected = Counter()
    for (i, _), found in zip(rows, groups):
        counts = [links[a[-1], b[-1]] for a, b in found]
        best = sum(n == most[b[-1]] for n, (_, b) in zip(counts, found))
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        sizes = sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found)
        expected[i, *sizes, best, sum(counts), digest] += 1
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = align_tokenizers(documents, *files)
    assert Counter(map(tuple, got.collect())) == expected
    assert got.columns == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()


def test_empty_table(spark, files):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *files).count() == 0
