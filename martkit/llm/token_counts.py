"""Token counts through a two-tier lookup, without shuffling pre-tokens.

A byte-level BPE vocabulary encodes every pre-token (a word with its leading
space, a number, a run of signs) on its own, so a text's length in tokens is the
sum over its pre-tokens.  The first tier is a compact table that every worker
receives: the vocabulary's own entries, which are its training corpus's most
frequent pre-tokens, with their lengths.  Pre-tokens missing there are encoded
once and remembered in a cache of the worker.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.texts import with_text_features

# The vocabulary's pre-token pattern in terms of the ``re`` module, which also takes
# U+001C to U+001F for blanks.  Characters beyond ASCII that the two classify
# differently are found by comparison, see ``_Counter``.
_BLANK, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_PRE_TOKEN = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|[_\x1c-\x1f])+|{_BLANK}+(?!{_OTHER})|{_BLANK}+"
)
# Misses that a worker remembers, and the longest of them in characters.
CACHED_MISSES = 600_000
CACHED_CHARS = 64


def frequent_lengths(vocabulary_file: str) -> tuple[str, bytes]:
    """Token counts of all vocabulary entries that are whole pre-tokens.

    The table is packed for the workers: the pre-tokens joined by NUL, and one
    byte of length for each.
    """
    tokenizer = Tokenizer.from_str(vocabulary_file)
    entries = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())])
    whole = [t for t in entries if t and not set(t) & {"\0", "\ufffd"} and _PRE_TOKEN.findall(t) == [t]]
    encoded = tokenizer.encode_batch(whole, add_special_tokens=False)
    return "\0".join(whole), bytes(len(e.ids) for e in encoded)


def merge_encoder(vocabulary_file: str, pre_tokens: str) -> tiktoken.Encoding | None:
    """A quicker encoder with the same merges, or None if ids do not follow the merges' order.

    ``pre_tokens`` is the pattern by which texts are cut before merging.
    """
    model = json.loads(vocabulary_file)["model"]
    merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merges]
    if ids != sorted(ids):
        return None
    # Byte-level vocabularies write each byte as a printable character: itself, or the next from U+0100.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {bytes([b]): model["vocab"][c] for c, b in byte_of.items()}
    ranks |= {bytes(map(byte_of.get, m)): i for m, i in zip(merges, ids, strict=True)}
    return tiktoken.Encoding("merges", pat_str=pre_tokens, mergeable_ranks=ranks, special_tokens={})


class _Lengths(dict):
    """Token counts by pre-token; a missing one is encoded and, if short, remembered."""

    def __init__(self, frequent: dict[str, int], encode: Callable[[str], Sequence]):
        super().__init__(frequent)
        self._frequent, self._encode = frequent, encode

    def __missing__(self, pre_token: str) -> int:
        n = len(self._encode(pre_token))
        if len(pre_token) <= CACHED_CHARS:
            if len(self) >= len(self._frequent) + CACHED_MISSES:
                self.clear()
                self.update(self._frequent)
            self[pre_token] = n
        return n


class _Counter:
    """Counts the tokens of texts as the vocabulary's own library does."""

    def __init__(self, vocabulary_file: str, frequent: dict[str, int]):
        self._tokenizer = Tokenizer.from_str(vocabulary_file)
        fast = merge_encoder(vocabulary_file, r"[\s\S]+")
        self._lengths = _Lengths(frequent, fast.encode_ordinary if fast else self._encode)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._agreed: set[str] = set()
        self._disputed: set[str] = set()

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _classified_alike(self, text: str) -> bool:
        """Whether pattern and library split this text's characters the same way."""
        chars = set(text)
        for c in chars - self._agreed - self._disputed:
            probe = f"a{c}1{c}!{c}"
            theirs = [span for _, span in self._tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
            alike = theirs == [m.span() for m in _PRE_TOKEN.finditer(probe)]
            (self._agreed if alike else self._disputed).add(c)
        return not chars & self._disputed

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self._special) or not (text.isascii() or self._classified_alike(text)):
            return len(self._encode(text))
        return sum(map(self._lengths.__getitem__, _PRE_TOKEN.findall(text)))


@lru_cache(maxsize=1)
def _counter(vocabulary_file: str, pre_tokens: str, lengths: bytes) -> Callable[[str | None], int]:
    frequent = dict(zip(pre_tokens.split("\0"), lengths, strict=True))
    return _Counter(vocabulary_file, frequent).count


def count_tokens(
    documents: DataFrame,
    vocabulary_file: str,
    limit: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, and whether it exceeds ``limit`` tokens.

    ``vocabulary_file`` is the content of a byte-level BPE vocabulary in JSON.
    A null or empty text has 0 of both.  One row per input row, in any order;
    other input columns are left out.
    """
    # One vocabulary file and at most one short entry for each of its tokens.
    shared = documents.sparkSession.sparkContext.broadcast(
        (vocabulary_file, *frequent_lengths(vocabulary_file))
    )

    def worker() -> Callable:
        count = _counter(*shared.value)
        return lambda texts: [[len(t.encode()) if t else 0 for t in texts], list(map(count, texts))]

    counted = with_text_features(
        documents.select(F.col(id_col), F.col(text_col)), text_col, "n_bytes long, n_tokens long", worker
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
