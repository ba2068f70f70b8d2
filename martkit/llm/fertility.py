"""Quality rules from tokenizer fertility.

A public subword vocabulary has seen ordinary prose: it spends few tokens on it,
hardly ever falls back to pieces of characters, and spreads its tokens widely.
Noise does the opposite.  For each text the operator measures characters per
token, the share of tokens that are only a part of a character (byte fallback)
and the entropy of the token distribution, and rejects texts outside the bands
of their main script.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.texts import with_text_features

# Without lookahead, so that long runs of blanks cost no more than other text.
SPLIT_PATTERN = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


class Band(NamedTuple):
    """Accepted values of one script.

    ``min_entropy`` is in bits per token, for texts of at least
    ``MIN_TOKENS_FOR_ENTROPY`` tokens; shorter ones cannot spread widely.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_partial_share: float
    min_entropy: float


# Wide bands: prose of the script lies well inside them, whatever its topic.
# Scripts other than Latin cost more tokens per character in public vocabularies.
BANDS = {
    "latin": Band(2.0, 12.0, 0.10, 4.0),
    "cyrillic": Band(0.8, 8.0, 0.35, 4.0),
    "greek": Band(0.4, 8.0, 0.60, 3.5),
    "other": Band(0.2, 12.0, 0.90, 3.0),
}
MIN_TOKENS_FOR_ENTROPY = 100
SCRIPT_LETTERS = {
    "latin": re.compile("[A-Za-zÀ-ɏ]"),
    "greek": re.compile("[Ͱ-Ͽ]"),
    "cyrillic": re.compile("[Ѐ-ԯ]"),
}
_ASCII_SPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


@lru_cache(maxsize=2)
def _vocabulary(ranks_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder, and for each token id whether it is only a part of a character."""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
    partial = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        try:
            token.decode()
        except UnicodeDecodeError:
            partial[rank] = True
    encoding = tiktoken.Encoding(
        "vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding, partial


def main_script(text: str) -> str:
    """The script with most letters in the text, else ``other``."""
    if text.isascii():
        return "latin"
    seen = Counter(text)
    counts = {name: sum(n for c, n in seen.items() if letters.match(c)) for name, letters in SCRIPT_LETTERS.items()}
    best = max(counts, key=counts.get)
    others = sum(n for c, n in seen.items() if c.isalpha()) - sum(counts.values())
    return best if counts[best] and counts[best] >= others else "other"


def repeated_window_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """Number of words inside a ``width``-word window that occurs twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += ids[k : k + n]
    distinct, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if len(distinct) == n:
        return 0
    repeated = counts[inverse] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k : k + n] |= repeated
    return int(covered.sum())


def _measure(text: str | None, encoding: tiktoken.Encoding, partial: np.ndarray) -> tuple:
    if not text:
        return 0, 0, 0, 0, 0, "other", 0, None, None, None
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(_ASCII_SPACE)]
    tokens = encoding.encode_to_numpy(text, disallowed_special=())
    counts = np.unique(tokens, return_counts=True)[1]
    share = counts / len(tokens)
    return (
        len(words),
        len(text) - sum(map(text.count, _ASCII_SPACE)),
        sum(map(text.count, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        main_script(text),
        len(tokens),
        len(text) / len(tokens),
        float(partial[tokens].mean()),
        float(-(share * np.log2(share)).sum()),
    )


def _in_band() -> Column:
    """True where the measures lie inside the band of the row's script."""
    checks = F.lit(None).cast("boolean")
    for script, band in BANDS.items():
        inside = (
            F.col("chars_per_token").between(band.min_chars_per_token, band.max_chars_per_token)
            & (F.col("partial_token_share") <= band.max_partial_share)
            & ((F.col("n_tokens") < MIN_TOKENS_FOR_ENTROPY) | (F.col("token_entropy") >= band.min_entropy))
        )
        checks = F.when(F.col("script") == script, inside).otherwise(checks)
    return F.coalesce(checks, F.lit(False))


def judge_fertility(
    documents: DataFrame, ranks_file: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Measure every text and decide whether to keep it.

    ``ranks_file`` is the content of a byte-level vocabulary (one base64 token
    and its rank per line).  The result has one row per input row: word, symbol
    and repetition counts, the fertility measures, ``base_failed`` (under ten
    words, or more than a fifth of them in repeated five-word windows) and
    ``kept``.  A null or empty text has no words and no measures; it fails.
    Repeated rows are judged alike; other input columns are left out.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(ranks_file)  # one vocabulary file

    def worker() -> Callable:
        encoding, partial = _vocabulary(vocabulary.value)
        return lambda texts: list(zip(*(_measure(t, encoding, partial) for t in texts), strict=True))

    measured = with_text_features(
        documents.select(F.col(id_col), F.col(text_col)),
        text_col,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " script string, n_tokens long, chars_per_token double, partial_token_share double,"
        " token_entropy double",
        worker,
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & _in_band()
    )
