"""Language identification with a string kernel.

The kernel of two texts counts the character n-grams of several lengths that are
present in both (a blended presence spectrum), scaled to unit norm.  A few
landmark texts span the Nyström approximation of its feature space, and a kernel
ridge regression against each language in turn is solved there.  Texts are scored
in batches: one matrix product with the landmarks, one with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.texts import with_text_features

UNDETERMINED = "und"
LENGTHS = (1, 2, 3)
# The fitting sample: so many labelled texts a language, and characters of each.
SAMPLE_PER_LANGUAGE, SAMPLE_CHARS = 400, 1500
SAMPLE_SLOTS = 1024
LANDMARKS_PER_LANGUAGE = 48
RIDGE = 1e-2
# Scores are shares of exp(SHARPNESS * regression output).
SHARPNESS = 8.0
# n-grams fall into 2 ** TABLE_BITS cells, of which those of the landmarks count.
TABLE_BITS = 20
_NO_LETTERS = re.compile(r"[\W\d_]+")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Model(NamedTuple):
    """A fitted classifier: which cell is which feature, landmarks, weights, languages."""

    feature_of: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]


def _characters(text: str) -> np.ndarray:
    """Code points in lower case, with one space for each run of anything but letters."""
    return np.frombuffer(_NO_LETTERS.sub(" ", f" {text.lower()} ").encode("utf-32-le", "replace"), np.uint32)


def _cells(characters: np.ndarray, length: int) -> np.ndarray:
    """The cell of every n-gram of one length."""
    n = len(characters) - length + 1
    mixed = np.full(max(n, 0), length, np.uint64)
    for k in range(length if n > 0 else 0):
        mixed = (mixed ^ characters[k : k + n]) * _FACTORS[k]
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _presence(texts: list[np.ndarray], feature_of: np.ndarray, n_features: int) -> np.ndarray:
    """Unit-norm presence vectors over the features, one row per text."""
    rows = np.zeros((len(texts), n_features + 1), np.float32)
    for row, characters in zip(rows, texts, strict=True):
        for length in LENGTHS:
            row[feature_of[_cells(characters, length)]] = 1
    rows = rows[:, :n_features]
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit(samples: list[tuple[str, str]]) -> Model:
    """Fit the classifier on (text, language) pairs, in a fixed order."""
    languages = sorted({language for _, language in samples})
    texts = [_characters(text) for text, _ in samples]
    labels = np.array([languages.index(language) for _, language in samples], np.int64)
    chosen = np.concatenate(
        [np.flatnonzero(labels == i)[:LANDMARKS_PER_LANGUAGE] for i in range(len(languages))] or [labels]
    )
    seen = np.zeros(1 << TABLE_BITS, np.int64)
    for i in chosen:
        seen[np.unique(np.concatenate([_cells(texts[i], n) for n in LENGTHS]))] += 1
    shared = np.flatnonzero(seen >= min(3, max(len(chosen), 1)))
    feature_of = np.full(1 << TABLE_BITS, len(shared), np.int32)
    feature_of[shared] = np.arange(len(shared))
    presence = _presence(texts, feature_of, len(shared))
    landmarks = presence[chosen]
    # Nystroem: K(x, landmarks) @ weights, with the ridge in the landmarks' own feature space.
    kernel, inner = (presence @ landmarks.T).astype(np.float64), (landmarks @ landmarks.T).astype(np.float64)
    balance = 1 / np.maximum(np.bincount(labels, minlength=len(languages)), 1)[labels]
    wanted = np.where(labels[:, None] == np.arange(len(languages)), 1.0, 0.0)
    weighted = kernel.T * balance
    weights = np.linalg.lstsq(weighted @ kernel + RIDGE * inner, weighted @ wanted, rcond=1e-10)[0]
    return Model(feature_of, landmarks, weights.astype(np.float32), languages)


def classify(texts: list[str | None], model: Model) -> tuple[list[str], list[float]]:
    """The likeliest language of each text and its share of the score."""
    found, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    if not model.languages:
        return found, scores
    batch: list[tuple[int, np.ndarray]] = []

    def score() -> None:
        presence = _presence([c for _, c in batch], model.feature_of, model.landmarks.shape[1])
        output = SHARPNESS * (presence @ model.landmarks.T) @ model.weights
        shares = np.exp(output - output.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        for (i, _), best, share in zip(batch, shares.argmax(axis=1), shares.max(axis=1), strict=True):
            found[i], scores[i] = model.languages[best], float(min(share, 1.0))
        batch.clear()

    for i, text in enumerate(texts):
        if text and any(map(str.isalpha, text)):
            batch.append((i, _characters(text)))
    if batch:
        score()
    return found, scores


def labelled_sample(labelled: DataFrame, text_col: str, language_col: str) -> list[tuple[str, str]]:
    """Up to ``SAMPLE_PER_LANGUAGE`` different texts of every language, by smallest hash.

    Each of a language's slots holds the smallest hash that falls into it, which every
    partition reduces on its own.  Only the texts of these hashes are then read.
    """
    hashed = (
        labelled.select(
            F.substring(F.col(text_col), 1, SAMPLE_CHARS).alias("text"), F.col(language_col).alias("language")
        )
        .filter("text is not null and language is not null")
        .withColumn("hash", F.xxhash64("text"))
    )
    slots = hashed.groupBy("language", F.pmod("hash", F.lit(SAMPLE_SLOTS)).alias("slot")).agg(F.min("hash").alias("hash"))
    order = Window.partitionBy("language").orderBy("hash")  # at most one row a slot
    chosen = slots.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE_PER_LANGUAGE)
    texts = hashed.join(F.broadcast(chosen.select("language", "hash", "place")), ["language", "hash"])
    sample = texts.groupBy("language", "place").agg(F.min("text").alias("text")).orderBy("language", "place")
    return [(row["text"], row["language"]) for row in sample.collect()]


def identify_language(
    documents: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Predict the language of every whole text.

    The classifier learns from a bounded sample of ``labelled`` (its text and
    language columns).  The result has one row per input row: ``lang_pred``, one
    of the learned languages, and ``score``, its share from 0 to 1.  A null text
    or one without a letter is ``und`` with score 0, as is every text when
    nothing could be learned.  Ties go to the first language in code-point
    order.  Other input columns are left out.
    """
    model = fit(labelled_sample(labelled, text_col, language_col))
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the sample's size

    def worker() -> Callable:
        return lambda texts: classify(texts, shared.value)

    return with_text_features(
        documents.select(F.col(id_col), F.col(text_col)), text_col, "lang_pred string, score double", worker
    )
