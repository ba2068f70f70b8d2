"""Licence notices found by a trained paragraph classifier.

A multinomial logistic regression on word n-grams tells the licence families and
an unknown class apart.  It learns from the families' public notices, cut and
thinned at random, against paragraphs of a bounded sample of the corpus.  The
probability that it asks for is calibrated on paragraphs held out from training,
and a prediction counts only if the paragraph also matches one of the family's
templates.  Notices may be wrapped: pieces of text run across line breaks, but not
across blank lines.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.texts import with_text_features

# Short public notices by licence family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "Released under the Apache 2.0 license",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License",
        "Licensed under the BSD license",
    ],
    "cc": [
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-noncommercial": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GNU GPL version 2 or later",
    ],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "reserved": [
        "All rights reserved",
        "Copyright by the author. All rights reserved",
        "No part of this publication may be reproduced or distributed without prior written permission of the publisher",
    ],
}
UNKNOWN = "unknown"
# Documents whose paragraphs stand for the unknown class.
SAMPLE_DOCUMENTS = 500
VARIANTS, ROUNDS, RATE, RIDGE = 60, 400, 2.0, 1e-4
# Share of held-out unknown paragraphs that may pass for a licence before templates are compared.
FALSE_ALARMS = 0.001
# Share of a template's word pairs that a paragraph must hold.
LEAST_MATCH = 0.6
# Longer texts are cut into overlapping pieces of so many words.
PIECE_WORDS = 60
_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)?")


class Model(NamedTuple):
    """Weights by word n-gram, one column per class; the last class is unknown."""

    features: dict[tuple[str, ...], int]
    weights: np.ndarray
    bias: np.ndarray
    least_probability: float


def words_of(paragraph: str) -> list[str]:
    return _WORD.findall(paragraph.lower())


def _blocks(text: str | None) -> Iterator[tuple[list[str], list[tuple[int, int]], list[int]]]:
    """Lines without a blank one between them: their words, where pieces start, where lines end.

    Pieces start with every line and every half piece within it; the line's number
    comes with each start.
    """
    words, starts, ends = [], [], []
    for number, line in enumerate([*text.split("\n"), ""] if text else []):
        if found := words_of(line):
            starts += [(len(words) + at, number) for at in range(0, len(found), PIECE_WORDS // 2)]
            words += found
            ends.append(len(words))
        elif words:
            yield words, starts, ends
            words, starts, ends = [], [], []


def _ngrams(words: list[str]) -> chain:
    return chain(zip(words, words[1:], strict=False), zip(words, words[1:], words[2:], strict=False))


def _probabilities(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shares / shares.sum(axis=-1, keepdims=True)


def fit(unknown: list[str], seed: int = 0) -> Model:
    """Train on variants of the templates against paragraphs of the unknown class."""
    rng = np.random.default_rng(seed)
    families = sorted(TEMPLATES)
    examples: list[tuple[list[str], int]] = []
    for label, family in enumerate(families):
        for words in map(words_of, TEMPLATES[family]):
            examples.append((words, label))
            for _ in range(VARIANTS):
                kept = rng.random(len(words)) > 0.1
                first = rng.integers(0, max(1, len(words) // 4))
                examples.append(([w for w, k in zip(words[first:], kept[first:], strict=True) if k], label))
    features: dict[tuple[str, ...], int] = {}
    for family in families:
        for gram in chain.from_iterable(_ngrams(words_of(t)) for t in TEMPLATES[family]):
            features.setdefault(gram, len(features))
    others = [words_of(p) for p in unknown]
    held_out = others[::5]
    others = [w for i, w in enumerate(others) if i % 5] + [[]] * VARIANTS
    examples += [(w, len(families)) for w in others]

    def matrix(texts: list[list[str]]) -> np.ndarray:
        rows = np.zeros((len(texts), len(features)), np.float32)
        for row, words in zip(rows, texts, strict=True):
            row[[features[g] for g in _ngrams(words) if g in features]] = 1
        return rows

    x, labels = matrix([w for w, _ in examples]), np.array([label for _, label in examples])
    wanted = np.eye(len(families) + 1, dtype=np.float32)[labels]
    balance = (1 / np.bincount(labels, minlength=len(families) + 1)[labels] / (len(families) + 1)).astype(np.float32)
    weights, bias = np.zeros((x.shape[1], len(families) + 1), np.float32), np.zeros(len(families) + 1, np.float32)
    for _ in range(ROUNDS):
        error = (_probabilities(x @ weights + bias) - wanted) * balance[:, None]
        weights -= RATE * (x.T @ error + RIDGE * weights)
        bias -= RATE * error.sum(axis=0)
    alarms = 1 - _probabilities(matrix(held_out) @ weights + bias)[:, -1] if held_out else np.zeros(1)
    return Model(features, weights, bias, max(0.5, float(np.quantile(alarms, 1 - FALSE_ALARMS))))


class _Notices:
    """Finds the notices of a text with a trained model."""

    def __init__(self, model: Model):
        self._model, self._families = model, sorted(TEMPLATES)
        self._pairs = {f: [set(zip(w, w[1:], strict=False)) for w in map(words_of, TEMPLATES[f])] for f in TEMPLATES}
        self._templates = list(chain.from_iterable(self._pairs.values()))
        self._known = set().union(*self._templates)

    def _judge(self, words: list[str]) -> tuple[str, float, float, set] | None:
        """Family, probability and match of a piece, and the template it holds most of."""
        model = self._model
        found = {model.features[g] for g in _ngrams(words) if g in model.features}
        if not found:
            return None  # no n-gram of a licence: only the bias would speak
        shares = _probabilities(model.weights[sorted(found)].sum(axis=0) + model.bias)
        best = int(shares[:-1].argmax())
        if 1 - shares[-1] < model.least_probability:
            return None
        pairs = set(zip(words, words[1:], strict=False))
        matches = [(len(pairs & t) / len(t), len(pairs & t), t) for t in self._pairs[self._families[best]]]
        if not (enough := [m for m in matches if m[0] >= LEAST_MATCH]):
            return None
        template = max(enough, key=lambda m: m[1])[2]
        return self._families[best], float(shares[best]), max(m[0] for m in enough), template

    def _in_block(self, words: list[str], starts: list[tuple[int, int]], ends: list[int]) -> list[dict]:
        pairs, found = list(zip(words, words[1:], strict=False)), []
        for start, line in starts:
            last = min(start + PIECE_WORDS, len(words))
            known = self._known.intersection(pairs[start : last - 1])
            if not known or all(len(known & t) < LEAST_MATCH * len(t) for t in self._templates):
                continue
            for end in {last, *ends[bisect_right(ends, start) : bisect_right(ends, last)]}:
                if judged := self._judge(words[start:end]):
                    *notice, template = judged
                    places = [i for i in range(start, end - 1) if pairs[i] in template]
                    found.append((-len({pairs[i] for i in places}), end - start, start, line, notice, template, places))
        # The fullest and shortest pieces come first; every pair of words speaks for one notice.
        taken, chosen = set(), []
        for _, _, start, line, notice, template, places in sorted(found, key=lambda f: f[:3]):
            if len({pairs[i] for i in places if i not in taken}) >= LEAST_MATCH * len(template):
                taken.update(places)
                chosen.append((start, places[0], line, *notice))
        notices = []
        for _, _, line, family, probability, match in sorted(chosen):
            if not notices or (notices[-1]["paragraph"], notices[-1]["family"]) != (line, family):
                notices.append({"paragraph": line, "family": family, "probability": probability, "match": match})
        return notices

    def find(self, text: str | None) -> list[dict]:
        return [notice for block in _blocks(text) for notice in self._in_block(*block)]


def sample_paragraphs(documents: DataFrame, text_col: str) -> list[str]:
    """Pieces of up to ``SAMPLE_DOCUMENTS`` documents, by smallest hash, without those
    that match a template or overlap one that does."""
    texts = documents.select(F.substring(F.col(text_col), 1, 5000).alias("text")).filter("text is not null")
    order = F.xxhash64("text")
    smallest = [r[0] for r in texts.select(order.alias("h")).distinct().orderBy("h").limit(SAMPLE_DOCUMENTS).collect()]
    chosen = texts.filter(order.isin(smallest)).distinct().orderBy(order, "text")
    templates = [set(zip(w, w[1:], strict=False)) for t in TEMPLATES.values() for w in map(words_of, t)]
    found = []
    for row in chosen.collect():
        for words, starts, _ in _blocks(row["text"]):
            pieces, noticed = [(at, words[at : at + PIECE_WORDS]) for at, _ in starts], []
            for at, piece in pieces:
                pairs = set(zip(piece, piece[1:], strict=False))
                if any(2 * len(pairs & t) >= len(t) for t in templates):
                    noticed.append(at)
            for at, piece in pieces:
                if all(abs(at - other) >= PIECE_WORDS for other in noticed):
                    found.append(" ".join(piece))
    return found[: 10 * SAMPLE_DOCUMENTS]


def find_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence notices in every whole text.

    The result has one row per input row: ``notices`` (an array of ``paragraph``, the
    line from 0 where the piece with the notice starts, ``family``, ``probability``
    and template ``match``), ``n_notices`` and
    ``license``: the family of all notices, ``mixed`` if they disagree, or null
    without any.  Null and empty texts have none.  Repeated rows are judged
    alike; other input columns are left out.
    """
    model = fit(sample_paragraphs(documents, text_col))
    shared = documents.sparkSession.sparkContext.broadcast(model)  # n-grams of the templates

    def worker() -> Callable:
        notices = _Notices(shared.value)
        return lambda texts: [list(map(notices.find, texts))]

    found = with_text_features(
        documents.select(F.col(id_col), F.col(text_col)),
        text_col,
        "notices array<struct<paragraph: int, family: string, probability: double, match: double>>",
        worker,
    )
    families = F.array_distinct(F.col("notices.family"))
    return found.select(
        id_col,
        F.when(F.size(families) == 1, families[0]).when(F.size(families) > 1, "mixed").alias("license"),
        F.size("notices").alias("n_notices"),
        "notices",
    )
