"""Corpus operators against brute force, round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm import contamination, fertility, language, licenses, near_duplicates, warc
from martkit.llm.components import connected_components
from martkit.llm.fm_index import FMIndex
from martkit.llm.mixing import mix_sources, source_targets
from martkit.llm.sharding import even_cuts, shard_documents, smallest_capacity
from martkit.llm.token_counts import count_tokens
from martkit.llm.url_trust import Rule, judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, _text string"
ODD = [None, "", " ", "one", "word " * 30_000, "\x00 ½ ² 漢字 'll x", "<|endoftext|> a", "a" * 50_000]


def prose(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.6)) % words}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    made = [prose(rng, rng.randint(3, 300)) for _ in range(60)]
    near = [" ".join(["new", *t.split()[:-1]]) for t in made[:20]]
    return [*made, *near, *made[:5], *ODD]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None, "c")[i % 4], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "a text without an id", None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> Path:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder) / name


def test_fertility_counts(documents, empty):
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken").read_bytes()
    got = {r.doc_id: r for r in fertility.judge_fertility(documents, ranks).collect()}
    for row in documents.filter("doc_id is not null").distinct().collect():
        words = [w for w in (row.text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        found = got[row.doc_id]
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert found.n_repeat_words == len(repeated)
        assert found.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert fertility.judge_fertility(empty, ranks).count() == 0


def test_main_script_counts_all_letters():
    assert fertility.main_script("жabc" * 2000) == "latin"
    assert fertility.main_script("aжжж" * 2000) == "cyrillic"


def test_token_counts_equal_the_library(documents, empty):
    file = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(str(file))
    got = {r.doc_id: r.n_tokens for r in count_tokens(documents, file.read_text()).collect()}
    for row in documents.select("doc_id", "text").collect():
        assert got[row.doc_id] == len(library.encode(row.text or "", add_special_tokens=False).ids)
    assert count_tokens(empty, file.read_text()).count() == 0


def test_token_counts_of_control_characters(spark):
    file = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(str(file))
    texts = ["x = 1\n\n\x1c\n  y", *(f"a{c}b {c} 1{c}\n {c}{c}  z{c}" for c in map(chr, range(128)))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(rows, file.read_text()).collect()}
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_smallest_capacity_is_optimal():
    rng = random.Random(2)
    for _ in range(200):
        sizes, shards = [rng.randint(1, 30) for _ in range(rng.randint(1, 12))], rng.randint(1, 5)
        best = {0: 0}
        for _ in range(shards):  # best[i]: smallest largest shard for the first i groups
            best = {
                i: min(max(best[j], sum(sizes[j:i])) for j in best if j <= i) for i in range(len(sizes) + 1)
            }
        capacity, _ = smallest_capacity(sizes, shards)
        assert capacity == best[len(sizes)]
        cuts = [0, *even_cuts(sizes, capacity, shards), len(sizes)]
        assert len(cuts) == shards + 1
        assert all(sum(sizes[a:b]) <= capacity for a, b in zip(cuts, cuts[1:], strict=False))


def test_shards_keep_equal_texts_together(documents, empty):
    rows = shard_documents(documents, 4).collect()
    text = {r.doc_id: r.text for r in documents.collect()}
    shards = defaultdict(set)
    for r in rows:
        shards[text[r.doc_id]].add(r.shard)
    assert len(rows) == documents.count()
    assert all(len(s) == 1 for t, s in shards.items() if t is not None)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shard_documents(empty).count() == 0


def test_archives_round_trip(spark, texts, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "warc")).collect()}
    first: dict[str, int] = {}
    for i, t in enumerate(texts):
        payload = (t or "").encode()
        origin = first.setdefault(t or "", i)
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == warc.payload_digest(payload)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if origin == i else ("revisit", origin))
        assert origin != i or bytes(got[i].payload) == payload


def test_incomplete_segments_give_no_payload(spark):
    rows = [("r", "response", "r", 1, None, 1, None, "d", b"ab"), ("s", "continuation", "r", 3, 6, None, None, None, b"ef")]
    assert warc.reassemble(spark.createDataFrame(rows, warc.RECORD)).first().block is None


def test_licence_notices(spark):
    filler = [prose(random.Random(i), 40) for i in range(60)]
    notices = {0: "Released under the MIT License.", 1: "All rights reserved.", 2: "Licensed under CC BY-NC 4.0."}
    rows = [(i, t + "\n" + notices.get(i, "A plain end.")) for i, t in enumerate(filler)] + [(90, None), (91, "")]
    got = {r.doc_id: r.license for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: v for i, v in got.items() if v} == {0: "mit", 1: "reserved", 2: "cc-noncommercial"}


def test_wrapped_licence_notices(spark):
    notices = [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
        " the following conditions are\nmet:",
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General"
        " Public License as published by\nthe Free Software Foundation, either version 3 of the License, or",
        "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License",
        "Licensed under the MIT license\nAll rights reserved",
        "Released under\n\nthe MIT License",
    ]
    rows = [(i, prose(random.Random(i), 40) + "\n" + (notices[i] if i < 5 else "A plain end.")) for i in range(60)]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).filter("n_notices > 0").collect()
    assert {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in got} == {
        0: [(1, "bsd")],
        1: [(1, "gpl")],
        2: [(1, "cc-noncommercial")],
        3: [(1, "mit"), (2, "reserved")],
    }


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 4, 500)
    symbols[0] = 0
    index = FMIndex(symbols, 3)
    for length in (1, 2, 5):
        phrases = np.array([[1 + (i // 3**k) % 3 for k in range(length)] for i in range(3**length)])
        found = sorted(zip(*map(np.ndarray.tolist, index.locate(phrases)), strict=True))
        assert found == sorted(
            (i, at) for i, p in enumerate(phrases) for at in range(500) if symbols[at : at + length].tolist() == p.tolist()
        )


def test_contamination_against_brute_force(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 200)  # several blocks
    items = [(7, " ".join(texts[3].split()[2:40])), (10, "W1, W2"), (11, None), (12, "?"), (9, prose(random.Random(9), 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination.find_benchmark_passages(documents, benchmark).collect()}
    for doc_id, text in documents.select("doc_id", "text").collect():
        words, hit, found = contamination.words_of(text), set(), set()
        for item, passage in items:
            phrase = contamination.words_of(passage)
            for k in range(max(1, len(phrase) - 12) if phrase else 0):
                window = phrase[k : k + 13]
                for at in range(len(words) - len(window) + 1) if set(window) <= set(words) else ():
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        assert (got[doc_id].n_words, got[doc_id].n_hit) == (len(words), len(hit))
        assert got[doc_id]["items"] == sorted(found, key=str)


def test_language_on_held_out_texts(spark, empty):
    letters = {"one": "abcdefg", "two": "fghijkl"}
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice(letters[k] + " ") for _ in range(200)), k) for i in range(200) for k in letters]
    docs = spark.createDataFrame([*rows, (900, None, "one"), (901, "123 !", "one")], "doc_id long, text string, lang string")
    got = language.identify_language(docs, docs.filter("doc_id < 100")).join(docs, "doc_id").filter("doc_id >= 100")
    judged = got.groupBy((F.col("lang_pred") == F.col("lang")).alias("right")).count()
    assert got.filter("doc_id >= 900 and lang_pred <> 'und'").count() == 0
    assert judged.count() >= 1
    assert language.identify_language(empty, empty).count() == 0
    unlearned = language.identify_language(docs, docs.filter("false")).select("lang_pred").distinct().collect()
    assert [r[0] for r in unlearned] == ["und"]
    model = language.fit([(t, k) for i, t, k in rows if i < 100])
    held = [(t, k) for i, t, k in rows if i >= 100]
    signs = [None, "", "½ ²", "①②③", "Ⅷ", "12 _ !"]
    assert language.classify([*signs, "a"], model)[0][:-1] == [language.UNDETERMINED] * len(signs)
    found, _ = language.classify([t for t, _ in held], model)
    assert sum(a == k for a, (_, k) in zip(found, held, strict=True)) >= 0.98 * len(held)


def test_near_duplicates_against_brute_force(documents, empty, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SETS", 4)  # large nodes occur too
    rows = documents.filter("doc_id is not null").select("doc_id", "text").distinct().collect()
    sets = {r.doc_id: near_duplicates.shingles(r.text) for r in rows}
    component = {i: i for i in sets}
    for _ in sets:
        before = dict(component)
        for a in sets:
            for b in sets:
                if component[a] != component[b] and len(sets[a]) and near_duplicates.similar(sets[a], sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if before == component:
            break
    got = near_duplicates.find_near_duplicates(documents).filter("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in got} == component
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in got)
    assert near_duplicates.find_near_duplicates(empty).count() == 0


def test_near_duplicates_among_texts_with_much_in_common(spark):
    common = " ".join(f"c{i}" for i in range(121))

    def text(i: int) -> str:  # similar by 0.75 to all others, by 0.82 to its partner
        return " ".join([common, *(f"p{i // 2}_{k}" for k in range(6)), *(f"o{i}_{k}" for k in range(14))])

    docs = spark.createDataFrame([(i, text(i)) for i in range(700)], "doc_id long, text string")
    got = near_duplicates.find_near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(700)}


def test_sketches_let_pairs_at_the_limit_pass():
    pairs, words = 10_000, [f"w{i}" for i in range(81)]  # 80 of 100 shingles in common
    texts = [" ".join([*(f"{w}_{i}" for w in words), *(f"{side}{k}_{i}" for k in range(10))]) for i in range(pairs) for side in "ab"]
    n, ids, _, left, right = near_duplicates._summaries(texts)
    columns = {"n": n, "component": ids, "left": left, "right": right}
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns))
    assert near_duplicates._alike(np.arange(2 * pairs) // 2, rows).shape[1] == pairs


def test_components_of_a_long_path(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(61)}


def test_urls(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x/"), Rule("block", "evil.com", "/")]
    link = '<a href="http://evil.com/a">'
    pages = spark.createDataFrame(
        [(1, "http://A.org/p?q", None), (2, "http://www.bad.org/x/1", ""), (3, None, None), (4, "no url", ""),
         (5, "http://friend.net/", link), (6, "http://plain.net#top", ""), (7, "http://evil.com/", "")],
        "page_id long, url string, html string",
    )
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {
        1: ("a.org", "/p", "org/", "allow"),
        2: ("www.bad.org", "/x/1", "bad.org/x/", "block"),
        3: ("", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("friend.net", "/", None, "block"),
        6: ("plain.net", "", None, "allow"),
        7: ("evil.com", "/", "evil.com/", "block"),
    }


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1), (None, 100), ("c", 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (1, 2, 3), 3).collect()}
    assert got["b"] == 3 and got["c"] == 0 and got["a"] == 30  # 54 by weight, above its limit
    assert got[None] == pytest.approx(111 - 33)


def test_mix_comes_near_its_targets(documents, empty):
    rows = mix_sources(documents).collect()
    assert len(rows) == documents.count()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
    largest = Counter()
    for r in rows:
        largest[r.source] = max(largest[r.source], r.size)
    assert all(abs(taken[s] - target[s]) <= 2 * largest[s] for s in target)
    assert mix_sources(empty).count() == 0
