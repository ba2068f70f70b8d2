"""Every stage of the corpus pipeline on its own, and all of them in a row; texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, key long"
ENGLISH = "the and of river house green walked morning under small with letter window they found".split()
GERMAN = "der und die fluss haus grün lief morgen unter klein mit brief fenster sie fanden".split()


def prose(rng: random.Random, words: list[str], n: int = 60) -> str:
    return " ".join(rng.choice(words) + rng.choice(("", "s", "en", "er")) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    return [(i, prose(rng, (ENGLISH, GERMAN)[i % 2]), ("en", "de")[i % 2], "ab"[i // 20], 1) for i in range(40)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, " ".join(f"question{i}" for i in range(20))), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return folder


def kept(spark, stage, rows, data_dir):
    found = stage(spark, spark.createDataFrame(rows, SCHEMA), data_dir)
    assert found.columns == ["doc_id", "text", "lang", "source", "key"]
    return sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "") for r in found.collect())


def expected(rows):
    return sorted((r[0] is not None, r[0] or 0, r[1] or "") for r in rows)


def test_texts_without_a_language_go(spark, rows, data_dir):
    odd = [(0, "12 ½ !", "en", "a", 1), (None, None, None, None, None), (None, "", "de", None, 1)]
    nameless = [(None, rows[3][1], None, None, None)]
    assert kept(spark, pipeline.known_language, rows + odd + nameless, data_dir) == expected(rows + nameless)


def test_one_near_duplicate_stays(spark, rows, data_dir):
    near = [(100, rows[0][1] + " more", "en", "a", 1), (1, rows[0][1], "en", "a", 1), rows[2]]
    assert kept(spark, pipeline.without_near_duplicates, rows + near, data_dir) == expected(rows)


def test_benchmark_passages_go_and_clean_texts_with_their_id_stay(spark, rows, data_dir):
    passage = " ".join(f"Question{i}" for i in range(3, 17))
    taken = [(0, f"{passage} {rows[0][1]}", "en", "a", 1), (None, passage, None, None, None)]
    nameless = [(None, rows[3][1], None, None, None)]
    assert kept(spark, pipeline.without_benchmark, rows + taken + nameless, data_dir) == expected(rows + nameless)


def test_mix_repeats_whole_documents(spark, rows, data_dir):
    found = kept(spark, pipeline.mixed, [*rows, (0, None, "en", "a", 1), (0, "", "en", "b", 1)], data_dir)
    times = [found.count(document) for document in expected(rows)]
    assert sum(times) == len(found) and max(times) <= 3
    first, second = (sum(t for t, (_, i, _) in zip(times, expected(rows), strict=True) if i // 20 == s) for s in (0, 1))
    assert first < second  # the second source weighs twice as much


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_empty_tables(spark, stage, data_dir):
    assert stage(spark, spark.createDataFrame([], SCHEMA), data_dir).count() == 0


def test_all_stages_in_a_row(spark, rows, data_dir):
    found = pipeline.run(spark, data_dir).collect()
    assert {r["doc_id"] for r in found} <= {r[0] for r in rows}
    assert {r["shard"] for r in found} <= set(range(16)) and found
