"""From raw documents to training shards: one filter or assignment after another.

Each stage takes ``(spark, docs, data_dir)``, works on everything the stage before
it kept, and is written as Parquet before the next one reads it.  All stages but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.contamination import find_benchmark_passages
from martkit.llm.jobs import contaminated, held_out
from martkit.llm.language import UNDETERMINED, identify_language
from martkit.llm.mixing import mix_sources
from martkit.llm.near_duplicates import find_near_duplicates
from martkit.llm.sharding import shard_documents
from martkit.llm.texts import read
from martkit.session import configure, work_dir


def _key() -> Column:
    """What tells documents apart: their id and text, since different texts can share an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key().alias("key"), "text", "lang", "source")


def _matching(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose key is among ``chosen``, which may repeat keys."""
    chosen = chosen.select("key")
    return docs.join(chosen, _key() == chosen["key"], "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts and those without letters go."""
    languages = identify_language(_keyed(docs), docs.filter(~held_out()), id_col="key")
    return _matching(docs, languages.filter(F.col("lang_pred") != UNDETERMINED))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Of rows that repeat an id and its text, one stays.
    """
    kept = find_near_duplicates(_keyed(docs), id_col="key").filter("kept")
    return _matching(docs, kept).dropDuplicates(["doc_id", "text"])


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of; null texts have none."""
    found = find_benchmark_passages(_keyed(docs), read(spark, data_dir, "benchmark"), id_col="key")
    return _matching(docs, found.filter(~contaminated()))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it, up to three times.

    Texts without words add nothing to a mix, so they go.
    """
    mix = mix_sources(_keyed(docs), id_col="key").filter("taken > 0")
    times = mix.groupBy("key").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("times"))
    copies = times.select("key", F.explode(F.sequence(F.lit(1), "times"))).select("key")
    return docs.join(copies, _key() == copies["key"]).select([docs[c] for c in docs.columns])


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    configure(spark)
    folder = work_dir(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
