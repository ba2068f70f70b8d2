"""The operators applied to a folder of tables; each job takes ``(spark, data_dir)``.

Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.alignment import align_tokenizers
from martkit.llm.contamination import find_benchmark_passages
from martkit.llm.fertility import judge_fertility
from martkit.llm.language import identify_language
from martkit.llm.licenses import find_licenses
from martkit.llm.main_text import extract_main_text
from martkit.llm.mixing import mix_sources
from martkit.llm.near_duplicates import find_near_duplicates
from martkit.llm.resampling import resample_towards
from martkit.llm.sharding import shard_documents
from martkit.llm.texts import read
from martkit.llm.token_counts import count_tokens
from martkit.llm.url_trust import ALLOW, BLOCK, Rule, judge_urls
from martkit.llm.warc import read_archives, write_archives
from martkit.session import work_dir

URL_RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


def vocabulary(name: str) -> Path:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts and tokenizer fertility of all documents."""
    documents = read(spark, data_dir, "documents")
    return judge_fertility(documents, vocabulary("byte_bpe_multi_50k.tiktoken").read_bytes())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return shard_documents(read(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the work folder and read them back."""
    path = work_dir(spark, "warc")
    write_archives(read(spark, data_dir, "pages"), path)
    return read_archives(spark, path).drop("payload")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return find_licenses(read(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, and whether they exceed 1,024 tokens."""
    return count_tokens(read(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json").read_text())


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents; contaminated from a twentieth of the words."""
    found = find_benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.col("items").cast("array<string>"), ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "spans",
    )


def contaminated():
    """Whether benchmark passages make up a twentieth of a document's words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def held_out():
    """One document in five, by checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from those not held out."""
    documents = read(spark, data_dir, "documents")
    return identify_language(documents, documents.filter(~held_out())).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of all documents."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block all pages by URL rules and by the trust of their hosts."""
    return judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn."""
    return mix_sources(read(spark, data_dir, "documents")).drop("source")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read(spark, data_dir, "pages"))


def document_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents weighed by likeness to the benchmark texts, with a draw of 5% of them."""
    return resample_towards(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokens of all documents line up."""
    byte_level, pieces = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    return align_tokenizers(read(spark, data_dir, "documents"), byte_level.read_text(), pieces.read_bytes())
