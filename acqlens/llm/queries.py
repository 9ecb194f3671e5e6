"""The corpus operators applied to a folder's whole ``documents`` table with their standard settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.llm import line_duplicates, mixing, near_duplicates, packing, passages, personal_data, repetition, search, secret_scan, token_alignment, toxicity, url_rules


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id of its near-duplicates."""
    found = near_duplicates.near_duplicate_groups(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repetition_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's repetition measures and whether to keep it."""
    return repetition.repetition_quality(_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reading order that keeps every source at its weight."""
    return mixing.mix_order(_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity score, learnt from ``labels``."""
    return toxicity.score_toxicity(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best BM25 matches, among all documents, of every document whose id is divisible by 20."""
    return search.search_similar(_table(spark, base_dir, "documents"), F.col("doc_id") % 20 == 0)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document has personal data."""
    return personal_data.find_personal_data(_table(spark, base_dir, "documents"))


def line_deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents without lines that nearly repeat an earlier line."""
    return line_duplicates.drop_repeated_lines(_table(spark, base_dir, "documents"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document has secrets, decoded layers included."""
    return secret_scan.scan_secrets(_table(spark, base_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is left without passages that occur more than once."""
    return passages.remove_repeated_passages(_table(spark, base_dir, "documents")).drop("kept")


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document's tokens in two vocabularies line up."""
    return token_alignment.align_tokenizers(_table(spark, base_dir, "documents"))


#: Where pages may be taken from: host, start of the path, verdict.
URL_RULES = (
    ("org", "/", url_rules.ALLOW),
    ("example.org", "/es/", url_rules.BLOCK),
    ("example.org", "/en/1", url_rules.BLOCK),
    ("com", "/fr/", url_rules.ALLOW),
    ("com", "/de/", url_rules.BLOCK),
)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, base_dir, "pages"), rules)
