"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage
before kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.llm.line_duplicates import drop_repeated_lines
from acqlens.llm.mixing import mix_documents
from acqlens.llm.near_duplicates import drop_near_duplicates
from acqlens.llm.packing import pack_documents
from acqlens.llm.toxicity import drop_toxic
from acqlens.sources.storage import remove_written, table_root


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier taught by ``labels`` does not reject."""
    return drop_toxic(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier one."""
    return drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles are chained by at most two bits."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in an order that keeps every source at its weight."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' pieces in training sequences of 2048 tokens, which follow the order of the documents' files and rows."""
    place = F.concat("_metadata.file_name", F.lpad(F.col("_metadata.row_index").cast("string"), 19, "0"))
    return pack_documents(docs.withColumn("place", place), place="place")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_duplicates),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written to the shared folder and read by the next stage.

    A stage's result is removed once the next one is written; the last stays.
    """
    folder = f"{table_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            remove_written(spark, f"{folder}/{number - 1}")
    return docs
