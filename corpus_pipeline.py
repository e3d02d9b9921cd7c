"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the
next one works on, with the columns of ``documents``. The last stage returns the
place of every piece of text in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.llm import mixing, near_duplicates, quality, queries, secret_scan
from tapeline.llm.storage import Workspace


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.keep_good_documents(docs, labels.where("quality = 1"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secret_scan.mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents, and repeat those of small sources, to reach the sources' weights."""
    return mixing.in_mixed_order(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return queries.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("secret scan", without_secrets),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before has written."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        docs = work.keep(stage(spark, docs, data_dir), f"stage_{number}")
        if number:
            work.drop(f"stage_{number - 1}")
    return STAGES[-1][1](spark, docs, data_dir)
