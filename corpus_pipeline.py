"""A training corpus from raw documents, in five stages.

Low-quality documents go first, then repeated runs of lines, then near
duplicates. What is left is mixed to the sources' target weights and encoded.
Each stage reads what the one before has written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import bpe, jobs, lines, mixing, quality, simhash
from tripmart.sources.tables import shared_folder


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return quality.filter_by_policy(docs)


def line_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove later copies of repeated runs of lines."""
    return lines.remove_repeated_lines(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return mixing.mix(docs)


def encoding_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, and decode them to prove the encoding whole."""
    definition = jobs.vocabulary()
    decoded = bpe.decode_ids(bpe.encode_texts(docs, definition), definition)
    return decoded.selectExpr("doc_id", "source", "ids", "size(ids) AS n_tokens", "decoded <=> coalesce(text, '') AS round_trip")


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near duplicates", near_duplicate_stage),
    ("mixing", mixing_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents, each written to the shared folder and read again."""
    docs, place = jobs.documents(spark, folder), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
