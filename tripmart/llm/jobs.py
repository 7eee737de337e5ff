"""The operators over whole tables; each job takes ``(spark, folder)``, as the warehouse's jobs do."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import bpe, html, licenses, lines, mixing, passages, quality, resampling, secrets, sharding, simhash, vptree, whitening
from tripmart.llm.rows import ROW
from tripmart.sources.tables import read_parquet_table

SHARDS = 8


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "documents")


def vocabulary(path: str | None = None) -> str:
    """The content of a byte-level BPE file; by default, the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_report(documents(spark, folder))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict."""
    ledger = quality.quality_ledger(documents(spark, folder))
    shown = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select(*shown, quality.fails_policy("base-1").alias("base_failed"), (~quality.fails_policy("web-1")).alias("kept"), "failed_rules")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    groups = simhash.near_duplicate_groups(documents(spark, folder))
    return groups.select(F.col(f"{ROW}.id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    definition = vocabulary()
    encoded = bpe.encode_texts(documents(spark, folder).select("doc_id", "text"), definition)
    return digests(bpe.decode_ids(encoded, definition))


def digests(decoded: DataFrame) -> DataFrame:
    """The number of tokens, and digests of the ids and of the decoded text."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, for shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, folder).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard_by_bytes(sized, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of repeated runs of lines."""
    return lines.remove_repeated_lines(documents(spark, folder), removed="removed_lines").select("doc_id", "text", "removed_lines")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, among all vectors."""
    vectors = read_parquet_table(spark, folder, "embeddings")
    found = vptree.nearest(vptree.tree_index(vectors), vectors.where("vec_id % 20 = 0"), factor=2.0)
    return found.select("query_id", "rank", "vec_id", "score")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate in the documents with the verdict of a forest trained on those that their surroundings label."""
    found = secrets.find_candidates(documents(spark, folder)).checkpoint()
    judged = secrets.SecretFilter.train(found.withColumn("label", secrets.evidence())).judge(found)
    return judged.select(F.col("id").alias("doc_id"), "start", "candidate", "probability", "is_secret")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = read_parquet_table(spark, folder, "pages").select("page_id", "url", html.extracted_text().alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all sources takes of every document."""
    return mixing.mix_plan(documents(spark, folder)).select(
        F.col(f"{ROW}.id").alias("doc_id"), "size", F.col("source_size").cast("long"), "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whitening.whiten(read_parquet_table(spark, folder, "embeddings"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages of 100 bytes, and a digest of what stays."""
    cleaned = passages.remove_repeated_passages(documents(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the tenth that is drawn by it."""
    return resampling.importance_scores(documents(spark, folder), read_parquet_table(spark, folder, "benchmark"))
