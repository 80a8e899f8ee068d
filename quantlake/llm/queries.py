"""Corpus jobs over a folder of tables: each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm import (
    byte_bpe,
    mixing,
    nearest_neighbours,
    quality_classifier,
    secret_scan,
    sharding,
    simhash_dedup,
    substring_dedup,
    threshold_search,
    toxicity,
)
from quantlake.llm.common import in_holdout


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document: 1 is good. Labels of the hold-out fold are never seen."""
    docs = read(spark, data_dir, "documents")
    weights = quality_classifier.train_quality(docs, read(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", in_holdout(F.col("doc_id")).alias("held_out"),
        quality_classifier.quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_classifier.KEEP_FROM).cast("int"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the fixed kinds' spans."""
    found = read(spark, data_dir, "documents").select(
        "doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    base = secret_scan.KINDS[:3]
    counts = [secret_scan.count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.span_text(F.col("found"), base), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("found")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    return simhash_dedup.near_duplicates(read(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    return byte_bpe.encode_documents(read(spark, data_dir, "documents"), keep_ids=False)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source takes from every document, repeats counted."""
    mixed = mixing.mix_sources(read(spark, data_dir, "documents"))
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of every document after removing passages that a smaller id has."""
    return substring_dedup.remove_repeats(read(spark, data_dir, "documents"), keep_text=False)


def is_query():
    """Every hundredth vector is a query of the searches."""
    return F.col("vec_id") % 100 == 0


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector, by Euclidean distance."""
    return nearest_neighbours.nearest_neighbours(read(spark, data_dir, "embeddings"), is_query())


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest integer inner product for every hundredth vector."""
    return threshold_search.top_products(read(spark, data_dir, "embeddings"), is_query())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document: 1 is toxic. Labels of the hold-out fold are never seen."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.character_model(docs)
    weights = toxicity.train_toxicity(docs, read(spark, data_dir, "labels"), model)
    scored = docs.select(
        "doc_id", in_holdout(F.col("doc_id")).alias("held_out"),
        toxicity.toxicity_score(F.col("text"), model, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 40 equal shards, and its shard among 41."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_records(docs, "doc_id", [1.0] * 40).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
