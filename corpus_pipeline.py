"""The corpus pipeline: raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, sf_dir). It works on all documents
that the stage before it kept; ``run`` writes what it returns as Parquet in the
shared checkpoint folder and gives the next stage the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm import byte_bpe, mixing, quality_classifier, secret_scan, simhash_dedup
from quantlake.session import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = quality_classifier.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = quality_classifier.quality_score(F.col("text"), weights)
    return docs.select(*COLUMNS).where(score >= quality_classifier.KEEP_FROM)


def numbered(docs: DataFrame) -> DataFrame:
    """A written copy of the documents with a number ``row`` of their own: ids can be missing or repeated."""
    return materialize(docs.select(*COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id.

    Rows that repeat an id are documents of their own: of equal ones, one stays. A document without
    an id stays only if its group has none with one.
    """
    rows = numbered(docs)
    groups = simhash_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    named = rows.select("row", "doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = named.groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; no document is dropped."""
    text = secret_scan.redacted(F.col("text"))
    clean = docs.select("doc_id", text.alias("text"), "lang", "source")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    Every row is a document of its own, also where ids are missing or repeated.
    """
    rows = numbered(docs)
    mixed = mixing.mix_sources(rows.select(F.col("row").alias("doc_id"), "text", "source"))
    copies = mixed.where(F.col("copies") > 0).select(F.col("doc_id").alias("row"), "copies")
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return rows.join(copies, "row").withColumn("copy", repeats).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_bpe.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_by_source),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result is read from its written copy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
