"""Prepare a corpus for training: filter, clean, de-duplicate and tokenize documents.

Each stage takes the documents that the stage before it kept.  All but the
last return the columns of the documents table; the last adds the tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smokesignal.llm import benchmark_leaks, byte_pairs, line_templates, near_copies, quality
from smokesignal.session import discard, materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality.add_scores(docs, quality.fit_quality(docs, labels), score="quality_score")
    return scored.where("quality_score >= 0.5").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines whose template recurs across documents."""
    cut = line_templates.drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = near_copies.near_copies(docs)
    dropped = groups.where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = benchmark_leaks.benchmark_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed token ids of every text and their number."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    codec = byte_pairs.BytePairCodec(byte_pairs.read_ranks(path))
    encoded = byte_pairs.encode(docs, codec)
    return encoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-copy dedup", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result once."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        before, docs = docs, materialize(stage(spark, docs, sf_dir))
        discard(before)
    return docs
