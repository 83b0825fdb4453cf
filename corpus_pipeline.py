"""Prepare a training corpus: filter, deduplicate, decontaminate, mask and encode documents.

Each stage takes all documents that the one before kept and returns them as
Parquet for the next. Documents keep their columns (doc_id, text, lang, source,
n_chars); the last stage adds their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsefold.llm import bpe, decontamination, near_duplicates, personal_data, quality
from pulsefold.session import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    learn_from = ~quality.held_out(4, 2)
    scores = quality.quality_scores(docs, labels, learn_from)
    rejected = scores.filter(F.col("score") < quality.best_threshold(scores, labels, learn_from))
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return docs.join(found.filter("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = personal_data.personal_data(docs).withColumn("text", personal_data.masked())
    length = F.when(F.size("found") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length.cast("long")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add the token ids of every document and their number."""
    return bpe.encode(docs, bpe.read_spec()).withColumn("n_tokens", bpe.token_count())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in `base` and return the encoded corpus."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
