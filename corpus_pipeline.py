"""From crawled documents to clean, distinct, tokenized training text.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result as Parquet below the shared work folder and reads it back, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitpulse.llm import pieces, quality, secrets, simhash, winnowing
from kitpulse.llm.jobs import tokenizer_file
from kitpulse.session import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that break the fixed limits or lie far from their language and source."""
    return quality.drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share a ten-word passage with the benchmark."""
    return winnowing.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks the secrets in every text; no document is dropped."""
    return secrets.mask_secrets(docs, secrets.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the token ids of every text in its place, as ``token_ids``; a column of that name is replaced."""
    model = pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    return docs.withColumn("token_ids", pieces.encode(F.col("text"), model)).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scans", secret_scans),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` below ``sf_dir``; the result of the last one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
