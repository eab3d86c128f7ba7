"""One job per text operator: reads the tables below ``root`` and returns the result rows.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitpulse.llm import codes, language, licenses, pieces, quality, secrets, simhash, toxicity, urls, warc, whitening, winnowing
from kitpulse.llm.texts import plain_words, row_key


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A fixed split of the documents by id into ``parts``; null for null ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page, repeated payloads as revisits, and returns the records read back."""
    return warc.archive_pages(table(spark, root, "pages").select("page_id", "url", "html"), "2026-01-01 00:00:00")[1]


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, their number, and whether they decode to its text.

    A null text has null ids and number, an empty one none; both count as decoded.
    """
    model = pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    docs = table(spark, root, "documents").select("doc_id", "text")
    coded = docs.withColumn("coded", pieces.encode_and_decode(F.col("text"), model))
    same = F.col("coded.decoded").eqNullSafe(F.col("text"))
    return coded.select("doc_id", F.size("coded.token_ids").alias("n_tokens"), "coded.token_ids", same.alias("round_trip"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return urls.filter_urls(table(spark, root, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of a held-out third."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, table(spark, root, "labels"), fold(3) != 1)
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    ranks = secrets.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    found = table(spark, root, "documents").select("doc_id", secrets.secret_spans(F.col("text"), ranks).alias("spans"))
    kinds = F.array(*[F.lit(k) for k in secrets.KINDS])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{secrets.KINDS[kind]}")

    counts = [count(kind) for kind in range(len(secrets.KINDS))]
    base = joined(F.filter("spans", lambda s: s["kind"] < 3))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, root, "documents")
    found = language.with_languages(docs.select("doc_id", "text"), docs.where(fold(4) != 2))
    held_out = F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document the words and benchmark items of all shared ten-word windows."""
    docs = table(spark, root, "documents")
    found = winnowing.contamination(docs, table(spark, root, "benchmark"))
    sized = docs.select(
        "doc_id", row_key("doc_id", "text").alias("key"), F.size(plain_words(F.col("text"))).cast("bigint").alias("n_words")
    )
    hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    names = F.coalesce(F.array_join("items", ","), F.lit(""))
    return sized.join(found, "key", "left").select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.coalesce("n_items", F.lit(0).cast("bigint")).alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.license_scan(table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word and line counts of every document, and whether the quality rules keep it."""
    found = quality.quality_verdicts(table(spark, root, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", "kept", "distance")


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest of the codebooks."""
    coded, books = codes.compress_vectors(table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.with_label_error(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The strongest whitened components of every embedding."""
    return whitening.component_rows(*whitening.whiten(table(spark, root, "embeddings")))
