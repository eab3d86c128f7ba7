"""Removing the wearable records of people who do not take part from the landed export files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitpulse.functions.exports import parse_records, raw_records
from kitpulse.operators.joins import bounded_broadcast
from kitpulse.operators.linking import ENROLLED_TEXT, token_links
from kitpulse.session import checkpoint_root, spread, work_dir
from kitpulse.sources.tables import StudyTables

CLEANED, MANUAL = "cleaned", "manual"


def _token(text: Column) -> Column:
    """A token without blanks at either end; null when nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def tokens_to_remove(roster: DataFrame, wearable_accounts: DataFrame, pseudonym_keys: DataFrame) -> DataFrame:
    """Tokens of invited people who never agreed to take part; one that is also someone else's who does stays."""
    enrolled = F.coalesce(F.max(F.col("enrolled") == ENROLLED_TEXT), F.lit(False)).alias("takes_part")
    people = roster.groupBy(F.col("participant_id").alias("aid")).agg(enrolled)
    links = token_links(wearable_accounts, pseudonym_keys).join(people, "aid").select(_token(F.col("access_token")).alias("token"), "takes_part")
    return links.where("token IS NOT NULL").groupBy("token").agg(F.max("takes_part").alias("kept")).where("NOT kept").select("token")


def _tokens_in_text(texts: DataFrame, tokens: DataFrame) -> DataFrame:
    """The ``id`` of texts that hold one of ``tokens`` anywhere: every part of a token's length is looked up."""
    lengths = [r["n"] for r in tokens.select(F.length("token").alias("n")).distinct().collect()]
    if not lengths:
        return texts.select("id").where(F.lit(False))

    def parts(n: int) -> Column:
        starts = F.when(F.length("body") >= n, F.sequence(F.lit(1), F.length("body") - n + 1)).otherwise(F.array())
        return F.transform(starts, lambda i: F.substring(F.col("body"), i, F.lit(n)))

    found = texts.select("id", F.explode(F.concat(*[parts(n) for n in lengths])).alias("token"))
    return found.join(bounded_broadcast(tokens), "token", "left_semi").select("id").distinct()


def remove_people(export_files: DataFrame, tokens: DataFrame, store: str) -> DataFrame:
    """Writes the export files without the records of ``tokens`` below ``store`` and accounts for each affected file.

    The table ``clean`` holds all files that are not set aside, unaffected ones as they are and the others with the
    remaining records as they were written. Unreadable files that mention a token go to the table ``manual``.
    Returns one row per affected path and body: status and the numbers of records removed and kept.
    """
    spark = export_files.sparkSession
    checkpoint_root(spark)
    tokens = bounded_broadcast(tokens.checkpoint())
    key = F.sha2(F.concat_ws("\n", "file_path", "body").cast("binary"), 256)
    bodies = spread(export_files.select("file_path", "body")).withColumn("id", key)
    owners = F.transform(parse_records("body", ("userAccessToken",)), lambda r: _token(r["userAccessToken"]))
    read = bodies.select("id", "file_path", owners.alias("owners"), F.when(owners.isNull(), F.col("body")).alias("body"))
    read = read.dropDuplicates(["id"]).checkpoint()

    held = read.select("id", F.explode(F.array_distinct("owners")).alias("token")).join(tokens, "token", "left_semi")
    held = held.groupBy("id").agg(F.collect_set("token").alias("gone"))
    removed = F.size(F.filter("owners", lambda t: F.coalesce(F.array_contains("gone", t), F.lit(False)))).cast("bigint")
    cleaned = read.join(held, "id").select(
        "id", "file_path", F.lit(CLEANED).alias("status"), removed.alias("records_removed"), (F.size("owners") - removed).alias("records_kept"), "gone"
    )
    manual = read.where("owners IS NULL").join(_tokens_in_text(read.where("owners IS NULL"), tokens), "id")
    affected = cleaned.unionByName(manual.select("id", "file_path", F.lit(MANUAL).alias("status")), allowMissingColumns=True).checkpoint()

    files = spread(export_files).withColumn("id", key).join(affected.select("id", "status", "gone"), "id", "left")
    kept = F.filter(raw_records("body"), lambda r: ~F.coalesce(F.array_contains("gone", _token(F.get_json_object(r, "$.userAccessToken"))), F.lit(False)))
    body = F.when(F.col("status") == CLEANED, F.concat(F.lit("["), F.array_join(kept, ","), F.lit("]"))).otherwise(F.col("body"))
    aside = F.coalesce(F.col("status") == MANUAL, F.lit(False))
    size = F.when(F.col("status") == CLEANED, F.octet_length("body").cast("bigint")).otherwise(F.col("size_bytes"))
    files.where(~aside).withColumn("body", body).withColumn("size_bytes", size).select(*export_files.columns).write.parquet(f"{store}/clean")
    files.where(aside).select(*export_files.columns).write.parquet(f"{store}/manual")
    return affected.select("file_path", "status", "records_removed", "records_kept")


def nonparticipant_data_removal(spark: SparkSession, root: str) -> DataFrame:
    """Clean the landed export files of a study into a fresh store."""
    t = StudyTables.load(spark, root)
    tokens = tokens_to_remove(t.roster, t.wearable_accounts, t.pseudonym_keys)
    return remove_people(t.export_files, tokens, work_dir(spark, "cleaned-exports"))
