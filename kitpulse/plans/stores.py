"""Stored tables: the key-list store, dated export snapshots and typed dailies.

A run date or batch has a folder of its own, which a rerun overwrites as a
whole, so its old rows go even when no new ones come.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitpulse.functions.dates import parse_day_first
from kitpulse.operators import wearables
from kitpulse.operators.linking import KEYLIST_COLUMNS
from kitpulse.plans.study import Study
from kitpulse.plans.versions import read_version, write_version
from kitpulse.session import checkpoint_root, stored, work_dir
from kitpulse.sources.text import scan_csv_strings, write_csv

# Characters that Spark writes as their code in the names of partition folders.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
KEYLIST_STORE_COLUMNS = ["batch_name", *KEYLIST_COLUMNS]
MERGED_COLUMNS = [
    "participant_id",
    "batch_name",
    "email",
    "package_returned",
    "imei_static",
    "imei_dynamic",
    "gps_imei",
    "token",
]


def overwrite_partitions(df: DataFrame, path: str, partition_by: str, fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` partitioned by one column, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(partition_by)
        .format(fmt)
        .save(path)
    )


def folder_name(value: str) -> str:
    """``value`` as Spark writes it in the name of a partition folder."""
    return _ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", value)


def overwrite_part(
    df: DataFrame, path: str, column: str, value: str, fmt: str = "parquet", by: tuple[str, ...] = (), **options: str
) -> None:
    """Replace the rows of ``column`` = ``value`` in the table at ``path`` with ``df``, which may be empty."""
    writer = df.drop(column).write.mode("overwrite").option("partitionOverwriteMode", "static").options(**options)
    writer.partitionBy(*by).format(fmt).save(f"{path}/{column}={folder_name(value)}")


# Key-list store, partitioned by batch


def refresh_keylist_batches(keylist_with_batch: DataFrame, store: str, batches: list[str]) -> None:
    """Rebuild the key-list rows of ``batches`` in the store; other batches stay as they are."""
    rows = keylist_with_batch.where(F.col("batch_name").isin(batches)).select(*KEYLIST_STORE_COLUMNS).checkpoint()
    overwrite_partitions(rows, store, "batch_name")
    held = {r["batch_name"] for r in rows.select("batch_name").distinct().collect()}
    for batch in set(batches) - held:
        overwrite_part(rows.where(F.lit(False)), store, "batch_name", batch)


def read_keylist_store(spark: SparkSession, store: str) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in KEYLIST_STORE_COLUMNS)
    return spark.read.schema(schema).parquet(store).select(*KEYLIST_STORE_COLUMNS)


def keylist_batch_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every batch of the study once into a fresh key-list store and return the store."""
    study = Study.load(spark, root)
    checkpoint_root(spark)
    store = work_dir(spark, "keylist-store")
    batches = [r["batch_name"] for r in study.tables.measurement_weeks.select("batch_name").distinct().collect()]
    refresh_keylist_batches(study.keylist_with_batch, store, batches)
    return read_keylist_store(spark, store).select(
        "batch_name", "participant_id", "email", "imei_dynamic", "imei_static", "qr_code", "gps_imei", "token"
    )


# Participant table, merged batch after batch


def pick_participant_rows(keylist_with_batch: DataFrame) -> DataFrame:
    """One key-list row per participant: what merging the batches one by one in name order leaves.

    The last batch wins; within it the latest parsed return (nulls lowest), then
    the smallest token, then the smallest tracker IMEI, nulls lowest. The window
    holds one person's rows.
    """
    order = Window.partitionBy("participant_id").orderBy(
        F.col("batch_name").desc_nulls_last(),
        parse_day_first("package_returned").desc_nulls_last(),
        F.col("token").asc_nulls_first(),
        F.col("gps_imei").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in MERGED_COLUMNS],
    )
    rows = keylist_with_batch.where(F.col("participant_id").isNotNull()).select(*MERGED_COLUMNS)
    return rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")


def merge_participants(stored: DataFrame, keylist_with_batch: DataFrame) -> DataFrame:
    """Upsert the key-list rows of new batches into the participant table by ``participant_id``."""
    updates = pick_participant_rows(keylist_with_batch)
    kept = stored.select(*MERGED_COLUMNS).join(updates.select("participant_id"), "participant_id", "left_anti")
    return kept.select(*MERGED_COLUMNS).unionByName(updates)


def upsert_participants(spark: SparkSession, store: str, keylist_with_batch: DataFrame) -> DataFrame:
    """Merge new batches into the participant table at ``store`` and return the table.

    The table has one row per person, so it is written anew as its next version; a stop
    at any point leaves the table as it was or as it should be.
    """
    schema = ", ".join(f"`{c}` string" for c in MERGED_COLUMNS)
    write_version(merge_participants(read_version(spark, store, schema), keylist_with_batch), store)
    return read_version(spark, store, schema)


def keylist_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the key list of one batch after the other into a fresh participant table."""
    study = Study.load(spark, root)
    checkpoint_root(spark)
    people, store = study.keylist_with_batch.checkpoint(), work_dir(spark, "participants")
    merged = upsert_participants(spark, store, people.where(F.lit(False)))
    for batch in sorted(r["batch_name"] for r in study.tables.measurement_weeks.select("batch_name").distinct().collect()):
        merged = upsert_participants(spark, store, people.where(F.col("batch_name") == batch))
    return merged


# Key list as delimited text


def keylist_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the key list as a headed ';' text file and read it back as all-text."""
    path = work_dir(spark, "keylist-csv")
    write_csv(Study.load(spark, root).keylist, path, sep=";")
    return scan_csv_strings(spark, path, sep=";", columns=KEYLIST_COLUMNS)


# Dated export snapshots


def write_export_snapshot(records: DataFrame, store: str, run_date: dt.date) -> None:
    """Store consolidated records under ``run_date``; a same-day rerun replaces that day only."""
    overwrite_part(records, store, "run_date", run_date.isoformat())


SNAPSHOT_SCHEMA = "export_type string, file_name string, file_date date, fields map<string,string>, run_date date"


def read_export_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """All stored snapshots; a store written without any record reads as empty, not as an error."""
    df = spark.read.schema(SNAPSHOT_SCHEMA).parquet(store)
    return df.select("run_date", "export_type", "file_name", "file_date", "fields")


def export_snapshot_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the dailies snapshot for two run dates, the second twice, and read the store back.

    The records are consolidated once, not for every write.
    """
    records = stored(Study.load(spark, root).dailies, "dailies")
    store = work_dir(spark, "export-snapshots")
    for run_date in (dt.date(2026, 4, 5), dt.date(2026, 4, 6), dt.date(2026, 4, 6)):
        write_export_snapshot(records, store, run_date)
    return read_export_snapshots(spark, store)


def write_type_snapshots(records: DataFrame, store: str, run_date: dt.date) -> None:
    """Store consolidated records of every export type under (run_date, export_type).

    A rerun on the same day replaces that day only; earlier days stay.
    """
    overwrite_part(records, store, "run_date", run_date.isoformat(), by=("export_type",))


def read_type_snapshots(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(store).select(
        "run_date", "export_type", "file_name", "file_date", "fields"
    )


# Typed dailies


def dailies_typed(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated dailies with a declared schema, stored partitioned by landing day and read back."""
    path = work_dir(spark, "dailies-typed")
    typed = wearables.dailies_typed(Study.load(spark, root).dailies)
    overwrite_partitions(typed, path, "file_date")
    df = spark.read.schema(typed.schema).parquet(path)
    return df.select(
        "file_name",
        F.col("file_date").cast("date").alias("file_date"),
        "token",
        "summary_id",
        "calendar_date",
        "start_epoch",
        "duration",
        "steps",
        "resting_hr",
        "samples",
    )
