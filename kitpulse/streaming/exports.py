"""Landed export files consolidated incrementally.

The stored table is partitioned by export type and landing day; a batch reads
only the partitions its records fall in (dynamic partition pruning on the
semi-join) to find the records already stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kitpulse.functions.exports import fields_text
from kitpulse.functions.paths import base_name
from kitpulse.operators import exports
from kitpulse.session import read_if_exists, stored
from kitpulse.streaming.common import run_batches, touched_rows

RECORDS_SCHEMA = "export_type string, file_name string, file_date date, fields map<string,string>"
UNREADABLE_SCHEMA = "file_path string, size_bytes bigint, batch_id bigint"


def new_records(batch_records: DataFrame, batch_files: DataFrame, known: DataFrame) -> DataFrame:
    """Records of a batch not yet in the table ``known``, compared on (type, file, day, digest of the fields).

    Only records of files that are in the batch again are compared, so the table's other records are not digested.
    """
    keys = ["export_type", "file_name", "file_date", "digest"]
    files = batch_files.select(base_name("file_path").alias("file_name"), "file_date").distinct()
    again = touched_rows(known, batch_files, "file_date").join(files, ["file_name", "file_date"], "left_semi")
    existing = again.withColumn("digest", F.sha2(fields_text("fields").cast("binary"), 256))
    return batch_records.join(existing.select(*keys), keys, "left_anti").select(*exports.RECORD_COLUMNS)


def ingest_exports_incremental(
    landed: DataFrame,
    table: str,
    unreadable: str,
    checkpoint: str,
    types: tuple[str, ...] | list[str] = exports.EXPORT_TYPES,
    since: dt.date | None = exports.DEFAULT_SINCE,
    available_now: bool = True,
) -> StreamingQuery:
    """Append newly landed export files to the consolidated table ``table``.

    ``landed`` is a streaming DataFrame of export listing rows (file_path,
    size_bytes, body, ...). Unreadable files are appended to ``unreadable``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Bodies are decoded once for the records and the unreadable files.
        decoded = stored(exports.decoded_files(batch, types, since), "decoded-exports")
        records = exports.distinct_records(exports.records_of(decoded))
        fresh = new_records(records, decoded, read_if_exists(spark, table, RECORDS_SCHEMA))
        fresh.write.mode("append").partitionBy("export_type", "file_date").parquet(table)
        bad = exports.unreadable(exports.classes_of(decoded)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        bad.write.mode("append").parquet(unreadable)

    return run_batches(landed, handle, checkpoint, available_now, name="ingest_exports")


def read_consolidated(spark, table: str) -> DataFrame:
    """The consolidated table with the columns of the batch consolidation."""
    return read_if_exists(spark, table, RECORDS_SCHEMA).select("export_type", "file_name", "file_date", "fields")


def read_unreadable(spark, unreadable: str) -> DataFrame:
    """Unreadable files reported so far, once each, with their largest size."""
    return (
        read_if_exists(spark, unreadable, UNREADABLE_SCHEMA)
        .groupBy("file_path")
        .agg(F.max("size_bytes").alias("size_bytes"))
    )
