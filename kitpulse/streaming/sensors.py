"""The sensor store listing kept current as listing rows stream in.

The inventory is stored partitioned by folder day. A path always falls in the
same day, so a batch upserts by path by rewriting only the day partitions it
touches: stored rows of those days are merged with the batch (earliest
landing wins) and the partitions are overwritten. Daily counts per unit are
recomputed for the same days from the stored inventory, so files landing late
raise the count of their folder day and nothing is dropped as too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kitpulse.operators.inventory import INVENTORY_COLUMNS, with_path_fields
from kitpulse.plans.stores import overwrite_partitions
from kitpulse.session import read_if_exists, stored
from kitpulse.streaming.common import run_batches, touched_rows

INVENTORY_SCHEMA = "file_path string, device_id string, family string, first_seen timestamp, file_date date"
COUNTS_SCHEMA = "family string, device_id string, files bigint, file_date date"


def batch_inventory(listing: DataFrame) -> DataFrame:
    """Inventory rows of one batch of listing rows, one per row; the upsert merges those of a path."""
    rows = with_path_fields(listing.select("file_path", F.col("modified_at").alias("first_seen")))
    return rows.where(F.col("device_id").isNotNull()).select(*INVENTORY_COLUMNS, "first_seen")


def upsert_inventory(batch_rows: DataFrame, known: DataFrame) -> DataFrame:
    """The touched day partitions after merging a batch into the ``known`` inventory by path."""
    current = touched_rows(known, batch_rows, "file_date")
    # Only paths and landing times are shuffled; the other columns follow from the path.
    merged = current.select("file_path", "first_seen").unionByName(batch_rows.select("file_path", "first_seen"))
    paths = merged.groupBy("file_path").agg(F.min("first_seen").alias("first_seen"))
    return with_path_fields(paths).select(*INVENTORY_COLUMNS, "first_seen")


def day_counts(inventory_rows: DataFrame) -> DataFrame:
    """Distinct files per family, unit and dated folder day."""
    return (
        inventory_rows.where(F.col("file_date").isNotNull())
        .groupBy("family", "device_id", "file_date")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def sensor_inventory_incremental(
    listing: DataFrame,
    inventory_table: str,
    checkpoint: str,
    counts_table: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert streaming listing rows into ``inventory_table`` by path.

    With ``counts_table``, files per unit and folder day are kept current in
    it as well.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = read_if_exists(spark, inventory_table, INVENTORY_SCHEMA)
        days = stored(upsert_inventory(batch_inventory(batch), known), "inventory-days")
        overwrite_partitions(days, inventory_table, "file_date")
        if counts_table is not None:
            overwrite_partitions(day_counts(days), counts_table, "file_date")

    return run_batches(listing, handle, checkpoint, available_now, name="sensor_inventory")


def read_inventory(spark, inventory_table: str) -> DataFrame:
    return read_if_exists(spark, inventory_table, INVENTORY_SCHEMA).select(*INVENTORY_COLUMNS, "first_seen")


def read_day_counts(spark, counts_table: str) -> DataFrame:
    return read_if_exists(spark, counts_table, COUNTS_SCHEMA).select("family", "device_id", "file_date", "files")
