"""The sensor store listing as an inventory of files.

The listing has one row per stored replica; the path is the data: its folder
gives the day, its name the unit. Every job here first collapses replicas with
one aggregation by path (map-side partial aggregation keeps the shuffle to one
row per path and task), then aggregates to units and days, where a flooding
unit is again pre-aggregated before any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitpulse.functions.dates import epoch_to_utc_date
from kitpulse.functions.paths import device_id_from_path, folder_date_from_path, sensor_family
from kitpulse.session import checkpoint_root

INVENTORY_COLUMNS = ["file_path", "file_date", "device_id", "family"]


def with_path_fields(df: DataFrame, path: str = "file_path") -> DataFrame:
    """Add ``file_date``, ``device_id`` and ``family`` derived from the path."""
    return df.withColumns(
        {
            "file_date": folder_date_from_path(path),
            "device_id": device_id_from_path(path),
            "family": sensor_family(path),
        }
    )


def path_summary(sensor_files: DataFrame) -> DataFrame:
    """One row per stored path with its replica facts.

    Columns: file_path, replicas, sizes (distinct sizes), stamps (distinct
    landing times), max_size, first_seen (earliest landing), all_empty.
    """
    return sensor_files.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("replicas"),
        F.size(F.collect_set("size_bytes")).cast("bigint").alias("sizes"),
        F.size(F.collect_set("modified_at")).cast("bigint").alias("stamps"),
        F.max("size_bytes").alias("max_size"),
        F.min("modified_at").alias("first_seen"),
    ).withColumn("all_empty", F.col("max_size") == 0)


def sensor_file_inventory(sensor_files: DataFrame) -> DataFrame:
    """One row per distinct path that names a unit: file_path, file_date, device_id, family.

    Undated paths stay with a null date; paths without an IMEI are dropped.
    """
    return (
        with_path_fields(sensor_files.select("file_path"))
        .where(F.col("device_id").isNotNull())
        .select(*INVENTORY_COLUMNS)
        .distinct()
    )


def inventory_detail(sensor_files: DataFrame) -> DataFrame:
    """The inventory with each path's replica facts (see :func:`path_summary`)."""
    return with_path_fields(path_summary(sensor_files)).where(F.col("device_id").isNotNull())


def device_day_files(inventory: DataFrame) -> DataFrame:
    """Files per unit and folder day over dated inventory rows: family, device_id, file_date, files.

    This is the compact fact table every coverage job joins to loans: one row
    per unit and day however many files a unit sends.
    """
    return (
        inventory.where(F.col("file_date").isNotNull())
        .groupBy("family", "device_id", "file_date")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def sensor_listing_replicas(sensor_files: DataFrame) -> DataFrame:
    """Paths listed more than once, with the number of distinct sizes and whether replicas disagree."""
    return (
        path_summary(sensor_files)
        .where(F.col("replicas") > 1)
        .select(
            "file_path",
            "replicas",
            "sizes",
            ((F.col("sizes") > 1) | (F.col("stamps") > 1)).alias("stale"),
        )
    )


def zero_byte_sensor_files(sensor_files: DataFrame) -> DataFrame:
    """Per unit and day, the files that landed empty among all files of that group."""
    return (
        inventory_detail(sensor_files)
        .groupBy("family", "device_id", "file_date")
        .agg(
            F.count_if(F.col("all_empty")).alias("empty_files"),
            F.count(F.lit(1)).alias("all_files"),
        )
        .where(F.col("empty_files") > 0)
    )


def late_sensor_uploads(sensor_files: DataFrame) -> DataFrame:
    """Per unit, files that landed a UTC day or more after their folder date, and the largest lag."""
    lag = F.date_diff(epoch_to_utc_date("first_seen"), F.col("file_date"))
    return (
        inventory_detail(sensor_files)
        .where(F.col("file_date").isNotNull())
        .withColumn("lag", lag)
        .groupBy("family", "device_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("lag") >= 1).alias("late_files"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def daily_fleet_activity(sensor_files: DataFrame) -> DataFrame:
    """Per folder day and family: distinct units, files and bytes (largest replica per path)."""
    return (
        inventory_detail(sensor_files)
        .where(F.col("file_date").isNotNull())
        .groupBy("file_date", "family")
        .agg(
            F.count_distinct("device_id").alias("devices"),
            F.count(F.lit(1)).alias("files"),
            F.sum("max_size").alias("bytes"),
        )
    )


def approx_active_devices_per_day(sensor_files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct units per folder day and family, straight from the listing.

    Replicas need no collapsing for a distinct count, so the only exchange
    carries one HyperLogLog++ sketch per task and group.
    """
    return (
        with_path_fields(sensor_files.select("file_path"))
        .where(F.col("device_id").isNotNull() & F.col("file_date").isNotNull())
        .groupBy("file_date", "family")
        .agg(F.approx_count_distinct("device_id", rsd).alias("devices_approx"))
    )


def unit_retention(sensor_files: DataFrame, log_size: int = 13) -> DataFrame:
    """Units active in both, or in only one, of any two weeks, per family; weeks are named by their Monday.

    Each week's units are one theta sketch, exact up to about two to the power ``log_size`` units. The
    listing is read once; intersections and differences are taken between sketches.
    """
    checkpoint_root(sensor_files.sparkSession)
    dated = with_path_fields(sensor_files.select("file_path")).where("device_id IS NOT NULL AND file_date IS NOT NULL")
    weeks = dated.groupBy("family", F.trunc("file_date", "week").alias("week")).agg(F.theta_sketch_agg("device_id", log_size).alias("units"))
    weeks = weeks.checkpoint()
    a = weeks.withColumnsRenamed({"week": "week_a", "units": "units_a"})
    b = weeks.withColumnsRenamed({"week": "week_b", "units": "units_b"})

    def number(sketch: Column, name: str) -> Column:
        return F.theta_sketch_estimate(sketch).cast("bigint").alias(name)

    return a.join(b, "family").where("week_a < week_b").select(
        "family",
        "week_a",
        "week_b",
        number(F.theta_intersection("units_a", "units_b"), "in_both"),
        number(F.theta_difference("units_a", "units_b"), "only_a"),
        number(F.theta_difference("units_b", "units_a"), "only_b"),
    )
