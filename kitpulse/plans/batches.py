"""Monitoring batch by batch, and what the report showed on every past morning.

A measurement batch has its own people, export start and report moment. Exports
and the sensor listing are read once for all batches; each batch then publishes
its own outputs, several batches at a time. Every output is stored per batch and
overwritten as a whole, the report last, so a failed step leaves the last good
report in place and never touches another batch.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitpulse.functions.dates import STUDY_TIME_ZONE
from kitpulse.operators import coverage, exports, history, inventory, linking, quality, report, wearables
from kitpulse.operators.joins import bounded_broadcast
from kitpulse.plans.stores import folder_name, overwrite_part, overwrite_partitions
from kitpulse.session import checkpoint_root, work_dir
from kitpulse.sources.tables import StudyTables
from kitpulse.sources.text import write_csv

BATCHES_AT_ONCE = 4
LINES_SCHEMA = (
    "participant_id string, email string, device_id string, short_code string, returned_at timestamp_ntz, "
    "total_files_present bigint, days_present bigint, sensor_type string, present_dates array<date>, batch_name string"
)
HISTORY_SCHEMA = (
    "batch_name string, participant_id string, sensor_type string, device_id string, returned_at timestamp_ntz, "
    "total_files_present bigint, days_present bigint, last_date date, morning date"
)


def publish_batch(tables: StudyTables, dailies: DataFrame, day_files: DataFrame, batch: str, since: dt.date, out: str) -> None:
    """Store the key list, faulty roster rows, wearable statistics and report of one batch below ``out``.

    ``dailies`` are consolidated records of all batches, ``day_files`` the files per unit and day.
    """

    def store(df: DataFrame, name: str) -> DataFrame:
        path = f"{out}/{name}"
        overwrite_part(df, path, "batch_name", batch)
        stored = df.sparkSession.read.schema(df.schema).option("basePath", path).parquet(path)
        return stored.where(F.col("batch_name") == batch) if "batch_name" in df.columns else stored

    named = F.lit(batch).alias("batch_name")
    roster = tables.roster.where(F.col("batch_name") == batch)
    weeks = tables.measurement_weeks.where(F.col("batch_name") == batch)
    people = linking.keylist_with_batch(roster, tables.wearable_accounts, tables.pseudonym_keys, tables.tracker_keys, weeks).checkpoint()
    keylist = people.select(*linking.KEYLIST_COLUMNS)
    write_csv(keylist, f"{out}/keylist/{folder_name(batch)}", sep=";")
    overwrite_part(quality.roster_validation(roster, tables.tracker_keys, weeks), f"{out}/quarantine", "batch_name", batch)

    own = bounded_broadcast(keylist.where("token IS NOT NULL").select("token").distinct())
    linked = dailies.where(F.col("file_date") >= F.lit(since)).join(own, F.col("fields")["userAccessToken"] == own["token"], "left_semi")
    snapshot = store(linked.select("*", named), "dailies").drop("batch_name")
    overwrite_part(wearables.sample_map_defects(snapshot), f"{out}/sample_defects", "batch_name", batch)
    overwrite_part(wearables.wear_span_overview(snapshot, keylist), f"{out}/span_overview", "batch_name", batch)
    counts = wearables.hourly_counts(wearables.record_hours(snapshot, keylist), keylist)
    hourly = store(counts.select("*", named), "hourly_counts")

    totals = coverage.loan_totals(linking.device_assignments(people, weeks), day_files)
    lines = report.coverage_overview_long(totals, wearables.wearable_presence_days(hourly, keylist))
    stored = store(lines.select("*", named), "lines")
    write_csv(report.coverage_overview_wide(stored), f"{out}/report/{folder_name(batch)}", sep=";")


def monitor_batches(spark: SparkSession, tables: StudyTables, out: str, batches: list[str] | None = None) -> DataFrame:
    """Run the monitoring of ``batches`` (all by default) and return the stored report lines of every batch.

    Exports of a batch count from its export start on; open loans end at its report moment.
    """
    checkpoint_root(spark)
    weeks = tables.measurement_weeks.select("batch_name", "export_start_date")
    if batches is not None:
        weeks = weeks.where(F.col("batch_name").isin(batches))
    planned = weeks.distinct().collect()
    if planned:
        first = min(w["export_start_date"] for w in planned)
        dailies = exports.consolidate_daily_exports(tables.export_files, first).checkpoint()
        files = inventory.device_day_files(inventory.sensor_file_inventory(tables.sensor_files)).checkpoint()
        with ThreadPoolExecutor(BATCHES_AT_ONCE) as pool:
            runs = [pool.submit(publish_batch, tables, dailies, files, *week, out) for week in planned]
        for run in runs:
            run.result()
    return spark.read.schema(LINES_SCHEMA).parquet(f"{out}/lines").select("batch_name", *report.LINE_COLUMNS)


def batch_monitoring_run(spark: SparkSession, root: str) -> DataFrame:
    """Monitor every batch of the study folder, publishing into a fresh output folder."""
    return monitor_batches(spark, StudyTables.load(spark, root), work_dir(spark, "batch-run"))


def store_report_history(
    spark: SparkSession, tables: StudyTables, out: str, mornings: list[dt.date] | None = None, tz: str = STUDY_TIME_ZONE
) -> DataFrame:
    """Rebuild the reports of ``mornings`` in the table at ``out`` and return that table.

    Each given morning is replaced as a whole and the others stay as they are; without ``mornings``
    the whole table is rebuilt.
    """
    checkpoint_root(spark)
    people = linking.keylist_with_batch(
        tables.roster, tables.wearable_accounts, tables.pseudonym_keys, tables.tracker_keys, tables.measurement_weeks
    ).checkpoint()
    spine = history.batch_mornings(tables.measurement_weeks)
    if mornings is not None:
        asked = F.array(*[F.lit(m) for m in mornings]).cast("array<date>")
        spine = spine.withColumn("mornings", F.array_intersect("mornings", asked))
    loans = linking.device_assignments_with_batch(people, tables.measurement_weeks)
    units = history.device_lines(loans, spine, history.landed_unit_days(tables.sensor_files, tz))
    records = exports.listed_records(tables.export_files, (exports.DAILIES,), None, wearables.HEART_RATE_FIELDS)
    watches = history.wearable_lines(people, spine, history.landed_sample_days(records, people, tz))
    lines = units.unionByName(watches).where("participant_id IS NOT NULL").distinct().checkpoint()
    if mornings is None:
        lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("morning").parquet(out)
    else:
        overwrite_partitions(lines, out, "morning")
        held = {r["morning"] for r in lines.select("morning").distinct().collect()}
        for morning in set(mornings) - held:
            overwrite_part(lines.where(F.lit(False)), out, "morning", morning.isoformat())
    return spark.read.schema(HISTORY_SCHEMA).parquet(out).select(*history.HISTORY_COLUMNS)


def morning_report_history(spark: SparkSession, root: str) -> DataFrame:
    """The report of every past morning of every batch, stored in a fresh table."""
    return store_report_history(spark, StudyTables.load(spark, root), work_dir(spark, "report-history"))
