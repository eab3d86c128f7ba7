"""The scheduled daily run.

Four steps, each reading what the previous one stored, so a later step never
publishes results built on stale input:

1. consolidate the dailies exports landed since the study's first export day
   and store the snapshot under the run date (unreadable files are stored
   beside it);
2. compute wearable statistics from that snapshot and store the span overview
   and the hourly counts as dated ';' text files;
3. inventory the sensor store;
4. build the completeness report from the stored outputs and publish the wide
   report, replacing the previous one.

The key list, the roster rows that need mending and the sample objects that
cannot be read are stored as well. Every run date has its own folder in each
table and a rerun overwrites it as a whole, so nothing of an earlier run on that
day stays. Any failing write raises and stops the run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitpulse.operators import coverage, exports, inventory, linking, quality, report, wearables
from kitpulse.plans.stores import (
    overwrite_part,
    read_export_snapshots,
    write_export_snapshot,
    write_type_snapshots,
)
from kitpulse.session import checkpoint_root, work_dir
from kitpulse.sources.tables import StudyTables
from kitpulse.sources.text import write_csv

INVENTORY_SCHEMA = "file_path string, device_id string, family string, file_date date"
_CSV = {"sep": ";", "header": "true", "quote": '"', "escape": '"', "nullValue": ""}


@dataclass(frozen=True)
class RunPaths:
    """Where one deployment keeps its outputs."""

    root: str

    @property
    def snapshots(self) -> str:
        return f"{self.root}/exports/dailies"

    @property
    def all_types(self) -> str:
        return f"{self.root}/exports/all_types"

    @property
    def unreadable(self) -> str:
        return f"{self.root}/exports/unreadable"

    @property
    def span_overview(self) -> str:
        return f"{self.root}/wearable/span_overview"

    @property
    def hourly_counts(self) -> str:
        return f"{self.root}/wearable/hourly_counts"

    @property
    def inventory(self) -> str:
        return f"{self.root}/sensors/inventory"

    @property
    def keylist(self) -> str:
        return f"{self.root}/keylist"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/roster/quarantine"

    @property
    def sample_defects(self) -> str:
        return f"{self.root}/wearable/sample_defects"

    @property
    def report(self) -> str:
        return f"{self.root}/report/wide"


def _dated_csv(df: DataFrame, path: str, run_date: dt.date) -> None:
    overwrite_part(df, path, "run_date", run_date.isoformat(), fmt="csv", **_CSV)


def read_dated_csv(spark: SparkSession, path: str, schema: str, run_date: dt.date) -> DataFrame:
    df = spark.read.options(**_CSV).schema(f"{schema}, run_date date").csv(path)
    return df.where(F.col("run_date") == F.lit(run_date)).drop("run_date")


def morning_run(
    spark: SparkSession,
    tables: StudyTables,
    paths: RunPaths,
    run_date: dt.date,
    since: dt.date | None = None,
    all_types: bool = False,
    batch: str | None = None,
) -> DataFrame:
    """Run the four steps for ``run_date`` and return the long report built from stored outputs.

    With ``all_types`` the first step also stores every export type under
    (run date, type) and reports unreadable files of all types, once each. With
    ``batch`` the report covers the people of that batch only.
    """
    if since is None:
        since = tables.measurement_weeks.agg(F.min("export_start_date")).first()[0]

    # 1. Consolidate exports.
    dailies = exports.consolidate_daily_exports(tables.export_files, since)
    write_export_snapshot(dailies, paths.snapshots, run_date)
    if all_types:
        write_type_snapshots(exports.consolidate_exports(tables.export_files, exports.EXPORT_TYPES, since), paths.all_types, run_date)
    types = exports.EXPORT_TYPES if all_types else (exports.DAILIES,)
    bad = exports.unparseable_exports(tables.export_files, types, since)
    overwrite_part(bad, paths.unreadable, "run_date", run_date.isoformat())

    # 2. Wearable statistics from the stored snapshot.
    snapshot = read_export_snapshots(spark, paths.snapshots).where(F.col("run_date") == F.lit(run_date)).drop("run_date")
    keylist_b = linking.keylist_with_batch(
        tables.roster, tables.wearable_accounts, tables.pseudonym_keys, tables.tracker_keys, tables.measurement_weeks
    )
    if batch is not None:
        keylist_b = keylist_b.where(F.col("batch_name") == batch)
    # Five outputs read the key list, and two the report lines below.
    checkpoint_root(spark)
    keylist_b = keylist_b.checkpoint()
    keylist = keylist_b.select(*linking.KEYLIST_COLUMNS)
    write_csv(keylist, paths.keylist, sep=";")
    invalid = quality.roster_validation(tables.roster, tables.tracker_keys, tables.measurement_weeks)
    overwrite_part(invalid, paths.quarantine, "run_date", run_date.isoformat())
    overwrite_part(wearables.sample_map_defects(snapshot), paths.sample_defects, "run_date", run_date.isoformat())
    _dated_csv(wearables.wear_span_overview(snapshot, keylist), paths.span_overview, run_date)
    _dated_csv(wearables.hourly_counts(wearables.record_hours(snapshot, keylist), keylist), paths.hourly_counts, run_date)

    # 3. Sensor inventory.
    overwrite_part(inventory.sensor_file_inventory(tables.sensor_files), paths.inventory, "run_date", run_date.isoformat())

    # 4. Report from stored outputs.
    hourly = read_dated_csv(spark, paths.hourly_counts, wearables.HOURLY_SCHEMA, run_date)
    stored = spark.read.schema(f"{INVENTORY_SCHEMA}, run_date date").parquet(paths.inventory)
    inv = stored.where(F.col("run_date") == F.lit(run_date)).select(*inventory.INVENTORY_COLUMNS)
    assignments = linking.device_assignments(keylist_b, tables.measurement_weeks)
    totals = coverage.loan_totals(assignments, inventory.device_day_files(inv))
    lines = report.coverage_overview_long(totals, wearables.wearable_presence_days(hourly, keylist)).checkpoint()
    write_csv(report.coverage_overview_wide(lines), paths.report, sep=";")
    return lines


def morning_monitoring_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily run for 2026-04-06 over the study folder, publishing into a fresh output folder."""
    tables = StudyTables.load(spark, root)
    paths = RunPaths(work_dir(spark, "morning-run"))
    return morning_run(spark, tables, paths, dt.date(2026, 4, 6))
