"""One study's tables and the intermediate results its jobs share.

Every property is a lazy DataFrame built once per :class:`Study`; nothing runs
until a job asks for rows. Jobs that read several of them get one plan in
which Catalyst prunes columns and pushes filters down to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kitpulse.functions.dates import STUDY_TIME_ZONE
from kitpulse.operators import coverage, exports, inventory, linking, report, wearables
from kitpulse.sources.tables import StudyTables


class Study:
    """Shared intermediate tables of one study folder."""

    def __init__(self, tables: StudyTables, since: dt.date | None = exports.DEFAULT_SINCE, tz: str = STUDY_TIME_ZONE):
        self.tables = tables
        self.since = since
        self.tz = tz

    @classmethod
    def load(cls, spark: SparkSession, root: str, **kwargs) -> "Study":
        return cls(StudyTables.load(spark, root), **kwargs)

    # Linking
    @cached_property
    def keylist_with_batch(self) -> DataFrame:
        t = self.tables
        return linking.keylist_with_batch(t.roster, t.wearable_accounts, t.pseudonym_keys, t.tracker_keys, t.measurement_weeks)

    @cached_property
    def keylist(self) -> DataFrame:
        return self.keylist_with_batch.select(*linking.KEYLIST_COLUMNS)

    @cached_property
    def assignments_with_batch(self) -> DataFrame:
        return linking.device_assignments_with_batch(self.keylist_with_batch, self.tables.measurement_weeks)

    @cached_property
    def assignments(self) -> DataFrame:
        return self.assignments_with_batch.select(*linking.ASSIGNMENT_COLUMNS).distinct()

    # Sensor store
    @cached_property
    def inventory(self) -> DataFrame:
        return inventory.sensor_file_inventory(self.tables.sensor_files)

    @cached_property
    def day_files(self) -> DataFrame:
        return inventory.device_day_files(self.inventory)

    @cached_property
    def loan_totals(self) -> DataFrame:
        return coverage.loan_totals(self.assignments, self.day_files)

    # Wearable exports
    @cached_property
    def listed_dailies(self) -> DataFrame:
        return exports.listed_records(self.tables.export_files, (exports.DAILIES,), self.since)

    @cached_property
    def listed_heart_rates(self) -> DataFrame:
        """Owner and heart rate of all listed dailies records."""
        return exports.listed_records(self.tables.export_files, (exports.DAILIES,), self.since, wearables.HEART_RATE_FIELDS)

    @cached_property
    def keyed_dailies(self) -> DataFrame:
        return exports.distinct_records(self.listed_dailies)

    @cached_property
    def dailies(self) -> DataFrame:
        return self.keyed_dailies.select(*exports.RECORD_COLUMNS)

    @cached_property
    def all_records(self) -> DataFrame:
        return exports.consolidate_exports(self.tables.export_files, exports.EXPORT_TYPES, self.since)

    @cached_property
    def samples(self) -> DataFrame:
        return wearables.heart_rate_samples(self.keyed_dailies, self.keylist, self.tz)

    @cached_property
    def listed_samples(self) -> DataFrame:
        """Samples of all listed records, for results that tell instants apart: repeated records need no consolidation."""
        return wearables.heart_rate_samples(self.listed_dailies, self.keylist, self.tz)

    @cached_property
    def hourly(self) -> DataFrame:
        return wearables.hourly_counts(wearables.record_hours(self.listed_heart_rates, self.keylist, self.tz), self.keylist)

    @cached_property
    def hourly_distinct(self) -> DataFrame:
        return wearables.hourly_distinct_counts(wearables.instants_by_day(self.listed_heart_rates, self.keylist), self.tz)

    @cached_property
    def daily_totals(self) -> DataFrame:
        return wearables.daily_sample_totals(self.hourly)

    @cached_property
    def wearable_presence(self) -> DataFrame:
        # Repeated records give the same days, so neither consolidation nor single samples are needed.
        days = wearables.sample_days(self.listed_heart_rates, self.keylist, self.tz)
        return wearables.presence_days(days.select("participant_id", "date").distinct(), self.keylist)

    # Report
    @cached_property
    def lines(self) -> DataFrame:
        return report.coverage_overview_long(self.loan_totals, self.wearable_presence)

    @cached_property
    def cell_status(self) -> DataFrame:
        return report.coverage_cell_status(self.lines)
