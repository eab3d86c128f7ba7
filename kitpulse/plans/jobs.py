"""The study's jobs, one function each, taking a session and the study folder.

Each job reads the study tables under ``root`` and returns a DataFrame; see
the operator each one calls for what it computes. Jobs that store tables live
in :mod:`kitpulse.plans.stores`, the scheduled run in
:mod:`kitpulse.plans.morning_run`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitpulse.operators import coverage, exports, inventory, linking, quality, repairs, report, wearables
from kitpulse.operators.coverage import LINE_KEY
from kitpulse.plans.study import Study
from kitpulse.sources.tables import StudyTables, read_table


def _tables(spark: SparkSession, root: str) -> StudyTables:
    return StudyTables.load(spark, root)


# Linking


def roster_enrolled(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows of people who take part."""
    return linking.roster_enrolled(read_table(spark, root, "roster"))


def parse_loan_dates(spark: SparkSession, root: str) -> DataFrame:
    """Free-text loan dates parsed day-first."""
    return linking.parse_loan_dates(read_table(spark, root, "roster"))


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """Wearable tokens per study number."""
    return linking.token_links(read_table(spark, root, "wearable_accounts"), read_table(spark, root, "pseudonym_keys"))


def tracker_imei_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Tracker QR codes resolved to IMEIs."""
    return linking.tracker_imei_lookup(read_table(spark, root, "roster"), read_table(spark, root, "tracker_keys"))


def build_keylist(spark: SparkSession, root: str) -> DataFrame:
    """The batch key list."""
    return Study.load(spark, root).keylist


def device_assignments(spark: SparkSession, root: str) -> DataFrame:
    """One loan row per participant, role and unit."""
    return Study.load(spark, root).assignments


def batch_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First sending and last loan end per batch."""
    return linking.batch_bounds(Study.load(spark, root).assignments_with_batch)


# Sensor store


def sensor_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sensor files with folder date, IMEI and family."""
    return inventory.sensor_file_inventory(read_table(spark, root, "sensor_files"))


def sensor_listing_replicas(spark: SparkSession, root: str) -> DataFrame:
    """Paths listed more than once."""
    return inventory.sensor_listing_replicas(read_table(spark, root, "sensor_files"))


def zero_byte_sensor_files(spark: SparkSession, root: str) -> DataFrame:
    """Empty files per unit and day."""
    return inventory.zero_byte_sensor_files(read_table(spark, root, "sensor_files"))


def late_sensor_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Files landing a day or more after their folder date, per unit."""
    return inventory.late_sensor_uploads(read_table(spark, root, "sensor_files"))


def daily_fleet_activity(spark: SparkSession, root: str) -> DataFrame:
    """Units, files and bytes per day and family."""
    return inventory.daily_fleet_activity(read_table(spark, root, "sensor_files"))


def approx_active_devices_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct units per day and family."""
    return inventory.approx_active_devices_per_day(read_table(spark, root, "sensor_files"))


def unit_retention(spark: SparkSession, root: str) -> DataFrame:
    """Approximate numbers of units active in both, or only one, of two weeks."""
    return inventory.unit_retention(read_table(spark, root, "sensor_files"))


# Coverage of lent units


def device_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files and days each lent unit delivered during its loan."""
    s = Study.load(spark, root)
    return coverage.device_file_counts(s.assignments, s.day_files)


def device_presence_days(spark: SparkSession, root: str) -> DataFrame:
    """Days within each loan with at least one file."""
    s = Study.load(spark, root)
    return coverage.device_presence_days(s.assignments, s.day_files)


def silent_devices(spark: SparkSession, root: str) -> DataFrame:
    """Lent units without any file during the loan."""
    s = Study.load(spark, root)
    return coverage.silent_devices(s.assignments, s.day_files)


def unassigned_device_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of units no loan names."""
    s = Study.load(spark, root)
    return coverage.unassigned_device_files(s.inventory, s.assignments)


def files_outside_loan(spark: SparkSession, root: str) -> DataFrame:
    """Files of a lent unit before or after its loan."""
    s = Study.load(spark, root)
    return coverage.files_outside_loan(s.assignments, s.day_files)


def loan_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every day of every loan."""
    return coverage.loan_calendar(Study.load(spark, root).assignments).select(*LINE_KEY, "date")


def device_daily_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files per loan day, zero on empty days."""
    s = Study.load(spark, root)
    return coverage.device_daily_file_counts(s.assignments, s.day_files)


def device_gap_runs(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of silent loan days per loan."""
    s = Study.load(spark, root)
    return coverage.device_gap_runs(s.assignments, s.day_files)


def first_data_latency(spark: SparkSession, root: str) -> DataFrame:
    """Slow starts and early stops per loan."""
    s = Study.load(spark, root)
    return coverage.first_data_latency(s.assignments, s.day_files)


def participant_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of loan days with data per loan."""
    s = Study.load(spark, root)
    return coverage.participant_completeness(s.assignments, s.day_files)


def batch_completeness_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lent, silent and mean share per batch and sensor type."""
    s = Study.load(spark, root)
    return coverage.batch_completeness_summary(s.assignments_with_batch, s.day_files)


def delivery_change_points(spark: SparkSession, root: str) -> DataFrame:
    """The day from which a lent unit delivered fewer files than before."""
    s = Study.load(spark, root)
    return coverage.delivery_change_points(s.assignments, s.day_files)


def key_repair_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Units that a mistyped IMEI of a silent loan may mean."""
    s = Study.load(spark, root)
    return repairs.key_repair_suggestions(s.assignments, s.day_files)


# Wearable exports


def export_file_selection(spark: SparkSession, root: str) -> DataFrame:
    """Selected export files per type."""
    return exports.export_file_selection(read_table(spark, root, "export_files"))


def export_records_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every selected export file."""
    return exports.export_records_raw(read_table(spark, root, "export_files"))


def unparseable_exports(spark: SparkSession, root: str) -> DataFrame:
    """Selected export files that cannot be read."""
    return exports.unparseable_exports(read_table(spark, root, "export_files"))


def latest_export_file(spark: SparkSession, root: str) -> DataFrame:
    """Newest dated file per export type."""
    return exports.latest_export_file(read_table(spark, root, "export_files"))


def consolidate_daily_exports(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated dailies records."""
    return Study.load(spark, root).dailies


def consolidate_all_exports(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated records of all eight export types."""
    return Study.load(spark, root).all_records


def export_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Record fields per export type."""
    return exports.export_field_inventory(Study.load(spark, root).all_records)


def late_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Records per type and landing lag."""
    return exports.late_export_files(Study.load(spark, root).all_records)


def export_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Landing delay of each calendar day's first version, per export type and token."""
    return exports.export_delivery_lag(StudyTables.load(spark, root).export_files)


def orphan_export_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens sending data that belong to nobody in the key list."""
    s = Study.load(spark, root)
    return exports.orphan_export_tokens(s.all_records, s.keylist)


def export_type_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and records per export type and landing day."""
    return exports.export_type_daily_volume(read_table(spark, root, "export_files"))


def export_parse_summary(spark: SparkSession, root: str) -> DataFrame:
    """How selected files read, per landing day."""
    return exports.export_parse_summary(read_table(spark, root, "export_files"))


def approx_daily_active_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tokens per calendar day."""
    return exports.approx_daily_active_tokens(read_table(spark, root, "export_files"))


def export_resends(spark: SparkSession, root: str) -> DataFrame:
    """Daily summaries sent more than once."""
    return wearables.export_resends(Study.load(spark, root).dailies)


def sample_map_defects(spark: SparkSession, root: str) -> DataFrame:
    """Dailies records with unusable heart-rate objects."""
    return wearables.sample_map_defects(Study.load(spark, root).dailies)


# Wearable statistics


def wear_span_overview(spark: SparkSession, root: str) -> DataFrame:
    """Days with data and first and last day per participant and token."""
    s = Study.load(spark, root)
    return wearables.wear_span_overview(s.dailies, s.keylist)


def heart_rate_samples(spark: SparkSession, root: str) -> DataFrame:
    """One row per heart-rate sample of a linked record."""
    return Study.load(spark, root).samples.drop("record_id")


def hourly_hr_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-record hourly histogram with placeholders."""
    return Study.load(spark, root).hourly


def hourly_hr_counts_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Hourly distinct sample instants, densified."""
    return Study.load(spark, root).hourly_distinct


def daily_sample_totals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts summed to days."""
    return Study.load(spark, root).daily_totals


def wearable_presence_days(spark: SparkSession, root: str) -> DataFrame:
    """Days with wearable data per participant."""
    return Study.load(spark, root).wearable_presence.drop("present_dates")


def heart_rate_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily heart-rate summary per participant."""
    return wearables.heart_rate_daily_stats(Study.load(spark, root).listed_samples)


def approx_hr_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate heart-rate quantiles per participant."""
    return wearables.approx_hr_quantiles(Study.load(spark, root).listed_samples)


def hourly_wear_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean distinct samples per hour of day per participant."""
    return wearables.hourly_wear_profile(Study.load(spark, root).hourly_distinct)


def wear_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Periods of unbroken wear per participant."""
    s = Study.load(spark, root)
    return wearables.joined_sessions(wearables.instants_by_day(s.listed_heart_rates, s.keylist, ("participant_id",)), s.tz)


def export_backfill_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges to ask the vendor for again."""
    s = Study.load(spark, root)
    records = exports.listed_records(s.tables.export_files, wearables.DAILY_TYPES, fields=wearables.OWN_DAY_FIELDS)
    return wearables.export_backfill_ranges(s.keylist_with_batch, s.tables.measurement_weeks, records)


# Report


def coverage_overview_long(spark: SparkSession, root: str) -> DataFrame:
    """The completeness report in long form."""
    return Study.load(spark, root).lines


def coverage_cell_status(spark: SparkSession, root: str) -> DataFrame:
    """Present or missing per report line and date."""
    return Study.load(spark, root).cell_status


def coverage_overview_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column order of the wide report."""
    return report.coverage_overview_columns(Study.load(spark, root).lines)


def overview_sort_rank(spark: SparkSession, root: str) -> DataFrame:
    """Listing order of the report lines."""
    return report.overview_sort_rank(Study.load(spark, root).lines)


def participant_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Kit items delivering per participant and report day."""
    return report.participant_day_coverage(Study.load(spark, root).cell_status)


def wearable_sensor_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Static sensor and watch delivery per static loan day."""
    s = Study.load(spark, root)
    static = s.assignments.where(F.col("sensor_type") == "static")
    return report.wearable_sensor_alignment(
        coverage.loan_calendar(static),
        coverage.device_presence_days(static, s.day_files),
        s.daily_totals,
    )


def participant_followup_list(spark: SparkSession, root: str) -> DataFrame:
    """Participants to call: silent or sparse units, or a watch without data."""
    s = Study.load(spark, root)
    return report.participant_followup_list(
        coverage.participant_completeness(s.assignments, s.day_files), s.keylist, s.wearable_presence
    )


# Data for analysis


def participant_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Stored sensor files per participant."""
    s = Study.load(spark, root)
    return coverage.participant_file_manifest(s.assignments, s.tables.sensor_files)


def _signal_records(tables: StudyTables) -> DataFrame:
    return exports.listed_records(tables.export_files, wearables.SIGNAL_TYPES, fields=wearables.SIGNAL_FIELDS)


def wearable_signal_series(spark: SparkSession, root: str) -> DataFrame:
    """Heart rate, stress, blood oxygen and respiration per participant and instant."""
    s = Study.load(spark, root)
    return wearables.wearable_signal_series(_signal_records(s.tables), s.keylist)


def signal_sample_defects(spark: SparkSession, root: str) -> DataFrame:
    """Records of all signals with unusable sample objects."""
    return wearables.signal_sample_defects(_signal_records(_tables(spark, root)))


def wearable_day_table(spark: SparkSession, root: str) -> DataFrame:
    """Daily wearable summaries per participant."""
    s = Study.load(spark, root)
    return wearables.wearable_day_table(exports.listed_records(s.tables.export_files, wearables.DAY_TYPES), s.keylist)


def wearable_epoch_panel(spark: SparkSession, root: str) -> DataFrame:
    """Steps and signals per participant and quarter of an hour."""
    s = Study.load(spark, root)
    signals = wearables.wearable_signal_series(_signal_records(s.tables), s.keylist)
    epochs = exports.listed_records(s.tables.export_files, ("epoch",), fields=wearables.EPOCH_FIELDS)
    return wearables.wearable_epoch_panel(signals, epochs, s.keylist)


# Bookkeeping checks


def roster_validation(spark: SparkSession, root: str) -> DataFrame:
    """Enrolled roster rows with problems."""
    t = _tables(spark, root)
    return quality.roster_validation(t.roster, t.tracker_keys, t.measurement_weeks)


def duplicate_roster_entries(spark: SparkSession, root: str) -> DataFrame:
    """Study numbers listed more than once."""
    return quality.duplicate_roster_entries(read_table(spark, root, "roster"))


def device_loan_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Units lent to two people at overlapping times."""
    return quality.device_loan_conflicts(Study.load(spark, root).assignments)


def token_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and participants linked ambiguously."""
    return quality.token_conflicts(Study.load(spark, root).keylist)


def shared_device_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of participants sharing units or tokens."""
    s = Study.load(spark, root)
    return quality.shared_device_components(s.keylist, s.assignments)
