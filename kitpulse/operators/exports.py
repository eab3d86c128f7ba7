"""Wearable export files: selection, parsing, consolidation and delivery reports.

An export file is selected for a type when its lower-cased path contains the
type word, its path holds neither ``processed`` nor ``extra_export``, and the
first valid ``yyyy-MM-dd`` in it (its landing day) is on or after ``since``.
Selection reads only paths; bodies are decoded once per file however many
types it matches, and records are exploded afterwards.

A consolidated record is ``(export_type, file_name, file_date, fields)``;
records equal in all of them are one, so replicas of a file collapse while a
record resent in another file stays. Deduplication compares an ordered array
of the fields' entries, since maps cannot be compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitpulse.functions.exports import (
    KIND_FAILED,
    body_kind,
    fields_text,
    parse_records,
)
from kitpulse.functions.dates import STUDY_TIME_ZONE, parse_iso_date
from kitpulse.functions.paths import base_name, first_iso_date
from kitpulse.operators.joins import bounded_broadcast
from kitpulse.session import spread

# The eight export types of the wearable vendor, as words looked for in paths.
EXPORT_TYPES = ("dailies", "stress", "pulseox", "sleep", "usermetric", "epoch", "bodycomposition", "respiration")
DAILIES = "dailies"
# Paths holding derived or duplicate copies; matched case-sensitively.
EXCLUDED_PATH_PATTERN = "processed|extra_export"
DEFAULT_SINCE = dt.date(2026, 1, 5)

RECORD_COLUMNS = ["export_type", "file_name", "file_date", "fields"]


def _types_in_path(types: tuple[str, ...] | list[str]) -> F.Column:
    lowered = F.lower(F.col("file_path"))
    return F.filter(F.array(*[F.lit(t) for t in types]), lambda t: F.contains(lowered, t))


def selected_files(
    export_files: DataFrame,
    types: tuple[str, ...] | list[str] = EXPORT_TYPES,
    since: dt.date | None = DEFAULT_SINCE,
) -> DataFrame:
    """Listing rows of selectable files with ``types`` (matching type words) and ``file_date``.

    One row per listing row, replicas included; only path columns are tested.
    """
    df = export_files.withColumns({"types": _types_in_path(types), "file_date": first_iso_date("file_path")})
    cond = (F.size("types") > 0) & ~F.col("file_path").rlike(EXCLUDED_PATH_PATTERN) & F.col("file_date").isNotNull()
    if since is not None:
        cond = cond & (F.col("file_date") >= F.lit(since))
    return df.where(cond)


def export_file_selection(
    export_files: DataFrame,
    types: tuple[str, ...] | list[str] = EXPORT_TYPES,
    since: dt.date | None = DEFAULT_SINCE,
) -> DataFrame:
    """One row per selected (export_type, file_path) with file_name and file_date."""
    return (
        selected_files(export_files.select("file_path"), types, since)
        .select(F.explode("types").alias("export_type"), "file_path", base_name("file_path").alias("file_name"), "file_date")
        .distinct()
    )


def decoded_files(
    export_files: DataFrame,
    types: tuple[str, ...] | list[str] = EXPORT_TYPES,
    since: dt.date | None = DEFAULT_SINCE,
    fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """Selected listing rows with their parsed ``records``, of the given ``fields`` only if any, and body ``kind``."""
    kept = [c for c in ("file_path", "size_bytes", "modified_at", "object_id", "body") if c in export_files.columns]
    files = spread(selected_files(export_files.select(*kept), types, since))
    return files.withColumn("records", parse_records("body", fields)).withColumn("kind", body_kind("body", "records")).drop("body")


def latest_decoded_files(
    export_files: DataFrame,
    types: tuple[str, ...] | list[str] = EXPORT_TYPES,
    since: dt.date | None = DEFAULT_SINCE,
) -> DataFrame:
    """One row per selected path, decoded: the body of its latest-landed listing row.

    A path names one file; when its listing rows disagree, the latest landing
    (then the largest object id) is the file. Only the bodies of paths that are listed more than
    once are shuffled; all others are decoded where they are read.
    """
    files = selected_files(export_files.select("file_path", "modified_at", "object_id", "body"), types, since)
    listed = selected_files(export_files.select("file_path"), types, since).groupBy("file_path").count()
    repeated = bounded_broadcast(listed.where("count > 1").select("file_path"))
    latest = files.join(repeated, "file_path", "left_semi").groupBy("file_path", "file_date", "types").agg(
        F.max_by("body", F.struct("modified_at", "object_id")).alias("body")
    )
    once = spread(files.join(repeated, "file_path", "left_anti")).select(*latest.columns)
    return once.unionByName(latest).withColumn("records", parse_records("body")).drop("body")


def typed_records() -> F.Column:
    """Every (export_type, record_no, fields) of a decoded file, as one array.

    Exploding this single array, rather than chaining one generator over the
    types and another over the records, decodes each body once: a generator
    over a computed array may evaluate it again for every element it emits.
    """
    return F.flatten(
        F.transform(
            "types",
            lambda t: F.transform(
                "records",
                lambda r, i: F.struct(t.alias("export_type"), i.alias("record_no"), r.alias("fields")),
            ),
        )
    )


def export_records_raw(
    export_files: DataFrame,
    types: tuple[str, ...] | list[str] = EXPORT_TYPES,
    since: dt.date | None = DEFAULT_SINCE,
) -> DataFrame:
    """Every record of every selected file, once per file and position, before deduplication."""
    rows = latest_decoded_files(export_files, types, since).select("file_path", "file_date", F.inline(typed_records()))
    return rows.select("export_type", "file_path", "file_date", F.col("record_no").cast("int"), "fields")


def listed_records(
    export_files: DataFrame,
    types: tuple[str, ...] | list[str] = EXPORT_TYPES,
    since: dt.date | None = DEFAULT_SINCE,
    fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """Every record of every listed file with its landing time and position, repeats included.

    For jobs whose result repeats cannot change: they save the exchange of whole
    records that consolidation needs. With ``fields``, records are structs of these alone.
    """
    return records_of(decoded_files(export_files, types, since, fields))


def records_of(decoded: DataFrame) -> DataFrame:
    """The records of :func:`decoded_files`, one row each."""
    return decoded.select(
        "file_path", base_name("file_path").alias("file_name"), "file_date", "modified_at", F.inline(typed_records())
    )


def distinct_records(rows: DataFrame) -> DataFrame:
    """One row per distinct (type, file_name, file_date, fields), with the ``digest`` of the fields."""
    keyed = rows.withColumn("digest", F.sha2(fields_text("fields").cast("binary"), 256))
    return keyed.dropDuplicates(["export_type", "file_name", "file_date", "digest"]).select(*RECORD_COLUMNS, "digest")


def consolidate_exports(
    export_files: DataFrame,
    types: tuple[str, ...] | list[str] = EXPORT_TYPES,
    since: dt.date | None = DEFAULT_SINCE,
) -> DataFrame:
    """Consolidated records of the given types: one row per distinct (type, file_name, file_date, fields)."""
    return distinct_records(listed_records(export_files, types, since)).select(*RECORD_COLUMNS)


def consolidate_daily_exports(export_files: DataFrame, since: dt.date | None = DEFAULT_SINCE) -> DataFrame:
    """Consolidated dailies records since ``since``."""
    return consolidate_exports(export_files, (DAILIES,), since)


def unparseable_exports(
    export_files: DataFrame,
    types: tuple[str, ...] | list[str] = EXPORT_TYPES,
    since: dt.date | None = DEFAULT_SINCE,
) -> DataFrame:
    """Selected files that are neither a JSON array nor repairable, with their largest listed size."""
    return unreadable(file_classes(export_files, types, since))


def unreadable(classes: DataFrame) -> DataFrame:
    """The files of :func:`file_classes` that cannot be read."""
    return classes.where(F.col("kind") == KIND_FAILED).select("file_path", "size_bytes")


def file_classes(
    export_files: DataFrame,
    types: tuple[str, ...] | list[str] = EXPORT_TYPES,
    since: dt.date | None = DEFAULT_SINCE,
) -> DataFrame:
    """One row per selected path: file_date, its types, largest size, body class and record count.

    Bodies are classed where they are read; only the class and count of each
    listing row are shuffled, and the latest-landed row speaks for its path.
    """
    return classes_of(decoded_files(export_files, types, since, ("userAccessToken",)))


def classes_of(decoded: DataFrame) -> DataFrame:
    """:func:`file_classes` from files that are decoded already."""
    found = F.struct("kind", F.coalesce(F.size("records"), F.lit(0)).alias("records"))
    classed = decoded.select("file_path", "file_date", "types", "size_bytes", "modified_at", "object_id", found.alias("found"))
    latest = classed.groupBy("file_path").agg(
        F.first("file_date").alias("file_date"),
        F.first("types").alias("types"),
        F.max("size_bytes").alias("size_bytes"),
        F.max_by("found", F.struct("modified_at", "object_id")).alias("found"),
    )
    return latest.select("file_path", "file_date", "types", "size_bytes", "found.kind", "found.records")


def export_parse_summary(export_files: DataFrame, since: dt.date | None = DEFAULT_SINCE) -> DataFrame:
    """Per landing day: selected files that parsed, needed the repair, were empty or failed."""
    classes = file_classes(export_files, EXPORT_TYPES, since)
    return classes.groupBy("file_date").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("parsed", "repaired", "empty", "failed")]
    )


def export_type_daily_volume(export_files: DataFrame, since: dt.date | None = DEFAULT_SINCE) -> DataFrame:
    """Per export type and landing day: files, bytes, records (repeats included) and unparseable files."""
    classes = file_classes(export_files, EXPORT_TYPES, since)
    return (
        classes.select(F.explode("types").alias("export_type"), "file_date", "size_bytes", "kind", "records")
        .groupBy("export_type", "file_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.sum("records").cast("bigint").alias("records"),
            F.count_if(F.col("kind") == KIND_FAILED).alias("unparseable"),
        )
    )


def latest_export_file(export_files: DataFrame, types: tuple[str, ...] | list[str] = EXPORT_TYPES) -> DataFrame:
    """Per type, the selected file with the latest landing day; ties go to the smallest path.

    Two partial aggregations instead of a window, so a type with millions of
    files never lands in one task.
    """
    sel = export_file_selection(export_files, types, since=None)
    latest = sel.groupBy("export_type").agg(F.max("file_date").alias("file_date"))
    return (
        sel.join(latest, ["export_type", "file_date"], "inner")
        .groupBy("export_type", "file_date")
        .agg(F.min("file_path").alias("file_path"))
        .select("export_type", "file_path", "file_date")
    )


def export_field_inventory(records: DataFrame) -> DataFrame:
    """Per export type and field name: records carrying it and the landing days they span."""
    return (
        records.select("export_type", "file_date", F.explode(F.map_keys("fields")).alias("field"))
        .groupBy("export_type", "field")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
    )


def calendar_date(fields: str = "fields") -> F.Column:
    """A record's ``calendarDate`` as a date, null unless a valid ``yyyy-MM-dd``."""
    return parse_iso_date(F.col(fields).getItem("calendarDate"))


def late_export_files(records: DataFrame) -> DataFrame:
    """Records per export type and lag in days between landing day and calendar day."""
    return (
        records.withColumn("cal", calendar_date())
        .where(F.col("cal").isNotNull())
        .groupBy("export_type", F.date_diff("file_date", "cal").cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def export_delivery_lag(export_files: DataFrame, since: dt.date | None = DEFAULT_SINCE, tz: str = STUDY_TIME_ZONE) -> DataFrame:
    """How long after a calendar day began its first version landed, per export type and token.

    The delay runs from local midnight, in whole seconds rounded down; it is
    negative for records that landed before their day began. Replicas and resends
    never make a day later. Only token, day and landing time are shuffled.
    """
    files = spread(selected_files(export_files.select("file_path", "modified_at", "body"), EXPORT_TYPES, since))
    records = parse_records("body", ("userAccessToken", "calendarDate"))
    rows = files.withColumn("records", records).select("modified_at", F.inline(typed_records()))
    first = (
        rows.select("export_type", F.col("fields").getItem("userAccessToken").alias("token"), calendar_date().alias("calendar_date"), "modified_at")
        .where("token IS NOT NULL AND calendar_date IS NOT NULL")
        .groupBy("export_type", "token", "calendar_date")
        .agg(F.min("modified_at").alias("first_landed_at"))
    )
    midnight = F.convert_timezone(F.lit(tz), F.lit("UTC"), F.col("calendar_date").cast("timestamp_ntz"))
    began = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), midnight)
    return first.withColumn("delay_seconds", F.unix_seconds("first_landed_at") - began)


def orphan_export_tokens(records: DataFrame, keylist: DataFrame) -> DataFrame:
    """Tokens sending records that no key-list row names, with their volume and landing span."""
    known = bounded_broadcast(keylist.where(F.col("token").isNotNull()).select("token").distinct())
    return (
        records.withColumn("token", F.col("fields").getItem("userAccessToken"))
        .where(F.col("token").isNotNull())
        .join(known, "token", "left_anti")
        .groupBy("token")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("export_type").alias("types"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
    )


def approx_daily_active_tokens(export_files: DataFrame, since: dt.date | None = DEFAULT_SINCE, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tokens sending dailies per calendar day.

    A distinct count is blind to repeats, so records are counted before
    consolidation and the only exchange carries HyperLogLog++ sketches.
    """
    rows = decoded_files(export_files, (DAILIES,), since).select(F.inline(typed_records()))
    return (
        rows.select(calendar_date().alias("calendar_date"), F.col("fields").getItem("userAccessToken").alias("token"))
        .where(F.col("calendar_date").isNotNull() & F.col("token").isNotNull())
        .groupBy("calendar_date")
        .agg(F.approx_count_distinct("token", rsd).alias("tokens_approx"))
    )
