"""Wearable statistics from consolidated dailies records.

A dailies record holds a start instant and an object from seconds-after-start
to beats per minute. Samples are expanded with ``explode`` on a parsed map;
elapsed time is added to the epoch before localising, so offsets stay right
across clock changes. Records are linked to people through the key list's
tokens with an inner join first, so records of unknown watches (other studies,
demo units) are dropped before anything fans out.

Hourly histograms are built with one aggregation per record (or token) and
local date holding all 24 hour counts at once, then exploded: densifying needs
no join against an hour spine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitpulse.functions.dates import STUDY_TIME_ZONE, epoch_to_local, epochs_to_local_seconds, parse_iso_date
from kitpulse.functions.exports import fields_text, once, sample_defect, sample_entries, sample_object
from kitpulse.operators.coverage import loan_dates
from kitpulse.operators.joins import bounded_broadcast
from kitpulse.session import checkpoint_root

SAMPLES_FIELD = "timeOffsetHeartRateSamples"
# Each signal's export type and the record field that holds its samples.
SIGNALS = {
    "heart_rate": ("dailies", SAMPLES_FIELD),
    "stress": ("stress", "timeOffsetStressLevelValues"),
    "spo2": ("pulseox", "timeOffsetSpo2Values"),
    "respiration": ("respiration", "timeOffsetEpochToBreaths"),
}
SIGNAL_TYPES = tuple(export_type for export_type, _ in SIGNALS.values())
# What the jobs read of a record: its owner and heart rate, the samples of all signals, its day, and its steps.
HEART_RATE_FIELDS = ("userAccessToken", "startTimeInSeconds", SAMPLES_FIELD)
SIGNAL_FIELDS = ("userAccessToken", "startTimeInSeconds", "summaryId", *(field for _, field in SIGNALS.values()))
OWN_DAY_FIELDS = ("userAccessToken", "calendarDate")
EPOCH_FIELDS = ("userAccessToken", "startTimeInSeconds", "activityType", "steps")
# Export types that the table of wearable days is joined from.
DAY_TYPES = ("dailies", "sleep", "usermetric", "bodycomposition")
# Export types that a worn watch sends every day.
DAILY_TYPES = ("dailies", "stress", "pulseox", "sleep", "epoch", "respiration")
# Seconds without a sample that a wearing session goes on for, and of an interval of the panel.
SESSION_BREAK, INTERVAL = 3600, 900
HOURLY_COLUMNS = ["participant_id", "token", "date", "hour", "measurements"]
HOURLY_SCHEMA = "participant_id string, token string, date date, hour int, measurements bigint"


def _field(name: str) -> F.Column:
    return F.col("fields").getItem(name)


def _long(name: str) -> F.Column:
    v = _field(name)
    return F.when(v.rlike(r"^-?[0-9]+\z"), v.try_cast("bigint"))


def _double(name: str) -> F.Column:
    v = _field(name)
    return F.when(v.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), v.try_cast("double"))


def record_id(records: DataFrame) -> F.Column:
    """Deterministic identity of a consolidated record: its file and the digest of its fields, if it carries one."""
    digest = F.col("digest") if "digest" in records.columns else F.sha2(fields_text("fields").cast("binary"), 256)
    return F.concat_ws("|", F.col("file_name"), F.col("file_date").cast("string"), digest)


def key_tokens(keylist: DataFrame) -> DataFrame:
    """Distinct (participant_id, token) pairs of the key list with a token."""
    return keylist.where(F.col("token").isNotNull()).select("participant_id", "token").distinct()


def linked_records(dailies: DataFrame, keylist: DataFrame) -> DataFrame:
    """Dailies records of key-list tokens, once per (record, participant).

    The key list's tokens are broadcast when a bounded count proves them small.
    """
    recs = dailies.withColumn("token", _field("userAccessToken"))
    return recs.join(bounded_broadcast(key_tokens(keylist)), "token", "inner")


def heart_rate_samples(dailies: DataFrame, keylist: DataFrame, tz: str = STUDY_TIME_ZONE) -> DataFrame:
    """One row per non-null heart-rate sample of a linked record, in UTC and in local time."""
    recs = linked_records(dailies, keylist).select(
        "participant_id",
        "token",
        "file_name",
        "file_date",
        _long("startTimeInSeconds").alias("start"),
        sample_entries(_field(SAMPLES_FIELD)).alias("samples"),
        record_id(dailies).alias("record_id"),
    )
    exploded = recs.select(
        "participant_id", "token", "file_name", "file_date", "start", "record_id", F.inline(F.map_entries("samples"))
    ).withColumnsRenamed({"key": "offset", "value": "hr"}).where(F.col("hr").isNotNull() & F.col("start").isNotNull())
    epoch = F.col("start") + F.col("offset")
    local = epoch_to_local(epoch, tz)
    return exploded.select(
        "participant_id",
        "token",
        "file_name",
        "file_date",
        "offset",
        F.timestamp_seconds(epoch).alias("measured_at"),
        local.alias("local_time"),
        F.to_date(local).alias("date"),
        F.hour(local).alias("hour"),
        "hr",
        "record_id",
    )


def _record_instants(records: DataFrame, keylist: DataFrame) -> DataFrame:
    """Per linked record its owner and ``epochs``, the seconds of its heart-rate samples."""
    recs = linked_records(records, keylist).where(_long("startTimeInSeconds").isNotNull())
    return recs.select("participant_id", "token", _sample_epochs().alias("epochs"))


def _sample_epochs() -> F.Column:
    """The seconds of a record's heart-rate samples; its start is read once, not for every sample."""
    worn = F.filter(F.map_entries(sample_entries(_field(SAMPLES_FIELD))), lambda s: s["value"].isNotNull())
    return once(_long("startTimeInSeconds"), lambda start: F.transform(worn, lambda s: start + s["key"]))


def instants_by_day(records: DataFrame, keylist: DataFrame, by: tuple[str, ...] = ("participant_id", "token")) -> DataFrame:
    """Distinct instants of heart-rate samples, one array ``epochs`` per UTC ``day`` and the columns ``by``.

    A record's samples travel as one array per day. Repeats and resends merge there, so records need no consolidation.
    """
    recs = _record_instants(records, keylist)
    days = F.array_distinct(F.transform("epochs", _utc_day))
    parts = recs.select(*by, "epochs", F.explode(days).alias("day"))
    parts = parts.select(*by, "day", F.filter("epochs", lambda e: _utc_day(e) == F.col("day")).alias("epochs"))
    return parts.groupBy(*by, "day").agg(F.array_distinct(F.flatten(F.collect_set("epochs"))).alias("epochs"))


def _utc_day(epoch: F.Column) -> F.Column:
    return epoch - F.pmod(epoch, F.lit(86400))


def record_hours(records: DataFrame, keylist: DataFrame, tz: str = STUDY_TIME_ZONE) -> DataFrame:
    """Heart-rate samples of each linked record in the 24 local hours of every date it touches, as the array ``hours``.

    Hours are counted within the record, so no sample becomes a row of its own.
    """
    hours = F.transform(epochs_to_local_seconds("epochs", tz), lambda s: F.floor(s / 3600))
    recs = _record_instants(records, keylist).select("participant_id", "token", hours.alias("slots"))
    midnights = F.array_distinct(F.transform("slots", lambda s: s - F.pmod(s, F.lit(24))))
    days = recs.select("participant_id", "token", "slots", F.explode(midnights).alias("midnight"))
    count = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: (F.size("slots") - F.size(F.array_remove("slots", F.col("midnight") + h))).cast("bigint"),
    )
    date = F.date_from_unix_date((F.col("midnight") / 24).cast("int"))
    return days.select("participant_id", "token", date.alias("date"), count.alias("hours"))


def sample_days(records: DataFrame, keylist: DataFrame, tz: str = STUDY_TIME_ZONE) -> DataFrame:
    """Local days with a heart-rate sample, per participant, token and landing day, with the first landing.

    ``records`` carry ``modified_at``. Each record gives its distinct days, so samples are never exploded.
    """
    links = key_tokens(keylist)
    recs = linked_records(records, links).select(
        "participant_id",
        "token",
        "file_date",
        "modified_at",
        _sample_epochs().alias("epochs"),
    )
    days = F.array_distinct(F.transform(epochs_to_local_seconds("epochs", tz), lambda s: F.floor(s / 86400).cast("int")))
    return (
        recs.select("participant_id", "token", "file_date", "modified_at", F.explode(days).alias("day"))
        .select("participant_id", "token", "file_date", "modified_at", F.date_from_unix_date("day").alias("date"))
        .where("date IS NOT NULL")
        .groupBy("participant_id", "token", "date", "file_date")
        .agg(F.min("modified_at").alias("landed"))
    )


def sample_map_defects(dailies: DataFrame) -> DataFrame:
    """Dailies records whose heart-rate object cannot be expanded, with the reason."""
    return (
        dailies.select(
            "file_name",
            "file_date",
            _field("summaryId").alias("summary_id"),
            _field("userAccessToken").alias("token"),
            sample_defect(_field(SAMPLES_FIELD)).alias("defect"),
        )
        .where(F.col("defect").isNotNull())
        .distinct()
    )


def _hours_array(hour: str = "hour") -> F.Column:
    return F.array(*[F.count_if(F.col(hour) == h) for h in range(24)])


def _explode_hours(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, F.posexplode("hours").alias("hour", "measurements")).withColumn(
        "measurements", F.col("measurements").cast("bigint")
    )


def placeholders(keylist: DataFrame, with_samples: DataFrame) -> DataFrame:
    """One all-null row per key-list participant without any sample."""
    people = keylist.select("participant_id").distinct()
    missing = people.join(with_samples.select("participant_id").distinct(), "participant_id", "left_anti")
    return missing.select(
        "participant_id",
        F.lit(None).cast("string").alias("token"),
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("int").alias("hour"),
        F.lit(None).cast("bigint").alias("measurements"),
    )


def hourly_hr_counts(samples: DataFrame, keylist: DataFrame) -> DataFrame:
    """Per-record hourly counts for all 24 hours of each local date a record touches.

    The result is the set of distinct (participant, token, date, hour, count)
    rows, plus one placeholder per key-list participant without samples.
    """
    return hourly_counts(samples.groupBy("participant_id", "token", "record_id", "date").agg(_hours_array().alias("hours")), keylist)


def hourly_counts(per_record: DataFrame, keylist: DataFrame) -> DataFrame:
    """:func:`hourly_hr_counts` from the 24 counts per record and date, as :func:`record_hours` gives them; repeats do not matter."""
    checkpoint_root(per_record.sparkSession)
    # The few differing histograms of a day are merged before they are taken apart into 24 rows each. They are
    # checkpointed, so the histogram and the placeholders read them without decoding the records twice.
    days = per_record.groupBy("participant_id", "token", "date").agg(F.collect_set("hours").alias("versions")).checkpoint()
    counts = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.array_distinct(F.transform("versions", lambda hours: hours[h])))
    hist = days.select("participant_id", "token", "date", F.posexplode(counts).alias("hour", "counts"))
    hist = hist.select("participant_id", "token", "date", "hour", F.explode("counts").alias("measurements"))
    return hist.unionByName(placeholders(keylist, days))


def hourly_hr_counts_distinct(samples: DataFrame) -> DataFrame:
    """Distinct sample instants per participant, token, local date and hour; 24 hours per observed date."""
    return _counted_hours(samples.select("participant_id", "token", "measured_at", "date", "hour").distinct())


def hourly_distinct_counts(days: DataFrame, tz: str = STUDY_TIME_ZONE) -> DataFrame:
    """:func:`hourly_hr_counts_distinct` from :func:`instants_by_day`."""
    local = epoch_to_local(F.col("epoch"), tz)
    instants = days.select("participant_id", "token", F.explode("epochs").alias("epoch"))
    return _counted_hours(instants.select("participant_id", "token", F.to_date(local).alias("date"), F.hour(local).alias("hour")))


def _counted_hours(instants: DataFrame) -> DataFrame:
    per_day = instants.groupBy("participant_id", "token", "date").agg(_hours_array().alias("hours"))
    return _explode_hours(per_day, ["participant_id", "token", "date"]).select(*HOURLY_COLUMNS)


def daily_sample_totals(hourly: DataFrame) -> DataFrame:
    """Per participant and date (the placeholder's null date included): summed counts and presence."""
    return (
        hourly.groupBy("participant_id", "date")
        .agg(F.coalesce(F.sum("measurements"), F.lit(0)).cast("bigint").alias("measurements"))
        .withColumn("present", F.col("measurements") >= 1)
    )


def wearable_presence_days(hourly: DataFrame, keylist: DataFrame) -> DataFrame:
    """Per key-list participant: days with at least one sample, the 0/1 flag and the first and last day."""
    return presence_days(daily_sample_totals(hourly).where("present"), keylist)


def presence_days(days: DataFrame, keylist: DataFrame) -> DataFrame:
    """:func:`wearable_presence_days` from distinct (participant_id, date) rows with a sample."""
    per_person = days.where(F.col("date").isNotNull()).groupBy("participant_id").agg(
        F.count(F.lit(1)).alias("days_present"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.array_sort(F.collect_list("date")).alias("present_dates"),
    )
    people = keylist.select("participant_id").distinct()
    joined = people.join(per_person, "participant_id", "left").withColumn(
        "days_present", F.coalesce("days_present", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "participant_id",
        F.when(F.col("days_present") >= 1, 1).otherwise(0).cast("bigint").alias("total_files_present"),
        "days_present",
        "first_date",
        "last_date",
        F.coalesce("present_dates", F.array().cast("array<date>")).alias("present_dates"),
    )


def wear_span_overview(dailies: DataFrame, keylist: DataFrame) -> DataFrame:
    """Per key-list (participant, token): days with a dailies record; first and last day per participant."""
    pairs = key_tokens(keylist)
    days = dailies.select(_field("userAccessToken").alias("token"), _field("calendarDate").alias("cal")).distinct()
    tokens = bounded_broadcast(pairs.select("token").distinct())
    days = days.join(tokens, "token", "left_semi")
    joined = pairs.join(days, "token", "left")
    per_pair = joined.groupBy("participant_id", "token").agg(
        F.count_distinct("cal").alias("days_with_data"),
        F.min("cal").alias("pair_min"),
        F.max("cal").alias("pair_max"),
    )
    per_person = per_pair.groupBy("participant_id").agg(
        F.min("pair_min").alias("min_date"), F.max("pair_max").alias("max_date")
    )
    return per_pair.join(per_person, "participant_id", "inner").select(
        "participant_id", "token", "days_with_data", "min_date", "max_date"
    )


def resolved_samples(samples: DataFrame) -> DataFrame:
    """One value per (participant, instant): the largest heart rate among repeats."""
    return samples.groupBy("participant_id", "measured_at").agg(
        F.max("hr").alias("hr"), F.first("local_time").alias("local_time"), F.first("date").alias("date")
    )


def heart_rate_daily_stats(samples: DataFrame) -> DataFrame:
    """Per participant and local day: distinct instants, lowest, highest and mean rate, first and last time."""
    return resolved_samples(samples).groupBy("participant_id", "date").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("hr").alias("min_hr"),
        F.max("hr").alias("max_hr"),
        F.avg("hr").cast("double").alias("mean_hr"),
        F.min("local_time").alias("first_time"),
        F.max("local_time").alias("last_time"),
    )


def approx_hr_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of heart rate per participant (rank error 1/accuracy)."""
    q = F.percentile_approx("hr", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        resolved_samples(samples)
        .groupBy("participant_id")
        .agg(q.alias("q"))
        .select("participant_id", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])])
    )


def hourly_wear_profile(hourly_distinct: DataFrame) -> DataFrame:
    """Per participant and hour of day: mean distinct samples over the days they wore the watch.

    ``hourly_distinct`` has all 24 hours of every such day, so each hour counts the days by itself.
    """
    # A day's hours are added up side by side, so one row per person and day is shuffled instead of 24.
    hours = F.array(*[F.sum(F.when(F.col("hour") == h, F.col("measurements"))) for h in range(24)])
    per_day = hourly_distinct.groupBy("participant_id", "date").agg(hours.alias("hours"))
    per_hour = per_day.select("participant_id", F.posexplode("hours").alias("hour", "m"))
    sums = per_hour.groupBy("participant_id", "hour").agg(F.sum("m").alias("total"), F.count(F.lit(1)).alias("days"))
    sums = sums.where("total IS NOT NULL")
    return sums.select(
        "participant_id",
        F.col("hour").cast("int").alias("hour"),
        "days",
        (F.col("total") / F.col("days")).cast("double").alias("mean_samples"),
    )


def export_resends(dailies: DataFrame) -> DataFrame:
    """Daily summaries sent more than once: versions, files, and the range of sample counts."""
    obj = sample_object(_field(SAMPLES_FIELD))
    n = F.when(_field(SAMPLES_FIELD).isNull(), F.lit(0)).otherwise(F.size(obj))
    n = F.when(_field(SAMPLES_FIELD).isNotNull() & obj.isNull(), F.lit(None)).otherwise(n)
    return (
        dailies.select(
            _field("userAccessToken").alias("token"),
            _field("calendarDate").alias("calendar_date"),
            "file_name",
            "file_date",
            n.cast("bigint").alias("n"),
        )
        .groupBy("token", "calendar_date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("file_name", "file_date").alias("files"),
            F.max("n").alias("max_samples"),
            F.min("n").alias("min_samples"),
        )
        .where(F.col("versions") > 1)
    )


def dailies_typed(dailies: DataFrame) -> DataFrame:
    """Consolidated dailies with a declared schema; samples as ``map<bigint,int>`` when usable."""
    return dailies.select(
        "file_name",
        "file_date",
        _field("userAccessToken").alias("token"),
        _field("summaryId").alias("summary_id"),
        parse_iso_date(_field("calendarDate")).alias("calendar_date"),
        _long("startTimeInSeconds").alias("start_epoch"),
        _long("durationInSeconds").alias("duration"),
        _long("steps").alias("steps"),
        _long("restingHeartRateInBeatsPerMinute").try_cast("int").alias("resting_hr"),
        sample_entries(_field(SAMPLES_FIELD)).alias("samples"),
    )


def _with_signal(records: DataFrame) -> DataFrame:
    """Records of the signals' export types with ``signal`` and its sample object as text."""
    kinds = [
        F.when(F.col("export_type") == export_type, F.struct(F.lit(signal).alias("signal"), _field(field).alias("object")))
        for signal, (export_type, field) in SIGNALS.items()
    ]
    return records.withColumn("kind", F.coalesce(*kinds)).where("kind IS NOT NULL").select("*", "kind.*").drop("kind")


def wearable_signal_series(records: DataFrame, keylist: DataFrame, tz: str = STUDY_TIME_ZONE) -> DataFrame:
    """One value per participant, signal and instant; of several the largest.

    Resends and repeated records merge in the aggregation, so ``records`` need not be consolidated.
    """
    recs = linked_records(_with_signal(records), keylist).select(
        "participant_id", "signal", _long("startTimeInSeconds").alias("start"), sample_entries("object", "double").alias("samples")
    )
    samples = recs.where("start IS NOT NULL").select("participant_id", "signal", "start", F.inline(F.map_entries("samples")))
    values = samples.where("value IS NOT NULL").groupBy("participant_id", "signal", (F.col("start") + F.col("key")).alias("epoch"))
    return values.agg(F.max("value").alias("value")).select(
        "participant_id",
        "signal",
        F.timestamp_seconds("epoch").alias("measured_at"),
        epoch_to_local(F.col("epoch"), tz).alias("local_time"),
        "value",
    )


def signal_sample_defects(records: DataFrame) -> DataFrame:
    """Records of all signals whose sample object cannot be expanded, with the reason."""
    return (
        _with_signal(records)
        .select(
            "signal",
            "file_name",
            "file_date",
            _field("summaryId").alias("summary_id"),
            _field("userAccessToken").alias("token"),
            sample_defect("object").alias("defect"),
        )
        .where(F.col("defect").isNotNull())
        .distinct()
    )


def wearable_day_table(records: DataFrame, keylist: DataFrame) -> DataFrame:
    """One row per participant and calendar day with the day's summary values of all export types.

    Of the versions of a summary the one over the longest duration counts, then the latest
    landed, then the last in its file; where files that landed together leave several, each
    column takes its largest value. ``records`` has the file, landing time and position of each record.
    """
    values = {
        "steps": ("dailies", _long("steps")),
        "distance_meters": ("dailies", _double("distanceInMeters")),
        "active_kilocalories": ("dailies", _long("activeKilocalories")),
        "resting_hr": ("dailies", _long("restingHeartRateInBeatsPerMinute").try_cast("int")),
        "sleep_seconds": ("sleep", _long("durationInSeconds")),
        "vo2_max": ("usermetric", _double("vo2Max")),
        "weight_grams": ("bodycomposition", _long("weightInGrams")),
    }
    summary = ["participant_id", "date", "export_type"]
    version = ["duration", "modified_at"]
    rows = linked_records(records.where(F.col("export_type").isin(*DAY_TYPES)), keylist).select(
        "participant_id",
        parse_iso_date(_field("calendarDate")).alias("date"),
        "export_type",
        _long("durationInSeconds").alias("duration"),
        "modified_at",
        "file_path",
        "record_no",
        *[F.when(F.col("export_type") == export_type, value).alias(name) for name, (export_type, value) in values.items()],
    )
    last = F.max_by(F.struct(*values), F.struct("record_no", *values)).alias("last")
    per_file = rows.where("date IS NOT NULL").groupBy(*summary, *version, "file_path").agg(last)
    versions = per_file.groupBy(*summary, *version).agg(*[F.max(f"last.{v}").alias(v) for v in values])
    best = versions.groupBy(*summary).agg(F.max_by(F.struct(*values), F.struct(*version)).alias("best"))
    return best.groupBy("participant_id", "date").agg(*[F.max(f"best.{v}").alias(v) for v in values])


def wear_sessions(samples: DataFrame, tz: str = STUDY_TIME_ZONE) -> DataFrame:
    """Periods in which a participant wore the watch without a break of more than an hour.

    Samples of all tokens count, each instant once; neither midnight nor a clock change ends a session.
    """
    epoch = F.unix_seconds("measured_at")
    days = samples.groupBy("participant_id", _utc_day(epoch).alias("day")).agg(F.collect_set(epoch).alias("epochs"))
    return joined_sessions(days, tz)


def joined_sessions(days: DataFrame, tz: str = STUDY_TIME_ZONE) -> DataFrame:
    """:func:`wear_sessions` from the distinct instants of each participant and UTC day, the array ``epochs``.

    Each day is cut at its breaks by itself. Only the few pieces of a day are then put in order per participant,
    and those joined that no break parts.
    """
    ordered = days.select("participant_id", F.array_sort("epochs").alias("at"))
    places = F.sequence(F.lit(0), F.size("at") - 1)
    starts = F.filter(places, lambda i: (i == 0) | (F.get("at", i) - F.get("at", i - 1) > SESSION_BREAK))

    def piece(start: F.Column, n: F.Column) -> F.Column:
        end = F.coalesce(F.get("starts", n + 1), F.size("at"))
        return F.struct(F.get("at", start).alias("first"), F.get("at", end - 1).alias("last"), (end - start).alias("samples"))

    pieces = ordered.withColumn("starts", starts).select("participant_id", F.inline(F.transform("starts", piece)))
    in_order = Window.partitionBy("participant_id").orderBy("first")
    parted = F.coalesce(F.col("first") - F.lag("last").over(in_order) > SESSION_BREAK, F.lit(True))
    numbered = pieces.withColumn("parted", parted).withColumn("session", F.count_if("parted").over(in_order))
    found = numbered.groupBy("participant_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("samples").alias("samples")
    )
    return found.select(
        "participant_id",
        F.timestamp_seconds("first").alias("started_at"),
        F.timestamp_seconds("last").alias("ended_at"),
        epoch_to_local(F.col("first"), tz).alias("local_start"),
        "samples",
        (F.col("last") - F.col("first")).alias("worn_seconds"),
    )


def export_backfill_ranges(keylist_with_batch: DataFrame, measurement_weeks: DataFrame, records: DataFrame) -> DataFrame:
    """Unbroken date ranges of a participant's loans for which an export type never arrived.

    Types are those a worn watch sends every day; ``records`` are listed records of these types, repeats
    do not matter. People without a watch token are left out.
    """
    people = keylist_with_batch.where("participant_id IS NOT NULL")
    with_watch = key_tokens(people).select("participant_id").distinct()
    expected = loan_dates(people, measurement_weeks).join(with_watch, "participant_id", "left_semi")
    expected = expected.select("participant_id", "date", F.explode(F.array(*[F.lit(t) for t in DAILY_TYPES])).alias("export_type"))
    own = records.where(F.contains(F.lower("file_name"), F.col("export_type")))
    arrived = linked_records(own, people).select("participant_id", "export_type", parse_iso_date(_field("calendarDate")).alias("date"))
    missing = expected.join(arrived.distinct(), ["participant_id", "export_type", "date"], "left_anti")
    # Consecutive dates keep the same distance to their number; a window holds the loan days of one person.
    place = F.row_number().over(Window.partitionBy("participant_id", "export_type").orderBy("date"))
    runs = missing.withColumn("run", F.date_sub("date", place)).groupBy("participant_id", "export_type", "run")
    found = runs.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days"))
    return found.drop("run")


def wearable_epoch_panel(signals: DataFrame, records: DataFrame, keylist: DataFrame, tz: str = STUDY_TIME_ZONE) -> DataFrame:
    """Steps and the means of all signals per participant and quarter of an hour.

    ``signals`` are :func:`wearable_signal_series`, ``records`` listed records of the epoch exports. Of a
    participant's epochs with the same start and activity the largest steps count; others add up.
    """
    level = (F.col("signal") != "stress") | (F.col("value") >= 0)
    values = signals.where(level).groupBy("participant_id", _interval(F.unix_seconds("measured_at")))
    means = values.agg(*[F.avg(F.when(F.col("signal") == s, F.col("value"))).alias(s) for s in SIGNALS], F.lit(None).cast("bigint").alias("steps"))
    own = linked_records(records.where(F.contains(F.lower("file_name"), F.lit("epoch"))), keylist)
    epochs = own.select("participant_id", _long("startTimeInSeconds").alias("start"), _field("activityType").alias("activity"), _long("steps").alias("steps"))
    latest = epochs.where("start IS NOT NULL AND steps IS NOT NULL").groupBy("participant_id", "start", "activity").agg(F.max("steps").alias("steps"))
    steps = latest.groupBy("participant_id", _interval(F.col("start"))).agg(F.sum("steps").alias("steps"))
    both = means.unionByName(steps, allowMissingColumns=True).groupBy("participant_id", "interval")
    return both.agg(*[F.max(c).alias(c) for c in ("steps", *SIGNALS)]).select(
        "participant_id",
        F.timestamp_seconds("interval").alias("interval_start"),
        epoch_to_local("interval", tz).alias("local_start"),
        "steps",
        *SIGNALS,
    )


def _interval(epoch: F.Column) -> F.Column:
    """Start of the quarter of an hour that holds an instant."""
    return (epoch - F.pmod(epoch, F.lit(INTERVAL))).alias("interval")
