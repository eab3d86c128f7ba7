"""The daily completeness report.

The report is kept long: one line per participant and lent unit plus one
wearable line, each with its totals and the sorted list of days it delivered
on. The wide, one-column-per-day form people read is a single pivot at the
end over the days that occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitpulse.operators.coverage import LINE_KEY
from kitpulse.session import checkpoint_root

WEARABLE = "wearable"
LINE_COLUMNS = [
    "participant_id",
    "email",
    "device_id",
    "short_code",
    "returned_at",
    "total_files_present",
    "days_present",
    "sensor_type",
    "present_dates",
]
WIDE_FIXED_COLUMNS = ["participant_id", "email", "device_id", "short_code", "total_files_present", "sensor_type"]
PRESENT, MISSING = "present", "missing"


def coverage_overview_long(loan_totals: DataFrame, wearable_presence: DataFrame, label: str = WEARABLE) -> DataFrame:
    """Device lines from per-loan totals and one wearable line per participant; tokens never appear."""
    devices = loan_totals.select(*LINE_COLUMNS)
    wearables = wearable_presence.select(
        "participant_id",
        F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("device_id"),
        F.lit(None).cast("string").alias("short_code"),
        F.lit(None).cast("timestamp_ntz").alias("returned_at"),
        "total_files_present",
        "days_present",
        F.lit(label).alias("sensor_type"),
        "present_dates",
    )
    return devices.unionByName(wearables).where(F.col("participant_id").isNotNull()).distinct()


def report_dates(lines: DataFrame) -> DataFrame:
    """The distinct days any report line delivered on."""
    return lines.select(F.explode("present_dates").alias("date")).distinct()


def with_cells(lines: DataFrame) -> DataFrame:
    """Lines with ``cells``: every report date in order and whether the line delivered on it.

    The report dates, four bytes each, travel to every line as one sorted array, so only
    days that occur are expanded, however far apart they lie. A line's missing days are a set
    difference, not a search per cell. ``lines`` are read twice, so pass stored ones.
    """
    days = report_dates(lines).agg(F.array_sort(F.collect_set("date")).alias("days")).withColumn("all", F.lit(1))
    spread = lines.withColumn("all", F.lit(1)).join(F.broadcast(days), "all")

    def marked(dates: Column, present: bool) -> Column:
        return F.transform(dates, lambda d: F.struct(d.alias("date"), F.lit(present).alias("present")))

    missing = F.array_except("days", "present_dates")
    return spread.select(*lines.columns, F.array_sort(F.concat(marked(F.col("present_dates"), True), marked(missing, False))).alias("cells"))


def coverage_cell_status(lines: DataFrame) -> DataFrame:
    """One row per report line and report date: 'present' or 'missing' (also outside the loan).

    The lines are checkpointed first, so the report is computed once for both passes.
    """
    checkpoint_root(lines.sparkSession)
    cells = with_cells(lines.select(*LINE_KEY, "present_dates").checkpoint()).select(*LINE_KEY, F.inline("cells"))
    return cells.select(*LINE_KEY, "date", F.when(F.col("present"), PRESENT).otherwise(MISSING).alias("status"))


def coverage_overview_columns(lines: DataFrame) -> DataFrame:
    """Ordered column list of the wide report: six fixed columns, then the report dates ascending."""
    days = report_dates(lines).agg(F.array_sort(F.collect_set("date")).alias("days"))
    fixed = F.array(*[F.lit(c) for c in WIDE_FIXED_COLUMNS])
    names = F.concat(fixed, F.transform("days", lambda d: d.cast("string")))
    return days.select(F.posexplode(names).alias("position", "column_name")).select(
        (F.col("position") + 1).alias("position"), "column_name"
    )


def overview_sort_rank(lines: DataFrame) -> DataFrame:
    """Dense rank of each report line by participant, sensor type, unit and return, nulls last.

    Distinct line keys are sorted across the cluster and stored; a key's rank is its
    place in its partition plus the keys of the partitions before. Only those sizes,
    one row per partition, meet in one task.
    """
    checkpoint_root(lines.sparkSession)
    keys = lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    ordered = keys.orderBy(*[F.col(k).asc_nulls_last() for k in LINE_KEY]).checkpoint()
    # The lower 33 bits of this id number the rows of a partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = ordered.withColumns({"part": F.spark_partition_id(), "place": place})
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    ranked = placed.join(F.broadcast(offsets), "part").withColumn("line_rank", F.col("offset") + F.col("place") + 1)
    return ranked.select(*LINE_KEY, "line_rank", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")


def participant_day_coverage(cell_status: DataFrame) -> DataFrame:
    """Per participant and report date: kit items delivering that day out of the items they have."""
    items = cell_status.groupBy("participant_id").agg(F.count_distinct("sensor_type").alias("items"))
    present = cell_status.groupBy("participant_id", "date").agg(
        F.count_distinct(F.when(F.col("status") == PRESENT, F.col("sensor_type"))).alias("items_present")
    )
    return present.join(items, "participant_id", "inner").select("participant_id", "date", "items_present", "items")


def wearable_sensor_alignment(static_calendar: DataFrame, static_presence: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Per participant and static-sensor loan day: did the air sensor and the watch deliver?"""
    days = static_calendar.select("participant_id", "date").distinct()
    air = static_presence.select("participant_id", "date").distinct().withColumn("static_present", F.lit(True))
    watch = (
        daily_totals.where(F.col("present") & F.col("date").isNotNull())
        .select("participant_id", "date")
        .distinct()
        .withColumn("wearable_present", F.lit(True))
    )
    return (
        days.join(air, ["participant_id", "date"], "left")
        .join(watch, ["participant_id", "date"], "left")
        .select(
            "participant_id",
            "date",
            F.coalesce("static_present", F.lit(False)).alias("static_present"),
            F.coalesce("wearable_present", F.lit(False)).alias("wearable_present"),
        )
    )


def coverage_overview_wide(lines: DataFrame) -> DataFrame:
    """The report people read: fixed columns, then one 'yes'-or-blank column per report date, sorted.

    The column names reach the driver as text, so a date beyond Python's calendar is a column like any other.
    """
    names = [r["column_name"] for r in coverage_overview_columns(lines).orderBy("position").collect()]
    days = names[len(WIDE_FIXED_COLUMNS) :]
    cells = [F.when(F.get("cells", F.lit(i))["present"], "yes").otherwise("").alias(d) for i, d in enumerate(days)]
    ordered = with_cells(lines).orderBy(*[F.col(k).asc_nulls_last() for k in LINE_KEY])
    return ordered.select(*WIDE_FIXED_COLUMNS, *cells)


# Share of loan days with data below which a unit needs a follow-up call.
FOLLOWUP_SHARE = 0.5


def participant_followup_list(
    completeness: DataFrame, keylist: DataFrame, wearable_presence: DataFrame, threshold: float = FOLLOWUP_SHARE
) -> DataFrame:
    """Per key-list participant: lent units, silent units, units below ``threshold`` share, watch days, and whether to call.

    ``completeness`` holds per-loan loan_days, days_present and share; a loan
    with no calendar day is neither silent nor low. A participant needs a call
    when a unit is silent or low, or when the watch delivered on no day.
    """
    per_person = completeness.groupBy("participant_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if((F.col("loan_days") > 0) & (F.col("days_present") == 0)).alias("silent_units"),
        F.count_if(F.col("share") < F.lit(threshold)).alias("low_share_units"),
    )
    people = keylist.where(F.col("participant_id").isNotNull()).groupBy("participant_id").agg(F.min("email").alias("email"))
    watch = wearable_presence.select("participant_id", F.col("days_present").alias("wearable_days"))
    joined = people.join(per_person, "participant_id", "left").join(watch, "participant_id", "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("units", "silent_units", "low_share_units", "wearable_days")}
    return joined.withColumns(counts).select(
        "participant_id",
        "email",
        "units",
        "silent_units",
        "low_share_units",
        "wearable_days",
        ((F.col("silent_units") > 0) | (F.col("low_share_units") > 0) | (F.col("wearable_days") == 0)).alias("needs_call"),
    )
