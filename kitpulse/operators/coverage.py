"""Completeness of lent sensor units: files and days delivered during each loan.

A file counts for a loan when it comes from the lent unit (same IMEI and store
family) and its folder day, taken at midnight, lies in ``[sent_at, loan_end)``:
the sending day counts, a date-only return day does not, and an open loan ends
at the report moment, so that day's files count.

Scale: loans are joined to :func:`~kitpulse.operators.inventory.device_day_files`
(one row per unit and day), never to raw listing rows, so a unit that floods
the store costs one row per day here. The range test is a residual condition
on the equi-join by unit; the per-loan aggregates are then joined back to the
loans, which are preserved with zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitpulse.operators.inventory import with_path_fields
from kitpulse.operators.linking import with_loan_interval

ASSIGNMENT_KEY = [
    "participant_id",
    "email",
    "sensor_type",
    "device_id",
    "short_code",
    "family",
    "sent_at",
    "returned_at",
    "loan_end",
]
LINE_KEY = ["participant_id", "sensor_type", "device_id", "returned_at"]


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` where null equals null; the key columns come from ``left``."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def first_loan_day(sent_at: str = "sent_at") -> F.Column:
    """First date whose midnight is at or after ``sent_at``."""
    d = F.to_date(sent_at)
    return F.when(d.cast("timestamp_ntz") >= F.col(sent_at), d).otherwise(F.date_add(d, 1))


def last_loan_day(loan_end: str = "loan_end") -> F.Column:
    """Last date whose midnight is before ``loan_end``."""
    d = F.to_date(loan_end)
    return F.when(d.cast("timestamp_ntz") < F.col(loan_end), d).otherwise(F.date_sub(d, 1))


def within_loan(day: F.Column) -> F.Column:
    """Half-open loan test on a date taken at midnight."""
    ts = day.cast("timestamp_ntz")
    return (ts >= F.col("sent_at")) & (ts < F.col("loan_end"))


def assignment_days(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """Loan rows joined to the unit-days that count for them: assignment columns, date, files."""
    a = assignments.select(*ASSIGNMENT_KEY)
    d = day_files.select("family", "device_id", F.col("file_date").alias("date"), "files")
    cond = (
        (a["device_id"] == d["device_id"])
        & (a["family"] == d["family"])
        & (d["date"].cast("timestamp_ntz") >= a["sent_at"])
        & (d["date"].cast("timestamp_ntz") < a["loan_end"])
    )
    return a.join(d, cond, "inner").select(*[a[k] for k in ASSIGNMENT_KEY], d["date"], d["files"])


def loan_totals(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """Every loan row with total files, days present and the sorted present dates (zero when silent).

    One left join of loans to unit-days with the loan range as a residual
    condition, then one aggregate per loan. The unit-day side is the build
    side when it is small; at scale both sides are hash-partitioned by unit,
    and a flooding unit still contributes one row per day.
    """
    a = assignments.select(*ASSIGNMENT_KEY)
    d = day_files.select(
        F.col("family").alias("d_family"), F.col("device_id").alias("d_device"), F.col("file_date").alias("date"), "files"
    )
    ts = F.col("date").cast("timestamp_ntz")
    cond = (
        (F.col("device_id") == F.col("d_device"))
        & (F.col("family") == F.col("d_family"))
        & (ts >= F.col("sent_at"))
        & (ts < F.col("loan_end"))
    )
    return (
        a.join(d, cond, "left")
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("total_files_present"),
            F.count("date").alias("days_present"),
            F.array_sort(F.collect_list("date")).alias("present_dates"),
            F.min("date").alias("first_file_date"),
            F.max("date").alias("last_file_date"),
        )
    )


def device_file_counts(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """Files and distinct days each lent unit delivered during its loan; zero for silent units."""
    return loan_totals(assignments, day_files).select(
        "participant_id",
        "email",
        "sensor_type",
        "device_id",
        "short_code",
        "returned_at",
        "total_files_present",
        "days_present",
    )


def device_presence_days(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """The days within each loan on which the unit delivered, with that day's file count."""
    return assignment_days(assignments, day_files).select(*LINE_KEY, "date", "files").distinct()


def silent_devices(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """Loan rows whose unit delivered no file during the loan, per person, role and unit."""
    return (
        loan_totals(assignments, day_files)
        .where(F.col("total_files_present") == 0)
        .select("participant_id", "email", "sensor_type", "device_id", "short_code", "sent_at", "loan_end")
    )


def unassigned_device_files(inventory: DataFrame, assignments: DataFrame) -> DataFrame:
    """Files of units no loan names, per family, unit and folder day (undated included)."""
    lent = assignments.select("device_id", "family").distinct()
    # Counted first: a unit that floods the store then joins with one row per day.
    counted = inventory.groupBy("family", "device_id", "file_date").agg(F.count(F.lit(1)).alias("files"))
    return counted.join(lent, ["device_id", "family"], "left_anti").select("family", "device_id", "file_date", "files")


def files_outside_loan(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """Per loan row, the unit's dated files before the sending day and on or after the loan end."""
    a = assignments.select(*ASSIGNMENT_KEY)
    d = day_files.select(
        F.col("family").alias("d_family"), F.col("device_id").alias("d_device"), F.col("file_date").alias("date"), "files"
    )
    ts = F.col("date").cast("timestamp_ntz")
    before, after = ts < F.col("sent_at"), ts >= F.col("loan_end")
    cond = (F.col("device_id") == F.col("d_device")) & (F.col("family") == F.col("d_family")) & (before | after)
    return (
        a.join(d, cond, "left")
        .groupBy(*ASSIGNMENT_KEY)
        .agg(
            F.coalesce(F.sum(F.when(before, F.col("files"))), F.lit(0)).cast("bigint").alias("files_before"),
            F.coalesce(F.sum(F.when(after, F.col("files"))), F.lit(0)).cast("bigint").alias("files_after"),
        )
        .select(*LINE_KEY, "files_before", "files_after")
    )


def loan_calendar(assignments: DataFrame) -> DataFrame:
    """Every date on which a file could count for a loan (empty for a loan ending before it starts).

    Keeps the full loan columns; project to :data:`LINE_KEY` plus ``date`` for the report form.
    """
    first, last = first_loan_day(), last_loan_day()
    days = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    return assignments.select(*ASSIGNMENT_KEY, F.explode(days).alias("date"))


def loan_dates(keylist_with_batch: DataFrame, measurement_weeks: DataFrame) -> DataFrame:
    """Distinct dates on which a participant had a kit on loan, whatever units it held."""
    first, last = first_loan_day(), last_loan_day()
    loans = with_loan_interval(keylist_with_batch.select("batch_name", "participant_id", "package_returned"), measurement_weeks)
    return loans.where(first <= last).select("participant_id", F.explode(F.sequence(first, last)).alias("date")).distinct()


def loan_days() -> F.Column:
    """Number of loan calendar days, computed without expanding the calendar."""
    n = F.date_diff(last_loan_day(), first_loan_day()) + 1
    return F.greatest(n, F.lit(0)).cast("bigint")


def loan_day_files(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """Every loan calendar day with the files delivered that day (zero on empty days), loan columns kept.

    An equi-join of loan days to unit days: no range condition is left.
    """
    cal = loan_calendar(assignments)
    d = day_files.select("family", "device_id", F.col("file_date").alias("date"), "files")
    return cal.join(d, ["family", "device_id", "date"], "left").withColumn(
        "files", F.coalesce("files", F.lit(0)).cast("bigint")
    )


def device_daily_file_counts(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """A full calendar per loan with the files delivered each day, zero on empty days."""
    return loan_day_files(assignments, day_files).select(*LINE_KEY, "date", "files")


def device_gap_runs(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """Per loan with at least one calendar day: silent days and the longest run of consecutive silent days.

    Gaps and islands: consecutive silent dates share ``date - rank``. The
    window holds one loan's calendar, bounded by the loan length.
    """
    days = loan_day_files(assignments, day_files)
    by_loan = Window.partitionBy(*ASSIGNMENT_KEY).orderBy("date")
    empty = days.where(F.col("files") == 0).withColumn(
        "island", F.date_sub(F.col("date"), F.row_number().over(by_loan).cast("int"))
    )
    runs = empty.groupBy(*ASSIGNMENT_KEY, "island").agg(F.count(F.lit(1)).alias("run"), F.min("date").alias("start"))
    longest = runs.groupBy(*ASSIGNMENT_KEY).agg(
        F.max(F.struct("run", F.negative(F.unix_date("start")).alias("neg_start"))).alias("best"),
        F.sum("run").alias("empty_days"),
    )
    loans = days.select(*ASSIGNMENT_KEY).distinct()
    joined = null_safe_join(loans, longest, ASSIGNMENT_KEY, "left")
    return joined.select(
        *LINE_KEY,
        F.coalesce("empty_days", F.lit(0)).cast("bigint").alias("empty_days"),
        F.coalesce(F.col("best.run"), F.lit(0)).cast("bigint").alias("longest_gap"),
        F.date_from_unix_date(F.negative(F.col("best.neg_start"))).alias("gap_start"),
    )


def first_data_latency(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """Days from sending to the first counted file and from the last counted file to the loan end."""
    t = loan_totals(assignments, day_files)
    return t.select(
        *LINE_KEY,
        "first_file_date",
        "last_file_date",
        F.date_diff("first_file_date", F.to_date("sent_at")).cast("int").alias("days_to_first"),
        F.date_diff(F.to_date("loan_end"), "last_file_date").cast("int").alias("days_after_last"),
    )


def participant_completeness(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """Per loan row: loan days, days with data and their share (null for an empty loan)."""
    t = loan_totals(assignments, day_files).withColumn("loan_days", loan_days())
    return t.select(
        *LINE_KEY,
        "loan_days",
        "days_present",
        F.when(F.col("loan_days") > 0, F.col("days_present") / F.col("loan_days")).cast("double").alias("share"),
    )


def batch_completeness_summary(assignments_with_batch: DataFrame, day_files: DataFrame) -> DataFrame:
    """Per batch and sensor type: units lent, units silent, mean share of loan days with data, files."""
    keys = ASSIGNMENT_KEY + ["batch_name"]
    a = assignments_with_batch.select(*keys)
    totals = loan_totals(a.select(*ASSIGNMENT_KEY).distinct(), day_files).withColumn("loan_days", loan_days())
    joined = null_safe_join(a, totals, ASSIGNMENT_KEY, "inner")
    share = F.when(F.col("loan_days") > 0, F.col("days_present") / F.col("loan_days"))
    return joined.groupBy("batch_name", "sensor_type").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.count_if(F.col("days_present") == 0).alias("silent"),
        F.avg(share).cast("double").alias("mean_share"),
        F.sum("total_files_present").cast("bigint").alias("total_files"),
    )


def participant_file_manifest(assignments: DataFrame, sensor_files: DataFrame) -> DataFrame:
    """The stored files of each participant's lent units, one row per person, role and path.

    ``shared`` marks files that also belong to someone else, because the unit's loans
    overlap. Loans are matched to unit-days first and files join by unit and day,
    so a unit that floods the store spreads over its days.
    """
    stored = sensor_files.groupBy("file_path").agg(F.max(F.struct("modified_at", "size_bytes"))["size_bytes"].alias("size_bytes"))
    files = with_path_fields(stored).where("device_id IS NOT NULL AND file_date IS NOT NULL")
    days = files.select("family", "device_id", "file_date").distinct().withColumn("files", F.lit(1))
    unit_day = ["family", "device_id", "file_date"]
    held = assignment_days(assignments, days).withColumnRenamed("date", "file_date")
    held = held.select("participant_id", "sensor_type", *unit_day).distinct()
    person = F.struct("participant_id")
    shared = held.groupBy(*unit_day).agg((F.min(person) != F.max(person)).alias("shared"))
    return held.join(shared, unit_day).join(files, unit_day).select(
        "participant_id", "sensor_type", "file_path", "device_id", "file_date", "size_bytes", "shared"
    )


def delivery_change_points(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """Per loan the day from which on its unit delivered fewer files than before, if there is one.

    The loan's days are split in two where the counts lie closest to the means of their own
    parts. ``strength`` is the share of all deviation that the split explains. Loans with one
    count throughout, and those whose split is a rise, have no row.
    """
    by_loan = Window.partitionBy(*ASSIGNMENT_KEY)
    before = by_loan.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = loan_day_files(assignments, day_files).select(
        *ASSIGNMENT_KEY,
        "date",
        F.count(F.lit(1)).over(before).cast("double").alias("k"),
        F.sum("files").over(before).cast("double").alias("part"),
        F.count(F.lit(1)).over(by_loan).cast("double").alias("n"),
        F.sum("files").over(by_loan).cast("double").alias("total"),
        F.sum(F.col("files") * F.col("files")).over(by_loan).cast("double").alias("squares"),
    )
    # Whole numbers throughout, so that equal splits compare equal.
    explained = F.pow(F.col("n") * F.col("part") - F.col("k") * F.col("total"), 2) / (F.col("k") * (F.col("n") - F.col("k")))
    splits = days.where("k > 0").withColumn("explained", explained)
    first = F.struct("explained", F.negative(F.unix_date("date")))
    best = splits.groupBy(*ASSIGNMENT_KEY).agg(F.max_by(F.struct("date", "k", "part", "n", "total", "squares", "explained"), first).alias("best"))
    found = best.select(*LINE_KEY, "best.*").select(
        *LINE_KEY,
        F.col("date").alias("change_date"),
        (F.col("part") / F.col("k")).alias("mean_before"),
        ((F.col("total") - F.col("part")) / (F.col("n") - F.col("k"))).alias("mean_after"),
        F.try_divide("explained", F.col("n") * F.col("squares") - F.col("total") * F.col("total")).alias("strength"),
    )
    return found.where("mean_after < mean_before")
