"""What the completeness report showed on past mornings, rebuilt from landing times.

A file counts from the first report moment at or after its landing and its folder day.
Files are reduced to counts per unit, folder day and landing morning, and meet each loan
once; what every morning showed are running totals of what the mornings added. The rows
joined grow with loans and their days, neither with files nor with mornings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitpulse.functions.dates import STUDY_TIME_ZONE, epoch_to_local
from kitpulse.operators.inventory import with_path_fields
from kitpulse.operators.report import WEARABLE
from kitpulse.operators.wearables import sample_days

HISTORY_COLUMNS = [
    "batch_name",
    "morning",
    "participant_id",
    "sensor_type",
    "device_id",
    "returned_at",
    "total_files_present",
    "days_present",
    "last_date",
]
# The report is made at seven in the morning, study time.
REPORT_TIME = dt.timedelta(hours=7)
REST_OF_DAY = dt.timedelta(hours=16, minutes=59, seconds=59)


def first_morning(landed: Column, tz: str = STUDY_TIME_ZONE) -> Column:
    """Date of the first report moment at or after an instant."""
    second = F.ceil(F.unix_micros(landed) / 1_000_000)
    return F.to_date(epoch_to_local(second, tz) + F.lit(REST_OF_DAY))


def batch_mornings(measurement_weeks: DataFrame) -> DataFrame:
    """Per batch its export start and report dates: from the day after sending to its last report."""
    last = F.to_date("report_as_of")
    weeks = measurement_weeks.where(F.col("sending_date") < last)
    days = F.sequence(F.date_add("sending_date", 1), last)
    return weeks.select("batch_name", F.col("export_start_date").alias("since"), days.alias("mornings")).distinct()


def running_totals(lines: DataFrame, additions: DataFrame) -> DataFrame:
    """What each line showed on each of its ``mornings``.

    ``additions`` have the columns of ``lines`` and what came to count: ``since_morning``, ``files``,
    and ``new_date`` where a day counts for the first time. It shows from the first of the
    line's mornings on that is not earlier; what comes after the last one never does.
    """
    keys = [c for c in lines.columns if c != "mornings"]
    shown = F.get(F.filter("mornings", lambda m: m >= F.col("since_morning")), F.lit(0))
    added = additions.select(*keys, shown.alias("morning"), "files", "new_date").where("morning IS NOT NULL")
    none = lines.select(*keys, F.explode("mornings").alias("morning"), F.lit(0).alias("files"), F.lit(None).cast("date").alias("new_date"))
    changes = none.unionByName(added).groupBy(*keys, "morning").agg(
        F.sum("files").alias("files"), F.count("new_date").alias("days"), F.max("new_date").alias("last_date")
    )
    # A window holds the mornings of one line.
    so_far = Window.partitionBy(*keys).orderBy("morning").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        *keys,
        "morning",
        F.sum("files").over(so_far).cast("bigint").alias("total_files_present"),
        F.sum("days").over(so_far).cast("bigint").alias("days_present"),
        F.max("last_date").over(so_far).alias("last_date"),
    )


def landed_unit_days(sensor_files: DataFrame, tz: str = STUDY_TIME_ZONE) -> DataFrame:
    """Files per unit, folder day and the first morning that saw them; a path counts once, from its first landing."""
    paths = sensor_files.groupBy("file_path").agg(F.min("modified_at").alias("landed"))
    dated = with_path_fields(paths).where("device_id IS NOT NULL AND file_date IS NOT NULL")
    seen = dated.withColumn("seen", first_morning(F.col("landed"), tz))
    return seen.groupBy("family", "device_id", F.col("file_date").alias("date"), "seen").agg(F.count(F.lit(1)).alias("files"))


def device_lines(loans: DataFrame, mornings: DataFrame, unit_days: DataFrame) -> DataFrame:
    """Per loan and morning of its batch: files, days and latest day seen by then; zero for silent units.

    A loan that runs on ends at the report moment, so a folder day counts from its own morning on.
    """
    lines = loans.join(mornings.select("batch_name", "mornings"), "batch_name")
    landing = Window.partitionBy("family", "device_id", "date").orderBy("seen")
    files = unit_days.withColumn("nth", F.row_number().over(landing)).withColumnsRenamed({"device_id": "unit", "family": "unit_family"})
    day = F.col("date").cast("timestamp_ntz")
    counts = (
        (F.col("device_id") == F.col("unit"))
        & (F.col("family") == F.col("unit_family"))
        & (day >= F.col("sent_at"))
        & (day < F.col("loan_end"))
    )
    added = lines.join(files, counts).withColumns(
        {"since_morning": F.greatest("seen", "date"), "new_date": F.when(F.col("nth") == 1, F.col("date"))}
    )
    return running_totals(lines, added).select(*HISTORY_COLUMNS)


def landed_sample_days(records: DataFrame, keylist: DataFrame, tz: str = STUDY_TIME_ZONE) -> DataFrame:
    """Days with a heart-rate sample per participant and token, by landing folder day and first morning."""
    days = sample_days(records, keylist, tz)
    return days.select("participant_id", "token", "date", "file_date", first_morning(F.col("landed"), tz).alias("seen"))


def wearable_lines(keylist: DataFrame, mornings: DataFrame, days: DataFrame) -> DataFrame:
    """Per person of a batch and morning: days with a watch sample seen by then, from exports that count there."""
    links = keylist.select("batch_name", "participant_id", "token").distinct().join(mornings, "batch_name")
    line = ["batch_name", "participant_id", "mornings"]
    added = (
        links.join(days, ["participant_id", "token"])
        .where("file_date >= since")
        .groupBy(*line, F.col("date").alias("new_date"))
        .agg(F.min("seen").alias("since_morning"))
        .withColumn("files", F.lit(0))
    )
    totals = running_totals(links.select(*line).distinct(), added)
    return totals.withColumns(
        {
            "sensor_type": F.lit(WEARABLE),
            "device_id": F.lit(None).cast("string"),
            "returned_at": F.lit(None).cast("timestamp_ntz"),
            "total_files_present": F.least("days_present", F.lit(1)).cast("bigint"),
        }
    ).select(*HISTORY_COLUMNS)
