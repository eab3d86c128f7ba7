"""Alerts for lent units that fall silent while the loan still runs.

A file is a sign of life at the moment it first landed. Per unit and local day only the
first and last sign are kept: a stretch of a day or more always runs from the last sign
of one day to the first of a later one, so nothing else is needed, however many files a
unit sends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitpulse.functions.dates import STUDY_TIME_ZONE, epoch_to_local

# Silence that raises an alert; at least a day.
QUIET = dt.timedelta(hours=48)
LOAN = ["participant_id", "sensor_type", "device_id", "family", "sent_at", "loan_end"]
SIGN_COLUMNS = ["family", "device_id", "landed_on", "first_sign", "last_sign"]


def sign_days(paths: DataFrame, *by: str, tz: str = STUDY_TIME_ZONE) -> DataFrame:
    """First and last sign of life per unit and local day of landing, from paths with their first landing ``first_seen``.

    The signs are kept apart by the columns ``by`` too.
    """
    micros = F.unix_micros("first_seen")
    whole = F.floor(micros / 1_000_000)
    sign = F.timestamp_add("MICROSECOND", (micros - whole * 1_000_000).cast("int"), epoch_to_local(whole, tz))
    signs = paths.select("family", "device_id", *by, sign.alias("sign"))
    return signs.groupBy("family", "device_id", F.to_date("sign").alias("landed_on"), *by).agg(
        F.min("sign").alias("first_sign"), F.max("sign").alias("last_sign")
    )


def silence_alerts(assignments: DataFrame, signs: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """One row per stretch of at least QUIET without a sign of life during a loan.

    ``signs`` are :func:`sign_days`. A stretch runs from the sending or a sign to the next sign or
    the loan's end; ``resumed_at`` is null if no sign ended it. With ``now`` (local time), only
    alerts due by then are given.
    """
    loans = assignments.select(*LOAN).distinct().where("loan_end > sent_at")
    days = signs.groupBy("family", "device_id", "landed_on").agg(F.min("first_sign").alias("first_sign"), F.max("last_sign").alias("last_sign"))
    days = days.withColumnsRenamed({"device_id": "unit", "family": "unit_family"})
    heard = (F.col("device_id") == F.col("unit")) & (F.col("family") == F.col("unit_family"))
    heard &= (F.col("last_sign") >= F.col("sent_at")) & (F.col("first_sign") < F.col("loan_end"))
    # Signs before the sending or after the end share a day with it, so they leave no stretch there.
    kept = loans.join(days, heard).select(
        *LOAN, F.greatest("first_sign", "sent_at").alias("until"), F.least("last_sign", "loan_end").alias("next_from"), F.lit(True).alias("resumed")
    )
    end = F.least("loan_end", F.lit(now).cast("timestamp_ntz")) if now else F.col("loan_end")
    ends = loans.select(*LOAN, end.alias("until"), end.alias("next_from"), F.lit(False).alias("resumed"))
    # A window holds the days of one loan.
    order = Window.partitionBy(*LOAN).orderBy("until", F.desc("resumed"), "next_from")
    since = F.coalesce(F.lag("next_from").over(order), F.col("sent_at"))
    stretches = kept.unionByName(ends).withColumn("silent_since", since)
    long = stretches.where(F.col("until") >= F.col("silent_since") + F.lit(QUIET))
    return long.select(
        "participant_id",
        "sensor_type",
        "device_id",
        "loan_end",
        "silent_since",
        (F.col("silent_since") + F.lit(QUIET)).alias("alert_at"),
        F.when(F.col("resumed"), F.col("until")).alias("resumed_at"),
    ).distinct()
