"""Distinct hourly heart-rate counts kept current as export files land.

Distinct sample instants are stored partitioned by local date. A batch parses
its files, expands the samples of key-list tokens, appends the instants not
stored yet, and recomputes the 24 hourly counts of every (participant, token)
on the dates it touched. A resend that adds samples raises an hour's count; a
repeated sample never does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kitpulse.functions.dates import STUDY_TIME_ZONE
from kitpulse.operators import exports, wearables
from kitpulse.plans.stores import overwrite_partitions
from kitpulse.session import read_if_exists, stored
from kitpulse.streaming.common import run_batches, touched_rows

INSTANTS_SCHEMA = "participant_id string, token string, measured_at timestamp, hour int, date date"
COUNTS_SCHEMA = "participant_id string, token string, hour int, measurements bigint, date date"
INSTANT_KEY = ["participant_id", "token", "measured_at"]


def streaming_hourly_hr_counts(
    landed: DataFrame,
    keylist: DataFrame,
    instants_table: str,
    counts_table: str,
    checkpoint: str,
    since: dt.date | None = exports.DEFAULT_SINCE,
    tz: str = STUDY_TIME_ZONE,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain ``counts_table`` (hourly distinct-instant counts) from streaming export listing rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Instants are told apart below, so repeated records need no consolidation.
        dailies = exports.listed_records(batch, (exports.DAILIES,), since)
        samples = wearables.heart_rate_samples(dailies, keylist, tz)
        instants = stored(samples.select(*INSTANT_KEY, "hour", "date").dropDuplicates(INSTANT_KEY), "landed-instants")
        existing = touched_rows(read_if_exists(spark, instants_table, INSTANTS_SCHEMA), instants, "date")
        fresh = instants.join(existing.select(*INSTANT_KEY), INSTANT_KEY, "left_anti")
        fresh.write.mode("append").partitionBy("date").parquet(instants_table)
        # Every date of the batch is counted again: after a crash between the two stores its instants are no longer new.
        current = touched_rows(read_if_exists(spark, instants_table, INSTANTS_SCHEMA), instants, "date")
        counts = wearables.hourly_hr_counts_distinct(current).select(
            "participant_id", "token", "hour", "measurements", "date"
        )
        overwrite_partitions(counts, counts_table, "date")

    return run_batches(landed, handle, checkpoint, available_now, name="hourly_hr_counts")


def read_hourly_counts(spark, counts_table: str) -> DataFrame:
    return read_if_exists(spark, counts_table, COUNTS_SCHEMA).select(*wearables.HOURLY_COLUMNS)
