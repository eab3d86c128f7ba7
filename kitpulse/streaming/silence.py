"""Silence alerts kept current as listing rows stream in.

The inventory of paths is upserted by folder day, as a replica may land long after its
file. From the days a batch touched, the first and last sign of life per unit and landing
day are stored anew, a small table from which all alerts follow. Nothing depends on how
rows were dealt out to batches, and a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kitpulse.operators.silence import SIGN_COLUMNS, sign_days, silence_alerts
from kitpulse.plans.stores import overwrite_partitions
from kitpulse.plans.versions import read_version, write_version
from kitpulse.session import read_if_exists, stored
from kitpulse.streaming.common import run_batches
from kitpulse.streaming.sensors import INVENTORY_SCHEMA, batch_inventory, upsert_inventory

SIGNS_SCHEMA = "family string, device_id string, landed_on date, first_sign timestamp_ntz, last_sign timestamp_ntz, file_date date"
ALERTS_SCHEMA = (
    "participant_id string, sensor_type string, device_id string, loan_end timestamp_ntz, "
    "silent_since timestamp_ntz, alert_at timestamp_ntz, resumed_at timestamp_ntz"
)


def raise_alerts(spark: SparkSession, assignments: DataFrame, store: str, now: dt.datetime | None = None) -> DataFrame:
    """Store the alerts due by ``now`` (all, once the study has ended) from the signs seen so far, and return them."""
    signs = read_if_exists(spark, f"{store}/signs", SIGNS_SCHEMA).select(*SIGN_COLUMNS)
    write_version(silence_alerts(assignments, signs, now), f"{store}/alerts")
    return read_alerts(spark, store)


def read_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts raised so far, one per silent stretch."""
    return read_version(spark, f"{store}/alerts", ALERTS_SCHEMA)


def watch_for_silence(
    listing: DataFrame, assignments: DataFrame, store: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the alerts below ``store`` from streaming listing rows; the latest landing is the present."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = read_if_exists(spark, f"{store}/inventory", INVENTORY_SCHEMA)
        days = stored(upsert_inventory(batch_inventory(batch), known), "inventory-days")
        overwrite_partitions(days, f"{store}/inventory", "file_date")
        overwrite_partitions(sign_days(days, "file_date"), f"{store}/signs", "file_date")
        now = read_if_exists(spark, f"{store}/signs", SIGNS_SCHEMA).agg(F.max("last_sign")).first()[0]
        if now:
            raise_alerts(spark, assignments, store, now)

    return run_batches(listing, handle, checkpoint, available_now, name="silence_alerts")
