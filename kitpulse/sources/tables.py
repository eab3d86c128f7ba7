"""The study's tables, read from one folder of Parquet files.

Tables: ``measurement_weeks`` (one row per batch), ``roster`` (invited
people), ``wearable_accounts``, ``pseudonym_keys``, ``tracker_keys`` (the three
lookups), ``sensor_files`` (listing of the sensor store, one row per stored
replica) and ``export_files`` (landed wearable export files with their bodies).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "measurement_weeks",
    "roster",
    "wearable_accounts",
    "pseudonym_keys",
    "tracker_keys",
    "sensor_files",
    "export_files",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the study folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class StudyTables:
    """Lazy handles on the study tables; nothing is read until a job runs."""

    measurement_weeks: DataFrame
    roster: DataFrame
    wearable_accounts: DataFrame
    pseudonym_keys: DataFrame
    tracker_keys: DataFrame
    sensor_files: DataFrame
    export_files: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "StudyTables":
        return cls(**{name: read_table(spark, root, name) for name in TABLE_NAMES})

    def replace(self, **tables: DataFrame) -> "StudyTables":
        values = {name: getattr(self, name) for name in TABLE_NAMES}
        values.update(tables)
        return StudyTables(**values)
