"""Small study tables written by hand. All names, codes and tokens are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kitpulse.sources.tables import StudyTables

ROSTER_SCHEMA = (
    "participant_id string, batch_name string, enrolled string, name string, email string, package_sent string, "
    "package_returned string, imei_dynamic string, short_code_dynamic string, imei_static string, "
    "short_code_static string, gps_qr string"
)
SENSOR_SCHEMA = "file_path string, object_id bigint, size_bytes bigint, modified_at timestamp"
EXPORT_SCHEMA = "file_path string, object_id bigint, size_bytes bigint, modified_at timestamp, body string"
WEEKS_SCHEMA = "batch_name string, sending_date date, export_start_date date, report_as_of timestamp_ntz"

LANDED = dt.datetime(2026, 1, 27, 8, 0, tzinfo=dt.timezone.utc)


def roster_row(pid, enrolled="Ja", email=None, returned=None, static=None, dynamic=None, gps=None, batch="b1", name="N"):
    return (pid, batch, enrolled, name, email, "22-01-2026", returned, dynamic, None, static, f"ST-{pid}", gps)


def tables(
    spark: SparkSession,
    roster: list[tuple],
    sensor_paths: list[str] | None = None,
    export_rows: list[tuple] | None = None,
    accounts: list[tuple] | None = None,
    pseudonyms: list[tuple] | None = None,
    trackers: list[tuple] | None = None,
    weeks: list[tuple] | None = None,
) -> StudyTables:
    def df(rows, schema) -> DataFrame:
        return spark.createDataFrame(rows or [], schema)

    if weeks is None:
        weeks = [("b1", dt.date(2026, 1, 22), dt.date(2026, 1, 22), dt.datetime(2026, 1, 26, 7, 0))]
    sensors = [(p, i, 100, LANDED) for i, p in enumerate(sensor_paths or [])]
    return StudyTables(
        measurement_weeks=df(weeks, WEEKS_SCHEMA),
        roster=df(roster, ROSTER_SCHEMA),
        wearable_accounts=df(accounts, "random_nr string, access_token string"),
        pseudonym_keys=df(pseudonyms, "random_nr string, aid string"),
        tracker_keys=df(trackers, "qr_code string, imei string"),
        sensor_files=df(sensors, SENSOR_SCHEMA),
        export_files=df(export_rows, EXPORT_SCHEMA),
    )
