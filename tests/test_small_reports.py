"""Summaries and calendars against rows counted by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kitpulse.operators import coverage, exports, report, wearables

RECORDS = "export_type string, file_name string, file_date date, fields map<string,string>"


def _day(day):
    return dt.date(2026, 1, day)


def test_latest_file_takes_the_smallest_path_of_the_last_day(spark):
    paths = [
        "/w/2026-01-03/b_Dailies.json", "/w/2026-01-03/a_dailies.json", "/w/2026-01-02/dailies.json",
        "/w/2026-01-09/processed/dailies.json", "/w/2026-13-01/dailies.json", "/w/2020-01-01/Sleep_stress.json",
    ]
    got = exports.latest_export_file(spark.createDataFrame([(p,) for p in paths], "file_path string")).collect()
    assert {tuple(r) for r in got} == {
        ("dailies", "/w/2026-01-03/a_dailies.json", _day(3)),
        ("sleep", paths[-1], dt.date(2020, 1, 1)),
        ("stress", paths[-1], dt.date(2020, 1, 1)),
    }


def test_fields_and_lags_of_records(spark):
    rows = [
        ("sleep", "a", _day(5), {"calendarDate": "2026-01-03", "x": None}),
        ("sleep", "b", _day(7), {"calendarDate": "2026-01-08"}),
        ("sleep", "b", _day(7), {"calendarDate": "2026-02-30"}),
        ("stress", "c", _day(7), {}),
    ]
    records = spark.createDataFrame(rows, RECORDS)
    fields = {tuple(r) for r in exports.export_field_inventory(records).collect()}
    assert fields == {("sleep", "calendarDate", 3, _day(5), _day(7)), ("sleep", "x", 1, _day(5), _day(5))}
    assert {tuple(r) for r in exports.late_export_files(records).collect()} == {("sleep", 2, 1), ("sleep", -1, 1)}


def test_hourly_profile_averages_over_worn_days(spark):
    rows = [("p", t, _day(d), h, n) for t, d, h, n in [("t", 1, 9, 4), ("u", 1, 9, 2), ("t", 2, 9, 0), ("t", 2, 10, 3)]]
    got = wearables.hourly_wear_profile(spark.createDataFrame(rows, wearables.HOURLY_SCHEMA)).collect()
    assert {tuple(r) for r in got} == {("p", 9, 2, 3.0), ("p", 10, 2, 1.5)}


def test_kit_items_and_alignment_per_day(spark):
    cells = [("p", "gps", 1, "present"), ("p", "gps", 1, "missing"), ("p", "static", 1, "missing"), ("q", "gps", 1, "missing")]
    status = spark.createDataFrame([(p, s, _day(d), x) for p, s, d, x in cells], "participant_id string, sensor_type string, date date, status string")
    assert {tuple(r) for r in report.participant_day_coverage(status).collect()} == {("p", _day(1), 1, 2), ("q", _day(1), 0, 1)}
    calendar = spark.createDataFrame([("p", _day(d)) for d in (1, 2, 2, 3)], "participant_id string, date date")
    totals = spark.createDataFrame(
        [("p", _day(1), True), ("p", _day(3), False), ("p", None, True)], "participant_id string, date date, present boolean"
    )
    air = calendar.where(F.dayofmonth("date") == 2)
    got = {(r.date.day, r.static_present, r.wearable_present) for r in report.wearable_sensor_alignment(calendar, air, totals).collect()}
    assert got == {(1, False, True), (2, True, False), (3, False, False)}


def test_resent_summaries_and_their_sample_counts(spark):
    def version(name, samples, token="t"):
        return ("dailies", name, _day(5), {"userAccessToken": token, "calendarDate": "2026-01-04", wearables.SAMPLES_FIELD: samples})

    rows = [version("a", '{"0":60,"15":61}'), version("a", None), version("b", '{"0":60}'), version("b", "{}", "once")]
    got = wearables.export_resends(spark.createDataFrame(rows, RECORDS)).collect()
    assert [tuple(r) for r in got] == [("t", "2026-01-04", 3, 2, 2, 0)]


def test_batch_summary_averages_loan_shares(spark):
    sent, end = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 5)
    loans = [("b", f"p{i}", None, "static", unit, None, "air", sent, None, till) for i, (unit, till) in enumerate([("u", end), ("v", end), ("w", sent)])]
    schema = "batch_name string, participant_id string, email string, sensor_type string, device_id string, short_code string, family string, sent_at timestamp_ntz, returned_at timestamp_ntz, loan_end timestamp_ntz"
    files = [("air", "u", _day(1), 3), ("air", "u", _day(4), 1), ("air", "u", _day(5), 9), ("track", "v", _day(2), 1)]
    days = spark.createDataFrame(files, "family string, device_id string, file_date date, files bigint")
    got = coverage.batch_completeness_summary(spark.createDataFrame(loans, schema), days).collect()
    assert [tuple(r) for r in got] == [("b", "static", 3, 2, 0.25, 4)]
