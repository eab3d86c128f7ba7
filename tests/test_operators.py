"""Operators on hand-written study tables."""

from __future__ import annotations

import collections
import datetime as dt
import json

from pyspark.sql import functions as F

from kitpulse.operators import coverage, exports, linking, quality, wearables
from kitpulse.plans.study import Study
from tests.fixtures import EXPORT_SCHEMA, roster_row, tables


def test_keylist_links_tokens_and_trackers(spark):
    roster = [
        roster_row("001", gps="QR1"),
        roster_row("001", gps="QR1"),
        roster_row("002"),
        roster_row("003", enrolled="Nee", gps="QR1"),
        roster_row("004", gps="QR9"),
        roster_row("007", enrolled="ja"),
        roster_row("008", enrolled="Ja "),
    ]
    t = tables(
        spark,
        roster,
        accounts=[("r1", "tok-1"), ("r2", "tok-2")],
        pseudonyms=[("r1", "001"), ("r2", "002")],
        trackers=[("QR1", "360000000000001")],
    )
    rows = Study(t).keylist.select("participant_id", "package_sent", "token", "qr_code", "gps_imei").collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [
        ("001", "2026-01-22", "tok-1", "QR1", "360000000000001"),
        ("002", "2026-01-22", "tok-2", None, None),
        ("004", "2026-01-22", None, None, None),
    ]


def _coverage_tables(spark):
    roster = [
        roster_row("001", email="a@example.org", returned="2026-01-24", static="350000000000001"),
        roster_row("002", email="b@example.org", static="350000000000002"),
        roster_row("004", returned="2026-01-25", static="350000000000004"),
        roster_row("005", email="e@example.org", returned="2026-01-23", static="350000000000002"),
        roster_row("006", email="f@example.org", static="350000000000006"),
    ]
    paths = [
        "/s/AIR UNITS/2026/01/21/350000000000001.txt",
        "/s/AIR UNITS/2026/01/22/350000000000001.txt",
        "/s/AIR UNITS/2026/01/22/retry/350000000000001.txt",
        "/s/AIR UNITS/2026/01/24/350000000000001.txt",
        "/s/AIR UNITS/2026/01/23/350000000000002.txt",
        "/s/AIR UNITS/2026/01/26/350000000000002.txt",
        "/s/AIR UNITS/2026/01/26/350000000000002.txt",
        "/s/AIR UNITS/2026/01/23/350000000000004.txt",
        "/s/AIR UNITS/misc/350000000000006.txt",
        "/s/AIR UNITS/2026/01/23/notes.txt",
        "/s/AIR UNITS/2026/01/23/350000000000999.txt",
        "/s/TRACK UNITS/2026/01/23/350000000000004.txt",
    ]
    return tables(spark, roster, sensor_paths=paths)


def test_device_file_counts_loan_rules(spark):
    s = Study(_coverage_tables(spark))
    got = {
        r["participant_id"]: (r["total_files_present"], r["days_present"])
        for r in coverage.device_file_counts(s.assignments, s.day_files).collect()
    }
    # Sending day counts, a date-only return day does not, an open loan's report day counts,
    # a null email keeps the row, a shared unit is counted per person, a wrong family never counts.
    assert got == {"001": (2, 1), "002": (2, 2), "004": (1, 1), "005": (0, 0), "006": (0, 0)}


def test_presence_calendar_and_silence_agree(spark):
    s = Study(_coverage_tables(spark))
    presence = coverage.device_presence_days(s.assignments, s.day_files)
    assert sorted((r["participant_id"], r["date"].day, r["files"]) for r in presence.collect()) == [
        ("001", 22, 2),
        ("002", 23, 1),
        ("002", 26, 1),
        ("004", 23, 1),
    ]
    silent = {r["participant_id"] for r in coverage.silent_devices(s.assignments, s.day_files).collect()}
    assert silent == {"005", "006"}
    daily = coverage.device_daily_file_counts(s.assignments, s.day_files)
    sums = {r["participant_id"]: r["f"] for r in daily.groupBy("participant_id").agg(F.sum("files").alias("f")).collect()}
    counts = {r["participant_id"]: r["total_files_present"] for r in coverage.device_file_counts(s.assignments, s.day_files).collect()}
    assert sums == counts
    days = {r["participant_id"]: r["loan_days"] for r in coverage.participant_completeness(s.assignments, s.day_files).collect()}
    assert days == {"001": 2, "002": 5, "004": 3, "005": 1, "006": 5}


def test_gap_runs_match_brute_force(spark):
    s = Study(_coverage_tables(spark))
    daily = coverage.device_daily_file_counts(s.assignments, s.day_files)
    got = {
        r["participant_id"]: (r["empty_days"], r["longest_gap"], r["gap_start"])
        for r in coverage.device_gap_runs(s.assignments, s.day_files).collect()
    }
    per = collections.defaultdict(list)
    for r in daily.collect():
        per[r["participant_id"]].append((r["date"], r["files"]))
    expected = {}
    for pid, days in per.items():
        days.sort()
        best, start, run, run_start = 0, None, 0, None
        for d, f in days:
            if f == 0:
                run, run_start = run + 1, run_start if run else d
                if run > best:
                    best, start = run, run_start
            else:
                run = 0
        expected[pid] = (sum(1 for _, f in days if f == 0), best, start)
    assert got == expected


def test_loan_conflicts_pairs_once(spark):
    roster = [
        roster_row("001", returned="2026-01-25", static="350000000000001"),
        roster_row("002", returned="2026-01-24", static="350000000000001"),
        roster_row("003", static="350000000000001", batch="b2"),
        roster_row("004", static="350000000000009"),
    ]
    weeks = [
        ("b1", dt.date(2026, 1, 22), dt.date(2026, 1, 22), dt.datetime(2026, 1, 26, 7, 0)),
        ("b2", dt.date(2026, 1, 25), dt.date(2026, 1, 25), dt.datetime(2026, 1, 30, 7, 0)),
    ]
    s = Study(tables(spark, roster, weeks=weeks))
    got = sorted(tuple(r) for r in quality.device_loan_conflicts(s.assignments).collect())
    assert got == [
        ("350000000000001", "air", "001", "002", dt.datetime(2026, 1, 22), dt.datetime(2026, 1, 24)),
    ]


def test_shared_components_match_union_find(spark):
    roster = [
        roster_row("001", static="350000000000001"),
        roster_row("002", static="350000000000001", dynamic="350000000000002"),
        roster_row("003", dynamic="350000000000002"),
        roster_row("004", static="350000000000004"),
        roster_row("005", static="350000000000005"),
        roster_row("006"),
    ]
    t = tables(
        spark,
        roster,
        accounts=[("r4", "tok-a"), ("r5", "tok-a")],
        pseudonyms=[("r4", "004"), ("r5", "005")],
    )
    s = Study(t)
    got = {r["participant_id"]: (r["component_id"], r["size"]) for r in quality.shared_device_components(s.keylist, s.assignments).collect()}
    assert got == {
        "001": ("001", 3),
        "002": ("001", 3),
        "003": ("001", 3),
        "004": ("004", 2),
        "005": ("004", 2),
    }


def _export(path, records, raw=None):
    body = raw if raw is not None else json.dumps(records, separators=(",", ":"))
    return (path, 1, len(body), dt.datetime(2026, 1, 23, tzinfo=dt.timezone.utc), body)


def test_export_selection_and_dedupe(spark):
    rec = {"userAccessToken": "tok-1", "calendarDate": "2026-01-22", "summaryId": "s1"}
    rows = [
        _export("/in/2026-01-22/Dailies_1.json", [rec, rec]),
        _export("/in/2026-01-22/Dailies_1.json", [rec, rec]),
        _export("/in/2026-01-23/dailies_2.json", [rec]),
        _export("/in/2026-01-21/dailies.json", [rec]),
        _export("/in/processed/dailies_2026-01-23.csv", [], raw="a;b"),
        _export("/in/extra_export/2026-01-23/dailies.json", [rec]),
        _export("/in/2026-01-23/sleep.json", [rec]),
        _export("/in/dailies.json", [rec]),
        _export("/in/2026-01-24/Dailies_3.json", [], raw='{"a":1}{"a":2}[]'),
    ]
    files = spark.createDataFrame(rows, EXPORT_SCHEMA)
    since = dt.date(2026, 1, 22)
    got = sorted((r["file_name"], r["file_date"].day) for r in exports.consolidate_daily_exports(files, since).collect())
    assert got == [("Dailies_1.json", 22), ("dailies_2.json", 23)]
    bad = [r["file_path"] for r in exports.unparseable_exports(files, ("dailies",), since).collect()]
    assert bad == ["/in/2026-01-24/Dailies_3.json"]
    raw = exports.export_records_raw(files, ("dailies",), since)
    assert sorted((r["file_path"], r["record_no"]) for r in raw.collect()) == [
        ("/in/2026-01-22/Dailies_1.json", 0),
        ("/in/2026-01-22/Dailies_1.json", 1),
        ("/in/2026-01-23/dailies_2.json", 0),
    ]


def test_two_type_words_give_both_types(spark):
    rows = [_export("/in/2026-01-22/epoch_backfill/Dailies_1.json", [{"a": "1"}])]
    files = spark.createDataFrame(rows, EXPORT_SCHEMA)
    got = sorted(r["export_type"] for r in exports.consolidate_exports(files).collect())
    assert got == ["dailies", "epoch"]


def _hr_tables(spark):
    first = {"userAccessToken": "tok-1", "calendarDate": "2026-01-22", "startTimeInSeconds": 1769036400,
             "timeOffsetHeartRateSamples": {"15": 60, "30": 61, "3600": 70}}
    resend = dict(first, timeOffsetHeartRateSamples={"15": 60, "30": 61, "3600": 70, "3615": 72, "86400": 65})
    rows = [_export("/in/2026-01-22/Dailies_1.json", [first]), _export("/in/2026-01-23/Dailies_1.json", [resend])]
    return tables(
        spark,
        [roster_row("001"), roster_row("002")],
        export_rows=rows,
        accounts=[("r1", "tok-1")],
        pseudonyms=[("r1", "001")],
    )


def test_hourly_counts_per_record_and_distinct(spark):
    s = Study(_hr_tables(spark), since=dt.date(2026, 1, 5))
    per_record = [tuple(r) for r in s.hourly.where("measurements > 0 OR participant_id = '002'").collect()]
    assert sorted(per_record, key=str) == sorted(
        [
            ("001", "tok-1", dt.date(2026, 1, 22), 0, 2),
            ("001", "tok-1", dt.date(2026, 1, 22), 1, 1),
            ("001", "tok-1", dt.date(2026, 1, 22), 1, 2),
            ("001", "tok-1", dt.date(2026, 1, 23), 0, 1),
            ("002", None, None, None, None),
        ],
        key=str,
    )
    # Equal counts of the two records collapse: hour 1 keeps two rows, the other 23 hours one.
    assert s.hourly.where("participant_id = '001'").count() == 25 + 24
    distinct = {(r["date"].day, r["hour"]): r["measurements"] for r in s.hourly_distinct.collect()}
    assert len(distinct) == 48 and distinct[(22, 0)] == 2 and distinct[(22, 1)] == 2 and distinct[(23, 0)] == 1
    assert sum(distinct.values()) == 5


def test_wearable_presence_and_span(spark):
    s = Study(_hr_tables(spark), since=dt.date(2026, 1, 5))
    presence = {r["participant_id"]: (r["total_files_present"], r["days_present"]) for r in s.wearable_presence.collect()}
    assert presence == {"001": (1, 2), "002": (0, 0)}
    span = [tuple(r) for r in wearables.wear_span_overview(s.dailies, s.keylist).collect()]
    assert span == [("001", "tok-1", 1, "2026-01-22", "2026-01-22")]


def test_roster_validation_problems(spark):
    roster = [
        ("001", "b1", "Ja", "N", None, "31-02-2026", "2026-01-01", "12345", None, "350000000000001", None, "QR9"),
        ("002", "b9", "Ja", "N", "x@example.org", "22-01-2026", None, None, None, None, None, None),
    ]
    t = tables(spark, roster)
    got = sorted((r["participant_id"], r["problem"]) for r in quality.roster_validation(t.roster, t.tracker_keys, t.measurement_weeks).collect())
    assert got == [
        ("001", "bad_imei"),
        ("001", "bad_sent"),
        ("001", "no_email"),
        ("001", "unknown_qr"),
        ("002", "unknown_batch"),
    ]


def test_assignments_drop_absent_units_and_keep_blanks(spark):
    roster = [roster_row("001", static="nan", dynamic="", gps=None), roster_row("002", static=" 350000000000001")]
    s = Study(tables(spark, roster))
    got = [(r["participant_id"], r["device_id"]) for r in s.assignments.collect()]
    assert got == [("002", " 350000000000001")]
    assert linking.ROLES[0].sensor_type == "static"


def test_followup_list_flags_silent_and_watchless(spark):
    from kitpulse.operators import report

    s = Study(_coverage_tables(spark))
    comp = coverage.participant_completeness(s.assignments, s.day_files)
    rows = {r["participant_id"]: r for r in report.participant_followup_list(comp, s.keylist, s.wearable_presence).collect()}
    assert rows["005"]["silent_units"] == 1 and rows["005"]["needs_call"]
    assert rows["001"]["silent_units"] == 0 and rows["001"]["low_share_units"] == 0
    # Nobody in these tables has a watch with data, so everyone needs a call.
    assert all(r["wearable_days"] == 0 and r["needs_call"] for r in rows.values())
