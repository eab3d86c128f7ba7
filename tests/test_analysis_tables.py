"""Tables handed to researchers, on small rows. All people, codes, tokens and bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from kitpulse.operators import coverage, exports, wearables
from kitpulse.plans import jobs
from kitpulse.plans.study import Study
from tests.fixtures import LANDED, roster_row, tables

LATER = LANDED + dt.timedelta(days=1)


def _watch_tables(spark, files):
    rows = [(f"/watch/2026-01-27/{name}", i, 1, landed, json.dumps(body)) for i, (name, landed, body) in enumerate(files)]
    return tables(
        spark, [roster_row("p1"), roster_row("p2")], export_rows=rows,
        accounts=[("r1", "t1"), ("r2", "t2"), ("r3", "t1")], pseudonyms=[("r1", "p1"), ("r2", "p1"), ("r3", "p2")],
    )


def test_day_table_takes_the_fullest_version(spark):
    def day(token="t1", date="2026-01-26", **fields):
        return {"userAccessToken": token, "calendarDate": date, **fields}

    study = Study(_watch_tables(spark, [
        ("Dailies_1.json", LATER, [day(durationInSeconds=100, steps=900), day(date="2026-02-30", steps=1)]),
        ("Dailies_2.json", LANDED, [day("t2", durationInSeconds=200, steps=5, distanceInMeters=1.5), day("x", steps=1)]),
        ("Dailies_3.json", LANDED, [day("t2", durationInSeconds=200, steps="many", distanceInMeters=0.5, restingHeartRateInBeatsPerMinute=50)]),
        ("Sleep_1.json", LANDED, [day(durationInSeconds=10), day(date="2026-01-25")]),
        ("UserMetrics_1.json", LANDED, [day(vo2Max=40.5), day(vo2Max=39)]),
        ("bodycomposition.json", LANDED, [day(weightInGrams=70000.5)]),
    ]))
    got = wearables.wearable_day_table(exports.listed_records(study.tables.export_files, wearables.DAY_TYPES), study.keylist)
    rows = {(r[0], str(r[1])): tuple(r[2:]) for r in got.collect()}
    assert rows == {
        ("p1", "2026-01-26"): (5, 1.5, None, 50, 10, 39.0, None),
        ("p1", "2026-01-25"): (None,) * 7,
        ("p2", "2026-01-26"): (900, None, None, None, 10, 39.0, None),
        ("p2", "2026-01-25"): (None,) * 7,
    }


def test_day_table_takes_the_last_record_of_each_file_that_landed_together(spark):
    def day(**fields):
        return {"userAccessToken": "t2", "calendarDate": "2026-01-26", "durationInSeconds": 9, **fields}

    study = Study(_watch_tables(spark, [
        ("Dailies_1.json", LANDED, [day(steps=5000, distanceInMeters=9.5), day(steps=100)]),
        ("Dailies_2.json", LANDED, [day(steps=900, distanceInMeters=5.5)]),
    ]))
    got = wearables.wearable_day_table(exports.listed_records(study.tables.export_files, wearables.DAY_TYPES), study.keylist)
    assert [(r.steps, r.distance_meters) for r in got.collect()] == [(900, 5.5)]


def test_signal_series_merges_resends(spark):
    def record(start, field, samples):
        return {"userAccessToken": "t2", "startTimeInSeconds": start, field: samples}

    study = Study(_watch_tables(spark, [
        ("Dailies_1.json", LANDED, [record(0, wearables.SAMPLES_FIELD, {"0": 60, "15": None, "30": 61})]),
        ("Dailies_2.json", LANDED, [record(15, wearables.SAMPLES_FIELD, {"15": 64}), record("soon", wearables.SAMPLES_FIELD, {"0": 1})]),
        ("Stress_1.json", LANDED, [record(0, "timeOffsetStressLevelValues", {"0": -2}), record(0, "timeOffsetStressLevelValues", {"x": 1})]),
        ("PulseOx_1.json", LANDED, [record(0, "timeOffsetSpo2Values", {})]),
        ("Respiration_1.json", LANDED, [record(0, "timeOffsetEpochToBreaths", {"0": 14.25})]),
    ]))
    records = exports.listed_records(study.tables.export_files, wearables.SIGNAL_TYPES)
    got = wearables.wearable_signal_series(records, study.keylist).selectExpr(
        "participant_id", "signal", "unix_seconds(measured_at)", "string(local_time)", "value"
    )
    assert sorted(map(tuple, got.collect())) == [
        ("p1", "heart_rate", 0, "1970-01-01 01:00:00", 60.0),
        ("p1", "heart_rate", 30, "1970-01-01 01:00:30", 64.0),
        ("p1", "respiration", 0, "1970-01-01 01:00:00", 14.25),
        ("p1", "stress", 0, "1970-01-01 01:00:00", -2.0),
    ]
    assert [(r.signal, r.defect) for r in wearables.signal_sample_defects(records).collect()] == [("stress", "bad_key")]


def test_heart_rate_series_has_the_daily_sample_counts(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        series = jobs.wearable_signal_series(spark, root).where("signal = 'heart_rate'")
        counted = series.groupBy("participant_id", series.local_time.cast("date")).count()
        stats = jobs.heart_rate_daily_stats(spark, root).select("participant_id", "date", "samples")
        assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, stats.collect()))


def test_manifest_equals_files_matched_one_by_one(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        study = Study.load(spark, root)
        listing = {}
        for r in study.tables.sensor_files.join(study.inventory, "file_path").collect():
            listing.setdefault(r.file_path, []).append(r)
        loans = study.assignments.collect()
        want = {}
        for path, rows in listing.items():
            r = max(rows, key=lambda r: (r.modified_at, r.size_bytes))
            at = r.file_date and dt.datetime.combine(r.file_date, dt.time())
            holders = {
                (a.participant_id, a.sensor_type)
                for a in loans
                if at and (a.device_id, a.family) == (r.device_id, r.family) and a.sent_at and a.loan_end and a.sent_at <= at < a.loan_end
            }
            people = {p for p, _ in holders}
            want |= {(p, role, path): (r.device_id, r.file_date, r.size_bytes, len(people) > 1) for p, role in holders}
        rows = coverage.participant_file_manifest(study.assignments, study.tables.sensor_files).collect()
        assert want and len(rows) == len(want) and {tuple(r[:3]): tuple(r[3:]) for r in rows} == want
