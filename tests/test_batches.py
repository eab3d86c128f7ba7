"""Batch monitoring, the history of past reports, and merging key lists, on made-up study rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kitpulse.plans import batches, stores
from kitpulse.session import read_if_exists, work_dir
from kitpulse.sources.text import scan_csv_strings, scan_csv_typed
from kitpulse.streaming.common import touched_rows
from tests.fixtures import SENSOR_SCHEMA, roster_row, tables

UTC = dt.timezone.utc
UNIT = "351000000000001"
WEEKS = [
    ("b1", dt.date(2026, 1, 22), dt.date(2026, 1, 22), dt.datetime(2026, 1, 26, 7)),
    ("b2", dt.date(2026, 1, 24), dt.date(2026, 1, 25), dt.datetime(2026, 1, 27, 7)),
    ("b3", dt.date(2026, 1, 24), dt.date(2026, 1, 25), dt.datetime(2026, 1, 27, 7)),
]


def _start(day):
    return int(dt.datetime(2026, 1, day, 12, tzinfo=UTC).timestamp())


@pytest.fixture(scope="module")
def study(spark):
    """One person in two batches; files land before, at and after report moments (07:00 is 06:00 UTC)."""
    people = [roster_row("p1", static=UNIT), roster_row("p1", static=UNIT, batch="b2"), roster_row("p2", batch="b2")]
    exports = [
        (f"/watch/2026-01-{day}/Dailies_{day}.json", day, 1, dt.datetime(2026, 1, day, 9, tzinfo=UTC), json.dumps(body))
        for day, body in [
            (24, [{"userAccessToken": "t1", "startTimeInSeconds": _start(23), "timeOffsetHeartRateSamples": {"0": 60, "15": 61}}]),
            (25, [{"userAccessToken": "t1", "startTimeInSeconds": _start(24), "timeOffsetHeartRateSamples": {"0": 60, "86400": None}}]),
        ]
    ]
    made = tables(spark, people, export_rows=exports, accounts=[("r1", "t1")], pseudonyms=[("r1", "p1")], weeks=WEEKS)
    landed = [
        (23, dt.datetime(2026, 1, 24, 6, tzinfo=UTC)),
        (24, dt.datetime(2026, 1, 25, 6, 0, 0, 1, tzinfo=UTC)),
        (25, dt.datetime(2026, 1, 25, 20, tzinfo=UTC)),
    ]
    rows = [(f"/s/AIR UNITS/2026/01/{day}/{UNIT}.txt", day, 5, at) for day, at in landed]
    rows += [(rows[0][0], 99, 5, dt.datetime(2026, 2, 1, tzinfo=UTC))]
    return made.replace(sensor_files=spark.createDataFrame(rows, SENSOR_SCHEMA))


def _lines(df):
    return {(r.batch_name, r.participant_id, r.sensor_type): (r.total_files_present, [d.day for d in r.present_dates]) for r in df.collect()}


def test_each_batch_has_its_own_people_and_exports(spark, study):
    out = work_dir(spark, "test-batches")
    got = _lines(batches.monitor_batches(spark, study, out))
    assert got == {
        ("b1", "p1", "static"): (3, [23, 24, 25]),
        ("b1", "p1", "wearable"): (1, [23, 24]),
        ("b2", "p1", "static"): (2, [24, 25]),
        ("b2", "p1", "wearable"): (1, [24]),
        ("b2", "p2", "wearable"): (0, []),
    }
    assert scan_csv_strings(spark, f"{out}/keylist/b2").count() == 2 and scan_csv_strings(spark, f"{out}/report/b1").count() == 2
    gone = study.replace(roster=study.roster.where("batch_name <> 'b2'"))
    left = _lines(batches.monitor_batches(spark, gone, out, ["b2"]))
    assert left == {k: v for k, v in got.items() if k[0] == "b1"}


def test_past_reports_show_what_had_landed(spark, study):
    out = work_dir(spark, "test-history")
    rows = batches.store_report_history(spark, study, out).collect()

    def line(batch, person, kind):
        found = [r for r in rows if (r.batch_name, r.participant_id, r.sensor_type) == (batch, person, kind)]
        return {r.morning.day: (r.total_files_present, r.days_present, r.last_date and r.last_date.day) for r in found}

    none = (0, 0, None)
    assert line("b1", "p1", "static") == {23: none, 24: (1, 1, 23), 25: (1, 1, 23), 26: (3, 3, 25)}
    assert line("b1", "p1", "wearable") == {23: none, 24: none, 25: (1, 1, 23), 26: (1, 2, 24)}
    assert line("b2", "p1", "static") == {25: none, 26: (2, 2, 25), 27: (2, 2, 25)}
    assert line("b2", "p1", "wearable") == {25: none, 26: (1, 1, 24), 27: (1, 1, 24)}
    assert line("b2", "p2", "wearable") == dict.fromkeys((25, 26, 27), none)
    empty = study.replace(roster=study.roster.where("false"))
    left = batches.store_report_history(spark, empty, out, [dt.date(2026, 1, 26)]).collect()
    assert sorted(map(str, left)) == sorted(str(r) for r in rows if r.morning.day != 26)


def test_merging_updates_and_adds_people(spark):
    def rows(*people):
        full = [(b, p, None, back, None, None, gps, token) for b, p, back, token, gps in people]
        return spark.createDataFrame(full, "batch_name string, participant_id string, email string, package_returned string, imei_static string, imei_dynamic string, gps_imei string, token string")

    store = work_dir(spark, "test-participants")
    stores.upsert_participants(spark, store, rows(("b1", "p1", None, "t9", "g"), ("b1", "p2", "01-02-2026", "t2", "g"), ("b1", None, None, "t", "g")))
    later = rows(
        ("b2", "p1", "02-02-2026", "t1", "g"), ("b3", "p1", None, "t0", "g"), ("b3", "p1", "01-01-2026", "t5", "g2"),
        ("b3", "p1", "01-01-2026", "t5", "g1"), ("b3", "p1", "01-01-2026", "t6", None), ("b2", "p3", "x", None, None), ("b2", "p3", None, "t", "g"),
    )
    got = stores.upsert_participants(spark, store, later).collect()
    assert sorted((r.participant_id, r.batch_name, r.token, r.gps_imei) for r in got) == [
        ("p1", "b3", "t5", "g1"), ("p2", "b1", "t2", "g"), ("p3", "b2", None, None),
    ]


def test_typed_text_takes_whole_numbers_with_a_point(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x\n4.0,1.5\n4.5,b\n-7,2\nmany,\n")
    got = scan_csv_typed(spark, str(tmp_path / "a.csv"), {"n": "int", "x": "double"}).collect()
    assert [tuple(r) for r in got] == [(4, 1.5), (None, None), (-7, 2.0), (None, None)]


def test_a_micro_batch_reads_only_its_partitions(spark):
    path = work_dir(spark, "test-pruning")
    days = spark.range(4).select("id", F.when(F.col("id") > 0, F.date_add(F.lit(dt.date(2026, 1, 1)), F.col("id").cast("int"))).alias("day"))
    days.write.partitionBy("day").parquet(path)
    stored = read_if_exists(spark, path, "id bigint, day date")
    found = touched_rows(stored, days.where("id IN (0, 2)"), "day")
    assert sorted(r.id for r in found.collect()) == [0, 2] and len(found.inputFiles()) >= 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "2026-01-03" in plan
