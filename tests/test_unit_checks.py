"""Silence alerts, change points, retention and repair suggestions against plain Python. Odd IMEIs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from kitpulse.operators import coverage, inventory, repairs, silence
from kitpulse.plans import jobs
from kitpulse.plans.study import Study
from kitpulse.plans.versions import read_version, versions, write_version
from kitpulse.session import work_dir
from kitpulse.streaming.silence import raise_alerts, watch_for_silence
from tests.fixtures import SENSOR_SCHEMA, roster_row, tables

AMSTERDAM = ZoneInfo("Europe/Amsterdam")


@pytest.fixture(scope="module")
def studies(spark, small_dir, odd_dir):
    """Assignments, dated unit days and the sensor listing of two small studies."""
    found = []
    for root in (small_dir, odd_dir):
        study = Study.load(spark, root)
        found.append((root, study.assignments.checkpoint(), study.day_files.checkpoint(), study.tables.sensor_files))
    return found


def _midnight(day):
    return dt.datetime.combine(day, dt.time())


def slow_alerts(loans, files, quiet=dt.timedelta(hours=48)):
    signs = {}
    for unit, landed in files:
        signs.setdefault(unit, []).append(landed.astimezone(AMSTERDAM).replace(tzinfo=None))
    out = set()
    for a in loans:
        if not (a.sent_at and a.loan_end and a.loan_end > a.sent_at):
            continue
        heard = sorted(s for s in signs.get((a.family, a.device_id), []) if a.sent_at <= s < a.loan_end)
        points = [a.sent_at, *heard, a.loan_end]
        for since, until in itertools.pairwise(points):
            if until - since >= quiet:
                resumed = until if until != a.loan_end else None
                out.add((a.participant_id, a.sensor_type, a.device_id, a.loan_end, since, since + quiet, resumed))
    return out


def test_alerts_equal_a_scan_of_all_signs(spark, studies):
    for _, assignments, _, sensor_files in studies:
        paths = inventory.inventory_detail(sensor_files).select("family", "device_id", "first_seen").checkpoint()
        files = [((r.family, r.device_id), dt.datetime.fromtimestamp(r.us / 1e6, dt.UTC)) for r in paths.select("*", F.unix_micros("first_seen").alias("us")).collect()]
        got = silence.silence_alerts(assignments, silence.sign_days(paths)).collect()
        assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == slow_alerts(assignments.collect(), files)


def test_alert_stream_survives_any_batching_and_restarts(spark):
    unit, other = "351000000000001", "351000000000002"
    study = tables(spark, [roster_row("p1", static=unit), roster_row("p2", static=other)], weeks=[
        ("b1", dt.date(2026, 1, 10), dt.date(2026, 1, 10), dt.datetime(2026, 1, 26, 7)),
    ])
    assignments = Study(study).assignments.checkpoint()

    def listing(*landings):
        return spark.createDataFrame([(f"/s/AIR UNITS/2026/01/{day:02d}/{u}.txt", 1, 1, dt.datetime(2026, 1, at, 12, tzinfo=dt.UTC)) for u, day, at in landings], SENSOR_SCHEMA)

    # The file of the 12th is listed again on the 20th, and one of the 11th arrives in the last batch.
    waves = [listing((unit, 12, 12)), listing((unit, 12, 20), (unit, 21, 21)), listing((unit, 11, 11))]
    store = work_dir(spark, "test-silence")
    seen = []
    for i, wave in enumerate(waves):
        wave.coalesce(1).write.parquet(f"{store}/landed/{i}")
        stream = spark.readStream.schema(wave.schema).parquet(f"{store}/landed/*")
        watch_for_silence(stream, assignments, f"{store}/alerts", f"{store}/checkpoint").awaitTermination()
        alerts = read_version(spark, f"{store}/alerts/alerts", "participant_id string, silent_since timestamp_ntz, resumed_at timestamp_ntz").collect()
        seen.append(sorted((r.participant_id, r.silent_since.day, r.resumed_at and r.resumed_at.day) for r in alerts))
    assert seen == [[("p1", 10, 12), ("p2", 10, None)], [("p1", 10, 12), ("p1", 12, 21), ("p2", 10, None)], [("p1", 12, 21), ("p2", 10, None)]]
    final = raise_alerts(spark, assignments, f"{store}/alerts")
    assert sorted((r.participant_id, r.silent_since.day) for r in final.collect()) == [("p1", 12), ("p1", 21), ("p2", 10)]


def test_change_points_equal_a_search_of_all_splits(studies):
    falls = 0
    for _, assignments, day_files, _ in studies:
        loans = {}
        for r in coverage.loan_day_files(assignments, day_files).collect():
            loans.setdefault(tuple(r[k] for k in coverage.ASSIGNMENT_KEY), []).append((r.date, r.files))
        want = []
        for loan, days in loans.items():
            days.sort()
            counts = [Decimal(files) for _, files in days]

            def deviation(part):
                return sum((x - sum(part) / len(part)) ** 2 for x in part)

            if len(set(counts)) > 1:
                at = min(range(1, len(counts)), key=lambda k: (round(deviation(counts[:k]) + deviation(counts[k:]), 12), k))
                before, after = sum(counts[:at]) / at, sum(counts[at:]) / (len(counts) - at)
                if after < before:
                    strength = 1 - (deviation(counts[:at]) + deviation(counts[at:])) / deviation(counts)
                    key = dict(zip(coverage.ASSIGNMENT_KEY, loan, strict=True))
                    want.append(([str(key[k]) for k in coverage.LINE_KEY], str(days[at][0]), *map(float, (before, after, strength))))
        got = coverage.delivery_change_points(assignments, day_files).collect()
        assert len(got) == len(want)
        for r, (line, *numbers) in zip(sorted(got, key=lambda r: (list(map(str, r[:5])), r[5])), sorted(want), strict=True):
            assert list(map(str, r[:5])) == [*line, numbers[0]] and list(r[5:]) == pytest.approx(numbers[1:])
        falls += len(want)
    assert falls


def test_retention_lies_near_exact_numbers(spark, studies):
    for _, _, day_files, sensor_files in studies:
        weeks = {}
        for r in day_files.collect():
            weeks.setdefault((r.family, r.file_date - dt.timedelta(r.file_date.weekday())), set()).add(r.device_id)
        want = {
            (family, a, b): (len(x & y), len(x - y), len(y - x))
            for (family, a), x in weeks.items()
            for (other, b), y in weeks.items()
            if family == other and a < b
        }
        got = {tuple(r[:3]): tuple(r[3:]) for r in inventory.unit_retention(sensor_files).collect()}
        assert got == want and want


def slow_slip(text, unit):
    text = text.strip()
    if text == unit:
        return "blank"
    if re.fullmatch(r"\d{15}", text) and sum(a != b for a, b in zip(text, unit, strict=True)) == 1:
        return "digit"
    if found := re.fullmatch(r"(\d+)(?:\.(\d*))?[eE]\+?(\d{1,2})", text):
        last = Decimal(10) ** (int(found[3]) - len(found[2] or ""))
        if last <= 10**14 and abs(Decimal(text) - int(unit)) <= last / 2:
            return "rounded"
    return None


def slow_repairs(loans, unit_days):
    def held(a, day):
        return a.sent_at is not None and a.loan_end is not None and a.sent_at <= _midnight(day) < a.loan_end

    claimed = {(r.family, r.device_id, r.file_date) for a in loans for r in unit_days if (a.family, a.device_id) == (r.family, r.device_id) and held(a, r.file_date)}
    free = [r for r in unit_days if (r.family, r.device_id, r.file_date) not in claimed]
    found = {}
    for a in loans:
        if any((a.family, a.device_id) == (r.family, r.device_id) and held(a, r.file_date) for r in unit_days):
            continue
        for r in free:
            if r.family == a.family and held(a, r.file_date) and (slip := slow_slip(a.device_id, r.device_id)):
                found.setdefault((a.participant_id, a.sensor_type, a.device_id, r.device_id, slip), {})[r.file_date] = r.files
    return {key: sum(days.values()) for key, days in found.items()}


def test_repairs_equal_a_comparison_with_all_units(spark, studies):
    listed = ["351000000000011 ", "351000000000021", "3.51000000000E+14", "3.510000000000115e14", "3.5100000000001150E+14", "351000000000011", "nothing", "35100000000001", "3.5E+14", "351000000000030"]
    units = ["351000000000011", "351000000000012", "351000000000500", "351000000000501", "351000000000031", "350999999999500"]
    people = [roster_row(f"p{i}", static=text) for i, text in enumerate(listed[:-1])] + [roster_row("p9", static=listed[-1]), roster_row("p9", static=listed[-1], returned="24-01-2026")]
    paths = [f"/s/AIR UNITS/2026/01/{day}/{unit}.txt" for unit in units[1:] for day in (22, 23, 25)] + [f"/s/AIR UNITS/2026/01/21/{units[0]}.txt", f"/s/AIR UNITS/2026/01/27/{units[0]}.txt"]
    study = Study(tables(spark, people, sensor_paths=paths))
    made = [("", study.assignments, study.day_files, None)]
    for _, assignments, day_files, _ in [*made, *studies]:
        want = slow_repairs(assignments.collect(), day_files.collect())
        got = repairs.key_repair_suggestions(assignments, day_files).collect()
        assert {tuple(r[:5]): r[5] for r in got} == want and len(got) == len(want)
        assert want or assignments is not made[0][1]


def test_a_stopped_writer_leaves_the_old_version(spark):
    store = work_dir(spark, "test-versions")
    write_version(spark.range(3), store)
    # A version without its marker, as a stop between writing and switching leaves it.
    spark.range(9).write.parquet(f"{store}/versions/000000002-stopped")
    assert read_version(spark, store, "id bigint").count() == 3
    write_version(read_version(spark, store, "id bigint").where("id > 0"), store)
    assert read_version(spark, store, "id bigint").count() == 2
    assert read_version(spark, store, "id bigint", versions(spark, store)[0]).count() == 3


def test_jobs_run_over_a_study_folder(spark, small_dir):
    assert jobs.delivery_change_points(spark, small_dir).columns[4:] == ["change_date", "mean_before", "mean_after", "strength"]
    assert jobs.key_repair_suggestions(spark, small_dir).columns[-2:] == ["slip", "unclaimed_files"]
