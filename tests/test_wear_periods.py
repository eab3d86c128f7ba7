"""Wear sessions, ranges to ask for again, the quarter-hour panel and data removal against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import json
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from kitpulse.operators import exports, wearables
from kitpulse.plans import jobs, removal
from kitpulse.plans.study import Study
from kitpulse.session import work_dir
from tests.fixtures import EXPORT_SCHEMA, LANDED, roster_row, tables

AMSTERDAM = ZoneInfo("Europe/Amsterdam")


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def root(request) -> str:
    return request.getfixturevalue(request.param)


def local(epoch: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch, AMSTERDAM).replace(tzinfo=None)


def test_sessions_equal_a_scan_of_sorted_instants(spark, root):
    samples = Study.load(spark, root).samples.select("participant_id", F.unix_seconds("measured_at").alias("t")).distinct().collect()
    people = collections.defaultdict(list)
    for r in samples:
        people[r.participant_id].append(r.t)
    want = set()
    for person, times in people.items():
        times.sort()
        starts = [0, *(i for i in range(1, len(times)) if times[i] - times[i - 1] > 3600), len(times)]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            want.add((person, times[a], times[b - 1], local(times[a]), b - a, times[b - 1] - times[a]))
    got = jobs.wear_sessions(spark, root).withColumns({c: F.unix_seconds(c) for c in ("started_at", "ended_at")}).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) and want


def test_an_hour_continues_a_session(spark):
    rows = [("p", 0), ("p", 3600), ("p", 7201), ("p", 7201), ("q", 5)]
    samples = spark.createDataFrame(rows, "participant_id string, t bigint").select("participant_id", F.timestamp_seconds("t").alias("measured_at"))
    got = wearables.wear_sessions(samples).select("participant_id", "samples", "worn_seconds").collect()
    assert sorted(map(tuple, got)) == [("p", 1, 0), ("p", 2, 3600), ("q", 1, 0)]


def test_missing_ranges_equal_a_scan_of_the_calendar(spark, root):
    study = Study.load(spark, root)
    batches = {w.batch_name: w for w in study.tables.measurement_weeks.collect()}
    tokens, expected = collections.defaultdict(set), collections.defaultdict(set)
    back = wearables.F.coalesce("returned_at", F.lit(None))
    people = jobs.linking.with_loan_interval(study.keylist_with_batch, study.tables.measurement_weeks).withColumn("back", back)
    for r in people.where("participant_id IS NOT NULL").collect():
        tokens[r.participant_id] |= {r.token} - {None}
        week = batches[r.batch_name]
        day, end = week.sending_date, r.back or week.report_as_of
        while dt.datetime.combine(day, dt.time()) < end:
            expected[r.participant_id].add(day)
            day += dt.timedelta(1)
    arrived = {
        (r.token, r.export_type, r.day)
        for r in study.all_records.where("contains(lower(file_name), export_type)")
        .select("export_type", F.col("fields")["userAccessToken"].alias("token"), F.col("fields")["calendarDate"].alias("day")).collect()
    }
    want = set()
    for person, days in expected.items():
        for kind in wearables.DAILY_TYPES if tokens[person] else ():
            missing = sorted(d for d in days if not any((t, kind, d.isoformat()) in arrived for t in tokens[person]))
            starts = [0, *(i for i in range(1, len(missing)) if (missing[i] - missing[i - 1]).days > 1), len(missing)] if missing else []
            want |= {(person, kind, missing[a], missing[b - 1], b - a) for a, b in zip(starts[:-1], starts[1:], strict=True)}
    got = jobs.export_backfill_ranges(spark, root).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) and want


def test_panel_equals_sums_and_means(spark, root):
    study = Study.load(spark, root)
    series = wearables.wearable_signal_series(exports.listed_records(study.tables.export_files, wearables.SIGNAL_TYPES), study.keylist)
    values, steps = collections.defaultdict(list), {}
    for r in series.select("participant_id", "signal", F.unix_seconds("measured_at").alias("t"), "value").collect():
        if r.signal != "stress" or r.value >= 0:
            values[r.participant_id, r.t - r.t % 900, r.signal].append(r.value)
    own = study.all_records.where("export_type = 'epoch' AND contains(lower(file_name), 'epoch')")
    for r in wearables.linked_records(own, study.keylist).collect():
        start, number = (r.fields.get(k, "") for k in ("startTimeInSeconds", "steps"))
        if start.lstrip("-").isdigit() and number.lstrip("-").isdigit():
            key = (r.participant_id, int(start), r.fields.get("activityType"))
            steps[key] = max(steps.get(key, -(10**9)), int(number))
    want = collections.defaultdict(dict)
    for (person, start, signal), found in values.items():
        want[person, start][signal] = sum(found) / len(found)
    for (person, start, _), number in steps.items():
        cell = want[person, start - start % 900]
        cell["steps"] = cell.get("steps", 0) + number
    got = jobs.wearable_epoch_panel(spark, root).withColumn("interval_start", F.unix_seconds("interval_start")).collect()
    assert len(got) == len(want) and want
    for r in got:
        cell = want[r.participant_id, r.interval_start]
        assert r.local_start == local(r.interval_start) and r.steps == cell.get("steps")
        for signal in wearables.SIGNALS:
            assert r[signal] == (pytest.approx(cell[signal]) if signal in cell else None)


def test_records_of_people_who_declined_are_removed(spark):
    # People, tokens and bodies are made up for the test.
    people = [roster_row("p1"), roster_row("p2", enrolled="Nee"), roster_row("p2", enrolled=None), roster_row("p3", enrolled="ja"), roster_row("p3", batch="b2")]
    accounts = [("r1", "t1"), ("r2", "t2 "), ("r3", "t3"), ("r4", "t1"), ("r5", " ")]
    study = tables(spark, people, accounts=accounts, pseudonyms=[("r1", "p1"), ("r2", "p2"), ("r3", "p3"), ("r4", "p2"), ("r5", "p2")])
    tokens = removal.tokens_to_remove(study.roster, study.wearable_accounts, study.pseudonym_keys)
    assert [r.token for r in tokens.collect()] == ["t2"]
    mixed = '[{"userAccessToken": "t2", "x": 1}, {"userAccessToken":"t1","x":6.590,"y":{"a":[1.0,null]},"z":null,"s":"a, 1.50 b"},\n {"userAccessToken": " t2"}]'
    bodies = {"mixed": mixed, "other": '[ {"userAccessToken": "t1"} ]', "broken": '[{"userAccessToken": "xt2x', "cut": '[{"userAcc', "all": '{"userAccessToken": "t2"}[]', "empty": ""}
    rows = [(f"/w/{name}", i, len(body), LANDED, body) for i, (name, body) in enumerate(bodies.items())]
    files = spark.createDataFrame([*rows, rows[0], rows[2]], EXPORT_SCHEMA)
    store = work_dir(spark, "test-removal")
    got = removal.remove_people(files, tokens, store).collect()
    assert sorted(map(tuple, got)) == [("/w/all", "cleaned", 1, 0), ("/w/broken", "manual", None, None), ("/w/mixed", "cleaned", 2, 1)]
    clean = spark.read.parquet(f"{store}/clean")
    left = {r.file_path[3:]: r.body for r in clean.collect()}
    assert clean.count() == 6 and left == {
        "mixed": '[{"userAccessToken":"t1","x":6.590,"y":{"a":[1.0,null]},"z":null,"s":"a, 1.50 b"}]',
        "other": bodies["other"], "cut": bodies["cut"], "all": "[]", "empty": "",
    }
    assert all(r.size_bytes == len(r.body) for r in clean.collect())
    assert [r.file_path for r in spark.read.parquet(f"{store}/manual").collect()] == ["/w/broken"] * 2
    assert removal.remove_people(clean, tokens, work_dir(spark, "test-removal-again")).count() == 0


def test_removal_accounts_for_every_record(spark, root):
    study = Study.load(spark, root).tables
    tokens = {r.token for r in removal.tokens_to_remove(study.roster, study.wearable_accounts, study.pseudonym_keys).collect()}
    want = set()
    for r in study.export_files.select("file_path", "body").distinct().collect():
        body = r.body.rstrip()
        try:
            records = json.loads(f"[{body[:-2]}]" if body.startswith("{") and body.endswith("[]") else body or "[]")
        except ValueError:
            records = None
        if not isinstance(records, list):
            if any(t in r.body for t in tokens):
                want.add((r.file_path, "manual", None, None, r.body))
        elif gone := sum((x.get("userAccessToken") or "").strip(" ") in tokens for x in records):
            want.add((r.file_path, "cleaned", gone, len(records) - gone, r.body))
    got = removal.nonparticipant_data_removal(spark, root).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(w[:4] for w in want)


def _heart_rates(spark, *records: tuple[str, int, str]):
    """Records made up for the test, of a token, a start and the samples, with a key list of two people for one token."""
    rows = [({"userAccessToken": t, "startTimeInSeconds": str(start), wearables.SAMPLES_FIELD: samples},) for t, start, samples in records]
    people = spark.createDataFrame([("p", "t"), ("q", "t"), ("p", "u"), ("r", "v")], "participant_id string, token string")
    return spark.createDataFrame(rows, "fields map<string,string>"), people


def test_instants_of_a_day_merge_across_resends(spark):
    first, resent = '{"0":60,"10":null,"20":61}', '{"20":61,"30":62,"86400":63}'
    records, people = _heart_rates(spark, ("t", 1000, first), ("t", 1000, first), ("t", 1000, resent), ("u", 1000, '{"0":9}'))
    days = wearables.instants_by_day(records, people)
    got = {(r.participant_id, r.token, r.day): sorted(r.epochs) for r in days.collect()}
    of_t = {(p, "t", d): at for p in "pq" for d, at in ((0, [1000, 1020, 1030]), (86400, [87400]))}
    assert got == of_t | {("p", "u", 0): [1000]} and days.count() == 5
    sessions = wearables.joined_sessions(wearables.instants_by_day(records, people, ("participant_id",)))
    assert sorted(tuple(r)[4:] for r in sessions.where("participant_id = 'p'").collect()) == [(1, 0), (3, 30)]


def test_a_session_goes_on_past_midnight_utc(spark):
    samples = spark.createDataFrame([("p", t) for t in (86000, 86399, 86400, 89000, 99000)], "participant_id string, t bigint")
    got = wearables.wear_sessions(samples.select("participant_id", F.timestamp_seconds("t").alias("measured_at")))
    assert sorted(tuple(r)[4:] for r in got.collect()) == [(1, 0), (4, 3000)]


def test_hours_are_counted_within_each_record(spark):
    # 25 October 2026 has its hour 2 twice in Amsterdam: from 00:00 and from 01:00 UTC.
    start = int(dt.datetime(2026, 10, 24, 21, 59, tzinfo=dt.UTC).timestamp())
    samples = '{"0":60,"60":61,"7260":62,"10860":63,"10861":null}'
    records, people = _heart_rates(spark, ("v", start, samples), ("v", start, samples))
    hours = wearables.record_hours(records, people)
    got = [(r.date.isoformat(), {h: n for h, n in enumerate(r.hours) if n}, len(r.hours)) for r in hours.collect()]
    assert sorted(got, key=str) == [("2026-10-24", {23: 1}, 24)] * 2 + [("2026-10-25", {0: 1, 2: 2}, 24)] * 2
    counts = wearables.hourly_counts(hours, people)
    assert counts.where("measurements > 0").count() == 3 and counts.where("date IS NULL").count() == 2
