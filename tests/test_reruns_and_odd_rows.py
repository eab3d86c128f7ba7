"""Reruns and crashes leave no stale rows, and no single odd record stops a job."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kitpulse.functions.dates import parse_day_first
from kitpulse.functions.exports import parse_records, sample_defect, sample_entries
from kitpulse.operators import exports, quality, report
from kitpulse.plans import morning_run, stores
from kitpulse.plans.study import Study
from kitpulse.session import work_dir
from kitpulse.sources.tables import StudyTables
from kitpulse.streaming import heart_rate


def _bag(df):
    return collections.Counter(str(r) for r in df.collect())


def test_rerun_after_withdrawn_inputs_equals_fresh_run(spark, small_dir):
    tables = StudyTables.load(spark, small_dir)
    day = dt.date(2026, 4, 6)
    less = tables.replace(
        export_files=tables.export_files.where(F.lit(False)),
        sensor_files=tables.sensor_files.where("file_path NOT LIKE '%/2026/02/%'"),
    )
    rerun, fresh = (morning_run.RunPaths(work_dir(spark, name)) for name in ("rerun", "fresh"))
    morning_run.morning_run(spark, tables, rerun, day)
    again = morning_run.morning_run(spark, less, rerun, day)
    assert _bag(again) == _bag(morning_run.morning_run(spark, less, fresh, day))
    assert stores.read_export_snapshots(spark, rerun.snapshots).count() == 0


def test_emptied_batch_leaves_the_key_list_store(spark, small_dir):
    rows = Study.load(spark, small_dir).keylist_with_batch
    store = work_dir(spark, "emptied-batch")
    batches = sorted(r[0] for r in rows.select("batch_name").distinct().collect())[:2]
    stores.refresh_keylist_batches(rows, store, batches)
    stores.refresh_keylist_batches(rows.where(F.col("batch_name") != batches[0]), store, batches)
    assert {r[0] for r in stores.read_keylist_store(spark, store).select("batch_name").collect()} == {batches[1]}


def test_stream_stopped_between_its_stores_catches_up(spark, small_dir, monkeypatch):
    study = Study.load(spark, small_dir)
    out = work_dir(spark, "stopped-stream")
    study.tables.export_files.write.parquet(f"{out}/landed/all")

    def start():
        stream = spark.readStream.schema(study.tables.export_files.schema).parquet(f"{out}/landed/*")
        paths = (f"{out}/instants", f"{out}/counts", f"{out}/checkpoint")
        heart_rate.streaming_hourly_hr_counts(stream, study.keylist, *paths).awaitTermination()

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(heart_rate, "overwrite_partitions", stop)
        with pytest.raises(Exception, match="stopped for the test"):
            start()
    start()
    assert _bag(heart_rate.read_hourly_counts(spark, f"{out}/counts")) == _bag(study.hourly_distinct)


def test_report_takes_any_number_of_dates_however_far(spark):
    schema = "participant_id string, email string, device_id string, short_code string, returned_at timestamp_ntz, total_files_present bigint, days_present bigint, sensor_type string, present_dates array<date>"
    lines = spark.createDataFrame([("1", None, "d", None, None, 1, 1, "s", [dt.date(1970, 1, 1)])], schema)
    many = lines.withColumn("present_dates", F.expr("transform(sequence(0, 3999), i -> date_from_unix_date(i * 3))"))
    far = lines.withColumns({"participant_id": F.lit("2"), "present_dates": F.expr("array(date_from_unix_date(20474000))")})
    both = many.unionByName(far)
    assert report.coverage_cell_status(both).groupBy("participant_id", "status").count().collect().__len__() == 4
    columns = report.coverage_overview_columns(both)
    assert columns.count() == 6 + 4001 and columns.where("column_name LIKE '+58%'").count() == 1
    wide = report.coverage_overview_wide(far)
    assert wide.columns[-1].startswith("+58") and wide.first()[-1] == "yes"


def test_long_chain_of_reused_units_is_one_cluster(spark):
    people = spark.range(130).select(F.format_string("%07d", "id").alias("participant_id"), F.lit(None).cast("string").alias("token"))
    units = spark.range(130).select(
        F.format_string("%07d", "id").alias("participant_id"), F.lit("air").alias("family"), F.explode(F.expr("array(string(id), string(id + 1))")).alias("device_id")
    )
    got = quality.shared_device_components(people, units).collect()
    assert len(got) == 130 and {(r.component_id, r["size"]) for r in got} == {("0000000", 130)}


# Made-up and deliberately damaged bodies.
@pytest.mark.parametrize(
    ("body", "records"),
    [
        ('\n\t[{"a":1}]\n', [{"a": "1"}]),
        ('[{"a":1}][]', None),
        ('[{"a":1}] junk', None),
        ('[{"a":"]["},{"b":1.50}]', [{"a": "]["}, {"b": "1.50"}]),
        ('{"a":1}[]', [{"a": "1"}]),
        ("[]", []),
        ("", []),
        ('[{"a":1},{"b"', None),
    ],
)
def test_bodies_with_text_around_the_array(spark, body, records):
    assert spark.createDataFrame([(body,)], "body string").select(parse_records("body").alias("r")).first().r == records


def test_odd_keys_tokens_and_dates(spark):
    row = spark.createDataFrame([('{"15":60,"015":61}', "22-01-2026\n")], "samples string, day string")
    got = row.select(sample_defect("samples").alias("defect"), sample_entries("samples").alias("entries"), parse_day_first("day").alias("day"))
    assert tuple(got.first()) == ("repeated_key", None, None)
    records = spark.createDataFrame([("dailies", None, {"a": "1"}), ("dailies", None, {"userAccessToken": "t"})], "export_type string, file_date date, fields map<string,string>")
    keylist = spark.createDataFrame([("k",)], "token string")
    assert [r.token for r in exports.orphan_export_tokens(records, keylist).collect()] == ["t"]


def test_delivery_lag_from_local_midnight(spark):
    def landed(day, hour):
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)

    def body(day):
        return '[{"userAccessToken":"t","calendarDate":"%s"},{"calendarDate":"2026-03-01"},{"userAccessToken":"t"}]' % day

    path = "/watch/2026-03-30/Dailies_1.json"
    rows = [
        (path, landed(28, 6), body("2026-03-27")),
        (path, landed(30, 5), body("2026-03-29")),
        (path, landed(31, 5), body("2026-03-29")),
        (path, landed(10, 0), body("2026-03-11")),
    ]
    files = spark.createDataFrame(rows, "file_path string, modified_at timestamp, body string")
    got = {str(r.calendar_date): r.delay_seconds for r in exports.export_delivery_lag(files).collect()}
    assert got == {"2026-03-27": 111600, "2026-03-29": 108000, "2026-03-11": -82800}
