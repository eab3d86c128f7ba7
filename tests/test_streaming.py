"""Incremental jobs: two runs with a restart give the batch result."""

from __future__ import annotations

import collections

from pyspark.sql import Window
from pyspark.sql import functions as F

from kitpulse.functions.exports import fields_key
from kitpulse.plans.study import Study
from kitpulse.session import work_dir
from kitpulse.streaming import exports as stream_exports
from kitpulse.streaming import heart_rate as stream_hr
from kitpulse.streaming import sensors as stream_sensors


def _land(df, folder, parts):
    """Write the rows as landing batches by landing time, one folder per batch."""
    ordered = df.withColumn("_slot", F.ntile(parts).over(Window.orderBy("modified_at", "file_path")))
    out = []
    for i in range(1, parts + 1):
        path = f"{folder}/all/batch_{i:03d}"
        ordered.where(F.col("_slot") == i).drop("_slot").write.parquet(path)
        out.append(path)
    return out


def _two_runs(spark, df, start):
    base = work_dir(spark, "test-landing")
    batches = _land(df, base, 4)
    for chunk in (batches[:2], batches[2:]):
        for b in chunk:
            spark.read.parquet(b).write.parquet(b.replace("/all/", "/landed/"))
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/landed/batch_*")
        start(stream).awaitTermination()


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_export_ingestion_equals_batch(spark, small_dir):
    study = Study.load(spark, small_dir)
    files = study.tables.export_files
    out = work_dir(spark, "test-ingest")
    # Replaying a copy of the table's rows later must add nothing.
    landed = files.unionByName(files.limit(20).withColumn("modified_at", F.col("modified_at") + F.expr("INTERVAL 400 DAYS")))
    _two_runs(spark, landed, lambda s: stream_exports.ingest_exports_incremental(s, f"{out}/t", f"{out}/u", f"{out}/c"))
    got = stream_exports.read_consolidated(spark, f"{out}/t").withColumn("k", F.to_json(fields_key("fields"))).drop("fields")
    want = study.all_records.withColumn("k", F.to_json(fields_key("fields"))).drop("fields")
    assert _bag(got) == _bag(want)


def test_sensor_inventory_and_counts_equal_batch(spark, small_dir):
    study = Study.load(spark, small_dir)
    out = work_dir(spark, "test-sensors")
    _two_runs(
        spark,
        study.tables.sensor_files,
        lambda s: stream_sensors.sensor_inventory_incremental(s, f"{out}/inv", f"{out}/c", counts_table=f"{out}/n"),
    )
    inv = stream_sensors.read_inventory(spark, f"{out}/inv")
    assert _bag(inv.drop("first_seen")) == _bag(study.inventory)
    first = study.tables.sensor_files.groupBy("file_path").agg(F.min("modified_at").alias("first_seen"))
    assert _bag(inv.select("file_path", "first_seen")) == _bag(first.join(study.inventory.select("file_path"), "file_path"))
    counts = stream_sensors.read_day_counts(spark, f"{out}/n")
    assert _bag(counts) == _bag(study.day_files.select("family", "device_id", "file_date", "files"))


def test_hourly_counts_stream_equals_batch(spark, small_dir):
    study = Study.load(spark, small_dir)
    out = work_dir(spark, "test-hr")
    _two_runs(
        spark,
        study.tables.export_files,
        lambda s: stream_hr.streaming_hourly_hr_counts(s, study.keylist, f"{out}/i", f"{out}/n", f"{out}/c"),
    )
    assert _bag(stream_hr.read_hourly_counts(spark, f"{out}/n")) == _bag(study.hourly_distinct)


def test_an_upsert_shuffles_paths_once(spark):
    listing = spark.createDataFrame(
        [("/AIR UNITS/2026/01/05/1_352000008000020.txt", t) for t in (7, 5)] + [("/AIR UNITS/2026/01/05/none.txt", 1)], "file_path string, t bigint"
    ).select("file_path", F.timestamp_seconds("t").alias("modified_at"))
    known = stream_sensors.batch_inventory(listing.where("t = 7"))
    merged = stream_sensors.upsert_inventory(stream_sensors.batch_inventory(listing), known)
    assert [(r.device_id, r.first_seen.timestamp()) for r in merged.collect()] == [("352000008000020", 5.0)]
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1
