"""Stored tables: partition replacement, idempotent reruns and text round trips."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import functions as F

from kitpulse.plans import stores
from kitpulse.plans.study import Study
from kitpulse.session import work_dir
from kitpulse.sources.tables import StudyTables
from kitpulse.sources.text import NULL_TOKENS, scan_csv_strings, write_csv


def _bag(df):
    return collections.Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_batch_refresh_replaces_only_its_batch_and_is_idempotent(spark, small_dir):
    study = Study.load(spark, small_dir)
    store = work_dir(spark, "test-keylist-store")
    batches = sorted(r[0] for r in study.tables.measurement_weeks.select("batch_name").collect())
    stores.refresh_keylist_batches(study.keylist_with_batch, store, batches)
    before = _bag(stores.read_keylist_store(spark, store))
    changed = study.keylist_with_batch.withColumn("email", F.lit("changed@example.org"))
    stores.refresh_keylist_batches(changed, store, [batches[0]])
    stores.refresh_keylist_batches(changed, store, [batches[0]])
    after = stores.read_keylist_store(spark, store)
    others = _bag(after.where(F.col("batch_name") != batches[0]))
    assert others == collections.Counter({k: v for k, v in before.items() if k[0] != batches[0]})
    first = after.where(F.col("batch_name") == batches[0])
    assert first.count() == study.keylist_with_batch.where(F.col("batch_name") == batches[0]).count()
    assert {r[0] for r in first.select("email").distinct().collect()} <= {"changed@example.org"}


def test_snapshot_rerun_replaces_the_day(spark, small_dir):
    study = Study.load(spark, small_dir)
    store = work_dir(spark, "test-snapshots")
    n = study.dailies.count()
    stores.write_export_snapshot(study.dailies, store, dt.date(2026, 4, 5))
    stores.write_export_snapshot(study.dailies, store, dt.date(2026, 4, 6))
    stores.write_export_snapshot(study.dailies, store, dt.date(2026, 4, 6))
    counts = {r[0]: r[1] for r in stores.read_export_snapshots(spark, store).groupBy("run_date").count().collect()}
    assert counts == {dt.date(2026, 4, 5): n, dt.date(2026, 4, 6): n}


def test_text_round_trip_keeps_blanks_quotes_and_zeros(spark):
    # Made-up texts with the separator, quotes, blanks and null spellings.
    rows = [("007", ' a;b "c" ', "nan", ""), ("010", "x", None, "N/A"), ("011", "  ", "None", "0")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    path = work_dir(spark, "test-csv")
    write_csv(df, path, sep=";")
    back = scan_csv_strings(spark, path, sep=";", columns=["a", "b", "c", "d"])

    def expect(v):
        return None if v is None or v in NULL_TOKENS else v

    assert _bag(back) == collections.Counter(tuple(expect(v) for v in r) for r in rows)


def test_batches_with_any_name_keep_their_folder(spark):
    store = work_dir(spark, "test-names")
    names = ["März 2026", "a/b=c%25", "x:y#?", "plain"]
    for i, name in enumerate(names):
        stores.overwrite_part(spark.range(i + 1), store, "batch_name", name)
    # Spark replaces the folders that were named here, rather than adding others.
    first = spark.range(9).withColumn("batch_name", F.lit(names[0]))
    stores.overwrite_partitions(first, store, "batch_name")
    found = spark.read.schema("id bigint, batch_name string").parquet(store).groupBy("batch_name").count()
    assert {r[0]: r[1] for r in found.collect()} == {names[0]: 9, names[1]: 2, names[2]: 3, names[3]: 4}


def test_large_tables_are_written_in_ordered_parts(spark):
    path = work_dir(spark, "test-parts")
    write_csv(spark.range(1000).repartitionByRange(4, "id").sortWithinPartitions("id"), path)
    parts = spark.read.option("header", "true").csv(path).groupBy(F.input_file_name().alias("file")).agg(F.min(F.col("id").cast("int")), F.max(F.col("id").cast("int")), F.count("id"))
    rows = sorted(tuple(r)[1:] for r in parts.orderBy("file").collect())
    assert len(rows) > 1 and sum(r[2] for r in rows) == 1000 and all(a[1] < b[0] for a, b in zip(rows, rows[1:]))


def test_keylist_merge_takes_latest_batch(spark, small_dir):
    study = Study.load(spark, small_dir)
    merged = stores.keylist_merge(spark, small_dir)
    assert merged.count() == merged.select("participant_id").distinct().count()
    latest = (
        study.keylist_with_batch.where(F.col("participant_id").isNotNull())
        .groupBy("participant_id")
        .agg(F.max("batch_name").alias("batch_name"))
    )
    assert _bag(merged.select("participant_id", "batch_name")) == _bag(latest)


def test_typed_dailies_store(spark, small_dir):
    typed = stores.dailies_typed(spark, small_dir)
    assert typed.count() == Study(StudyTables.load(spark, small_dir)).dailies.count()
    assert dict(typed.dtypes)["samples"] == "map<bigint,int>"


def test_morning_run_without_exports_keeps_wearable_lines(spark, small_dir):
    from kitpulse.operators.wearables import HOURLY_SCHEMA
    from kitpulse.plans import morning_run

    tables = StudyTables.load(spark, small_dir)
    empty = tables.replace(export_files=tables.export_files.where(F.lit(False)))
    paths = morning_run.RunPaths(work_dir(spark, "test-empty-run"))
    run_date = dt.date(2026, 4, 6)
    lines = morning_run.morning_run(spark, empty, paths, run_date)
    people = Study(tables).keylist.select("participant_id").distinct().count()
    assert lines.where("sensor_type = 'wearable'").count() == people
    hourly = morning_run.read_dated_csv(spark, paths.hourly_counts, HOURLY_SCHEMA, run_date)
    assert hourly.count() == people and hourly.where("token IS NOT NULL OR date IS NOT NULL").count() == 0
    span = spark.read.options(header="true", sep=";").csv(paths.span_overview)
    assert "days_with_data" in span.columns


def test_type_snapshots_one_partition_per_type_and_day(spark, small_dir):
    study = Study.load(spark, small_dir)
    store = work_dir(spark, "test-type-snapshots")
    stores.write_type_snapshots(study.all_records, store, dt.date(2026, 4, 5))
    stores.write_type_snapshots(study.all_records, store, dt.date(2026, 4, 6))
    stores.write_type_snapshots(study.all_records, store, dt.date(2026, 4, 6))
    back = stores.read_type_snapshots(spark, store)
    per_type = {r[0]: r[1] for r in study.all_records.groupBy("export_type").count().collect()}
    got = {(r[0], r[1]): r[2] for r in back.groupBy("run_date", "export_type").count().collect()}
    assert got == {(d, t): n for d in (dt.date(2026, 4, 5), dt.date(2026, 4, 6)) for t, n in per_type.items()}


def test_morning_run_with_all_types_stores_each_type(spark, small_dir):
    from kitpulse.plans import morning_run

    tables = StudyTables.load(spark, small_dir)
    paths = morning_run.RunPaths(work_dir(spark, "test-all-types-run"))
    lines = morning_run.morning_run(spark, tables, paths, dt.date(2026, 4, 6), all_types=True)
    assert _bag(lines) == _bag(Study(tables).lines)
    stored = stores.read_type_snapshots(spark, paths.all_types).select("export_type").distinct().count()
    assert stored == Study(tables).all_records.select("export_type").distinct().count()
