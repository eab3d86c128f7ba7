"""Approximate jobs against exact answers, and results that must not depend on the session."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from kitpulse.functions.dates import parse_iso_date
from kitpulse.plans import jobs
from kitpulse.plans.study import Study


def _within(approx: int, exact: int, rel: float = 0.05) -> bool:
    if exact < 2:
        return approx == exact
    return abs(approx - exact) <= rel * exact


def test_approx_devices_per_day(spark, small_dir):
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_active_devices_per_day(spark, small_dir).collect()}
    exact = {(r["file_date"], r["family"]): r["devices"] for r in jobs.daily_fleet_activity(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    good = sum(_within(approx[k], exact[k]) for k in exact)
    assert good >= 0.95 * len(exact)


def test_approx_tokens_per_day(spark, small_dir):
    approx = {r[0]: r[1] for r in jobs.approx_daily_active_tokens(spark, small_dir).collect()}
    d = Study.load(spark, small_dir).dailies
    exact_df = (
        d.select(parse_iso_date(F.col("fields")["calendarDate"]).alias("c"), F.col("fields")["userAccessToken"].alias("t"))
        .where("c IS NOT NULL AND t IS NOT NULL")
        .groupBy("c")
        .agg(F.count_distinct("t").alias("n"))
    )
    exact = {r[0]: r[1] for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    assert sum(_within(approx[k], exact[k]) for k in exact) >= 0.95 * len(exact)


def test_approx_quantiles_rank_error(spark, small_dir):
    samples = Study.load(spark, small_dir).samples
    values = collections.defaultdict(dict)
    for r in samples.select("participant_id", "measured_at", "hr").collect():
        values[r[0]][r[1]] = max(values[r[0]].get(r[1], r[2]), r[2])
    quantiles = {r[0]: r for r in jobs.approx_hr_quantiles(spark, small_dir).collect()}
    assert quantiles.keys() == values.keys()
    for pid, by_instant in values.items():
        ordered = sorted(by_instant.values())
        n = len(ordered)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            got = quantiles[pid][col]
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (pid, col)


def _bag(df):
    return collections.Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_results_do_not_depend_on_partitions_or_session_zone(spark, small_dir):
    names = ["device_file_counts", "hourly_hr_counts_distinct", "heart_rate_samples", "coverage_overview_long"]
    prior = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        first = {n: _bag(getattr(jobs, n)(spark, small_dir)) for n in names}
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        second = {n: _bag(getattr(jobs, n)(spark, small_dir)) for n in names}
        assert first == second
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prior[0])
        spark.conf.set("spark.sql.session.timeZone", prior[1])


def test_daily_counts_sum_to_totals(spark, small_dir):
    daily = jobs.device_daily_file_counts(spark, small_dir)
    sums = daily.groupBy("participant_id", "sensor_type", "device_id", "returned_at").agg(
        F.sum("files").alias("files"), F.count_if(F.col("files") > 0).alias("days")
    )
    totals = jobs.device_file_counts(spark, small_dir).select(
        "participant_id", "sensor_type", "device_id", "returned_at", "total_files_present", "days_present"
    )
    assert _bag(sums) == _bag(totals)


def test_distinct_hourly_counts_sum_to_distinct_instants(spark, small_dir):
    s = Study.load(spark, small_dir)
    per_pair = s.hourly_distinct.groupBy("participant_id", "token").agg(F.sum("measurements").alias("n"))
    instants = s.samples.groupBy("participant_id", "token").agg(F.count_distinct("measured_at").alias("n"))
    assert _bag(per_pair) == _bag(instants)
