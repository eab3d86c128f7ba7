"""Column functions on hand-written values."""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import functions as F

from kitpulse.functions import dates, paths
from kitpulse.functions import exports as X


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_folder_date_and_device_from_sensor_paths(spark):
    rows = [
        ("air/2026/01/22/350000000000001.txt", dt.date(2026, 1, 22), "350000000000001"),
        ("air/2026/01/22/retry/350000000000001.txt", dt.date(2026, 1, 22), "350000000000001"),
        ("air/2026/02/30/350000000000001.txt", None, "350000000000001"),
        ("air/misc/350000000000006.txt", None, "350000000000006"),
        ("air/2026/03/350000000000006.txt", None, "350000000000006"),
        ("air/2026/01/23/notes.txt", dt.date(2026, 1, 23), None),
        ("air/2026/01/23/350000000000001.TXT", dt.date(2026, 1, 23), None),
        ("air/2026/01/23/20260123101500359990000000007.txt", dt.date(2026, 1, 23), "359990000000007"),
        ("air/2026/01/23/101500_359990000000007.txt", dt.date(2026, 1, 23), "359990000000007"),
        ("air/2026/01/23/README", dt.date(2026, 1, 23), None),
    ]
    df = spark.createDataFrame([(p,) for p, _, _ in rows], "p string").select(
        "p", paths.folder_date_from_path("p").alias("d"), paths.device_id_from_path("p").alias("i")
    )
    got = {r["p"]: (r["d"], r["i"]) for r in df.collect()}
    assert got == {p: (d, i) for p, d, i in rows}


def test_family_and_base_name(spark):
    df = spark.createDataFrame(
        [("/s/AIR UNITS/2026/01/01/a.txt",), ("/s/TRACK UNITS/x/b.txt",), ("/s/other/c.txt",)], "p string"
    )
    got = df.select(paths.sensor_family("p").alias("f"), paths.base_name("p").alias("b")).collect()
    assert [(r["f"], r["b"]) for r in got] == [("air", "a.txt"), ("track", "b.txt"), (None, "c.txt")]


def test_first_valid_iso_date_in_export_path(spark):
    cases = {
        "/in/2026-01-22/Dailies_1.json": dt.date(2026, 1, 22),
        "/in/2026-02-30/x/2026-03-01/Dailies_1.json": dt.date(2026, 3, 1),
        "/in/dailies.json": None,
        "/in/processed/dailies_2026-01-23.csv": dt.date(2026, 1, 23),
    }
    for path, expected in cases.items():
        assert _one(spark, paths.first_iso_date("v"), path) == expected, path


def test_parse_day_first(spark):
    cases = {
        "2026-01-02": dt.datetime(2026, 1, 2),
        "02-01-2026": dt.datetime(2026, 1, 2),
        "3/1/2026 9:05": dt.datetime(2026, 1, 3, 9, 5),
        "22-1-2026 9:05:00": dt.datetime(2026, 1, 22, 9, 5),
        "22-01-2026 10:15": dt.datetime(2026, 1, 22, 10, 15),
        "31-02-2026": None,
        "22-01-2026 24:00": None,
        " 22-01-2026": None,
        "22-01/2026": None,
        "pending": None,
        "2026-1-2": None,
        None: None,
    }
    for text, expected in cases.items():
        assert _one(spark, dates.parse_day_first("v"), text) == expected, text


def test_epoch_to_local_across_clock_changes(spark):
    # Spring: 2026-03-29 00:00 local; autumn: 2026-10-25 00:00 local.
    rows = [(1774738800 + 7199,), (1774738800 + 7200,), (1792879200 + 7200,), (1792879200 + 10800,)]
    df = spark.createDataFrame(rows, "e long").select(dates.epoch_to_local("e").alias("t"))
    got = [r["t"] for r in df.collect()]
    assert got == [
        dt.datetime(2026, 3, 29, 1, 59, 59),
        dt.datetime(2026, 3, 29, 3, 0, 0),
        dt.datetime(2026, 10, 25, 2, 0, 0),
        dt.datetime(2026, 10, 25, 2, 0, 0),
    ]


def test_epochs_of_an_array_are_localised_as_single_ones(spark):
    spring, autumn = 1774746000, 1792890000
    arrays = [[spring - 3601, spring - 1], [spring - 1, spring, spring + 7200], [autumn - 1, autumn], [spring - 9, autumn + 9], [spring, autumn - 1], [7], [], None]
    local = dates.epochs_to_local_seconds("e")
    rows = spark.createDataFrame([(a,) for a in arrays], "e array<bigint>").select("e", local.alias("local")).collect()
    zone = zoneinfo.ZoneInfo("Europe/Amsterdam")
    for r in rows:
        ahead = [dt.datetime.fromtimestamp(e, zone).utcoffset().total_seconds() for e in r["e"] or []]
        assert r["local"] == (None if r["e"] is None else [e + a for e, a in zip(r["e"], ahead, strict=True)])


def test_epoch_to_local_ignores_session_zone(spark):
    prior = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Europe/Amsterdam"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(_one(spark, dates.epoch_to_local("v"), 1769036400, "v long"))
        assert results == [dt.datetime(2026, 1, 22, 0, 0)] * 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)


def test_export_bodies_parse_repair_and_fail(spark):
    cases = [
        ('[{"a":1},{"a":2}]', 2, X.KIND_ARRAY),
        ('{"a":1},{"a":2}[]', 2, X.KIND_REPAIRED),
        ('{"a":1},{"a":2}[]\n', 2, X.KIND_REPAIRED),
        ('{"a":1}[]', 1, X.KIND_REPAIRED),
        ("[]", 0, X.KIND_EMPTY),
        ("", 0, X.KIND_EMPTY),
        ('{"a":1}{"a":2}[]', None, X.KIND_FAILED),
        ('[{"a":1},{"a"', None, X.KIND_FAILED),
        ('{"a":1}', None, X.KIND_FAILED),
    ]
    df = spark.createDataFrame([(b,) for b, _, _ in cases], "b string").withColumn("r", X.parse_records("b"))
    got = {r["b"]: (None if r["r"] is None else len(r["r"]), r["k"]) for r in df.withColumn("k", X.body_kind("b", "r")).collect()}
    assert got == {b: (n, k) for b, n, k in cases}


def test_fields_keep_numbers_as_written_and_nested_json_compact(spark):
    body = '[\n {"s": "a \\"q\\" 1,2", "n": 6.590, "e": 1e5, "z": null, "m": {"15": 60, "30": 61.50}, "l": [1, 2.0]}\n]'
    fields = _one(spark, X.parse_records("v"), body)[0]
    assert fields == {"s": 'a "q" 1,2', "n": "6.590", "e": "1e5", "m": '{"15":60,"30":61.50}', "l": "[1,2.0]"}


def test_only_numbers_that_the_reader_would_change_are_marked(spark):
    # Made up for the test: escapes, signs and leading zeros around whole and broken numbers.
    text = '[{"a":12,"b":"x\\\\\\" 5.0","c":-7,"d":6.50,"e":[0,-0,007,1e5,12345678901234567890]}]'
    marked = _one(spark, X.protect_numbers("v"), text).replace("\ue000", "#")
    assert marked == '[{"a":12,"b":"x\\\\\\" 5.0","c":-7,"d":"#6.50","e":[0,"#-0","#007","#1e5","#12345678901234567890"]}]'
    long = "y\\n5.0" * 50_000
    fields = _one(spark, X.parse_records("v"), '[{"s":"' + long + '","l":[' + "1.0,2," * 50_000 + "3]}]")[0]
    assert fields == {"s": long.replace("\\n", "\n"), "l": "[" + "1.0,2," * 50_000 + "3]"}


def test_sample_defects(spark):
    cases = {
        '{"15":60,"30":null}': None,
        "{}": None,
        '{"15":60,"15":61}': "repeated_key",
        '{"x":1}': "bad_key",
        "[1]": "not_object",
        "abc": "not_object",
        '{"15": 60': "not_object",
        None: None,
    }
    for text, expected in cases.items():
        assert _one(spark, X.sample_defect("v"), text) == expected, text


def test_sample_entries_typed(spark):
    got = _one(spark, X.sample_entries("v"), '{"15":60,"30":null}')
    assert got == {15: 60, 30: None}
    assert _one(spark, X.sample_entries("v"), '{"15":60,"15":61}') is None


def test_epoch_to_utc_date(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 5, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(dates.epoch_to_utc_date("t").alias("d")).first()["d"] == dt.date(2026, 1, 5)


def test_no_python_udf_in_column_functions(spark):
    df = spark.createDataFrame([("[]",)], "b string").select(X.parse_records("b"), X.sample_defect(F.lit("{}")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_chosen_fields_equal_those_of_whole_records(spark):
    # Bodies made up for the test: numbers that a JSON reader changes, refuses or keeps, the known damage, and no JSON.
    numbers = ["6.590", "49.2", "1e5", "2.5E-7", "-0", "007", "0.0001", "12345678.5", "12345678901234567890", "-1.25", "0"]
    bodies = [f'[{{"a":{n},"b":{{"1":{n},"2":[{n}, "x {n}"]}},"c":"{n}"}}]' for n in numbers]
    bodies += ['{"a":1.50},{"b":null}[]', "[]", "", "[1]", '[{"a":1}] x', "no", '[{"a":null,"d":2}]']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = df.select("body", X.parse_records("body").alias("whole"), X.parse_records("body", ("a", "b")).alias("chosen")).collect()
    for r in rows:
        want = None if r.whole is None else [(m.get("a"), m.get("b")) for m in r.whole]
        assert (None if r.chosen is None else [tuple(x) for x in r.chosen]) == want, r.body
    for r, n in zip(rows, numbers, strict=False):
        assert r.whole == [{"a": n, "b": f'{{"1":{n},"2":[{n},"x {n}"]}}', "c": n}]
