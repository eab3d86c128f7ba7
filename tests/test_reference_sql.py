"""Jobs against their reference SQL, run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb
import pytest

from kitpulse.plans import jobs
from kitpulse.plans.reference_sql import REFERENCE_SQL
from kitpulse.sources.tables import TABLE_NAMES


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    for table in TABLE_NAMES:
        duck.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    df = getattr(jobs, name)(spark, root)
    result = duck.execute(REFERENCE_SQL[name])
    assert df.columns == [d[0] for d in result.description]
    assert _bag(df.collect()) == _bag(result.fetchall())
