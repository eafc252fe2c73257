"""Jobs compared with their DuckDB reference SQL over the sf0.01 raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import os

import duckdb
import pytest

from feedstar.jobs.reference import reference_queries

JOB_MODULES = ["staging", "analytics", "audit", "landing", "streams"]
TABLES = ["feed_pages", "genre_lists", "language_lists", "landing_objects"]


def _job(name):
    for mod in JOB_MODULES:
        m = importlib.import_module(f"feedstar.jobs.{mod}")
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | decimal.Decimal):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = os.path.join(data_dir, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_job_matches_reference_sql(spark, duck, data_dir, name):
    sql = reference_queries()[name]
    spark_df = _job(name)(spark, os.path.join(data_dir, "sf0.01"))
    rel = duck.sql(sql)
    assert [c.lower() for c in rel.columns] == spark_df.columns
    want = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        assert _same(g, w), (g, w)


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.6g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort_key(row):
    return repr(tuple(_coarse(v) for v in row))


def _same(a, b):
    """Equal, with floats compared to a relative 1e-9 (summation order differs between engines)."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b
