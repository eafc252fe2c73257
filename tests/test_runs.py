"""Whole runs over the smallest scale: reruns change nothing."""

from __future__ import annotations

import os

from feedstar.plans import build, ingest
from feedstar.sources import tables


def test_star_schema_rerun_reports_the_same_counts(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    raws = [tables.read_raw(spark, folder, n) for n in ("feed_pages", "genre_lists", "language_lists")]
    wh = build.Warehouse(workdir)
    first = sorted(build.star_schema_build(spark, *raws, wh).collect())
    fact_before = sorted(wh.read(spark, "fact_movies_genres").collect(), key=str)
    second = sorted(build.star_schema_build(spark, *raws, wh).collect())
    assert first == second
    assert sorted(wh.read(spark, "fact_movies_genres").collect(), key=str) == fact_before
    assert dict(first)["stg_movies"] == wh.read(spark, "stg_movies").count() > 0


def test_daily_run_twice_appends_nothing_the_second_time(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    listing = tables.read_raw(spark, folder, "landing_objects")
    store = ingest.RawStore(workdir, base=folder)
    wh = build.Warehouse(os.path.join(workdir, "models"))
    first = sorted(tuple(r) for r in ingest.daily_run(spark, listing, store, wh, "2025-01-29 06:00:00").collect())
    raw_rows = store.read(spark, "feed_pages").count()
    stg_rows = wh.read(spark, "stg_movies").count()
    second = sorted(tuple(r) for r in ingest.daily_run(spark, listing, store, wh, "2025-01-30 06:00:00").collect())
    assert len(first) == 27 and first == second
    assert store.read(spark, "feed_pages").count() == raw_rows
    assert wh.read(spark, "stg_movies").count() == stg_rows
