"""The command line: a daily run over a landing folder, twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedstar import cli
from feedstar.sources import landing, tables


def test_daily_run_from_the_command_line(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    listing = tables.read_raw(spark, folder, "landing_objects")
    land = os.path.join(workdir, "landing")
    landing.write_files(listing.select(F.col("object_key").alias("key"), F.col("body").alias("text")), land)
    store = os.path.join(workdir, "lake")
    cli.main(["daily-run", "--landing", land, "--store", store, "--base", folder, "--run-ts", "2025-01-29 06:00:00"])
    loaded = spark.read.parquet(os.path.join(store, "raw", "feed_pages")).count()
    with pytest.raises(SystemExit) as stopped:  # the feed holds more locales than the checks accept
        cli.main(["daily-run", "--landing", land, "--store", store, "--base", folder, "--run-ts", "2025-01-30 06:00:00",
                  "--fail-on-checks"])
    assert stopped.value.code == 1
    assert spark.read.parquet(os.path.join(store, "raw", "feed_pages")).count() == loaded > 0
    reports = spark.read.parquet(os.path.join(store, "models", "quality_report"))
    assert reports.groupBy("run_id").count().collect() and reports.count() == 54


def test_job_command_writes_parquet(spark, data_dir, workdir):
    out = os.path.join(workdir, "out")
    cli.main(["job", "daily_genre_counts", "--raw", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).columns == ["file_ranking_date", "file_locale", "genre_id", "n_entries", "n_movies"]
