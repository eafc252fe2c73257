"""Helpers shared by the job entry points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedstar.operators import incremental
from feedstar.plans import build, models
from feedstar.session import scratch_dir
from feedstar.sources import tables


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_raw(spark, folder, name)


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_raw(spark, folder, tables.RAW_FEED)


def entries(spark: SparkSession, folder: str) -> DataFrame:
    """Latest feed entries (reloads resolved), the input of most analyses.

    The table that the daily run keeps is read, unless pages were loaded since; then the raw feed is resolved.
    """
    raw_feed, kept = feed(spark, folder), build.Warehouse(folder)
    version = tables.current_version(spark, kept.path("latest_entries"))
    if version:
        newest = incremental.mark_value(raw_feed)
        if version["mark"] == (newest and newest.isoformat(sep=" ")):
            return kept.read(spark, "latest_entries")
    return models.latest_feed_entries(raw_feed)


def fresh_warehouse(spark: SparkSession, name: str) -> build.Warehouse:
    return build.Warehouse(scratch_dir(spark, name))


def built_warehouse(spark: SparkSession, folder: str, name: str) -> build.Warehouse:
    """A fresh warehouse with every model built from the raw tables."""
    wh = fresh_warehouse(spark, name)
    build.star_schema_build(spark, feed(spark, folder), raw(spark, folder, tables.RAW_GENRES),
                            raw(spark, folder, tables.RAW_LANGUAGES), wh)
    return wh
