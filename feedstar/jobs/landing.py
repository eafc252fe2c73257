"""Entry points for the landing bucket and the raw loads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedstar.jobs.common import feed, raw
from feedstar.plans import build, ingest, models, publish, retract
from feedstar.plans import load_history as history
from feedstar.session import scratch_dir
from feedstar.sources import landing, tables


def listing(spark: SparkSession, folder: str) -> DataFrame:
    """The landing listing table."""
    return raw(spark, folder, tables.LANDING)


def path_pattern_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed objects routed to raw tables by whole-key patterns."""
    return landing.path_pattern_scan(listing(spark, folder))


def document_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed .json object: the type of its single document and its root items."""
    return landing.document_scan(listing(spark, folder))


def malformed_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed .json objects that are not exactly one JSON document, with the problem."""
    return landing.malformed_files(listing(spark, folder))


def reference_landing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup objects with their parsed name and date and the key the loads look for."""
    return landing.reference_landing_keys(listing(spark, folder))


def load_once(spark: SparkSession, folder: str) -> DataFrame:
    """Matching landed objects still to load, new or changed."""
    return landing.load_once(listing(spark, folder), {name: raw(spark, folder, name) for name in ingest.RAW_TABLES})


def _store(spark: SparkSession, folder: str, name: str) -> ingest.RawStore:
    return ingest.RawStore(scratch_dir(spark, name), base=folder)


def _load_one(spark: SparkSession, folder: str, name: str, run_ts: str) -> DataFrame:
    store = _store(spark, folder, f"load_{name}")
    ingest.run_loads(spark, listing(spark, folder), store, run_ts, [name])
    return ingest.loaded_rows(spark, store, name, run_ts)


def load_feed_pages(spark: SparkSession, folder: str, run_ts: str = ingest.DEFAULT_RUN_TS) -> DataFrame:
    """Load landed feed pages into a raw table based on the given one; returns the rows loaded."""
    return _load_one(spark, folder, "feed_pages", run_ts)


def load_genre_lists(spark: SparkSession, folder: str, run_ts: str = ingest.DEFAULT_RUN_TS) -> DataFrame:
    """Load landed genre lists; returns the rows loaded."""
    return _load_one(spark, folder, "genre_lists", run_ts)


def load_language_lists(spark: SparkSession, folder: str, run_ts: str = ingest.DEFAULT_RUN_TS) -> DataFrame:
    """Load landed language lists; returns the rows loaded."""
    return _load_one(spark, folder, "language_lists", run_ts)


def load_run_report(spark: SparkSession, folder: str, run_ts: str = ingest.DEFAULT_RUN_TS) -> DataFrame:
    """Run the three loads once; returns matched, skipped, rejected and loaded per table."""
    store = _store(spark, folder, "load_run")
    return ingest.run_loads(spark, listing(spark, folder), store, run_ts)


def load_history(spark: SparkSession, folder: str, run_ts: str = ingest.DEFAULT_RUN_TS) -> DataFrame:
    """Run the three loads; returns every file content ever loaded or rejected, with its first and last time."""
    store = _store(spark, folder, "load_history")
    ingest.run_loads(spark, listing(spark, folder), store, run_ts)
    return history.read(spark, store)


def latest_entries_refresh(spark: SparkSession, folder: str, run_ts: str = ingest.DEFAULT_RUN_TS) -> DataFrame:
    """Load landed feed pages and refresh the stored latest entries; returns all entries of the ranking dates touched."""
    store = _store(spark, folder, "latest_entries")
    wh = store.kept_entries()
    build.build_latest_entries(spark, store.read(spark, "feed_pages"), wh)
    ingest.run_loads(spark, listing(spark, folder), store, run_ts, ["feed_pages"])
    touched = build.build_latest_entries(spark, store.read(spark, "feed_pages"), wh)
    return build.entries_of(wh.read(spark, "latest_entries"), touched).select(*models.LATEST_ENTRY_COLUMNS)


def retract_load(spark: SparkSession, folder: str, from_ts: str = "2024-12-09 00:00:00", to_ts: str = "2024-12-16 00:00:00") -> DataFrame:
    """Build all tables in a fresh store, then undo the loads of [from_ts, to_ts); returns rows removed, added and left per table."""
    store = ingest.RawStore(scratch_dir(spark, "retract"))
    wh = build.Warehouse(os.path.join(store.root, "models"))
    ingest.adopt(spark, store, folder)
    build.star_schema_build(spark, *[store.read(spark, name) for name in ingest.RAW_TABLES], wh)
    return retract.retract_load(spark, store, wh, from_ts, to_ts)


def daily_run(spark: SparkSession, folder: str, run_ts: str = ingest.DEFAULT_RUN_TS) -> DataFrame:
    """Load, build and check in a fresh store; returns the check report."""
    root = scratch_dir(spark, "daily")
    store = ingest.RawStore(root, base=folder)
    wh = build.Warehouse(os.path.join(root, "models"))
    return ingest.daily_run(spark, listing(spark, folder), store, wh, run_ts)


def landing_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write each feed key's latest loaded document to ``target`` (a fresh folder by default)."""
    target = target or scratch_dir(spark, "landing_export")
    return publish.export_latest_documents(feed(spark, folder), target)


def dated_publish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Copy one-folder-deep landed files to dated keys under ``target`` (a fresh folder by default)."""
    target = target or scratch_dir(spark, "dated_publish")
    return publish.publish_dated(listing(spark, folder), target)
