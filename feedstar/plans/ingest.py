"""Loading landed files into raw tables, and the daily run.

Raw tables live in a :class:`RawStore`: optional read-only base tables
(e.g. history loaded by an earlier system) plus an append folder per table
that loads write to. A load run classifies every matching landed object
once, checkpoints that classification, appends the objects to load in one
job commit per table, writes rejected objects to a quarantine table and
reports the counts. One run time is shared by all three loads.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.plans import build, load_history, quality
from feedstar.sources import landing, tables

RAW_TABLES = ["feed_pages", "genre_lists", "language_lists"]
DEFAULT_RUN_TS = "2025-01-29 06:00:00"


@dataclass(frozen=True)
class RawStore:
    """Raw tables: ``base`` folder of read-only Parquet tables plus appended loads under ``root``.

    Appended loads are partitioned by ``load_date`` (the day of their load
    time), so cursors on load time prune whole days of the raw history.
    """

    root: str
    base: str | None = None

    def appended_path(self, name: str) -> str:
        return os.path.join(self.root, "raw", name)

    def quarantine_path(self, source: str = "loads") -> str:
        """Rejected objects of batch loads (``loads``) or of the stream (``stream``)."""
        return os.path.join(self.root, "quarantine", source)

    def kept_entries(self) -> build.Warehouse:
        """Where the feed's latest entries are kept, beside the raw tables that they are read from."""
        return build.Warehouse(os.path.join(self.root, "raw"))

    def history_path(self) -> str:
        return os.path.join(self.root, "load_history")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Base rows and appended rows; ``content_sha`` is NULL where the base lacks it."""
        parts = []
        if self.base is not None:
            parts.append(tables.read_raw(spark, self.base, name))
        appended = tables.read_table(spark, self.appended_path(name))
        if appended is not None:
            parts.append(appended)
        if not parts:
            text = landing.TEXT_COLUMN[name]
            return spark.createDataFrame([], f"{text} string, source_file string, content_sha string, "
                                             "ingestion_ts timestamp_ntz")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def loaded(self, spark: SparkSession, name: str) -> DataFrame:
        """Key and content hash of every file loaded or rejected before; texts of base tables are read once, for the first load."""
        load_history.refresh(spark, self)
        return load_history.read(spark, self).where(F.col("raw_table") == name).select("source_file", "content_sha")


def adopt(spark: SparkSession, store: RawStore, folder: str) -> None:
    """Copy raw tables that another system loaded into ``store``, by load day and with content hashes."""
    for name in RAW_TABLES:
        raw, text = tables.read_raw(spark, folder, name), landing.TEXT_COLUMN[name]
        sha = landing.content_sha(F.col(text))
        tables.append(raw.select(text, "source_file", (F.coalesce("content_sha", sha) if "content_sha" in raw.columns else sha).alias("content_sha"),
                                 "ingestion_ts", F.to_date("ingestion_ts").alias("load_date")).hint("rebalance", "load_date"),
                      store.appended_path(name), ["load_date"])


def run_loads(spark: SparkSession, listing: DataFrame, store: RawStore,
              run_ts: str = DEFAULT_RUN_TS, names: list[str] | None = None) -> DataFrame:
    """Load new or changed landed files into the raw tables (or those named); returns the per-table report.

    All tables are classified in one pass and the decision is
    checkpointed before anything is appended (appending changes what
    "already loaded" means). Rejected objects go to one quarantine table.
    Staging takes only rows newer than its last load, so new files at a run
    time no later than an earlier load are refused before any write.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    parts = [landing.classify(listing, store.loaded(spark, name), name).withColumn("raw_table", F.lit(name))
             for name in names or RAW_TABLES]
    classified = parts[0]
    for p in parts[1:]:
        classified = classified.unionByName(p)
    classified = classified.checkpoint(eager=True)
    counts = landing.report(classified, names or RAW_TABLES).checkpoint(eager=True)
    by_table = {r.raw_table: r for r in counts.collect()}
    for name in names or RAW_TABLES:
        if by_table[name].loaded:
            newest = store.read(spark, name).agg(F.max("ingestion_ts").alias("newest"))
            late = newest.where(F.col("newest") >= ts).collect()
            if late:
                raise ValueError(f"{name} was last loaded at {late[0].newest}: a load of new files at {run_ts} would never be staged")
    for name in names or RAW_TABLES:
        if by_table[name].loaded:
            rows = landing.rows_to_load(classified.where(F.col("raw_table") == name), name, ts)
            tables.append(rows, store.appended_path(name), partition_by=["load_date"])
    if any(r.rejected for r in by_table.values()):
        rejected = classified.where(F.col("status") == "rejected").select(
            "raw_table", "object_key", "problem", "content_sha", ts.alias("run_ts"))
        tables.append(rejected, store.quarantine_path())
    load_history.refresh(spark, store)
    return counts


def loaded_rows(spark: SparkSession, store: RawStore, name: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Rows a load appended at ``run_ts``."""
    appended = tables.read_table(spark, store.appended_path(name))
    text = landing.TEXT_COLUMN[name]
    if appended is None:
        return spark.createDataFrame([], f"{text} string, source_file string, content_sha string, "
                                         "ingestion_ts timestamp_ntz")
    ts = F.lit(run_ts).cast("timestamp_ntz")
    if "load_date" in appended.columns:
        appended = appended.where(F.col("load_date") == F.to_date(ts))
    return appended.where(F.col("ingestion_ts") == ts).select(text, "source_file", "content_sha", "ingestion_ts")


def model_tables(spark: SparkSession, store: RawStore, wh: build.Warehouse) -> dict[str, DataFrame]:
    """Raw tables and built models by name, as the quality report reads them."""
    named = {name: store.read(spark, name) for name in RAW_TABLES}
    for name in build.MODEL_TABLES:
        named[name] = wh.read(spark, name)
    return named


def daily_run(spark: SparkSession, listing: DataFrame, store: RawStore, wh: build.Warehouse,
              run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Load landed files, rebuild the star schema, refresh the latest entries and store the checks' report, which is returned."""
    run_loads(spark, listing, store, run_ts)
    build.star_schema_build(spark, store.read(spark, "feed_pages"), store.read(spark, "genre_lists"),
                            store.read(spark, "language_lists"), wh)
    build.build_latest_entries(spark, store.read(spark, "feed_pages"), store.kept_entries())
    report = quality.quality_report(spark, model_tables(spark, store, wh))
    stored = wh.path("quality_report")
    run_id = run_ts.replace("-", "").replace(":", "").replace(" ", "T")
    # One partition per run: rerunning at the same time replaces that run's report only.
    tables.replace_partitions(report.withColumn("run_id", F.lit(run_id)), stored, "run_id", lambda run: run == run_id)
    return tables.read_table(spark, stored).where(F.col("run_id") == run_id).drop("run_id")
