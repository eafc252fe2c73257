"""Running the models against stored tables.

A :class:`Warehouse` is a folder holding one Parquet table per model. The
build appends staging incrementally (only loads newer than each staging
table's high-water mark), continues the type-2 histories run by run, and
replaces dimensions and the fact. A rebuild with no new loads appends
nothing and rewrites the same replaced tables, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.functions import paths as P
from feedstar.operators import incremental
from feedstar.plans import models
from feedstar.sources import tables

MODEL_TABLES = ["stg_movies", "stg_genres", "stg_languages", "snap_genres", "dim_genres", "dim_languages",
                "fact_movies_genres"]


@dataclass(frozen=True)
class Warehouse:
    """Folder of built tables; ``path(name)`` is the table's location."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        return tables.read_table(spark, self.path(name))


def _rebalanced_by_day(df: DataFrame) -> DataFrame:
    # Group each load day's rows for the partitioned write; adaptive execution
    # splits a heavy day and merges light ones, so files stay near the target size.
    return df.hint("rebalance", "load_date")


class StrictCastError(ValueError):
    """A strict staging run met a value of the wrong type."""


def build_stg_movies(spark: SparkSession, raw: DataFrame, wh: Warehouse, prefix: str = "feed",
                     strict: bool = False) -> None:
    """Append staged entries of feed pages loaded after the staging table's mark.

    By default a value of the wrong JSON type is staged as NULL. With
    ``strict`` the batch is refused (nothing is written) when any entry holds
    such a value; the error names the first one found.
    """
    def transform(batch: DataFrame) -> DataFrame:
        if strict:
            from feedstar.plans.audit import strict_cast_failures
            bad = strict_cast_failures(batch).limit(1).collect()
            if bad:
                b = bad[0]
                raise StrictCastError(f"{b.source_file} entry {b.pos}: {b.field} = {b.raw_value!r}")
        return _rebalanced_by_day(models.stg_movies(batch, prefix, with_lineage=True))

    incremental.append_increment(spark, raw, wh.path("stg_movies"), transform, partition_by=["load_date"])


def build_latest_entries(spark: SparkSession, raw: DataFrame, wh: Warehouse, prefix: str = P.DEFAULT_PREFIX,
                         change: str | None = None) -> list[str]:
    """Maintain ``latest_entries``: the entries of each file key's latest loaded document, by ranking date.

    Only keys loaded since the table's last refresh are resolved again. Their new document always
    beats the stored one (its load time is later), so it takes the place of the old entries. Only the
    ranking dates of these keys are rewritten. Returns the rewritten dates as partition values; none
    when nothing newer was loaded.
    """
    path = wh.path("latest_entries")
    version = tables.current_version(spark, path)
    new_rows = incremental.high_water_filter(raw, version["mark"]) if version and version["mark"] else raw
    newest = incremental.mark_value(new_rows)
    if version and newest is None:
        return []
    if version is None:
        fresh = models.latest_feed_entries(new_rows, prefix)
        tables.overwrite(fresh.hint("rebalance", RANKING_DATE), path, [RANKING_DATE], mark=_mark_note(newest), change=change)
        return list(tables.partitions(spark, path, RANKING_DATE))
    return resolve_again(spark, new_rows, new_rows, newest, wh, prefix, change)


RANKING_DATE = "file_ranking_date"


def _mark_note(mark: dt.datetime | None) -> str | None:
    return mark and mark.isoformat(sep=" ")


def resolve_again(spark: SparkSession, loads: DataFrame, raw: DataFrame, mark: dt.datetime | None, wh: Warehouse,
                  prefix: str = P.DEFAULT_PREFIX, change: str | None = None) -> list[str]:
    """Replace the stored latest entries of the file keys of ``loads`` by those that ``raw`` gives; returns the dates rewritten."""
    keys = loads.where(F.col("source_file").isNotNull()).select("source_file").distinct()
    dates = [r[0] for r in keys.select(P.path_date(F.col("source_file"))).distinct().collect()]
    touched = [str(d) if d else tables.NO_VALUE for d in dates]
    fresh = models.latest_feed_entries(raw.join(keys, "source_file", "left_semi") if raw is not loads else raw, prefix)
    kept = entries_of(wh.read(spark, "latest_entries"), touched).join(keys, "source_file", "left_anti")
    tables.replace_partitions(kept.unionByName(fresh.select(*kept.columns)).hint("rebalance", RANKING_DATE), wh.path("latest_entries"),
                              RANKING_DATE, touched.__contains__, mark=_mark_note(mark), change=change)
    return touched


def entries_of(latest: DataFrame, dates: list[str]) -> DataFrame:
    """Stored latest entries of some ranking dates, given as partition values."""
    date = F.col("file_ranking_date")
    known = date.isin([dt.date.fromisoformat(d) for d in dates if d != tables.NO_VALUE])
    return latest.where(known | date.isNull() if tables.NO_VALUE in dates else known)


def build_stg_genres(spark: SparkSession, raw: DataFrame, wh: Warehouse) -> None:
    """Append (id, name, load time) rows of genre lists loaded after the mark."""
    incremental.append_increment(spark, raw, wh.path("stg_genres"), models.stg_genres)


def build_stg_languages(spark: SparkSession, raw: DataFrame, wh: Warehouse) -> None:
    """Append (code, English name, load time) rows of language lists loaded after the mark."""
    incremental.append_increment(spark, raw, wh.path("stg_languages"), models.stg_languages)


def build_history(spark: SparkSession, wh: Warehouse, staged_name: str, history_name: str,
                  key: str, value: str) -> None:
    """Continue a type-2 history with the staged batches not yet applied, then publish it.

    The newest applied batch time is kept beside the history (``{name}_runs``),
    so a rerun with no newer staged batch does nothing. Replaying an already
    applied batch would change nothing either; the log only saves the work.
    """
    staged = wh.read(spark, staged_name)
    previous = wh.read(spark, history_name)
    runs_path = wh.path(f"{history_name}_runs")
    if staged is None:
        return
    newest = staged.agg(F.max("ingestion_ts")).collect()[0][0]
    runs = tables.read_table(spark, runs_path)
    if previous is not None and runs is not None:
        applied = runs.agg(F.max("applied_ts")).collect()[0][0]
        if applied is not None and newest is not None and newest <= applied:
            return
    new_history = models.snapshot_history(previous, staged, key, value)
    tables.overwrite(new_history, wh.path(history_name))
    if newest is not None:
        tables.append(spark.createDataFrame([(newest,)], "applied_ts timestamp_ntz"), runs_path)


def build_dims_and_fact(spark: SparkSession, wh: Warehouse) -> None:
    """Replace dim_genres, dim_languages and fact_movies_genres from their inputs."""
    snap = wh.read(spark, "snap_genres")
    if snap is not None:
        tables.overwrite(models.dim_from_history(snap, "genre_id", "genre_name"), wh.path("dim_genres"))
    stg_lang = wh.read(spark, "stg_languages")
    if stg_lang is not None:
        tables.overwrite(models.dim_languages(stg_lang), wh.path("dim_languages"))
    stg = wh.read(spark, "stg_movies")
    if stg is not None:
        tables.overwrite(models.fact_movies_genres(stg), wh.path("fact_movies_genres"))


def star_schema_build(spark: SparkSession, raw_feed: DataFrame, raw_genres: DataFrame,
                      raw_languages: DataFrame, wh: Warehouse, prefix: str = "feed") -> DataFrame:
    """Run every model in dependency order; returns (table_name, n_rows) per model table."""
    build_stg_movies(spark, raw_feed, wh, prefix)
    build_stg_genres(spark, raw_genres, wh)
    build_stg_languages(spark, raw_languages, wh)
    build_history(spark, wh, "stg_genres", "snap_genres", "genre_id", "genre_name")
    build_dims_and_fact(spark, wh)
    return table_counts(spark, wh, MODEL_TABLES)


def table_counts(spark: SparkSession, wh: Warehouse, names: list[str]) -> DataFrame:
    """(table_name, n_rows) for each named table; a missing table counts 0."""
    parts = []
    for name in names:
        df = wh.read(spark, name)
        if df is None:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("n_rows")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_stg_movies(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The stored staging table with the model's 13 columns."""
    return wh.read(spark, "stg_movies").select(*models.STG_MOVIES_COLUMNS)
