"""Entry points for the raw-to-star-schema models and their building blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.functions import paths as P
from feedstar.jobs.common import entries, feed, fresh_warehouse, raw
from feedstar.operators import flatten, history, incremental
from feedstar.plans import build, models, release
from feedstar.plans.quality import ACCEPTED_LOCALES
from feedstar.session import scratch_dir
from feedstar.sources import catalog, tables


def stg_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Stage feed pages incrementally into a fresh staging table and return it."""
    wh = fresh_warehouse(spark, "stg_movies")
    build.build_stg_movies(spark, feed(spark, folder), wh)
    return build.read_stg_movies(spark, wh)


def fact_movies_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Stage feed pages, then replace the fact table with one row per entry and genre."""
    wh = fresh_warehouse(spark, "fact")
    build.build_stg_movies(spark, feed(spark, folder), wh)
    stg = wh.read(spark, "stg_movies")
    tables.overwrite(models.fact_movies_genres(stg), wh.path("fact_movies_genres"))
    return wh.read(spark, "fact_movies_genres").select(*models.FACT_COLUMNS)


def latest_feed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of each feed key's latest loaded document, typed, with page and position."""
    return entries(spark, folder).select(*models.LATEST_ENTRY_COLUMNS)


def flatten_feed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every results element of every raw page row, with position, page and lineage."""
    return flatten.flatten_feed_entries(feed(spark, folder))


def flatten_genre_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every loaded genre list, ungrouped."""
    return flatten.flatten_genre_list(raw(spark, folder, tables.RAW_GENRES))


def flatten_language_list(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every loaded root-array language list, ungrouped."""
    return flatten.flatten_language_list(raw(spark, folder, tables.RAW_LANGUAGES))


def path_locale_date(spark: SparkSession, folder: str) -> DataFrame:
    """Locale, ranking date and page number parsed from each distinct feed key."""
    keys = feed(spark, folder).select("source_file").where(F.col("source_file").isNotNull()).distinct()
    key = F.col("source_file")
    return keys.select("source_file", P.path_locale(key).alias("file_locale"),
                       P.path_date(key).alias("file_ranking_date"), P.path_page(key).alias("page_no"))


def stg_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the genre lists incrementally into a fresh table and return it."""
    wh = fresh_warehouse(spark, "stg_genres")
    build.build_stg_genres(spark, raw(spark, folder, tables.RAW_GENRES), wh)
    return wh.read(spark, "stg_genres").select("genre_id", "genre_name", "ingestion_ts")


def stg_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the language lists incrementally into a fresh table and return it."""
    wh = fresh_warehouse(spark, "stg_languages")
    build.build_stg_languages(spark, raw(spark, folder, tables.RAW_LANGUAGES), wh)
    return wh.read(spark, "stg_languages").select("language_iso_code", "language_name", "ingestion_ts")


def latest_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last load time, and number of loads, per (genre id, name)."""
    return models.latest_seen(raw(spark, folder, tables.RAW_GENRES))


def _history(spark: SparkSession, folder: str, kind: str) -> tuple[build.Warehouse, str]:
    wh = fresh_warehouse(spark, f"snap_{kind}")
    if kind == "genres":
        build.build_stg_genres(spark, raw(spark, folder, tables.RAW_GENRES), wh)
        build.build_history(spark, wh, "stg_genres", "snap_genres", "genre_id", "genre_name")
        return wh, "snap_genres"
    build.build_stg_languages(spark, raw(spark, folder, tables.RAW_LANGUAGES), wh)
    build.build_history(spark, wh, "stg_languages", "snap_languages", "language_iso_code", "language_name")
    return wh, "snap_languages"


def snap_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of genre names after one snapshot run per genre list load."""
    wh, name = _history(spark, folder, "genres")
    return wh.read(spark, name).select("genre_id", "genre_name", *models.SNAP_COLUMNS)


def snap_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of language names after one snapshot run per language list load."""
    wh, name = _history(spark, folder, "languages")
    return wh.read(spark, name).select("language_iso_code", "language_name", *models.SNAP_COLUMNS)


def dim_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Current genre names: the open versions of the genre history."""
    wh, name = _history(spark, folder, "genres")
    tables.overwrite(models.dim_from_history(wh.read(spark, name), "genre_id", "genre_name"), wh.path("dim_genres"))
    return wh.read(spark, "dim_genres")


def dim_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Latest staged English name per language code."""
    wh = fresh_warehouse(spark, "dim_languages")
    build.build_stg_languages(spark, raw(spark, folder, tables.RAW_LANGUAGES), wh)
    tables.overwrite(models.dim_languages(wh.read(spark, "stg_languages")), wh.path("dim_languages"))
    return wh.read(spark, "dim_languages")


def genre_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre id: versions, changes, first start, current and distinct names."""
    wh, name = _history(spark, folder, "genres")
    return models.history_changes(wh.read(spark, name), "genre_id", "genre_name")


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Newest load time and row counts of each raw table."""
    return incremental.high_water_marks({name: raw(spark, folder, name)
                                         for name in (tables.RAW_FEED, tables.RAW_GENRES, tables.RAW_LANGUAGES)})


def high_water_filter(spark: SparkSession, folder: str, mark: str | None = "2025-01-20 00:00:00") -> DataFrame:
    """Raw feed rows loaded strictly after ``mark`` (all rows when it is None)."""
    return incremental.high_water_filter(feed(spark, folder), mark)


def stg_movies_backfill(spark: SparkSession, folder: str, from_ts: str = "2024-12-01 00:00:00",
                        to_ts: str = "2025-01-01 00:00:00") -> DataFrame:
    """Build staging, then reprocess the load-time window [from_ts, to_ts) in place."""
    wh = fresh_warehouse(spark, "backfill")
    raw_feed = feed(spark, folder)
    build.build_stg_movies(spark, raw_feed, wh)
    window = incremental.replace_window(
        spark, raw_feed, wh.path("stg_movies"),
        lambda batch: models.stg_movies(batch, with_lineage=True), from_ts, to_ts)
    return window.select(*models.STG_MOVIES_COLUMNS)


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build every model from empty in a fresh warehouse; returns row counts per table."""
    wh = fresh_warehouse(spark, "star")
    return build.star_schema_build(spark, feed(spark, folder), raw(spark, folder, tables.RAW_GENRES),
                                   raw(spark, folder, tables.RAW_LANGUAGES), wh)


def table_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the raw and built tables in a database of their own, fill them and describe every column."""
    root = scratch_dir(spark, "catalog")
    database = "catalog_" + root.rsplit("-", 1)[1]
    catalog.declare(spark, root, database)
    for name in catalog.RAW_COLUMNS:
        catalog.fill(raw(spark, folder, name), name, database)
    wh = build.Warehouse(scratch_dir(spark, "star"))
    build.star_schema_build(spark, *[spark.table(f"{database}.{name}") for name in catalog.RAW_COLUMNS], wh)
    for name in catalog.MODEL_COLUMNS:
        catalog.fill(wh.read(spark, name), name, database)
    return catalog.describe(spark, database)


def checked_star_publish(spark: SparkSession, folder: str, accepted_locales: Sequence[str] = ACCEPTED_LOCALES) -> DataFrame:
    """Publish a star schema that passes every check; returns published and quarantined rows per table."""
    wh = fresh_warehouse(spark, "release")
    return release.publish(spark, feed(spark, folder), raw(spark, folder, tables.RAW_GENRES),
                           raw(spark, folder, tables.RAW_LANGUAGES), wh, accepted_locales)


def star_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with genre and language names from the dimensions."""
    wh, name = _history(spark, folder, "genres")
    fact = models.fact_movies_genres(models.stg_movies(feed(spark, folder)))
    return models.star_enrich(fact.select(*models.FACT_COLUMNS),
                              models.dim_from_history(wh.read(spark, name), "genre_id", "genre_name"),
                              models.dim_languages(models.stg_languages(raw(spark, folder, tables.RAW_LANGUAGES))))


def fact_genres_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Staged entries' genres labelled with the genre name current at load time."""
    wh, name = _history(spark, folder, "genres")
    rows = models.stg_movies(feed(spark, folder)).select(
        "movie_id", "file_locale", "file_ranking_date", "ingestion_ts", F.explode("genre_ids").alias("genre_id"))
    labelled = history.as_of(rows, wh.read(spark, name), "genre_id", "genre_name", "ingestion_ts", "genre_name_then")
    return labelled.select("movie_id", "file_locale", "file_ranking_date", "ingestion_ts", "genre_id",
                           "genre_name_then")


def genre_list_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Genres added, removed or renamed at each genre list load."""
    lists = raw(spark, folder, tables.RAW_GENRES)
    return models.list_diff(flatten.flatten_genre_list(lists), lists, "genre_id", "genre_name")


def movie_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the feed, then merge each load batch into the keyed current-movie table."""
    wh = fresh_warehouse(spark, "upsert")
    build.build_stg_movies(spark, feed(spark, folder), wh)
    stg = wh.read(spark, "stg_movies")
    models.upsert_latest_movies(spark, stg, wh.path("movie_latest"))
    from feedstar.operators import upsert
    return upsert.read(spark, wh.path("movie_latest")).select(*models.UPSERT_COLUMNS)
