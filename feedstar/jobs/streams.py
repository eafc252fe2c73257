"""Entry points for the streaming jobs and the approximate dashboards."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedstar.jobs.common import feed
from feedstar.operators import sketch
from feedstar.plans import ingest, models
from feedstar.session import scratch_dir
from feedstar.sources import tables
from feedstar.streaming import jobs as streams


def stream_stg_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw feed table as a stream into a fresh staging sink and return the sink's rows."""
    root = scratch_dir(spark, "stream_stg")
    source, glob = tables.stream_source(spark, folder, tables.RAW_FEED)
    streams.stage_feed_stream(spark, source, os.path.join(root, "stg_movies"), os.path.join(root, "_checkpoint"), glob=glob)
    return streams.read_sink(spark, os.path.join(root, "stg_movies")).select(*models.STG_MOVIES_COLUMNS)


def stream_load_feed_pages(spark: SparkSession, folder: str, run_ts: str = ingest.DEFAULT_RUN_TS) -> DataFrame:
    """Load the landing listing as a stream into a raw feed table based on the given one."""
    root = scratch_dir(spark, "stream_load")
    store = ingest.RawStore(root, base=folder)
    source, glob = tables.stream_source(spark, folder, tables.LANDING)
    streams.load_feed_stream(spark, source, store, os.path.join(root, "_checkpoint"), run_ts, glob=glob)
    return ingest.loaded_rows(spark, store, "feed_pages", run_ts)


def stream_daily_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the feed as a stream, then keep running genre counts over the staged stream."""
    root = scratch_dir(spark, "stream_counts")
    stg_path = os.path.join(root, "stg_movies")
    source, glob = tables.stream_source(spark, folder, tables.RAW_FEED)
    streams.stage_feed_stream(spark, source, stg_path, os.path.join(root, "_stg_checkpoint"), glob=glob)
    counts_path = os.path.join(root, "daily_genre_counts")
    streams.genre_count_stream(spark, stg_path, counts_path, os.path.join(root, "_count_checkpoint"))
    return streams.read_sink(spark, counts_path).select("file_ranking_date", "file_locale", "genre_id", "n_entries")


def approx_distinct_movies(spark: SparkSession, folder: str) -> DataFrame:
    return sketch.approx_distinct_movies(models.stg_movies(feed(spark, folder)))


def approx_popularity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketch.approx_popularity_quantiles(models.stg_movies(feed(spark, folder)))


def frequent_movies(spark: SparkSession, folder: str) -> DataFrame:
    return sketch.frequent_movies(models.stg_movies(feed(spark, folder)))
