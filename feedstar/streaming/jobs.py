"""Continuous loading, staging and counting with Structured Streaming.

Every stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off. Sinks are exactly-once: the Parquet file sink
commits each micro-batch through its metadata log, the load skips files whose
key and content it has already stored, and counts are published whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedstar.plans import models
from feedstar.plans.analytics import with_genre
from feedstar.sources import landing, tables

RAW_FEED_SCHEMA = "raw_movies string, source_file string, ingestion_ts timestamp_ntz"
LANDING_SCHEMA = "object_key string, last_modified timestamp_ntz, size_bytes bigint, body string"


def _file_stream(spark: SparkSession, folder: str, schema: str, glob: str | None,
                 max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def _run(query: StreamingQuery, stop_after_batches: int | None) -> None:
    """Run to the end of the available input, or stop after some batches (to resume later)."""
    if stop_after_batches is None:
        query.awaitTermination()
        return
    import time
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < stop_after_batches):
        time.sleep(0.2)
    query.stop()


def stage_feed_stream(spark: SparkSession, raw_folder: str, target: str, checkpoint: str,
                      glob: str | None = None, max_files: int | None = None,
                      stop_after_batches: int | None = None) -> None:
    """Stage raw feed files as they arrive into the Parquet table ``target``."""
    raw = _file_stream(spark, raw_folder, RAW_FEED_SCHEMA, glob, max_files)
    staged = models.stg_movies(raw)
    query = (staged.writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query, stop_after_batches)


def load_feed_stream(spark: SparkSession, listing_folder: str, store, checkpoint: str, run_ts: str,
                     glob: str | None = None, max_files: int | None = None,
                     stop_after_batches: int | None = None) -> None:
    """Load landed feed pages into ``store``'s raw feed table as listing files arrive.

    Rows are appended by load day, as batch loads do, so both can share a store
    and a stream with a new checkpoint keeps all earlier loads. A replayed batch
    finds the rows and rejects it had already committed and adds none twice.
    """
    listing = _file_stream(spark, listing_folder, LANDING_SCHEMA, glob, max_files)
    ts = F.lit(run_ts).cast("timestamp_ntz")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        classified = landing.classify(batch, store.loaded(session, "feed_pages"), "feed_pages").checkpoint(eager=True)
        rejected = classified.where(F.col("status") == "rejected").select(
            F.lit("feed_pages").alias("raw_table"), "object_key", "problem", "content_sha", ts.alias("run_ts"))
        known = tables.read_table(session, store.quarantine_path("stream"))
        if known is not None:
            rejected = rejected.join(known.select("object_key", "content_sha"), ["object_key", "content_sha"], "left_anti")
        tables.append(rejected.select("raw_table", "object_key", "problem", "content_sha", "run_ts"), store.quarantine_path("stream"))
        rows = landing.rows_to_load(classified, "feed_pages", ts).dropDuplicates(["source_file", "content_sha"])
        tables.append(rows, store.appended_path("feed_pages"), partition_by=["load_date"])

    query = (listing.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query, stop_after_batches)


def genre_count_stream(spark: SparkSession, stg_folder: str, target: str, checkpoint: str,
                       max_files: int | None = None, stop_after_batches: int | None = None) -> None:
    """Keep per (date, locale, genre) entry counts of a staging table up to date.

    The running counts are streaming state (kept in the checkpoint, with no
    watermark, so late rows are always counted); each batch publishes the
    complete table. The state holds one row per (date, locale, genre).
    """
    schema = ", ".join(f"{c} {t}" for c, t in [
        ("movie_id", "bigint"), ("genre_ids", "array<bigint>"), ("file_locale", "string"),
        ("file_ranking_date", "date"), ("ingestion_ts", "timestamp_ntz")])
    stg = _file_stream(spark, stg_folder, schema, None, max_files)
    counts = (with_genre(stg.where(F.col("file_ranking_date").isNotNull() & F.col("file_locale").isNotNull()))
              .groupBy("file_ranking_date", "file_locale", "genre_id").agg(F.count(F.lit(1)).alias("n_entries")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables.overwrite(batch, target)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query, stop_after_batches)


def read_sink(spark: SparkSession, path: str) -> DataFrame | None:
    """Committed rows of a streaming sink."""
    return tables.read_table(spark, path)
