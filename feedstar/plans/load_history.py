"""Which file contents were ever loaded or rejected, and when.

The history is a narrow table of keys and hashes, so a load can tell known files without
reading a raw text. It follows the raw tables: each of their batches is taken in exactly
once, and the version of the history that holds a batch also names it. So loads by
streams, loads made before the history existed and loads after which it could not be
updated are all caught up with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.sources import landing, tables

COLUMNS = ["raw_table", "source_file", "content_sha", "status", "first_ts", "last_ts", "n_rows"]
_FILE = ["raw_table", "source_file", "content_sha"]


def _new_batches(spark: SparkSession, path: str, taken: list[str]) -> tuple[DataFrame | None, list[str]]:
    version = tables.current_version(spark, path)
    folders = version["folders"] if version else []
    new = [f for f in folders if f not in taken]
    return (tables.read_folders(spark, path, version, new) if new else None), folders


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_FILE).agg(F.min("status").alias("status"), F.min("first_ts").alias("first_ts"),  # 'loaded' sorts first
                                    F.max("last_ts").alias("last_ts"), F.sum("n_rows").alias("n_rows")).select(*COLUMNS)


def refresh(spark: SparkSession, store) -> None:
    """Take in every batch that the raw and quarantine tables of ``store`` gained since the last refresh."""
    version = tables.current_version(spark, store.history_path())
    taken = version["taken"] if version else {}
    parts, now = [], {}
    for name, text in landing.TEXT_COLUMN.items():
        loaded = []
        if store.base is not None and version is None:
            loaded.append(landing.loaded_keys(tables.read_raw(spark, store.base, name), text, "ingestion_ts"))
        new, now[name] = _new_batches(spark, store.appended_path(name), taken.get(name, []))
        if new is not None:
            loaded.append(new.where("source_file is not null").select("source_file", "content_sha", "ingestion_ts"))
        parts += [rows.select(F.lit(name).alias("raw_table"), "source_file", "content_sha", F.lit("loaded").alias("status"),
                              F.col("ingestion_ts").alias("first_ts"), F.col("ingestion_ts").alias("last_ts"),
                              F.lit(1).cast("bigint").alias("n_rows")) for rows in loaded]
    for source in ("loads", "stream"):
        new, now[f"rejected by {source}"] = _new_batches(spark, store.quarantine_path(source), taken.get(f"rejected by {source}", []))
        if new is not None:
            parts.append(new.select("raw_table", F.col("object_key").alias("source_file"), "content_sha", F.lit("rejected").alias("status"),
                                    F.col("run_ts").alias("first_ts"), F.col("run_ts").alias("last_ts"), F.lit(0).cast("bigint").alias("n_rows")))
    if parts:
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        tables.append(_summed(rows), store.history_path(), ["raw_table"], taken=now)


def restart(spark: SparkSession, store, change: str | None = None) -> None:
    """Empty the history, so that the next refresh takes in all batches that the tables of ``store`` then have."""
    if tables.current_version(spark, store.history_path()):
        tables.overwrite(read(spark, store).limit(0), store.history_path(), ["raw_table"], taken={}, change=change)


def read(spark: SparkSession, store) -> DataFrame:
    """One row per file content: its status, first and last load time and number of raw rows."""
    stored = tables.read_table(spark, store.history_path())
    if stored is None:
        return spark.createDataFrame([], "raw_table string, source_file string, content_sha string, status string, "
                                         "first_ts timestamp_ntz, last_ts timestamp_ntz, n_rows bigint")
    return _summed(stored)
