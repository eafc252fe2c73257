"""The raw and built tables by name, with fixed columns and types.

The tables are declared in a database of Spark's catalogue, so batch jobs (``spark.table``),
streams (``spark.readStream.table``) and SQL read them by name, also while they are empty.
A session without a persistent metastore declares them again over the same folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.sources.tables import RAW_FEED, RAW_TEXT_COLUMN, make_folder

_MOVIE = "movie_id bigint, title string, "
MODEL_COLUMNS = {
    "stg_movies": _MOVIE + "original_title string, overview string, release_date date, language_code string, popularity double, "
                  "vote_average double, vote_count bigint, genre_ids array<bigint>, file_locale string, file_ranking_date date, "
                  "ingestion_ts timestamp_ntz",
    "stg_genres": "genre_id bigint, genre_name string, ingestion_ts timestamp_ntz",
    "stg_languages": "language_iso_code string, language_name string, ingestion_ts timestamp_ntz",
    "snap_genres": "genre_id bigint, genre_name string, snapshot_ts timestamp_ntz, scd_id string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "dim_genres": "genre_id bigint, genre_name string",
    "dim_languages": "language_iso_code string, language_name string",
    "fact_movies_genres": _MOVIE + "release_date date, language_code string, file_locale string, popularity double, "
                          "vote_average double, vote_count bigint, genre_id bigint",
}
#: A raw row written without a load time gets the time of the write.
RAW_COLUMNS = {name: f"{text} string, source_file string, ingestion_ts timestamp_ntz DEFAULT localtimestamp()"
               for name, text in RAW_TEXT_COLUMN.items()}
TABLES = RAW_COLUMNS | MODEL_COLUMNS


def declare(spark: SparkSession, root: str, database: str = "feedstar", feed_buckets: int = 0) -> None:
    """Declare every table in ``database``, with its files under ``root``; tables declared before stay as they are.

    With ``feed_buckets``, feed pages are stored in so many buckets by file key. The latest copy of each page is then
    found without shuffling a document; choose the number so that a bucket of the whole history fits one task.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, columns in TABLES.items():
        make_folder(spark, os.path.join(root, name))  # streams need it even before the first row
        place = os.path.join(root, name).replace("'", "\\'")
        buckets = f"CLUSTERED BY (source_file) INTO {feed_buckets} BUCKETS" if feed_buckets and name == RAW_FEED else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{name} ({columns}) USING parquet {buckets} LOCATION '{place}'")


def fill(df: DataFrame, name: str, database: str = "feedstar", overwrite: bool = True) -> None:
    """Replace the rows of a declared table, or add to them; ``df`` must have its columns, in any order and among others."""
    spark, table = df.sparkSession, f"`{database}`.{name}"
    buckets = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").collect()
    if buckets:  # one task per bucket, so that each load adds one file to it
        df = df.repartition(int(buckets[0].data_type), "source_file")
    df.select(*spark.table(table).columns).write.insertInto(table, overwrite=overwrite)


def describe(spark: SparkSession, database: str = "feedstar") -> DataFrame:
    """One row per table and column: position, declared type, rows of the table and NULLs of the column."""
    out = None
    for name in TABLES:
        table = spark.table(f"`{database}`.{name}")
        counts = table.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*[F.count_if(F.col(c).isNull()) for c in table.columns]).alias("nulls"))
        declared = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"))
                             for f in table.schema.fields])
        one = counts.select("n_rows", F.posexplode(F.arrays_zip(declared.alias("column"), F.col("nulls").alias("n_null"))).alias("at", "of")).select(
            F.lit(name).alias("table_name"), (F.col("at") + 1).alias("position"), F.col("of.column.column_name"), F.col("of.column.data_type"),
            "n_rows", F.col("of.n_null"))
        out = one if out is None else out.unionByName(one)
    return out
