"""Inputs that are easy to misjudge: tables of several files, loosely written JSON, repeated keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedstar.functions import json as J
from feedstar.jobs import streams
from feedstar.operators.flatten import flatten_feed_entries
from feedstar.sources import landing, tables


def test_streams_read_tables_of_part_files(spark, data_dir, workdir):
    one_file = os.path.join(data_dir, "sf0.001")
    for name in ("feed_pages", "landing_objects", "genre_lists", "language_lists"):
        tables.read_raw(spark, one_file, name).repartition(3).write.parquet(os.path.join(workdir, f"{name}.parquet"))
    for job in (streams.stream_stg_movies, streams.stream_load_feed_pages, streams.stream_daily_genre_counts):
        assert job(spark, workdir).count() == job(spark, one_file).count() > 0


def test_only_strict_json_is_a_document(spark):
    texts = ['{"a": 1}', "{'a': 1}", '"x\ny"', '{"a": 1, "a": 2}', "'abc'", "null", '[1] [2]']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", J.single_document("t").alias("ok"))
    assert [r.ok for r in rows.orderBy("i").collect()] == [True, False, False, True, False, True, False]


def test_bytes_that_are_not_utf8_are_no_document(spark):
    row = spark.sql("select cast(X'7B2261223A2022E38122 7D' as string) as t".replace(" 7D", "7D"))
    assert row.select(J.document_problem("t")).first()[0] is not None


def test_a_repeated_key_name_keeps_the_page(spark):
    page = '{"page": 1, "results": [{"id": 7, "title": "a", "title": "b"}, {"id": 8}]}'
    raw = spark.createDataFrame([(page, "movie/20250101/feed_movie_en_us_20250101_1.json")], "raw_movies string, source_file string")
    entries = flatten_feed_entries(raw.withColumn("ingestion_ts", F.lit("2025-01-01").cast("timestamp_ntz")))
    assert sorted(r.movie_id for r in entries.collect()) == [7, 8]


def test_a_key_ending_in_a_newline_does_not_match(spark):
    keys = spark.createDataFrame([("movie/1.json",), ("movie/1.json\n",)], "k string")
    assert keys.where(landing.whole_match(F.col("k"), r"movie/.*\.json")).count() == 1
