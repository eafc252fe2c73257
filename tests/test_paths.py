"""Landing-key parsing and building."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedstar.functions import paths as P


def test_locale_date_page(spark):
    keys = ["movie/20250207/feed_movie_en_us_20250207_3.json", "movie/20250207/feed_movie_pt-BR_20250207_1.json",
            "movie/feed_movie_fr_fr_20250129_101.json", "movie/20250230/feed_movie_en_us_20250230_1.json",
            "movie/20250207/feed_movie_en_us_20250207.json"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: (r["l"], r["d"], r["p"]) for r in df.select(
        "k", P.path_locale(F.col("k")).alias("l"), P.path_date(F.col("k")).alias("d"),
        P.path_page(F.col("k")).alias("p")).collect()}
    assert got[keys[0]] == ("en_us", dt.date(2025, 2, 7), 3)
    assert got[keys[1]] == (None, dt.date(2025, 2, 7), 1)
    assert got[keys[2]] == ("fr_fr", None, 101)
    assert got[keys[3]] == ("en_us", None, 1)
    assert got[keys[4]] == ("en_us", dt.date(2025, 2, 7), 20250207)


def test_normalize_locale_is_idempotent(spark):
    df = spark.createDataFrame([("pt-BR",), ("EN_us",), ("fr_fr",)], "t string")
    once = df.select(P.normalize_locale(F.col("t")).alias("n"))
    twice = once.select(P.normalize_locale(F.col("n")).alias("n"))
    assert [r["n"] for r in once.collect()] == ["pt_br", "en_us", "fr_fr"]
    assert once.collect() == twice.collect()


def test_dated_key(spark):
    keys = {"movie/feed_movie_fr_fr_20250129_101.json": "movie/20250129/feed_movie_fr_fr_20250129_101.json",
            "movie/feed_movie_es_es_701.json": None, "movie/20250129/x_20250129.json": None,
            "a/b123456789.json": "a/12345678/b123456789.json"}
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["d"] for r in df.select("k", P.dated_key(F.col("k")).alias("d")).collect()}
    assert got == keys


def test_feed_key_round_trip(spark):
    df = spark.createDataFrame([("pt_br", dt.date(2025, 1, 2), 7)], "l string, d date, p long")
    key = df.select(P.feed_key(F.col("l"), F.col("d"), F.col("p")).alias("k")).collect()[0]["k"]
    assert key == "movie/20250102/feed_movie_pt_br_20250102_7.json"
