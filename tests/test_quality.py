"""Data-quality checks: each must be seen to fail on planted faults."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedstar.operators import quality as Q
from feedstar.plans import quality as QP


def test_range_check(spark):
    df = spark.createDataFrame([(-0.1,), (0.0,), (10.0,), (10.1,), (None,)], "v double")
    r = Q.range_summary(df, "v", 0, 10).collect()[0]
    assert (r.n_checked, r.n_null, r.failures, r.passed) == (4, 1, 2, False)


def test_accepted_values_and_not_null(spark):
    df = spark.createDataFrame([("en_us",), ("fr_fr",), (None,)], "file_locale string")
    checks = [Q.Check("t", "file_locale", "accepted_values", values=("pt_br", "en_us")),
              Q.Check("t", "file_locale", "not_null")]
    got = {(r.check_name, r.failures) for r in Q.evaluate(spark, {"t": df}, checks).collect()}
    assert got == {("accepted_values", 1), ("not_null", 1)}
    assert [tuple(r) for r in Q.values_outside(df, "file_locale", ["pt_br", "en_us"]).collect()] == [("fr_fr", 1)]


def test_unique_counts_repeated_values(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,), (2,)], "k long")
    r = Q.evaluate(spark, {"t": df}, [Q.Check("t", "k", "unique")]).collect()[0]
    assert (r.failures, r.passed) == (1, False)


def test_null_counts_treat_empty_as_present(spark):
    df = spark.createDataFrame([("", [], 1), (None, None, None)], "s string, a array<long>, n long")
    got = {r.column_name: (r.n_rows, r.failures) for r in Q.null_counts(df).collect()}
    assert got == {"s": (2, 1), "a": (2, 1), "n": (2, 1)}


def test_project_checks_are_27(spark):
    checks = QP.project_checks()
    kinds = [c.kind for c in checks]
    assert len(checks) == 27 and kinds.count("not_null") == 20 and kinds.count("unique") == 5


def test_violations_one_row_per_reason(spark):
    stg = spark.createDataFrame([(None, "a", 11.0), (1, "b", 5.0), (2, "c", None)],
                                "movie_id long, title string, vote_average double").select(
        "*", F.lit("en_us").alias("file_locale"), F.lit(None).cast("date").alias("file_ranking_date"),
        F.lit(None).cast("timestamp_ntz").alias("ingestion_ts"))
    assert sorted(r.reason for r in QP.violations(stg).collect()) == ["movie_id_null", "vote_average_range"]


def test_report_counts_planted_faults_exactly(spark, workdir):
    import os

    from feedstar.plans import build
    from tests.conftest import entry, feed_key, page_json, raw_feed, raw_lookup

    feed = raw_feed(spark, [
        (page_json([entry(1, vote=11.0), entry(None, lang=None), entry(2, genres=[1, None])]),
         feed_key("en_us", "20250101"), "2025-01-01 06:00:00"),
        (page_json([entry(3)]), feed_key("fr_fr", "20250101"), "2025-01-01 06:00:00"),
        (page_json([entry(4)]), None, "2025-01-02 06:00:00"),                          # no file key
    ])
    genres = raw_lookup(spark, [
        ('{"genres": [{"id": 1, "name": "Action"}, {"id": 1, "name": "Akshun"}, {"id": 2, "name": null}]}',
         "references/20250101/feed_references_genres_20250101.json", "2025-01-01 06:00:00")], "raw_genres")
    langs = raw_lookup(spark, [
        ('[{"iso_639_1": "en", "english_name": "English"}, {"iso_639_1": "en", "english_name": "English"}]',
         "references/20250101/feed_references_languages_20250101.json", "2025-01-01 06:00:00")], "raw_languages")
    wh = build.Warehouse(os.path.join(workdir, "wh"))
    build.star_schema_build(spark, feed, genres, langs, wh)
    named = {"feed_pages": feed, "genre_lists": genres, "language_lists": langs}
    for name in build.MODEL_TABLES:
        named[name] = wh.read(spark, name)
    report = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in QP.quality_report(spark, named).collect()}
    assert len(report) == 27
    failing = {k: v for k, v in report.items() if v}
    assert failing == {
        ("feed_pages", "source_file", "not_null"): 1,
        ("stg_movies", "movie_id", "not_null"): 1,
        ("stg_movies", "vote_average", "between"): 1,
        ("stg_genres", "genre_name", "not_null"): 1,
        ("stg_genres", "genre_id", "unique"): 1,           # id 1 under two names in one load
        ("snap_genres", "genre_name", "not_null"): 1,
        ("fact_movies_genres", "movie_id", "not_null"): 1,
        ("fact_movies_genres", "language_code", "not_null"): 1,
        ("fact_movies_genres", "file_locale", "not_null"): 1,
        ("fact_movies_genres", "file_locale", "accepted_values"): 1,
        ("fact_movies_genres", "genre_id", "not_null"): 1,
    }
