"""Type-2 history: snapshot runs, replay and the dimensions built from it."""

from __future__ import annotations

import pytest

from feedstar.operators import history
from feedstar.plans import models
from tests.conftest import raw_lookup


def _stg(spark, rows):
    df = spark.createDataFrame(rows, "genre_id long, genre_name string, ts string")
    return df.selectExpr("genre_id", "genre_name", "cast(ts as timestamp_ntz) as ingestion_ts")


def test_five_runs_give_four_versions(spark):
    stg = _stg(spark, [(1, "A", "2025-01-01 00:00:00"), (1, "A", "2025-01-02 00:00:00"),
                       (1, "B", "2025-01-03 00:00:00"), (1, None, "2025-01-04 00:00:00"),
                       (1, "A", "2025-01-05 00:00:00"), (2, "X", "2025-01-01 00:00:00")])
    snap = models.snapshot_history(None, stg, "genre_id", "genre_name").orderBy("genre_id", "valid_from").collect()
    one = [(r.genre_name, str(r.valid_from)[:10], str(r.valid_to)[:10] if r.valid_to else None)
           for r in snap if r.genre_id == 1]
    assert one == [("A", "2025-01-01", "2025-01-03"), ("B", "2025-01-03", "2025-01-04"),
                   (None, "2025-01-04", "2025-01-05"), ("A", "2025-01-05", None)]
    # Key 2 disappears after its first run and stays open.
    assert [(r.genre_name, r.valid_to) for r in snap if r.genre_id == 2] == [("X", None)]
    assert len({r.scd_id for r in snap}) == len(snap)


def test_replay_continues_a_stored_history(spark):
    rows = [(1, "A", "2025-01-01 00:00:00"), (1, "B", "2025-01-03 00:00:00"), (1, "C", "2025-01-05 00:00:00"),
            (2, "X", "2025-01-03 00:00:00"), (2, "X", "2025-01-05 00:00:00")]
    full = models.snapshot_history(None, _stg(spark, rows), "genre_id", "genre_name")
    first = models.snapshot_history(None, _stg(spark, rows[:1]), "genre_id", "genre_name")
    second = models.snapshot_history(first, _stg(spark, rows[:4]), "genre_id", "genre_name")
    third = models.snapshot_history(second, _stg(spark, rows), "genre_id", "genre_name")
    again = models.snapshot_history(third, _stg(spark, rows), "genre_id", "genre_name")
    assert sorted(full.collect(), key=str) == sorted(third.collect(), key=str) == sorted(again.collect(), key=str)


def test_ties_pick_smallest_name_null_last(spark):
    stg = _stg(spark, [(1, "b", "2025-01-01 00:00:00"), (1, "a", "2025-01-01 00:00:00"),
                       (2, None, "2025-01-01 00:00:00"), (2, "z", "2025-01-01 00:00:00")])
    dim = models.dim_from_history(models.snapshot_history(None, stg, "genre_id", "genre_name"),
                                  "genre_id", "genre_name")
    assert sorted(dim.collect()) == [(1, "a"), (2, "z")]


def test_null_or_repeated_source_key_fails(spark):
    src = _stg(spark, [(None, "A", "2025-01-01 00:00:00")])
    with pytest.raises(history.SnapshotSourceError):
        history.replay(None, src, "genre_id", "genre_name", "ingestion_ts")
    src = _stg(spark, [(1, "A", "2025-01-01 00:00:00"), (1, "B", "2025-01-01 00:00:00")])
    with pytest.raises(history.SnapshotSourceError):
        history.replay(None, src, "genre_id", "genre_name", "ingestion_ts")


def test_dim_languages_takes_latest_row(spark):
    raw = raw_lookup(spark, [
        ('[{"iso_639_1": "en", "english_name": "English"}, {"iso_639_1": "xx", "english_name": null}]',
         "references/20250101/feed_references_languages_20250101.json", "2025-01-01 00:00:00"),
        ('[{"iso_639_1": "en", "english_name": "Inglish"}, {"iso_639_1": "en", "english_name": "English"}]',
         "references/20250102/feed_references_languages_20250102.json", "2025-01-02 00:00:00"),
        ('{"not": "an array"}', "references/20250103/feed_references_languages_20250103.json", "2025-01-03 00:00:00"),
    ], "raw_languages")
    stg = models.stg_languages(raw)
    assert stg.count() == 4
    assert sorted(models.dim_languages(stg).collect()) == [("en", "English"), ("xx", None)]


def test_as_of_labels_with_the_version_then(spark):
    stg = _stg(spark, [(1, "A", "2025-01-01 00:00:00"), (1, "B", "2025-01-03 00:00:00")])
    snap = models.snapshot_history(None, stg, "genre_id", "genre_name")
    facts = spark.createDataFrame([(1, "2025-01-02 00:00:00"), (1, "2025-01-03 00:00:00"), (1, "2024-12-31 00:00:00"),
                                   (7, "2025-01-02 00:00:00")], "genre_id long, ts string").selectExpr(
        "genre_id", "cast(ts as timestamp_ntz) as ingestion_ts")
    got = sorted((str(r.ingestion_ts)[:10], r.genre_id, r.genre_name_then) for r in
                 history.as_of(facts, snap, "genre_id", "genre_name", "ingestion_ts", "genre_name_then").collect())
    assert got == [("2024-12-31", 1, None), ("2025-01-02", 1, "A"), ("2025-01-02", 7, None), ("2025-01-03", 1, "B")]


def test_history_invariants_on_the_lookup_tables(spark, data_dir):
    import os

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from feedstar.sources import tables
    for table, key, value, stage in (("genre_lists", "genre_id", "genre_name", models.stg_genres),
                                     ("language_lists", "language_iso_code", "language_name", models.stg_languages)):
        staged = stage(tables.read_raw(spark, os.path.join(data_dir, "sf0.01"), table))
        snap = models.snapshot_history(None, staged, key, value)
        opens = snap.groupBy(key).agg(F.count_if(F.col("valid_to").isNull()).alias("n")).where("n <> 1").count()
        w = Window.partitionBy(key).orderBy("valid_from")
        gaps = (snap.withColumn("next_from", F.lead("valid_from").over(w))
                .where(F.col("next_from").isNotNull() & (F.col("valid_to") != F.col("next_from"))).count())
        backwards = snap.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count()
        assert (opens, gaps, backwards) == (0, 0, 0)
        assert snap.select("scd_id").distinct().count() == snap.count()


def test_single_snapshot_runs(spark):
    src = spark.createDataFrame([(1, "A"), (2, "B")], "genre_id long, genre_name string")
    first = history.snapshot(None, src, "genre_id", "genre_name", "2025-01-01 00:00:00")
    changed = spark.createDataFrame([(1, "A"), (2, "C"), (3, None)], "genre_id long, genre_name string")
    second = history.snapshot(first, changed, "genre_id", "genre_name", "2025-01-02 00:00:00")
    rows = sorted((r.genre_id, r.genre_name, str(r.valid_from)[:10], str(r.valid_to)[:10] if r.valid_to else None)
                  for r in second.collect())
    assert rows == [(1, "A", "2025-01-01", None), (2, "B", "2025-01-01", "2025-01-02"),
                    (2, "C", "2025-01-02", None), (3, None, "2025-01-02", None)]
    again = history.snapshot(second, changed, "genre_id", "genre_name", "2025-01-02 00:00:00")
    assert sorted(again.collect(), key=str) == sorted(second.collect(), key=str)


def test_same_lists_twice_double_staging_not_dimensions(spark):
    text = '[{"iso_639_1": "en", "english_name": "English"}, {"iso_639_1": "fr", "english_name": "French"}]'
    key = "references/20250101/feed_references_languages_20250101.json"
    once = raw_lookup(spark, [(text, key, "2025-01-01 00:00:00")], "raw_languages")
    twice = raw_lookup(spark, [(text, key, "2025-01-01 00:00:00"), (text, key, "2025-01-02 00:00:00")], "raw_languages")
    assert models.stg_languages(twice).count() == 2 * models.stg_languages(once).count()
    assert sorted(models.dim_languages(models.stg_languages(twice)).collect()) == sorted(
        models.dim_languages(models.stg_languages(once)).collect())


def test_enrichment_keeps_unknown_keys(spark):
    fact = spark.createDataFrame(
        [(1, "t", None, "en", "en_us", 1.0, 5.0, 1, 1), (2, "u", None, "EN", "en_us", 1.0, 5.0, 1, 99),
         (3, "v", None, None, "en_us", 1.0, 5.0, 1, None)],
        "movie_id long, title string, release_date date, language_code string, file_locale string, "
        "popularity double, vote_average double, vote_count long, genre_id long")
    dim_g = spark.createDataFrame([(1, "Action")], "genre_id long, genre_name string")
    dim_l = spark.createDataFrame([("en", "English")], "language_iso_code string, language_name string")
    got = sorted((r.movie_id, r.genre_name, r.language_name) for r in models.star_enrich(fact, dim_g, dim_l).collect())
    assert got == [(1, "Action", "English"), (2, None, None), (3, None, None)]
