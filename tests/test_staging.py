"""Flattening, staging, the fact, reload resolution and incremental runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedstar.operators import incremental
from feedstar.plans import build, models
from tests.conftest import entry, feed_key, page_json, raw_feed

K1 = feed_key("en_us", "20250101", 1)
K2 = feed_key("en_us", "20250101", 2)


def _sample(spark):
    rows = [
        (page_json([entry(1, genres=[1, 1]), entry(2, genres=[]), 7, None]), K1, "2025-01-01 06:00:00"),
        (page_json([entry(2, genres=None), entry(3, genres=[5, None])], page=2), K2, "2025-01-01 06:00:00"),
        (page_json([]), feed_key("pt_br", "20250101", 3), "2025-01-01 06:00:00"),
        ('{"page": 4, "results": null}', feed_key("pt_br", "20250101", 4), "2025-01-01 06:00:00"),
        ('{"status_code": 34}', feed_key("pt_br", "20250101", 5), "2025-01-02 06:00:00"),
        (page_json([entry(9, title="Nine ")]), "movie/feed_movie_pt-BR_6.json", "2025-01-02 06:00:00"),
    ]
    return raw_feed(spark, rows)


def test_stg_movies_rows_and_types(spark):
    stg = models.stg_movies(_sample(spark))
    rows = stg.collect()
    assert [r.movie_id for r in rows] == [1, 2, 2, 3, 9]       # non-objects skipped, repeats kept
    nine = rows[-1]
    assert nine.title == "Nine " and nine.file_locale is None and nine.file_ranking_date is None
    assert rows[0].file_locale == "en_us" and str(rows[0].file_ranking_date) == "2025-01-01"
    assert stg.columns == models.STG_MOVIES_COLUMNS


def test_flatten_keeps_non_objects(spark):
    flat = models.flatten.flatten_feed_entries(_sample(spark)).where(F.col("source_file") == K1).collect()
    assert [(r.pos, r.movie_id, r.page) for r in flat] == [(0, 1, 1), (1, 2, 1), (2, None, 1), (3, None, 1)]


def test_fact_rows_equal_sum_of_genre_lengths(spark):
    stg = models.stg_movies(_sample(spark))
    fact = models.fact_movies_genres(stg)
    expected = sum(len(r.genre_ids or []) for r in stg.collect())
    assert fact.count() == expected == 5
    assert sorted(((r.movie_id, r.genre_id) for r in fact.collect()), key=str) == sorted(
        [(1, 1), (1, 1), (3, 5), (3, None), (9, 1)], key=str)


def test_latest_feed_entries_resolves_reloads(spark):
    old = page_json([entry(1)])
    new_a = page_json([entry(2), entry(3)])
    new_b = page_json([entry(4)])
    raw = raw_feed(spark, [(old, K1, "2025-01-01 06:00:00"), (new_a, K1, "2025-01-03 06:00:00"),
                           (new_b, K1, "2025-01-03 06:00:00"), (new_b, K1, "2025-01-03 06:00:00"),
                           (old, None, "2025-01-05 06:00:00")])
    got = [(r.movie_id, r.pos) for r in models.latest_feed_entries(raw).collect()]
    winner = max(new_a, new_b)                      # ties at the latest time: greatest text
    assert got == ([(2, 0), (3, 1)] if winner == new_a else [(4, 0)])


def test_incremental_batches_equal_one_rebuild(spark, workdir):
    raw = _sample(spark)
    one = build.Warehouse(os.path.join(workdir, "one"))
    build.build_stg_movies(spark, raw, one)
    many = build.Warehouse(os.path.join(workdir, "many"))
    for cut in ["2025-01-01 00:00:00", "2025-01-01 12:00:00", "2025-01-03 00:00:00"]:
        build.build_stg_movies(spark, raw.where(F.col("ingestion_ts") < F.lit(cut).cast("timestamp_ntz")), many)
    build.build_stg_movies(spark, raw, many)       # rerun with nothing new
    a = sorted(build.read_stg_movies(spark, one).collect(), key=str)
    b = sorted(build.read_stg_movies(spark, many).collect(), key=str)
    assert a == b and len(a) == 5


def test_high_water_filter_is_strict(spark):
    raw = raw_feed(spark, [("{}", "a", "2025-01-01 00:00:00"), ("{}", "b", "2025-01-02 00:00:00"),
                           ("{}", "c", "2025-01-03 00:00:00")])
    kept = incremental.high_water_filter(raw, "2025-01-02 00:00:00").collect()
    assert [r.source_file for r in kept] == ["c"]
    assert incremental.high_water_filter(raw, None).count() == 3
    empty_target = raw.where("false")
    assert incremental.high_water_filter(raw, incremental.mark_of(empty_target)).count() == 3


def test_backfill_replaces_only_the_window(spark, workdir):
    raw = _sample(spark)
    wh = build.Warehouse(workdir)
    build.build_stg_movies(spark, raw, wh)
    before = sorted(build.read_stg_movies(spark, wh).collect(), key=str)
    window = incremental.replace_window(spark, raw, wh.path("stg_movies"),
                                        lambda b: models.stg_movies(b, with_lineage=True),
                                        "2025-01-02 00:00:00", "2025-01-03 00:00:00")
    assert [r.movie_id for r in window.collect()] == [9]
    incremental.replace_window(spark, raw, wh.path("stg_movies"), lambda b: models.stg_movies(b, with_lineage=True),
                               "2025-01-02 00:00:00", "2025-01-03 00:00:00")
    assert sorted(build.read_stg_movies(spark, wh).collect(), key=str) == before


def test_backfill_empties_a_day_without_rows(spark, workdir):
    raw = _sample(spark)
    wh = build.Warehouse(workdir)
    build.build_stg_movies(spark, raw, wh)
    day = F.col("ingestion_ts").between("2025-01-02 00:00:00", "2025-01-02 23:59:59")
    others = build.read_stg_movies(spark, wh).where(~day).count()
    window = incremental.replace_window(spark, raw, wh.path("stg_movies"),
                                        lambda b: models.stg_movies(b, with_lineage=True).where("false"),
                                        "2025-01-02 00:00:00", "2025-01-03 00:00:00")
    assert window.count() == 0
    assert build.read_stg_movies(spark, wh).count() == others > 0


def test_latest_entries_maintained_in_batches_equal_full_resolution(spark, workdir):
    docs = [page_json([entry(i), entry(i + 1)]) for i in range(6)]
    rows = [(docs[0], K1, "2025-01-01 06:00:00"), (docs[1], K2, "2025-01-01 06:00:00"),
            (docs[2], K1, "2025-01-02 06:00:00"), (docs[3], K1, "2025-01-03 06:00:00"),
            (docs[4], K1, "2025-01-03 06:00:00"), (docs[5], None, "2025-01-04 06:00:00")]
    raw = raw_feed(spark, rows)
    wh = build.Warehouse(workdir)
    for cut in ["2025-01-01 12:00:00", "2025-01-02 12:00:00", "2025-01-05 00:00:00", "2025-01-05 00:00:00"]:
        build.build_latest_entries(spark, raw.where(F.col("ingestion_ts") < F.lit(cut).cast("timestamp_ntz")), wh)
    got = sorted(wh.read(spark, "latest_entries").select(*models.LATEST_ENTRY_COLUMNS).collect(), key=str)
    want = sorted(models.latest_feed_entries(raw).select(*models.LATEST_ENTRY_COLUMNS).collect(), key=str)
    assert got == want and len(got) == 4


def test_high_water_marks_of_empty_and_filled_tables(spark):
    filled = raw_feed(spark, [("{}", "a", "2025-01-01 00:00:00"), ("{}", "b", "2025-01-02 00:00:00"),
                              ("{}", "c", "2025-01-02 00:00:00")])
    got = {r.table_name: (str(r.mark) if r.mark else None, r.n_rows, r.n_at_mark) for r in
           incremental.high_water_marks({"filled": filled, "empty": filled.where("false")}).collect()}
    assert got == {"filled": ("2025-01-02 00:00:00", 3, 2), "empty": (None, 0, 0)}


def test_strict_staging_refuses_a_bad_batch(spark, workdir):
    import pytest
    good = raw_feed(spark, [(page_json([entry(1)]), K1, "2025-01-01 06:00:00")])
    bad = raw_feed(spark, [(page_json([entry(2, date="")]), K2, "2025-01-02 06:00:00")])
    wh = build.Warehouse(workdir)
    build.build_stg_movies(spark, good, wh, strict=True)
    with pytest.raises(build.StrictCastError, match="release_date"):
        build.build_stg_movies(spark, good.unionByName(bad), wh, strict=True)
    assert build.read_stg_movies(spark, wh).count() == 1
    build.build_stg_movies(spark, good.unionByName(bad), wh)          # lenient: the empty date is NULL
    assert [r.release_date for r in build.read_stg_movies(spark, wh).where("movie_id = 2").collect()] == [None]
