"""Publishing behind checks: quarantine from model to model, and nothing published while a check fails."""

from __future__ import annotations

import os

import pytest

from feedstar.operators.quality import evaluate
from feedstar.plans import build, models, release
from feedstar.plans.quality import project_checks
from feedstar.sources import tables
from tests.conftest import entry, feed_key, page_json, raw_feed, raw_lookup

GENRES = ('{"genres": [{"id": 1, "name": "Action"}, {"id": 2, "name": "Drama"}, {"id": 2, "name": "Comedy"}, {"id": 3, "name": null},'
          ' {"id": null, "name": "Lost"}]}')
LANGUAGES = ('[{"iso_639_1": "en", "english_name": "English"}, {"iso_639_1": "en", "english_name": "Anglic"},'
             ' {"iso_639_1": "xx", "english_name": null}]')


def raws(spark, days=1):
    feed, genres, languages = [], [], []
    for day in range(1, days + 1):
        date, ts = f"2025010{day}", f"2025-01-0{day} 06:00:00"
        feed += [(page_json([entry(1, genres=(1, 2)), entry(None), entry(2, vote=11), entry(None, vote=-1), entry(3, lang=None),
                             entry(4, genres=(None, 1)), entry(5, vote=None)]), feed_key("en_us", date), ts),
                 (page_json([entry(1)]), feed_key("de_de", date), ts), (page_json([entry(6)]), None, ts)]
        genres.append((GENRES, None, ts))
        languages.append((LANGUAGES, None, ts))
    return raw_feed(spark, feed), raw_lookup(spark, genres, "raw_genres"), raw_lookup(spark, languages, "raw_languages")


EXPECTED = {"stg_movies": (6, 3), "stg_genres": (2, 3), "stg_languages": (1, 2), "snap_genres": (2, 0), "dim_genres": (2, 0),
            "dim_languages": (1, 0), "fact_movies_genres": (4, 4)}


def counts(df):
    return {r.table_name: (r.n_published, r.n_quarantined) for r in df.collect()}


def test_bad_rows_are_kept_out_of_all_later_tables(spark, workdir):
    wh = build.Warehouse(workdir)
    assert release.published(spark, wh, "stg_movies") is None
    assert counts(release.publish(spark, *raws(spark), wh)) == EXPECTED
    out = {n: release.published(spark, wh, n) for n in build.MODEL_TABLES}
    checks = [c for c in project_checks() if c.table in out]
    assert len(checks) == 20 and evaluate(spark, out, checks).where("not passed").count() == 0
    assert sorted(tuple(r) for r in out["dim_genres"].collect()) == [(1, "Action"), (2, "Comedy")]
    assert [tuple(r) for r in out["dim_languages"].collect()] == [("en", "Anglic")]
    assert sorted((r.movie_id, r.genre_id) for r in out["fact_movies_genres"].collect()) == [(1, 1), (1, 2), (4, 1), (5, 1)]
    kept_out = release.published(spark, wh, "stg_movies", quarantined=True)
    assert sorted((r.movie_id or 0, r.failed_checks) for r in kept_out.collect()) == [
        (0, ["movie_id not_null"]), (0, ["movie_id not_null", "vote_average between"]), (2, ["vote_average between"])]
    # A rerun changes nothing, and a later load only adds its own rows.
    assert counts(release.publish(spark, *raws(spark), wh)) == EXPECTED
    two = counts(release.publish(spark, *raws(spark, days=2), wh))
    assert two["stg_movies"] == (12, 6) and two["snap_genres"] == (2, 0) and two["stg_genres"] == (4, 6)


def test_a_failed_check_leaves_the_published_tables(spark, workdir, monkeypatch):
    wh = build.Warehouse(workdir)
    release.publish(spark, *raws(spark), wh)
    before = {n: sorted(release.published(spark, wh, n).collect(), key=str) for n in build.MODEL_TABLES}
    with monkeypatch.context() as faulty:  # a model that repeats a key, which no row check can see
        faulty.setattr(models, "dim_languages", lambda stg: stg.select("language_iso_code", "language_name").union(
            stg.select("language_iso_code", "language_name")))
        with pytest.raises(release.FailedChecksError, match="dim_languages.language_iso_code unique: 1 failures"):
            release.publish(spark, *raws(spark, days=2), wh)
    assert {n: sorted(release.published(spark, wh, n).collect(), key=str) for n in build.MODEL_TABLES} == before
    assert counts(release.publish(spark, *raws(spark, days=2), wh))["stg_movies"] == (12, 6)


def test_locales_are_a_parameter_and_empty_tables_publish(spark, workdir):
    everywhere = release.publish(spark, *raws(spark), build.Warehouse(os.path.join(workdir, "a")), ("en_us", "de_de"))
    assert counts(everywhere)["fact_movies_genres"] == (5, 3)
    empty = [r.limit(0) for r in raws(spark)]
    wh = build.Warehouse(os.path.join(workdir, "b"))
    assert set(counts(release.publish(spark, *empty, wh)).values()) == {(0, 0)}
    assert tables.current_version(spark, wh.root)["number"] == 1
