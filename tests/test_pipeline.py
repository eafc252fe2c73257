"""End to end on files: replayed service -> fetch -> landing folder -> load once -> star schema."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedstar.operators.reload import latest_documents
from feedstar.plans import build, ingest, models
from feedstar.sources import fetch, landing, tables


def test_fetch_land_load_build(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = tables.read_raw(spark, folder, "feed_pages")
    service = os.path.join(workdir, "service")
    landing.write_files(latest_documents(raw).select(F.col("source_file").alias("key"),
                                                     F.col("raw_movies").alias("text")), service)
    day_rows = (raw.where(F.col("source_file").rlike(r"^movie/20250127/feed_movie_[a-z]{2}_[a-z]{2}_20250127_1\.json$"))
                .select(F.regexp_extract("source_file", r"feed_movie_([a-z]{2}_[a-z]{2})_", 1).alias("loc"))
                .distinct().collect())
    locales = sorted(r.loc.replace("_", "-") for r in day_rows)
    assert locales
    landing_root = os.path.join(workdir, "landing")
    fetched = fetch.fetch(fetch.feed_requests(spark, locales, 1, "https://feed.invalid/x", "20250127"),
                          fetch.FolderTransport(service, "20250127"), landing_root).collect()
    assert len(fetched) == len(locales)

    store = ingest.RawStore(os.path.join(workdir, "store"))
    report = {r.raw_table: r.loaded for r in
              ingest.run_loads(spark, landing.list_folder(spark, landing_root), store, "2025-01-28 06:00:00").collect()}
    assert report == {"feed_pages": len(locales), "genre_lists": 0, "language_lists": 0}
    again = {r.raw_table: r.loaded for r in
             ingest.run_loads(spark, landing.list_folder(spark, landing_root), store, "2025-01-29 06:00:00").collect()}
    assert again == {"feed_pages": 0, "genre_lists": 0, "language_lists": 0}

    wh = build.Warehouse(os.path.join(workdir, "wh"))
    empty_lookup = store.read(spark, "genre_lists")
    build.star_schema_build(spark, store.read(spark, "feed_pages"), empty_lookup,
                            store.read(spark, "language_lists"), wh)
    expected = models.fact_movies_genres(models.stg_movies(
        latest_documents(raw).where(F.col("source_file").isin([r.key for r in fetched]))))
    got = wh.read(spark, "fact_movies_genres").select(*models.FACT_COLUMNS)
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)
