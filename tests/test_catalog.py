"""Tables by name: declared types, empty tables, streams and default load times."""

from __future__ import annotations

import os

from feedstar.jobs import staging
from feedstar.plans import models
from feedstar.sources import catalog
from tests.conftest import entry, feed_key, page_json, raw_feed, raw_lookup


def test_tables_are_read_by_name_also_when_empty(spark, workdir):
    catalog.declare(spark, workdir, "by_name")
    catalog.declare(spark, workdir, "by_name")
    described = catalog.describe(spark, "by_name").collect()
    assert len(described) == 47 and all(r.n_rows == r.n_null == 0 for r in described)
    assert [(r.position, r.column_name, r.data_type) for r in described if r.table_name == "genre_lists"] == [
        (1, "raw_genres", "string"), (2, "source_file", "string"), (3, "ingestion_ts", "timestamp_ntz")]
    out, checkpoint = os.path.join(workdir, "out"), os.path.join(workdir, "checkpoint")

    def stream():
        query = spark.readStream.table("by_name.genre_lists").writeStream.format("parquet").option("path", out)
        query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()

    stream()
    before = spark.sql("SELECT localtimestamp() t").first().t
    spark.sql("INSERT INTO by_name.genre_lists (raw_genres, source_file) VALUES ('{}', 'a')")
    row = spark.table("by_name.genre_lists").first()
    assert (row.raw_genres, row.source_file) == ("{}", "a") and row.ingestion_ts >= before
    stream()
    assert spark.read.parquet(out).count() == 1
    catalog.fill(raw_lookup(spark, [], "raw_genres"), "genre_lists", "by_name")
    assert spark.table("by_name.genre_lists").count() == 0


def test_catalogue_of_empty_and_small_raw_tables(spark, workdir):
    raws = {"feed_pages": raw_feed(spark, []), "language_lists": raw_lookup(spark, [], "raw_languages"),
            "genre_lists": raw_lookup(spark, [('{"genres": [{"id": 1, "name": null}]}', None, "2025-01-01 00:00:00")] * 2, "raw_genres")}
    for name, df in raws.items():
        df.write.parquet(os.path.join(workdir, f"{name}.parquet"))
    got = {(r.table_name, r.column_name): (r.n_rows, r.n_null) for r in staging.table_catalog(spark, workdir).collect()}
    assert len(got) == 47 and got["genre_lists", "source_file"] == (2, 2) and got["dim_genres", "genre_name"] == (1, 1)
    assert got["fact_movies_genres", "genre_id"] == got["stg_movies", "genre_ids"] == (0, 0)


def test_bucketed_feed_pages_need_no_shuffle(spark, workdir):
    catalog.declare(spark, workdir, "bucketed", feed_buckets=4)
    loads = [(page_json([entry(n)]), feed_key("en_us", f"202501{1 + n % 9:02}") if n % 5 else None, f"2025-02-{1 + n // 9:02} 06:00:00") for n in range(27)]
    for part in (loads[:18], loads[18:]):
        catalog.fill(raw_feed(spark, part), "feed_pages", "bucketed", overwrite=False)
    latest = models.latest_feed_entries(spark.table("bucketed.feed_pages"))
    assert "Exchange" not in latest._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in models.latest_feed_entries(raw_feed(spark, loads))._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, latest.collect())) == sorted(map(str, models.latest_feed_entries(raw_feed(spark, loads)).collect()))
    assert len([f for f in os.listdir(os.path.join(workdir, "feed_pages")) if f.endswith(".parquet")]) <= 8
