"""Keyed upsert order-independence, stream restarts, sketch accuracy and plan shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedstar.operators import sketch, upsert
from feedstar.plans import models
from feedstar.streaming import jobs as streams
from tests.conftest import entry, feed_key, page_json, raw_feed


def _stg(spark):
    rows = []
    for day in range(1, 6):
        for loc in ("en_us", "pt_br"):
            doc = page_json([entry(12, title=f"t{day}{loc}", votes=day * 10), entry(day, title=None),
                             entry(None)])
            rows.append((doc, feed_key(loc, f"2025010{day}"), f"2025-01-0{day} 06:00:00"))
    rows.append((rows[0][0], rows[0][1], "2025-01-05 06:00:00"))         # a late reload
    return models.stg_movies(raw_feed(spark, rows))


def test_upsert_any_order_equals_one_merge(spark, workdir):
    stg = _stg(spark)
    one = os.path.join(workdir, "one")
    models.upsert_latest_movies(spark, stg, one)
    parts = os.path.join(workdir, "parts")
    days = sorted({r.ingestion_ts for r in stg.select("ingestion_ts").distinct().collect()}, reverse=True)
    for ts in days + days[:2]:                      # newest first, then two repeated batches
        models.upsert_latest_movies(spark, stg.where(F.col("ingestion_ts") == F.lit(ts)), parts)
    a = sorted(upsert.read(spark, one).select(*models.UPSERT_COLUMNS).collect(), key=str)
    b = sorted(upsert.read(spark, parts).select(*models.UPSERT_COLUMNS).collect(), key=str)
    assert a == b
    twelve = [r for r in a if r.movie_id == 12][0]
    assert twelve.n_loads == 5 and str(twelve.last_ranking_date) == "2025-01-05"


def test_stream_restart_loses_and_repeats_nothing(spark, workdir):
    raw = raw_feed(spark, [(page_json([entry(i), entry(i + 100)]), feed_key("en_us", f"2025010{i}"),
                            f"2025-01-0{i} 06:00:00") for i in range(1, 6)])
    src = os.path.join(workdir, "raw")
    raw.repartition(5).write.parquet(src)           # five files: five micro-batches
    out, ckpt = os.path.join(workdir, "stg"), os.path.join(workdir, "ckpt")
    streams.stage_feed_stream(spark, src, out, ckpt, max_files=1, stop_after_batches=2)
    partial = streams.read_sink(spark, out).count()
    streams.stage_feed_stream(spark, src, out, ckpt, max_files=1)
    final = sorted(streams.read_sink(spark, out).select(*models.STG_MOVIES_COLUMNS).collect(), key=str)
    assert 0 < partial <= 10
    assert final == sorted(models.stg_movies(raw).collect(), key=str)


def test_stream_counts_keep_state_across_restarts(spark, workdir):
    stg = _stg(spark).withColumn("load_date", F.to_date("ingestion_ts"))
    src = os.path.join(workdir, "stg")
    stg.repartition(4).write.parquet(src)
    out, ckpt = os.path.join(workdir, "counts"), os.path.join(workdir, "ckpt")
    streams.genre_count_stream(spark, src, out, ckpt, max_files=1, stop_after_batches=1)
    streams.genre_count_stream(spark, src, out, ckpt, max_files=1)
    got = {(str(r.file_ranking_date), r.file_locale, r.genre_id): r.n_entries
           for r in streams.read_sink(spark, out).collect()}
    assert got[("2025-01-01", "en_us", 1)] == 6     # two reloads of three entries each


def test_sketches_within_bounds(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.01", "feed_pages.parquet"))
    stg = models.stg_movies(raw).cache()
    est = {(r[0], r[1]): r[2] for r in sketch.approx_distinct_movies(stg).collect()}
    exact = {(r[0], r[1]): r[2] for r in stg.where("movie_id is not null and file_locale is not null and "
                                                   "file_ranking_date is not null")
             .groupBy("file_ranking_date", "file_locale").agg(F.count_distinct("movie_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    freq = {r.movie_id: r.share_est for r in sketch.frequent_movies(stg).collect()}
    n = stg.where("movie_id is not null").count()
    counts = {r[0]: r[1] / n for r in stg.where("movie_id is not null").groupBy("movie_id").count().collect()}
    assert {m for m, s in counts.items() if s >= 0.005} <= set(freq)
    assert all(counts[m] >= 0.004 and abs(counts[m] - s) <= 0.001 for m, s in freq.items())
    q = sketch.approx_popularity_quantiles(stg).collect()
    pops = {}
    for r in A_with_genre(stg).collect():
        pops.setdefault(r.genre_id, []).append(r.popularity)
    for r in q:
        values = sorted(pops[r.genre_id])
        assert r.n == len(values)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = values.index(got)
            lo = max(i for i, x in enumerate(values) if x == got)
            exact_rank = int(p * len(values))
            assert min(abs(rank - exact_rank), abs(lo - exact_rank)) <= 0.01 * len(values) + 1
    stg.unpersist()


def A_with_genre(stg):
    from feedstar.plans.analytics import with_genre
    return with_genre(stg.where("popularity is not null")).select("genre_id", "popularity")


def test_flatten_path_has_no_shuffle_and_no_python(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "feed_pages.parquet"))
    plan = models.fact_movies_genres(models.stg_movies(raw))._jdf.queryExecution().executedPlan().toString()
    # Only a round-robin spread of an under-split input may precede the flatten; no keyed shuffle.
    assert "hashpartitioning" not in plan and "Python" not in plan and "ArrowEval" not in plan
    latest = models.latest_feed_entries(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in latest and "WindowGroupLimit" in latest
