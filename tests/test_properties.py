"""Property tests: typed entry reads against the rules stated in Python, and the load stream restart."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedstar.plans import ingest, models
from feedstar.streaming import jobs as streams
from tests.conftest import feed_key, raw_feed

values = st.one_of(st.none(), st.booleans(), st.integers(-2**40, 2**40), st.floats(-1e6, 1e6, allow_nan=False),
                   st.sampled_from(["", " x ", "2024-02-29", "2023-02-30", "2025", "日本"]),
                   st.lists(st.one_of(st.none(), st.integers(0, 50), st.just("3"), st.just(1.5)), max_size=4),
                   st.just({"a": 1}))
FIELDS = ["id", "title", "original_title", "overview", "release_date", "original_language", "popularity",
          "vote_average", "vote_count", "genre_ids"]
entries = st.lists(st.one_of(st.dictionaries(st.sampled_from(FIELDS + ["Title"]), values, max_size=11),
                             st.integers(), st.none()), max_size=6)


def _integral(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return None


def _expected(doc_entries):
    rows = []
    for e in doc_entries:
        if not isinstance(e, dict):
            continue
        s = lambda k: e.get(k) if isinstance(e.get(k), str) else None
        num = lambda k: float(e[k]) if isinstance(e.get(k), int | float) and not isinstance(e.get(k), bool) else None
        rd = s("release_date")
        date = None
        if rd is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", rd):
            try:
                date = dt.date.fromisoformat(rd)
            except ValueError:
                date = None
        g = e.get("genre_ids")
        genres = [_integral(x) for x in g] if isinstance(g, list) else None
        rows.append((_integral(e.get("id")), s("title"), s("original_title"), s("overview"), date,
                     s("original_language"), num("popularity"), num("vote_average"), _integral(e.get("vote_count")),
                     genres))
    return rows


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pages=st.lists(entries, min_size=1, max_size=3))
def test_typed_entries_follow_the_rules(spark, pages):
    rows = [(json.dumps({"page": i + 1, "results": p}), feed_key("en_us", "20250101", i + 1), "2025-01-01 00:00:00")
            for i, p in enumerate(pages)]
    got = [tuple(r)[:10] for r in models.stg_movies(raw_feed(spark, rows)).orderBy("ingestion_ts").collect()]
    want = [r for p in pages for r in _expected(p)]

    def norm(r):
        return tuple(round(x, 6) if isinstance(x, float) else x for x in r)
    assert sorted(map(norm, got), key=repr) == sorted(map(norm, want), key=repr)


def test_load_stream_restart_loads_each_object_once(spark, workdir):
    page = '{"page": 1, "results": []}'
    listing = spark.createDataFrame(
        [(f"movie/20250129/feed_movie_en_us_20250129_{i}.json", page.replace("1", str(i), 1)) for i in range(1, 7)]
        + [("movie/20250129/feed_movie_en_us_20250129_9.json", '{"page": ')],     # truncated on purpose
        "object_key string, body string").select(
        "object_key", F.lit(None).cast("timestamp_ntz").alias("last_modified"),
        F.octet_length("body").cast("bigint").alias("size_bytes"), "body")
    src = os.path.join(workdir, "listing")
    listing.repartition(4).write.parquet(src)
    store = ingest.RawStore(os.path.join(workdir, "store"))
    ckpt = os.path.join(workdir, "ckpt")
    streams.load_feed_stream(spark, src, store, ckpt, "2025-01-29 06:00:00", max_files=1, stop_after_batches=2)
    streams.load_feed_stream(spark, src, store, ckpt, "2025-01-29 06:00:00", max_files=1)
    loaded = ingest.loaded_rows(spark, store, "feed_pages", "2025-01-29 06:00:00").collect()
    assert sorted(r.source_file for r in loaded) == sorted(
        f"movie/20250129/feed_movie_en_us_20250129_{i}.json" for i in range(1, 7))
