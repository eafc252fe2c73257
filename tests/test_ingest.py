"""Landing routing, load-once ingestion, quarantine and file writes."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from feedstar.plans import ingest, load_history
from feedstar.sources import landing, tables
from feedstar.streaming import jobs as streams
from tests.conftest import entry, feed_key, page_json, raw_feed, raw_lookup

GENRES = '{"genres": [{"id": 1, "name": "Action"}]}'
LANGS = '[{"iso_639_1": "en", "english_name": "English", "name": "English"}]'
PAGE = '{"page": 1, "results": []}'


def _listing(spark, rows):
    df = spark.createDataFrame(rows, "object_key string, body string")
    return df.select("object_key", F.lit(None).cast("timestamp_ntz").alias("last_modified"),
                     F.octet_length("body").cast("bigint").alias("size_bytes"), "body")


def _objects(spark):
    return _listing(spark, [
        ("movie/20250129/feed_movie_en_us_20250129_1.json", PAGE),
        ("movie/20250129/feed_movie_en_us_20250129_2.json", '{"page": 2, "results": ['),   # truncated on purpose
        ("movie/20250129/feed_movie_en_us_20250129_3.json", PAGE + PAGE),                  # two documents
        ("movie/20250129/feed_movie_en_us_20250129_4.json.tmp", PAGE),
        ("movie/feed_movie_en_us_5.json", PAGE),
        ("movie/20250129/feed_references_genres_20250129.json", GENRES),
        ("references/20250129/feed_references_genres_20250129.json", GENRES),
        ("references/20250129/feed_references_languages_20250129.json", LANGS),
        ("references/20250129/feed_references_None_20250129.json", LANGS),
        ("tmp/part000/upload_20250129.log", "upload started\n"),
        ("movie/20250129/_SUCCESS", ""),
    ])


def test_patterns_match_whole_keys(spark):
    got = sorted(tuple(r) for r in landing.path_pattern_scan(_objects(spark)).collect())
    assert got == [("feed_pages", "movie/20250129/feed_movie_en_us_20250129_1.json"),
                   ("feed_pages", "movie/20250129/feed_movie_en_us_20250129_2.json"),
                   ("feed_pages", "movie/20250129/feed_movie_en_us_20250129_3.json"),
                   ("genre_lists", "references/20250129/feed_references_genres_20250129.json"),
                   ("language_lists", "references/20250129/feed_references_languages_20250129.json")]


def test_loads_once_and_quarantines(spark, workdir):
    store = ingest.RawStore(workdir)
    report = {r.raw_table: (r.matched, r.skipped, r.rejected, r.loaded) for r in
              ingest.run_loads(spark, _objects(spark), store, "2025-01-29 06:00:00").collect()}
    assert report == {"feed_pages": (3, 0, 2, 1), "genre_lists": (1, 0, 0, 1), "language_lists": (1, 0, 0, 1)}
    langs = ingest.loaded_rows(spark, store, "language_lists", "2025-01-29 06:00:00").collect()
    assert len(langs) == 1 and langs[0].raw_languages == LANGS        # a root array stays one row
    assert langs[0].content_sha == hashlib.sha256(LANGS.encode()).hexdigest()
    again = {r.raw_table: r.loaded for r in
             ingest.run_loads(spark, _objects(spark), store, "2025-01-30 06:00:00").collect()}
    assert again == {"feed_pages": 0, "genre_lists": 0, "language_lists": 0}
    changed = _listing(spark, [("references/20250129/feed_references_genres_20250129.json",
                                GENRES.replace("Action", "Akshun"))])
    pending = landing.load_once(changed, {"genre_lists": store.read(spark, "genre_lists")}).collect()
    assert [(r.object_key.split("/")[-1], r.reason) for r in pending] == [
        ("feed_references_genres_20250129.json", "changed")]
    loaded = {r.raw_table: r.loaded for r in ingest.run_loads(spark, changed, store, "2025-01-31 06:00:00").collect()}
    assert loaded == {"feed_pages": 0, "genre_lists": 1, "language_lists": 0}
    assert store.read(spark, "genre_lists").count() == 2


def test_document_scan_and_malformed(spark):
    listing = _objects(spark)
    scan = {r.object_key.split("/")[-1]: (r.json_type, r.n_items) for r in landing.document_scan(listing).collect()}
    assert scan["feed_references_languages_20250129.json"] == ("array", 1)
    assert scan["feed_movie_en_us_20250129_1.json"] == ("object", 2)
    assert scan["feed_movie_en_us_20250129_3.json"] == (None, None)
    bad = {r.object_key.split("/")[-1]: r.problem for r in landing.malformed_files(listing).collect()}
    assert bad == {"feed_movie_en_us_20250129_2.json": "invalid", "feed_movie_en_us_20250129_3.json": "multiple"}


def test_fetch_fails_on_an_error_answer(spark, workdir):
    from feedstar.sources import fetch
    service = os.path.join(workdir, "service")
    os.makedirs(os.path.join(service, "movie/20250129"))
    with open(os.path.join(service, "movie/20250129/feed_movie_en_us_20250129_1.json"), "w", encoding="utf-8") as f:
        f.write(PAGE)
    transport = fetch.FolderTransport(service, "20250129")
    ok = fetch.fetch(fetch.feed_requests(spark, ["en-US"], 1, "https://feed.invalid/x", "20250129"),
                     transport, os.path.join(workdir, "landed"))
    assert [r.key for r in ok.collect()] == ["movie/20250129/feed_movie_en_us_20250129_1.json"]
    with pytest.raises(Exception, match="answered 404"):
        fetch.fetch(fetch.feed_requests(spark, ["en-US"], 2, "https://feed.invalid/x", "20250129"),
                    transport, os.path.join(workdir, "landed2"))


def test_list_folder_round_trips_written_files(spark, workdir):
    files = {"movie/20250101/feed_movie_en_us_20250101_1.json": PAGE, "references/20250101/x.json": LANGS,
             "movie/20250101/_SUCCESS": ""}
    landing.write_files(spark.createDataFrame(list(files.items()), "key string, text string"), workdir)
    got = {r.object_key: (r.body, r.size_bytes) for r in landing.list_folder(spark, workdir).collect()}
    # Names starting with "_" are hidden from Spark's file sources: the marker is not listed.
    assert got == {k: (v, len(v.encode())) for k, v in files.items() if not k.endswith("_SUCCESS")}
    routed = landing.path_pattern_scan(landing.list_folder(spark, workdir)).collect()
    assert [(r.raw_table, r.object_key) for r in routed] == [
        ("feed_pages", "movie/20250101/feed_movie_en_us_20250101_1.json")]


def test_a_path_without_scheme_lies_on_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    assert tables.qualified(spark, "/data/x") == "file:///data/x"
    conf.set("fs.defaultFS", "viewfs://lake/")
    conf.set("fs.viewfs.mounttable.lake.link./data", "file:///tmp")
    try:
        assert tables.qualified(spark, "/data/x") == "viewfs://lake/data/x"
    finally:
        conf.set("fs.defaultFS", before)


def test_loads_compare_stored_hashes_and_jobs_read_the_store(spark, workdir):
    key = feed_key("en_us", "20250128")
    listing = spark.createDataFrame([(key, page_json([entry(1)]))], "object_key string, body string")
    store = ingest.RawStore(workdir)
    assert [r.loaded for r in ingest.run_loads(spark, listing, store).collect()] == [1, 0, 0]
    assert [r.skipped for r in ingest.run_loads(spark, listing, store).collect()] == [1, 0, 0]
    assert store.loaded(spark, "feed_pages").columns == ["source_file", "content_sha"]
    assert "raw_movies" not in store.loaded(spark, "feed_pages")._jdf.queryExecution().executedPlan().toString()
    assert tables.read_raw(spark, f"{workdir}/raw", "feed_pages").count() == 1


def test_new_files_at_a_run_time_that_does_not_increase_are_refused(spark, workdir):
    pages = [(feed_key("en_us", day), page_json([entry(1)])) for day in ("20250127", "20250128")]
    store = ingest.RawStore(workdir)
    ingest.run_loads(spark, _listing(spark, pages[:1]), store, "2025-01-28 06:00:00")
    with pytest.raises(ValueError, match="never be staged"):
        ingest.run_loads(spark, _listing(spark, pages), store, "2025-01-28 06:00:00")
    assert store.read(spark, "feed_pages").count() == 1
    ingest.run_loads(spark, _listing(spark, pages), store, "2025-01-28 06:00:01")
    assert store.read(spark, "feed_pages").count() == 2


def test_stream_and_batch_loads_share_a_store(spark, workdir):
    bad = (feed_key("en_us", "20250126"), "{")
    pages = [(feed_key("en_us", day), page_json([entry(1)])) for day in ("20250127", "20250128", "20250129")]
    store = ingest.RawStore(os.path.join(workdir, "lake"))
    ingest.run_loads(spark, _listing(spark, pages[:1]), store, "2025-01-28 06:00:00")
    source = os.path.join(workdir, "listing")
    for i in (2, 3):  # each stream starts from nothing, as after the loss of its checkpoint
        _listing(spark, [bad, *pages[:i], pages[i - 1]]).select(
            "object_key", F.lit(None).cast("timestamp_ntz").alias("last_modified"), F.lit(0).cast("bigint").alias("size_bytes"),
            "body").write.mode("append").parquet(source)
        streams.load_feed_stream(spark, source, store, os.path.join(workdir, f"checkpoint{i}"), f"2025-01-29 0{i}:00:00")
        assert sorted(r.source_file for r in store.read(spark, "feed_pages").collect()) == [k for k, _ in pages[:i]]
    assert spark.read.parquet(store.quarantine_path("stream")).count() == 1


def _history(spark, store):
    return sorted((r.raw_table, r.source_file[-8:], r.status, str(r.first_ts)[8:10], str(r.last_ts)[8:10], r.n_rows)
                  for r in load_history.read(spark, store).collect())


def test_history_covers_all_loads_and_no_text_is_read_again(spark, workdir):
    base = os.path.join(workdir, "base")
    old = [(PAGE, "a/1.json", "2025-01-01"), (PAGE, "a/1.json", "2025-01-03"), (PAGE, None, "2025-01-03"), ("{}", "a/1.json", "2025-01-02")]
    raws = {"feed_pages": raw_feed(spark, old), "genre_lists": raw_lookup(spark, [], "raw_genres"),
            "language_lists": raw_lookup(spark, [], "raw_languages")}
    for name, df in raws.items():
        df.write.parquet(os.path.join(base, f"{name}.parquet"))
    store = ingest.RawStore(os.path.join(workdir, "lake"), base=base)
    page, broken = feed_key("en_us", "20250128"), feed_key("en_us", "20250128", 2)
    listing = _listing(spark, [(page, PAGE), (broken, "{")])
    ingest.run_loads(spark, listing, store, "2025-01-28 06:00:00")
    first = [("feed_pages", "a/1.json", "loaded", "01", "03", 2), ("feed_pages", "a/1.json", "loaded", "02", "02", 1),
             ("feed_pages", page[-8:], "loaded", "28", "28", 1), ("feed_pages", broken[-8:], "rejected", "28", "28", 0)]
    assert _history(spark, store) == sorted(first)
    # Later loads know both files without the base tables; the rejected one is not judged again.
    store = ingest.RawStore(store.root)
    report = ingest.run_loads(spark, listing, store, "2025-01-29 06:00:00").first()
    assert (report.matched, report.skipped, report.rejected, report.loaded) == (2, 2, 0, 0)
    assert _history(spark, store) == sorted(first)
    # A load after which the history could not be written is caught up with.
    with pytest.MonkeyPatch.context() as stopped:
        refresh, calls = load_history.refresh, []
        stopped.setattr(load_history, "refresh", lambda *a: refresh(*a) if len(calls) < 3 and not calls.append(1) else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest.run_loads(spark, _listing(spark, [(page, "{}")]), store, "2025-01-30 06:00:00")
    assert _history(spark, store) == sorted(first)
    assert ingest.run_loads(spark, _listing(spark, [(page, "{}")]), store, "2025-01-31 06:00:00").first().loaded == 0
    assert _history(spark, store) == sorted([*first, ("feed_pages", page[-8:], "loaded", "30", "30", 1)])


def test_listing_from_a_day_on_skips_older_folders(spark, workdir):
    keys = ["movie/20250101/a.json", "movie/20250102/b.json", "references/20250103/c.json", "movie/x.json", "tmp/log/d.json"]
    landing.write_files(spark.createDataFrame([(k, "{}") for k in keys], "key string, text string"), workdir)
    assert sorted(r.object_key for r in landing.list_folder(spark, workdir, "20250102").collect()) == keys[1:3]
    assert landing.list_folder(spark, workdir, "20250104").count() == 0


def test_a_failed_write_publishes_no_file(spark, workdir):
    files = spark.createDataFrame([(f"movie/20250101/{i}.json", PAGE) for i in range(9)], "key string, text string").coalesce(1)
    landing.write_files(files.limit(1), workdir)
    broken = files.select("key", F.when(F.col("key").endswith("/8.json"), F.raise_error(F.lit("lost"))).otherwise("{}").alias("text"))
    with pytest.raises(Exception, match="lost"):
        landing.write_files(broken, workdir)
    assert [f for _, _, names in os.walk(workdir) for f in names if not f.endswith(".crc")] == ["0.json"]
    assert landing.list_folder(spark, workdir).first().body == PAGE
    landing.write_files(files, workdir)
    assert landing.list_folder(spark, workdir).count() == 9 and os.listdir(workdir) == ["movie"]


def test_addresses_of_object_stores():
    assert landing.arrow_address("s3a://bucket/landing") == "s3://bucket/landing"
    assert landing.arrow_address("wasbs://box@store/x") == "abfss://box@store/x"
    assert landing.arrow_address("file:///tmp/x") == "file:///tmp/x"


def test_feed_pages_are_read_as_a_data_source(spark, workdir):
    from feedstar.session import ship_package
    from feedstar.sources import fetch
    pages = {feed_key(loc, "20250129", p): page_json([entry(p)], p) for loc in ("en_us", "pt_br") for p in (1, 2, 3)}
    landing.write_files(spark.createDataFrame(list(pages.items()), "key string, text string"), workdir)
    ship_package(spark)
    spark.dataSource.register(fetch.feed_source(fetch.FolderTransport(tables.qualified(spark, workdir), "20250129")))
    reader = spark.read.format("paged_feed").options(url="https://feed.invalid/x", locales="en-US, pt-BR", pagesPerTask="2")
    got = reader.options(pages="3").load()
    assert got.rdd.getNumPartitions() == 3
    assert {(r.locale, r.page): r.body for r in got.collect()} == {
        (loc, p): pages[feed_key(loc.replace("-", "_").lower(), "20250129", p)] for loc in ("en-US", "pt-BR") for p in (1, 2, 3)}
    with pytest.raises(Exception, match="answered 404"):
        reader.options(pages="4").load().collect()
