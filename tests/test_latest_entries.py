"""The stored latest entries equal resolving the whole raw feed, and a refresh rewrites only the dates it touches."""

from __future__ import annotations

import os

from feedstar.jobs import analytics, common
from feedstar.plans import build, ingest, models
from feedstar.sources import landing, tables
from tests.conftest import entry, feed_key, page_json, raw_feed


def _sorted(df):
    return sorted((tuple(r) for r in df.select(*models.LATEST_ENTRY_COLUMNS).collect()), key=str)


def test_a_refresh_equals_a_full_build(spark, workdir):
    a, b, c = (feed_key("en_us", day) for day in ("20250101", "20250102", "20250103"))
    loads = [(page_json([entry(1), entry(2)]), a, "2025-01-01"), (page_json([entry(3)]), b, "2025-01-02"), (page_json([entry(4)]), "odd", "2025-01-02"),
             (page_json([entry(9)]), feed_key("en_us", "20250101", 2), "2025-01-02"),
             (page_json([entry(1)]), a, "2025-01-03"), (page_json([entry(1), entry(7)]), a, "2025-01-03"), (page_json([entry(5)]), None, "2025-01-03"),
             (page_json([]), "odd", "2025-01-04"), (page_json([entry(6)]), c, "2025-01-04")]
    wh = build.Warehouse(workdir)
    touched = []
    for upto in (4, 7, 9, 9):
        raw = raw_feed(spark, loads[:upto])
        touched.append(sorted(build.build_latest_entries(spark, raw, wh)))
        assert _sorted(wh.read(spark, "latest_entries")) == _sorted(models.latest_feed_entries(raw))
    assert touched == [["2025-01-01", "2025-01-02", tables.NO_VALUE], ["2025-01-01"], ["2025-01-03", tables.NO_VALUE], []]
    # Entries of the second date were written once and never again.
    assert len({f.split("/")[0] for f in tables.partitions(spark, workdir + "/latest_entries", "file_ranking_date")["2025-01-02"]}) == 1


def test_analyses_read_the_kept_entries_while_they_are_current(spark, workdir):
    pages = [(feed_key("en_us", f"2025010{d}"), page_json([entry(d)])) for d in (1, 2)]
    store, folder = ingest.RawStore(workdir), os.path.join(workdir, "raw")

    def load(n, ts):
        rows = spark.createDataFrame(pages[:n], "object_key string, body string")
        ingest.run_loads(spark, rows, store, ts)

    def plan():
        return common.entries(spark, folder)._jdf.queryExecution().toString()

    load(1, "2025-01-01 06:00:00")
    build.build_latest_entries(spark, store.read(spark, "feed_pages"), store.kept_entries())
    assert "raw_movies" not in plan() and "Exchange" not in plan()
    load(2, "2025-01-02 06:00:00")
    assert "raw_movies" in plan() and analytics.top_movies_per_day(spark, folder).count() == 2
    build.build_latest_entries(spark, store.read(spark, "feed_pages"), store.kept_entries())
    assert "raw_movies" not in plan() and analytics.top_movies_per_day(spark, folder).count() == 2
    assert landing.TEXT_COLUMN["feed_pages"] == "raw_movies"
