"""Undoing loads: every table equals one built without them, all change together, and a rerun changes nothing."""

from __future__ import annotations

import os

import pytest

from feedstar.jobs import landing as jobs
from feedstar.plans import build, ingest, load_history, models, retract
from feedstar.sources import tables
from tests.conftest import entry, feed_key, page_json

FIRST, BAD, LAST = "2025-01-01 06:00:00", "2025-01-02 06:00:00", "2025-01-03 06:00:00"


def landed(day: int) -> list[tuple[str, str]]:
    names = {1: "Action", 2: "Broken", 3: "Action"}[day]
    date = f"2025010{day}"
    return [(feed_key("en_us", date), page_json([entry(day, genres=(1, 2)), entry(9)])),
            (feed_key("en_us", "20250101", 2), page_json([entry(10 + day)])),
            (f"references/{date}/feed_references_genres_{date}.json", f'{{"genres": [{{"id": 1, "name": "{names}"}}, {{"id": {day + 5}, "name": "Day {day}"}}]}}'),
            (f"references/{date}/feed_references_languages_{date}.json", f'[{{"iso_639_1": "en", "english_name": "English {min(day, 2)}"}}]')]


def build_all(spark, root, loads):
    store = ingest.RawStore(root)
    wh = build.Warehouse(os.path.join(root, "models"))
    for day, ts in loads:
        load(spark, store, wh, day, ts)
    return store, wh


def load(spark, store, wh, day, ts):
    ingest.run_loads(spark, spark.createDataFrame(landed(day), "object_key string, body string").coalesce(1), store, ts)
    build.star_schema_build(spark, *[store.read(spark, n) for n in ingest.RAW_TABLES], wh)
    build.build_latest_entries(spark, store.read(spark, "feed_pages"), store.kept_entries())


def contents(spark, store, wh):
    frames = {n: store.read(spark, n) for n in ingest.RAW_TABLES} | {n: wh.read(spark, n) for n in build.MODEL_TABLES}
    frames |= {"latest": store.kept_entries().read(spark, "latest_entries").select(*models.LATEST_ENTRY_COLUMNS), "known": load_history.read(spark, store)}
    return {n: sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=str) for n, df in frames.items()}


def test_tables_equal_a_build_without_the_load(spark, workdir, monkeypatch):
    store, wh = build_all(spark, os.path.join(workdir, "a"), [(1, FIRST), (2, BAD), (3, LAST)])
    without = contents(spark, *build_all(spark, os.path.join(workdir, "b"), [(1, FIRST), (3, LAST)]))
    before = contents(spark, store, wh)
    assert before != without

    with monkeypatch.context() as stopped:  # all other tables are written already when the job fails
        stopped.setattr(load_history, "restart", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            retract.retract_load(spark, store, wh, BAD, LAST)
    assert contents(spark, store, wh) == before

    report = {r.table_name: tuple(r)[1:] for r in retract.retract_load(spark, store, wh, BAD, LAST).collect()}
    assert contents(spark, store, wh) == without
    assert list(report) == [*ingest.RAW_TABLES, *build.MODEL_TABLES]
    assert report["genre_lists"] == (1, 0, 2) and report["fact_movies_genres"][1] == 0
    # Genre 1 was renamed and renamed back: three versions become the first one, open again; genre 7 goes.
    assert report["snap_genres"] == (4, 1, 3) and report["dim_genres"] == (1, 0, 3)

    numbers = [tables.current_version(spark, wh.path(n))["number"] for n in build.MODEL_TABLES]
    again = {r.table_name: tuple(r)[1:] for r in retract.retract_load(spark, store, wh, BAD, LAST).collect()}
    assert again == {n: (0, 0, rows) for n, (_, _, rows) in report.items()}
    assert [tables.current_version(spark, wh.path(n))["number"] for n in build.MODEL_TABLES] == numbers
    # A load after the retraction goes on from what is left.
    load(spark, store, wh, 2, "2025-01-04 06:00:00")
    assert ("Broken",) in [tuple(r) for r in wh.read(spark, "dim_genres").select("genre_name").collect()]


def test_all_loads_can_go(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    gone = {r.table_name: r for r in jobs.retract_load(spark, folder, "2000-01-01 00:00:00", "2100-01-01 00:00:00").collect()}
    assert len(gone) == 10 and all(r.n_rows == 0 and r.n_added == 0 and r.n_removed > 0 for r in gone.values())


def test_tables_change_together(spark, workdir):
    a, b = (os.path.join(workdir, n) for n in "ab")
    tables.overwrite(spark.range(1), a)

    def counts():
        return [None if df is None else df.count() for df in (tables.read_table(spark, p) for p in (a, b))]

    with tables.change(spark, workdir) as change:
        tables.overwrite(spark.range(5), a, change=change)
        tables.overwrite(spark.range(5), b, change=change)
        assert counts() == [1, None]
    assert counts() == [5, 5]
    # A write that finishes first wins; the change that it overtook leaves no trace in either table.
    with pytest.raises(tables.ConcurrentWriteError), tables.change(spark, workdir) as change:
        tables.overwrite(spark.range(7), a, change=change)
        tables.overwrite(spark.range(7), b, change=change)
        tables.append(spark.range(1), a)
    assert counts() == [6, 5]
    os.rename(workdir, workdir + "-moved")
    assert tables.read_table(spark, a.replace(workdir, workdir + "-moved")).count() == 6
