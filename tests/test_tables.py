"""Stored tables: whole after a stop at any point, readable when empty, streamed by path."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedstar.plans import models
from feedstar.sources import tables
from feedstar.streaming import jobs as streams
from tests.conftest import entry, feed_key, page_json, raw_feed


def rows(spark, path):
    return sorted(tuple(r) for r in tables.read_table(spark, path).collect())


def days(spark, *values):
    return spark.createDataFrame([(n, d) for n, d in values], "n long, d string").select("n", F.to_date("d").alias("day"))


def test_a_write_that_stops_leaves_the_table_as_it_was(spark, workdir, monkeypatch):
    tables.overwrite(spark.range(3), workdir)
    writes = {"overwrite": lambda: tables.overwrite(tables.read_table(spark, workdir).where("id > 0"), workdir),
              "append": lambda: tables.append(spark.range(5, 7), workdir)}
    for name, write in writes.items():
        before = rows(spark, workdir)
        with monkeypatch.context() as stopped:  # all rows are written, but the version file is not
            stopped.setattr(tables, "commit_version", lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                write()
        assert rows(spark, workdir) == before, name
        failing = tables.read_table(spark, workdir).select(F.raise_error(F.lit("broken")).cast("bigint").alias("id"))
        with pytest.raises(Exception, match="broken"):
            tables.append(failing, workdir)
        assert rows(spark, workdir) == before, name
        write()
    assert rows(spark, workdir) == [(1,), (2,), (5,), (6,)]
    assert len(tables.unused_folders(spark, workdir)) == 5


def test_a_second_writer_fails_instead_of_mixing_rows(spark, workdir):
    tables.overwrite(spark.range(1), workdir)
    seen = tables.current_version(spark, workdir)
    tables.append(spark.range(1), workdir)
    with pytest.raises(tables.ConcurrentWriteError):
        tables.commit_version(spark, workdir, {"schema": seen["schema"], "folders": []}, seen)
    assert rows(spark, workdir) == [(0,), (0,)]


def test_partitions_are_replaced_together(spark, workdir):
    tables.append(days(spark, (1, "2025-01-01"), (2, "2025-01-02"), (3, None)), workdir, ["day"])
    tables.append(days(spark, (4, "2025-01-02"), (5, "2025-01-03")), workdir, ["day"])
    assert set(tables.partitions(spark, workdir, "day")) == {"2025-01-01", "2025-01-02", "2025-01-03", "__HIVE_DEFAULT_PARTITION__"}
    tables.replace_partitions(days(spark, (6, "2025-01-02")), workdir, "day", lambda d: d in ("2025-01-02", "2025-01-03"))
    tables.append(days(spark, (7, "2025-01-03")), workdir, ["day"])
    tables.replace_partitions(days(spark), workdir, "day", lambda d: d == "2025-01-01")
    found = tables.read_table(spark, workdir)
    assert sorted((r.n, str(r.day)) for r in found.collect()) == [(3, "None"), (6, "2025-01-02"), (7, "2025-01-03")]
    assert found.schema.simpleString() == "struct<n:bigint,day:date>"
    assert "PartitionFilters: [isnotnull(day" in found.where("day = '2025-01-03'")._jdf.queryExecution().toString()


def test_tables_without_rows_keep_their_columns(spark, workdir):
    path = os.path.join(workdir, "t")
    assert tables.read_table(spark, path) is None
    tables.append(days(spark), path, ["day"])
    assert tables.read_table(spark, path).schema.simpleString() == "struct<n:bigint,day:date>" and rows(spark, path) == []
    tables.append(days(spark, (1, "2025-01-01")), path, ["day"])
    assert len(rows(spark, path)) == 1


def test_folders_without_a_commit_are_ignored(spark, workdir):
    half = os.path.join(workdir, "half")
    spark.range(3).write.parquet(half)
    assert tables.read_table(spark, half).count() == 3
    os.remove(os.path.join(half, "_SUCCESS"))  # as a stopped job leaves it
    assert tables.read_table(spark, half) is None


def test_streams_read_stored_tables(spark, workdir):
    raw = raw_feed(spark, [(page_json([entry(i)]), feed_key("en_us", f"2025010{i}"), f"2025-01-0{i} 06:00:00") for i in (1, 2, 3)])
    dated = raw.withColumn("load_date", F.to_date("ingestion_ts"))
    tables.append(dated.where("load_date < '2025-01-03'"), os.path.join(workdir, "feed_pages"), ["load_date"])
    source, glob = tables.stream_source(spark, workdir, "feed_pages")
    out, checkpoint = os.path.join(workdir, "out"), os.path.join(workdir, "checkpoint")
    streams.stage_feed_stream(spark, source, out, checkpoint, glob=glob)
    assert streams.read_sink(spark, out).count() == 2
    tables.append(dated.where("load_date = '2025-01-03'"), os.path.join(workdir, "feed_pages"), ["load_date"])
    streams.stage_feed_stream(spark, source, out, checkpoint, glob=glob)
    assert sorted(streams.read_sink(spark, out).select(*models.STG_MOVIES_COLUMNS).collect()) == sorted(models.stg_movies(raw).collect())
