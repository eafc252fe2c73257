"""Undoing a bad load.

The rows that it brought leave the raw tables, and everything built from them is brought to
the state it would have without them: staging, the genre history, the dimensions, the fact,
the latest feed entries and the load history. Staged rows carry their load time, so only
their own days are rewritten; the history is replayed from the loads that are left. All
tables change together or not at all.

Since the files count as never loaded, the next load takes them again if they still lie in
the landing folder: mend or remove them there first. Streams that follow a raw table see
rewritten days as new files, so start them anew with a fresh checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators import incremental
from feedstar.plans import ingest, load_history, models
from feedstar.plans.build import MODEL_TABLES, Warehouse, resolve_again
from feedstar.sources import landing, tables

#: Tables that only lose rows, since each row belongs to one load: counting them tells what was removed.
_ONLY_SHRINK = [*ingest.RAW_TABLES, "stg_movies", "stg_genres", "stg_languages", "fact_movies_genres"]


def row_changes(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """One row: how many rows of ``before`` are gone, how many are new, and how many there are now.

    Rows are the same when ``columns`` are, NULL equalling NULL; repeats count. Without columns only the numbers of rows are compared.
    """
    both = before.select(*columns, F.lit(1).alias("_was"), F.lit(0).alias("_is")).unionByName(
        after.select(*columns, F.lit(0).alias("_was"), F.lit(1).alias("_is")))
    per_row = both.groupBy(*columns).agg(F.sum("_was").alias("_was"), F.sum("_is").alias("_is"))
    lost, zero = F.coalesce(F.col("_was") - F.col("_is"), F.lit(0)), F.lit(0)
    return per_row.agg(*[F.coalesce(F.sum(n), zero).cast("bigint").alias(name) for name, n in {
        "n_removed": F.greatest(lost, zero), "n_added": F.greatest(-lost, zero), "n_rows": F.col("_is")}.items()])


def _report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        row_changes(before[name], rows, [] if name in _ONLY_SHRINK else [c for c in rows.columns if c != "scd_id"])
        .select(F.lit(name).alias("table_name"), "n_removed", "n_added", "n_rows") for name, rows in after.items()])


def retract_load(spark: SparkSession, store: ingest.RawStore, wh: Warehouse, from_ts: str, to_ts: str) -> DataFrame:
    """Remove all raw rows with ``from_ts <= ingestion_ts < to_ts`` and what was built from them.

    Returns (table_name, n_removed, n_added, n_rows) of the three raw and the seven built tables; a changed row
    counts as removed and added. Without such rows nothing is written, so a rerun changes no table.
    """
    if store.base is not None:
        raise ValueError("rows of read-only base tables can't be removed: copy them into the store first")
    path = {name: store.appended_path(name) for name in ingest.RAW_TABLES} | {name: wh.path(name) for name in MODEL_TABLES}
    never_loaded = {name: f"{text} string, source_file string, content_sha string, ingestion_ts timestamp_ntz, load_date date"
                    for name, text in landing.TEXT_COLUMN.items()}
    before = {name: tables.read_table(spark, p, never_loaded.get(name)) for name, p in path.items()}
    missing = [name for name, rows in before.items() if rows is None]
    if missing:
        raise ValueError(f"not built yet: {', '.join(missing)}")
    lo, hi = (F.lit(t).cast("timestamp_ntz") for t in (from_ts, to_ts))
    inside = (F.col("ingestion_ts") >= lo) & (F.col("ingestion_ts") < hi)
    days = {name: [r[0] for r in before[name].where(inside & F.col("load_date").between(F.to_date(lo), F.to_date(hi)))
                   .select("load_date").distinct().collect()] for name in ingest.RAW_TABLES}
    if not any(days.values()):
        return _report(before, before)
    left = {name: before[name].where(~inside) for name in _ONLY_SHRINK if "ingestion_ts" in before[name].columns}

    with tables.change(spark, store.root) as change:
        def drop_days(name: str, touched: list) -> None:
            tables.replace_partitions(left[name].where(F.col("load_date").isin(touched)), path[name], "load_date",
                                      {str(d) for d in touched}.__contains__, change=change)

        for name, touched in days.items():
            if touched:
                drop_days(name, touched)
        if days["feed_pages"]:
            drop_days("stg_movies", days["feed_pages"])
            tables.overwrite(models.fact_movies_genres(left["stg_movies"]), path["fact_movies_genres"], change=change)
            if tables.current_version(spark, store.kept_entries().path("latest_entries")):
                gone = before["feed_pages"].where(inside & F.col("load_date").isin(days["feed_pages"]))
                resolve_again(spark, gone, left["feed_pages"], incremental.mark_value(left["feed_pages"]), store.kept_entries(), change=change)
        if days["genre_lists"]:
            history = models.snapshot_history(None, left["stg_genres"], "genre_id", "genre_name")
            tables.overwrite(left["stg_genres"], path["stg_genres"], change=change)
            tables.overwrite(history, path["snap_genres"], change=change)
            tables.overwrite(models.dim_from_history(history, "genre_id", "genre_name"), path["dim_genres"], change=change)
            applied = left["stg_genres"].agg(F.max("ingestion_ts").alias("applied_ts")).where("applied_ts is not null")
            tables.overwrite(applied, wh.path("snap_genres_runs"), change=change)
        if days["language_lists"]:
            tables.overwrite(left["stg_languages"], path["stg_languages"], change=change)
            tables.overwrite(models.dim_languages(left["stg_languages"]), path["dim_languages"], change=change)
        load_history.restart(spark, store, change)
    load_history.refresh(spark, store)
    return _report(before, {name: tables.read_table(spark, p, never_loaded.get(name)) for name, p in path.items()})
