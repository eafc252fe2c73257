"""What each load changed in the fact table of movie popularity.

Copies of the fact table elsewhere can follow these changes instead of loading it anew.
A page's entries count from its load until the page is loaded again. So each fact row has
a few spans of time, and its state after any load is made of the spans that cover it. A
refresh reads only the new loads and the stored entries of the ranking dates they touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedstar.functions import paths as P
from feedstar.operators import flatten, incremental
from feedstar.operators.reload import latest_per_key
from feedstar.plans import analytics
from feedstar.plans.build import Warehouse, build_latest_entries, entries_of
from feedstar.sources import tables

CHANGES, VIEWS = "fct_movie_views_changes", "fct_movie_views"
KEY = ["movie_id", "file_ranking_date", "file_locale"]
VALUES = ["feed_rank", "popularity", "vote_average", "vote_count"]


def changes_by_load(new: DataFrame, known: DataFrame | None = None, prefix: str = P.DEFAULT_PREFIX) -> DataFrame:
    """Rows of the fact table that each load of ``new`` inserted, updated or deleted.

    ``known`` has the latest entries before these loads, at least those of the ranking dates they touch.
    """
    earlier = F.lit("0001-01-01").cast("timestamp_ntz")
    loads = new.where("source_file is not null").select("source_file", "ingestion_ts").distinct()
    next_load = F.lead("ingestion_ts").over(Window.partitionBy("source_file").orderBy("ingestion_ts"))
    pages = latest_per_key(new, ["source_file", "ingestion_ts"], [F.col("raw_movies").desc()])
    entries = flatten.typed_entries(flatten.feed_entries(pages, prefix=prefix), ["source_file", "page", "pos", "ingestion_ts"])
    entries = entries.join(loads.select("*", next_load.alias("until")), ["source_file", "ingestion_ts"]).withColumnRenamed("ingestion_ts", "since")
    if known is not None:
        first = loads.groupBy("source_file").agg(F.min("ingestion_ts").alias("until"))
        entries = entries.unionByName(known.drop("ingestion_ts").withColumn("since", earlier).join(first, "source_file", "left"))

    spans = analytics.movie_views(entries, ["since", "until"]).groupBy(*KEY).agg(F.collect_list(F.struct("since", "until", *VALUES)).alias("spans"))
    times = F.array_compact(F.array_distinct(F.concat("spans.since", "spans.until")))
    each = spans.select(*KEY, "spans", F.explode(times).alias("ingestion_ts"))
    ts = F.col("ingestion_ts")
    covering = each.withColumn("spans", F.filter("spans", lambda s: (s.since <= ts) & (s.until.isNull() | (s.until > ts))))
    best = [F.array_min("spans.feed_rank").alias("feed_rank"), *[F.array_max(f"spans.{c}").alias(c) for c in VALUES[1:]]]
    states = covering.select(*KEY, "ingestion_ts", F.when(F.size("spans") > 0, F.struct(*best)).alias("now"))
    pairs = states.withColumn("before", F.lag("now").over(Window.partitionBy(*KEY).orderBy("ingestion_ts")))
    return pairs.withColumn("change", _change(F.col("before"), F.col("now"))).where(F.col("change").isNotNull() & (ts > earlier)).select(
        "ingestion_ts", *KEY, "change", *[F.col(f"now.{c}").alias(c) for c in VALUES])


def _change(before: Column, now: Column) -> Column:
    return (F.when(before.isNull() & now.isNotNull(), "insert").when(before.isNotNull() & now.isNull(), "delete")
            .when(~before.eqNullSafe(now), "update"))


def refresh(spark: SparkSession, raw: DataFrame, wh: Warehouse, prefix: str = P.DEFAULT_PREFIX) -> None:
    """Append the changes of loads newer than the last refresh and apply them to the stored fact table.

    Both tables and the latest entries beside them change together; without new loads nothing is written.
    """
    version = tables.current_version(spark, wh.path("latest_entries"))
    new = incremental.high_water_filter(raw, version["mark"]) if version and version["mark"] else raw
    if version and incremental.mark_value(new) is None:
        return
    known = None
    if version:
        dates = new.where("source_file is not null").select(P.path_date(F.col("source_file"))).distinct().collect()
        known = entries_of(wh.read(spark, "latest_entries"), [str(r[0]) for r in dates if r[0]])
    changes = changes_by_load(new, known, prefix).checkpoint()
    last = latest_per_key(changes, KEY, [F.col("ingestion_ts").desc()])
    rows = last.where("change <> 'delete'").select(*KEY, *VALUES)
    touched = {str(r[0]) for r in changes.select("file_ranking_date").distinct().collect()}
    stored = wh.read(spark, VIEWS)
    if stored is not None:
        days = stored.where(F.col("file_ranking_date").cast("string").isin(list(touched)))
        rows = rows.unionByName(days.join(last, KEY, "left_anti"))
    with tables.change(spark, wh.root) as change:
        tables.append(changes, wh.path(CHANGES), change=change)
        tables.replace_partitions(rows.hint("rebalance", "file_ranking_date"), wh.path(VIEWS), "file_ranking_date", touched.__contains__, change=change)
        build_latest_entries(spark, raw, wh, prefix, change)
