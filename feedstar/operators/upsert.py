"""Keyed merge: keep one current row per key, newest load winning.

A merge folds a batch of staged rows into a keyed table. The winner per key
is the greatest row under a fixed ordering, which is associative and
commutative, and the per-key load count is a sum over distinct load times;
so merging batches in any order gives the table one merge of everything
would. A log of merged load times makes a repeated batch a no-op. Rows and log
are two partitions of one table and are written together, so no stop can
leave rows without the log of what they hold.

Within a batch the winner is taken with ``row_number() == 1`` (a window
group limit: map tasks keep only their local winner, so a key present in
every list does not pile up in one task), and load counts come from a
partial aggregate over (key, load time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.operators.reload import latest_per_key
from feedstar.sources import tables

PART = "part"


def merge(current: DataFrame | None, batch: DataFrame, key: str, order: list[Column],
          ts: str = "ingestion_ts", count_col: str = "n_loads") -> DataFrame:
    """The keyed table after folding ``batch`` (rows with a non-null key) into ``current``."""
    rows = batch.where(F.col(key).isNotNull())
    winners = latest_per_key(rows, key, order)
    loads = rows.select(key, ts).distinct().groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    fresh = winners.join(loads, key)
    if current is None:
        return fresh
    combined = current.unionByName(fresh.select(*current.columns))
    totals = combined.groupBy(key).agg(F.sum(count_col).alias(count_col))
    return latest_per_key(combined.drop(count_col), key, order).join(totals, key)


def upsert(spark: SparkSession, batch: DataFrame, path: str, key: str, order: list[Column],
           ts: str = "ingestion_ts", count_col: str = "n_loads") -> None:
    """Merge the load times of ``batch`` not merged before into the keyed table at ``path``."""
    stored = tables.read_table(spark, path)
    current = read(spark, path)
    loads = batch.select(ts).distinct()
    if stored is not None:
        merged_log = stored.where(F.col(PART) == "loads").select(ts)
        batch = batch.join(F.broadcast(merged_log), ts, "left_anti") if _small(merged_log) else \
            batch.join(merged_log, ts, "left_anti")
        loads = loads.union(merged_log).distinct()
    rows = merge(current, batch, key, order, ts, count_col).withColumn(PART, F.lit("rows"))
    both = rows.unionByName(loads.withColumn(PART, F.lit("loads")), allowMissingColumns=True)
    tables.overwrite(both, path, partition_by=[PART])


def _small(df: DataFrame) -> bool:
    from feedstar.operators.lookup import small_enough
    return small_enough(df)


def read(spark: SparkSession, path: str) -> DataFrame | None:
    """The current row of each key, or None before the first merge."""
    stored = tables.read_table(spark, path)
    return None if stored is None else stored.where(F.col(PART) == "rows").drop(PART)
