"""Incremental processing by load time.

A target built from a raw table remembers how far it got through its newest
``ingestion_ts`` (the high-water mark). A run takes only raw rows strictly
newer than the mark, transforms them and appends them in one job commit, so
a failed run leaves the target as it was and the retry recomputes the same
mark. A missing or empty target has no mark and takes everything. The mark
(one value) is read first and applied as a literal, so the filter reaches
the Parquet scan and row groups of older loads are skipped from their
statistics. A run with nothing newer writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.sources import tables


def mark_of(df: DataFrame, ts: str = "ingestion_ts") -> Column:
    """The newest ``ts`` of ``df`` as a scalar-subquery column (NULL when empty)."""
    return df.agg(F.max(ts)).scalar()


def high_water_filter(df: DataFrame, mark: Column | str | None, ts: str = "ingestion_ts") -> DataFrame:
    """Rows with ``ts`` strictly after ``mark``; a NULL or absent mark keeps every row.

    ``mark`` may be a Column (e.g. from :func:`mark_of`), a timestamp literal
    text such as ``'2025-01-20 00:00:00'``, or None.
    """
    if mark is None:
        return df
    if isinstance(mark, str):
        mark = F.lit(mark).cast("timestamp_ntz")
    return df.where(F.coalesce(F.col(ts) > mark, mark.isNull()))


def high_water_marks(named: dict[str, DataFrame], ts: str = "ingestion_ts") -> DataFrame:
    """Per table: ``mark`` (newest ``ts``), ``n_rows`` and ``n_at_mark`` (rows at the mark).

    Rows are first counted per load time (a partial aggregate, so the shuffle
    carries one row per distinct load time), then the mark and its count are
    read from those counts.
    """
    parts = []
    for name, df in named.items():
        per_ts = df.groupBy(ts).agg(F.count(F.lit(1)).alias("n"))
        summary = per_ts.agg(F.max(ts).alias("mark"),
                             F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                             F.coalesce(F.max_by("n", ts), F.lit(0)).cast("bigint").alias("n_at_mark"))
        parts.append(summary.select(F.lit(name).alias("table_name"), "mark", "n_rows", "n_at_mark"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mark_value(df: DataFrame, ts: str = "ingestion_ts"):
    """The newest ``ts`` of ``df`` as a Python value (None when empty).

    Used as a literal, the mark reaches the Parquet scan as a pushed filter,
    so row groups whose newest load time is at or before it are skipped
    from their statistics without being read.
    """
    return df.agg(F.max(ts)).collect()[0][0]


def table_mark(spark: SparkSession, target: DataFrame, path: str, ts: str = "ingestion_ts",
               day_col: str | None = None):
    """The target's newest ``ts``; with a day partition column only the newest day is read.

    The day column is the calendar day of ``ts``, so the newest day's folder
    holds the newest load time, and the scan is pruned to that folder.
    """
    if day_col:
        day = max((d for d in tables.partitions(spark, path, day_col) if d != tables.NO_VALUE), default=None)
        if day is not None:
            return mark_value(target.where(F.col(day_col) == F.lit(day).cast("date")), ts)
    return mark_value(target, ts)


def append_increment(spark: SparkSession, source: DataFrame, target_path: str,
                     transform: Callable[[DataFrame], DataFrame], ts: str = "ingestion_ts",
                     partition_by: list[str] | None = None) -> bool:
    """Append ``transform`` of the source rows newer than the target's mark.

    Returns False (and writes nothing) when there is nothing new.
    """
    target = tables.read_table(spark, target_path)
    batch = source
    if target is not None:
        day_col = "load_date" if "load_date" in (partition_by or []) else None
        mark = table_mark(spark, target, target_path, ts, day_col)
        if mark is not None:
            mark_lit = F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz")
            batch = source.where(F.col(ts) > mark_lit)
            if "load_date" in source.columns:
                # Day-partitioned sources: prune folders of days before the mark's day.
                batch = batch.where(F.col("load_date").isNull() | (F.col("load_date") >= F.to_date(mark_lit)))
        if batch.select(ts).limit(1).count() == 0:
            return False
    tables.append(transform(batch), target_path, partition_by)
    return True


def replace_window(spark: SparkSession, source: DataFrame, target_path: str,
                   transform: Callable[[DataFrame], DataFrame], from_ts: str, to_ts: str,
                   ts: str = "ingestion_ts", day_col: str = "load_date") -> DataFrame:
    """Rebuild the target's rows with ``from_ts <= ts < to_ts`` from the source.

    The target is partitioned by ``day_col`` (the calendar day of ``ts``).
    Only the day partitions the window touches are rewritten, all at once;
    rows of those days outside the window are carried over unchanged, and
    other days are not touched. Returns the window's rows.
    """
    lo = F.lit(from_ts).cast("timestamp_ntz")
    hi = F.lit(to_ts).cast("timestamp_ntz")
    fresh = transform(source.where((F.col(ts) >= lo) & (F.col(ts) < hi)))
    current = tables.read_table(spark, target_path)
    if current is not None:
        first_day, last_day = F.to_date(lo), F.to_date(hi)
        kept = current.where((F.col(day_col) >= first_day) & (F.col(day_col) <= last_day)
                             & ((F.col(ts) < lo) | (F.col(ts) >= hi)))
        fresh = fresh.unionByName(kept.select(*fresh.columns))
    tables.replace_partitions(fresh, target_path, day_col, lambda day: from_ts[:10] <= day <= to_ts[:10])
    return tables.read_table(spark, target_path).where((F.col(ts) >= lo) & (F.col(ts) < hi))
