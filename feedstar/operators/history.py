"""Type-2 history (slowly changing dimension) by column comparison.

A snapshot run at time ``t`` compares each key's source value with the
key's open version: a new key opens a version, a changed value (NULL-safe,
exact) closes the open version at ``t`` and opens another, an equal value
changes nothing and a key missing from the source stays open.

Replaying many runs is one window pass rather than one job per run: per key,
the runs where its value differs from the previous run's value are exactly
the runs that open versions, and each version closes at the next one. The
existing open versions seed the comparison, so a replay continues a stored
history. Window partitions hold one row per (key, run), which is bounded by
the number of runs, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["snapshot_ts", "scd_id", "valid_from", "valid_to"]


class SnapshotSourceError(ValueError):
    """The snapshot source has a NULL or repeated key."""


def resolve_source(rows: DataFrame, key: str, value: str, ts: str) -> DataFrame:
    """Source value per (key, run) from staged rows: the smallest value, NULL last."""
    return rows.groupBy(key, ts).agg(F.min(value).alias(value))


def check_source(source: DataFrame, key: str, ts: str) -> None:
    """Fail when the source has a NULL key or two rows for one key in one run."""
    bad = (source.groupBy(key, ts).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col(key).isNull() | (F.col("n") > 1)).limit(1).collect())
    if bad:
        raise SnapshotSourceError(f"snapshot source has a NULL or repeated {key}: {bad[0][key]!r}")


def _scd_id(key: str, ts_col: str):
    return F.md5(F.concat_ws("|", F.col(key).cast("string"), F.col(ts_col).cast("string")))


def replay(history: DataFrame | None, source: DataFrame, key: str, value: str,
           ts: str = "ingestion_ts") -> DataFrame:
    """Apply one snapshot run per distinct ``ts`` of ``source``, in increasing order.

    ``source`` has one row per (key, ts) (see :func:`resolve_source`); runs at or
    before the history's newest change are skipped, so a rerun changes nothing.
    Returns the full history: key, value, snapshot_ts, scd_id, valid_from, valid_to.
    """
    check_source(source, key, ts)
    runs = source.select(key, value, F.col(ts).alias("_t"), F.lit(False).alias("_seed"))
    if history is not None:
        last = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).scalar()
        runs = runs.where(F.coalesce(F.col("_t") > last, F.lit(True)))
        open_rows = history.where(F.col("valid_to").isNull())
        seeds = open_rows.select(key, value, F.col("valid_from").alias("_t"), F.lit(True).alias("_seed"),
                                 "snapshot_ts", "scd_id")
        closed = history.where(F.col("valid_to").isNotNull()).select(key, value, *HISTORY_COLUMNS)
    else:
        seeds = None
        closed = None

    seq = runs.withColumn("snapshot_ts", F.lit(None).cast("timestamp_ntz")).withColumn(
        "scd_id", F.lit(None).cast("string"))
    if seeds is not None:
        seq = seq.unionByName(seeds)
    by_key = Window.partitionBy(key).orderBy(F.col("_t"), F.col("_seed").desc())
    seq = seq.select("*", F.lag(value).over(by_key).alias("_prev_value"),
                     F.lag(F.lit(1)).over(by_key).isNotNull().alias("_has_prev"))
    opens = seq.where(F.col("_seed") | ~F.col("_has_prev") | ~F.col(value).eqNullSafe(F.col("_prev_value")))
    # After keeping only version starts, the next start closes each version.
    opens = opens.withColumn("valid_to", F.lead("_t").over(Window.partitionBy(key).orderBy("_t")))
    versions = opens.select(
        key, value,
        F.when(F.col("_seed"), F.col("snapshot_ts")).otherwise(F.col("_t")).alias("snapshot_ts"),
        F.when(F.col("_seed"), F.col("scd_id")).otherwise(_scd_id(key, "_t")).alias("scd_id"),
        F.col("_t").alias("valid_from"),
        "valid_to")
    return versions if closed is None else closed.unionByName(versions)


def snapshot(history: DataFrame | None, source: DataFrame, key: str, value: str, run_ts: str) -> DataFrame:
    """One snapshot run at ``run_ts`` (timestamp text) over a source with one row per key.

    Fails on a NULL or repeated key; otherwise as :func:`replay` with a single run.
    """
    t = F.lit(run_ts).cast("timestamp_ntz")
    return replay(history, source.select(key, value, t.alias("ingestion_ts")), key, value, "ingestion_ts")


def current(history: DataFrame, key: str, value: str) -> DataFrame:
    """Open versions: the current value of each key."""
    return history.where(F.col("valid_to").isNull()).select(key, value)


def as_of(facts: DataFrame, history: DataFrame, key: str, value: str, ts: str, out: str) -> DataFrame:
    """Label each fact row with the value of the version covering its ``ts``.

    An equi-join on the key with a range condition; every fact row is kept.
    The history side is one row per version (keys x changes, not data
    volume), so it is broadcast once its size is checked: a key holding a
    large share of the facts then never lands in a single join task.
    """
    from feedstar.operators.lookup import lookup_join
    h = history.select(F.col(key).alias("_hk"), F.col(value).alias(out), "valid_from", "valid_to")
    cond = ((facts[key] == h["_hk"]) & (h["valid_from"] <= facts[ts])
            & (h["valid_to"].isNull() | (facts[ts] < h["valid_to"])))
    return lookup_join(facts, h, cond, "left").drop("_hk", "valid_from", "valid_to")
