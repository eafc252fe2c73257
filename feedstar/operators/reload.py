"""Resolving reloads: one winning copy per file key.

A file key can be loaded many times (retried loads, unchanged re-uploads,
overwritten reruns). The latest load wins; among different texts loaded at
the same time the greatest text in binary order wins, so the choice is
deterministic. ``row_number() == 1`` is planned as a window group limit,
which keeps only the local winner per key before the shuffle, so a key
reloaded thousands of times costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: list) -> DataFrame:
    """Rows of ``df`` that rank first per ``key`` (rows with a NULL key part are dropped)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (df.where(present)
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def latest_documents(raw: DataFrame, key: str = "source_file", ts: str = "ingestion_ts",
                     text: str = "raw_movies") -> DataFrame:
    """The latest loaded copy of each file key (ties: greatest text)."""
    return latest_per_key(raw, key, [F.col(ts).desc(), F.col(text).desc()])
