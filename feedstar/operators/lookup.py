"""Joining a fact to small dimension tables.

A dimension is broadcast only after its row count has been measured below a
bound; otherwise the join is left to the planner (sort-merge, or adaptive
execution's runtime broadcast when the measured size allows). Lookup lists
do not grow with the feed, so in practice they broadcast and the fact side
is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def small_enough(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counting stops early past the bound)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(left: DataFrame, dim: DataFrame, condition, how: str = "left",
                max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``left`` to ``dim``, broadcasting ``dim`` only when its size is proven small."""
    right = F.broadcast(dim) if small_enough(dim, max_rows) else dim
    return left.join(right, condition, how)


def add_names(left: DataFrame, dim: DataFrame, left_key: str, dim_key: str, name_col: str,
              out: str | None = None, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``dim.name_col`` (as ``out``) where ``left_key`` equals ``dim_key`` exactly; keeps every left row."""
    d = dim.select(F.col(dim_key).alias("_dim_key"), F.col(name_col).alias(out or name_col))
    cond: Column = left[left_key] == d["_dim_key"]
    return lookup_join(left, d, cond, "left", max_rows).drop("_dim_key")
