"""Vectors of whole numbers, so that products and distances are exact and the same on every run."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(embedding: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def common_length(vectors: DataFrame, embedding: str) -> int:
    """The length that most vectors have, the shorter of ties; 0 without vectors."""
    most = vectors.groupBy(F.size(embedding).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return most.n if most else 0


def whole(column: pa.Array | pa.ChunkedArray, scale: int, length: int) -> np.ndarray:
    """floor(scale * x) of each component, one row per vector.

    Components are held within bounds that keep every squared distance and inner
    product of two vectors inside 64 bits.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)
    most = int((2 ** 62 / max(length, 1)) ** 0.5) // 2
    return np.clip(np.floor(values * scale), -most, most).astype(np.int64)
