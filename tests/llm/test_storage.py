"""Written intermediate tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from feedstar.llm.storage import Workspace


def test_long_texts_reach_python_in_small_batches(spark):
    def batch_sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 30, 1, 1).select(F.repeat(F.lit("a"), 1_000_000).alias("text"))
    sizes = [r.size for r in Workspace(spark, "test").save(texts.mapInArrow(batch_sizes, "size long"), "sizes").collect()]
    assert sum(sizes) >= 30_000_000 and max(sizes) < 10_000_000
