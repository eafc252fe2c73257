"""Strassen products and mined negatives against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedstar.llm import hard_negatives as mining
from feedstar.llm.hard_negatives import Best, hard_negatives, multiply

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 129), (70, 35, 101), (200, 130, 67), (0, 64, 64)])
@pytest.mark.parametrize("most", [300, 2 ** 28])
def test_products_are_exact(shape, most):
    draw = np.random.default_rng(sum(shape))
    a, b = draw.integers(-most, most, shape[:2]), draw.integers(-most, most, shape[1:])
    assert (multiply(a, b) == a.astype(object) @ b.astype(object)).all()


def test_heaps_merge_to_the_heap_of_both():
    scores = np.random.default_rng(5).integers(0, 6, (8, 40))
    whole = Best.of(scores.copy(), np.arange(40), 4)
    parts = Best.of(scores[:, 25:].copy(), np.arange(25, 40), 4).merge(Best.of(scores[:, :25].copy(), np.arange(25), 4))
    assert (whole.scores == parts.scores).all() and (whole.ids == parts.ids).all()


def plain(rows, step):
    kept = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (vector, label) in kept.items():
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (v, other) in kept.items() if i != anchor)
        for positive_score, positive in [(-s, i) for s, i, other in scored if other == label][:5]:
            window = [(-s, i) for s, i, other in scored if other != label and 50 * positive_score <= -100 * s <= 95 * positive_score]
            out |= {(anchor, positive, rank, i, positive_score, s) for rank, (s, i) in enumerate(window[:3], 1)}
    return out


def test_negatives_are_those_of_brute_force(spark, monkeypatch):
    for name, value in {"ROWS": 150, "ANCHORS": 20, "TILE_ROWS": 64, "TILE_ANCHORS": 7}.items():
        monkeypatch.setattr(mining, name, value)
    draw = np.random.default_rng(2)
    values = (np.repeat(draw.normal(size=(15, 12)), 60, axis=0) + draw.normal(scale=0.7, size=(900, 12))).round(1)
    values[100:140] = values[100]  # ties
    rows = [(i, v.tolist(), 0 if i % 3 == 0 else int(draw.integers(0, 30))) for i, v in enumerate(values)]
    odd = [(1000, None, 1), (1010, [float("nan")] * 12, 1), (1020, [None] * 12, 1), (1030, [1.0] * 12, None), (None, [1.0] * 12, 1),
           (1040, [0.0] * 12, 1), rows[0], rows[10]]
    df = spark.createDataFrame(rows + odd, SCHEMA).withColumn("score", F.lit("x"))
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows + odd, 10)


def test_tables_without_pairs(spark):
    alone = spark.createDataFrame([(0, [1.0, 1.0], 1), (1, [1.0], 1)], SCHEMA)
    assert hard_negatives(alone, F.col("vec_id") == 0).collect() == []
    assert hard_negatives(alone.limit(0), F.col("vec_id") == 0).collect() == []
