"""Codebooks and codes against plain Python integers."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from feedstar.llm import vector_codes
from feedstar.llm.vector_codes import encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, scale, parts, entries, rounds):
    """The same result by comparing every part with every entry, one by one."""
    kept = sorted((i, [math.floor(scale * float(np.float32(x))) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [[tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for c in cut:
                members[nearest(c[p], books[p])[1]].append(c[p])
            books[p] = [tuple(sum(x) // len(members[i]) for x in zip(*members[i])) if i in members else e for i, e in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = [(i, [nearest(part, book) for part, book in zip(c, books)], label) for (i, _, label), c in zip(kept, cut)]
    sums = defaultdict(int)
    for _, near, label in found:
        sums[label] += sum(e for e, _ in near)
    return {i: ("".join(f"{n:02x}" for _, n in near), sum(e for e, _ in near), sums[label], digest) for i, near, label in found}


def result(df):
    return {r.vec_id: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize("scale", [8, 1024, 10 ** 6])
def test_codes_are_those_of_plain_integers(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_codes, "BLOCK", 100)
    draw = np.random.default_rng(scale)
    values = draw.normal(size=(400, 8)).astype(np.float32)
    values[50:80] = values[3]  # repeated vectors, also among the first entries
    rows = [(int(i), v.tolist(), None if i % 7 == 0 else int(i % 3)) for i, v in zip(draw.permutation(400), values)]
    odd = [(1000, None, 1), (-5, [float("nan")] + [0.0] * 7, 1), (-6, [None] * 8, 1), (-7, [float("inf")] * 8, None)]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    assert result(encode_vectors(df, scale=scale, entries=32)) == plain(rows + odd, scale, 4, 32, 4)


def test_few_and_odd_rows(spark):
    rows = [(2, [1.0, 2.0, 3.0, 4.0], 1), (1, [0.0] * 4, None), (1, [0.0] * 4, None)]
    assert result(encode_vectors(spark.createDataFrame(rows, SCHEMA))) == plain(rows, 1024, 4, 256, 4)
    assert encode_vectors(spark.createDataFrame([(1, None, 1)], SCHEMA)).collect() == []
    uneven = spark.createDataFrame([(i, [float(i)] * 6, 1) for i in range(9)] + [(99, [1.0], 1), (None, [0.5] * 6, 1)], SCHEMA)
    assert {r.vec_id: r.error for r in encode_vectors(uneven).collect()} == dict.fromkeys([*range(9), None], 0)
    huge = spark.createDataFrame([(i, [s * 3e38] * 4, 1) for i, s in enumerate((1, -1, 1))], SCHEMA)
    found = encode_vectors(huge.selectExpr("vec_id", "embedding", "label", "7 as code", "8 as row"), entries=1, rounds=0)
    assert [r.error for r in found.orderBy("vec_id").collect()][::2] == [0, 0]
