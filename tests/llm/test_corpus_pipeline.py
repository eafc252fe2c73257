"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import random

from corpus_pipeline import drop_near_copies


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(5)
    a, b, c, d = (" ".join(f"w{rng.randrange(9000)}" for _ in range(80)) for _ in range(4))
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c + " end"), (None, d), (None, d + " end"), (4, ""), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in rows], "doc_id long, text string, lang string, source string")
    left = [(r.doc_id, r.text.removesuffix(" end")) for r in drop_near_copies(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(1, a), (2, b), (3, c), (None, d), (4, "")], key=str)
