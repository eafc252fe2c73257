"""Lines that stand in many documents, against plain Python."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from feedstar.llm.repeated_lines import common_line_bitmaps, drop_common_lines

SPACE = " \t\n\v\f\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(texts: dict, least: int, min_chars: int = 1) -> dict:
    found = Counter(k for text in texts.values() for k in {key(x) for x in (text or "").split("\n")} if len(k) >= min_chars)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if found[key(x)] < least]
        out[doc] = (len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept))
    return out


def result(df) -> dict:
    return {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in df.collect()}


def corpus(seed: int, documents: int) -> dict:
    draw = random.Random(seed)
    common = ["Menu", " menu\t", "MENU", "Élan", "élan", " x", "x", "日本語", "a\rb", ""]
    texts = {}
    for doc in range(documents):
        lines = [draw.choice(common) if draw.random() < 0.4 else f"line {draw.randrange(documents // 2)}" for _ in range(draw.randrange(1, 12))]
        texts[doc] = "\n".join(lines)
    return texts | {documents: None, documents + 1: "", documents + 2: "\n", documents + 3: "menu", documents + 4: "\n".join(["menu", "own"] * 3000)}


def test_lines_are_dropped_as_in_plain_python(spark):
    texts = corpus(1, 600)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    assert result(drop_common_lines(df, min_documents=5)) == expected(texts, 5)
    assert result(drop_common_lines(df, min_documents=3, min_chars=4)) == expected(texts, 3, 4)


def test_a_line_of_most_documents_is_spread_over_tasks(spark):
    """Lines are counted across the edges of ranges, however many tasks one line fills and however small batches are."""
    texts = {doc: f"everywhere\nonly {doc}\npair {doc // 2}\nten {doc // 10}\nnine {doc // 9}" for doc in range(999)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled",
                                             "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        for partitions, batch in (("64", "7"), ("300", "10000")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
            assert result(drop_common_lines(df)) == expected(texts, 10)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_bitmaps_tell_which_lines_stay(spark):
    df = spark.createDataFrame([(i, f"a{i}\nsame\nb{i}") for i in range(3)] + [(9, "alone")], "doc_id long, text string")
    maps = common_line_bitmaps(df, min_documents=3).collect()
    bits = [np.unpackbits(np.frombuffer(zlib.decompress(r.keep), np.uint8), count=3).tolist() for r in maps]
    assert bits == [[1, 0, 1]] * 3


def test_odd_tables(spark):
    rows = [(None, "x\ny", 1, "k")] * 2 + [(5, "x\nz", 2, "l"), (5, "x", 3, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, place string")
    got = drop_common_lines(df, min_documents=3)
    assert got.columns == ["doc_id", "text", "place", "n_lines", "n_dropped"]
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, [
        (None, "y", "k", 2, 1), (None, "y", "k", 2, 1), (5, "z", "l", 2, 1), (5, "", None, 1, 1), (None, None, None, 1, 0)]))
    assert drop_common_lines(df.limit(0)).collect() == []
    only = drop_common_lines(df.select(F.col("text")).where("text is not null"), id="text", min_documents=9)
    assert only.count() == 4
