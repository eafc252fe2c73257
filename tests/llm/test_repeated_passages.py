"""Repeated passages against a brute-force search over all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

from feedstar.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, length):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    kept = []
    for w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i:i + length])] > 1:
                gone.update(range(i, i + length))
        kept.append([x for i, x in enumerate(w) if i not in gone])
    return words, kept


def compare(spark, texts, length):
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, key_a string, n_words int")
    got = {r.doc_id: r for r in remove_repeated_passages(df, length=length).collect()}
    words, kept = brute_force(texts, length)
    assert len(got) == len(texts)
    for i in range(len(texts)):
        assert (got[i].n_words, got[i].n_removed) == (len(words[i]), len(words[i]) - len(kept[i]))
        assert WORD.findall(got[i].text or "") == kept[i]
        assert got[i].key_a == "x"
        if len(words[i]) == len(kept[i]):
            assert got[i].text == texts[i]


def test_random_texts_with_shared_passages(spark):
    rng = random.Random(3)
    passages = [[f"w{rng.randrange(60)}" for _ in range(rng.randrange(20, 90))] for _ in range(12)]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            p = rng.choice(passages)
            low = rng.randrange(len(p))
            words += p[low:] if rng.random() < 0.6 else [f"v{rng.randrange(3000)}" for _ in range(rng.randrange(40))]
        texts.append(" ".join(words) if rng.random() < 0.8 else "\n".join(words) + " \t")
    compare(spark, texts, 35)


def test_periodic_texts_copies_and_odd_rows(spark):
    words = " ".join(f"é{i}" for i in range(80))
    texts = [None, "", "   \n", "a " * 34, "a " * 35, "b " * 36, "c d " * 60, words, words, words + " end",
             "start " + words, "one", "x" * 70_000, " ".join(f"n{i}" for i in range(30_000)), " ".join("ab") * 50]
    compare(spark, texts, 35)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    df = spark.createDataFrame([(None, text), (None, text), (3, "other words"), (None, None)], "doc_id long, text string")
    got = sorted((r.n_words, r.n_removed) for r in remove_repeated_passages(df).collect())
    assert got == [(0, 0), (2, 0), (50, 50), (50, 50)]


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).collect() == []
