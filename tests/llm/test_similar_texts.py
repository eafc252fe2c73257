"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from feedstar.llm import similar_texts
from feedstar.llm.similar_texts import group_similar_texts, least_apart, signature
from feedstar.llm.storage import Workspace

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(FOLD))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                label[max(a, b)] = min(a, b)
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def groups(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar_texts(df).collect()}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"z{rng.randrange(10_000)}"
    return words


def test_near_copies_chains_and_odd_rows(spark):
    rng = random.Random(5)
    texts = [None, "", "  \n", "one two", "ONE two", "one two three", "é É", "É É", "a b c d e", "A B C D E", "a " * 50]
    for size in (12, 40, 120):
        for _ in range(6):
            words = [f"w{rng.randrange(500)}" for _ in range(size)]
            for _ in range(8):  # each copy is changed further, so the ends of a chain may not be linked themselves
                texts.append(" ".join(words))
                words = edited(rng, words, rng.choice([0, 1, 1, 2, size // 30 + 1]))
    common = [f"c{i}" for i in range(30)]
    texts += [" ".join(common + [f"u{rng.randrange(900)}" for _ in range(rng.randrange(2, 14))]) for _ in range(60)]
    rng.shuffle(texts)
    assert groups(spark, texts) == brute_force(texts)


def test_a_large_group_of_alike_texts(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(edited(rng, base, 1 + i % 3)) for i in range(400)] + [" ".join(base)] * 50
    assert groups(spark, texts) == brute_force(texts)


def test_repeated_rows_null_ids_and_no_rows(spark):
    df = spark.createDataFrame([(4, "a b"), (4, "a b"), (None, "a b"), (2, "c"), (None, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in group_similar_texts(df).collect())
    assert got == [(0, 0, 0), (0, 1, 4), (2, 1, 2), (4, 1, 4), (4, 1, 4)]
    assert group_similar_texts(df.limit(0)).collect() == []


def test_signatures_never_part_more_than_the_sets_do():
    draw = np.random.default_rng(3)
    for size in (1, 5, 64, 65, 700, 3000):
        a = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
        for kept in (0, size // 2, size):
            b = np.unique(np.r_[a[:kept], draw.integers(0, 1 << 63, size // 3 + 1, dtype=np.uint64)])
            assert least_apart(signature(a), signature(b)) <= len(np.setxor1d(a, b))


def test_long_texts_that_share_a_passage_are_not_read_again(spark, monkeypatch):
    rng, compared, save = random.Random(7), [], Workspace.save

    def counted(work, df, name):
        saved = save(work, df, name)
        if name.endswith("-pairs"):
            compared.append(saved.count())
        return saved

    monkeypatch.setattr(Workspace, "save", counted)
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join(passage + [f"u{rng.randrange(10 ** 6)}" for _ in range(1000)]) for _ in range(12)]
    assert {i: c for i, (_, c) in groups(spark, texts).items()} == {i: i for i in range(12)}
    assert compared and sum(compared) == 0


def test_alike_texts_without_links_are_hardly_paired(spark, monkeypatch):
    paired, pairs = [], similar_texts._pairs

    def counted(joined, a, b):
        paired.append(joined.count())
        return pairs(joined, a, b)

    monkeypatch.setattr(similar_texts, "_pairs", counted)
    base, texts = [f"w{i}" for i in range(200)], []
    for i in range(40):  # each differs from the base in four places of its own, so any two are just too far apart
        words = list(base)
        for k in range(4):
            words[5 + i + 48 * k] = f"u{i}x{k}"
        texts.append(" ".join(words))
    assert groups(spark, texts) == brute_force(texts)
    assert len(paired) == 2 and paired[1] <= 2 * len(texts)
