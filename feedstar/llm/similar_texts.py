"""Near-duplicate texts: a Jaccard self-join on word n-grams with prefix filtering.

A text is the set of its n-grams. Sets are ordered rare-first by a fixed-size
count of all n-grams, so two sets of the wanted similarity must share an n-gram
in their short prefixes. Sets join on those n-grams only. Length and positional
filters and signatures discard most pairs; for the rest the texts are read again
and compared exactly.

Equal sets are one node. Links are found in two steps, so that a large group of
alike texts costs in proportion to its size: each set first meets one leader per
shared n-gram and size class, which joins most groups. Then every pair that shares an n-gram but
is not yet in one group is compared, so no link between groups is lost. Such a pair
meets at about one n-gram, however many it shares, and only if its sketches are close.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.components import connected_components
from feedstar.llm.storage import Workspace, sparing
from feedstar.llm.words import mix, ngram_hashes, split_words

COUNT_BITS, COUNT_PARTS = 18, 1024
#: Prefixes are shuffled in this many parts, one after the other, so that only one part's shuffle files stand at a time.
SHUFFLES = 4
#: Bits that mark the texts to be read again.
MARK_BITS = 1 << 26
#: Bits of the shortest signature. Longer ones are laid over each other to this length for a set's sketch.
SKETCH_BITS = 1024
#: How many earlier n-grams are looked at to tell that two sets have met before.
BEFORE = 8


def text_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct n-gram hashes of each text. Shorter texts are one n-gram, empty ones none."""
    for words in split_words(column, fold=True):
        grams = ngram_hashes(words.hashes, n)
        for r in range(words.last - words.first):
            low, high = words.bounds[r:r + 2]
            if high - low >= n:
                yield words.first + r, np.unique(grams[low:high - n + 1])
            else:
                yield words.first + r, ngram_hashes(words.hashes[low:high], high - low) if high > low else grams[:0]


def _count_rows(n: int):
    """How often n-grams of each hash bucket occur, as one array in parts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for words in split_words(batch["text"], fold=True):
                grams = ngram_hashes(words.hashes, n)
                total += np.bincount((grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
        parts = [x.tobytes() for x in total.astype(np.float32).reshape(COUNT_PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNT_PARTS), pa.int32()), pa.array(parts)], ["part", "counts"])
    return rows


def _added(group: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in group["counts"])
    return pd.DataFrame({"part": group["part"][:1], "counts": [total.astype(np.float32).tobytes()]})


def count_ngrams(texts: DataFrame, n: int) -> np.ndarray:
    """Order of magnitude of each hash bucket's n-gram count over all texts (1 MB, whatever the input)."""
    schema = "part int, counts binary"
    with sparing(texts.sparkSession):
        rows = texts.mapInArrow(_count_rows(n), schema).groupBy("part").applyInPandas(_added, schema).collect()
    counts = b"".join(bytes(r.counts) for r in sorted(rows))
    return np.log2(np.frombuffer(counts, np.float32) + 1).astype(np.uint8)


def signature(grams: np.ndarray) -> np.ndarray:
    """One to two bits per n-gram, each telling if an odd number of n-grams fall on it."""
    bits = max(SKETCH_BITS, 1 << (len(grams) - 1).bit_length())
    return np.packbits((np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8))


def sketch(signature: np.ndarray) -> np.ndarray:
    """The signature's length of SKETCH_BITS, as 64-bit numbers that Spark can compare while it joins."""
    return np.bitwise_xor.reduce(signature.reshape(-1, SKETCH_BITS // 8)).view(np.int64)


def least_apart(a: np.ndarray, b: np.ndarray) -> int:
    """How many n-grams at least stand in only one of two sets, by their signatures: each differing bit needs one."""
    while len(a) != len(b):  # half of a signature laid over the other half is the next smaller one
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _prefix_rows(n: int, percent: int, weight: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, ids, prefixes, signatures, sketches = [], [], [], [], []
            for _, grams in text_sets(batch["text"], n):
                order = (weight[grams >> np.uint64(64 - COUNT_BITS)].astype(np.uint64) << np.uint64(58)) | (grams >> np.uint64(6))
                m = len(grams)
                length = m - -(-percent * m // 100) + 1 if m else 0
                prefixes.append(grams[np.argsort(order, kind="stable")[:length]].view(np.int64))
                bits = signature(grams)
                signatures.append(bits.tobytes() if m else None)
                sketches.append(sketch(bits))
                size.append(m)
                ids.append(mix(mix(grams + np.uint64(m)).sum(keepdims=True)).view(np.int64)[0] if m else None)
            ends = np.r_[0, np.cumsum([len(x) for x in prefixes])].astype(np.int32)
            grams = pa.array(np.concatenate(prefixes or [np.empty(0, np.int64)]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["key"], pa.array(size, pa.int64()), pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), grams),
                 pa.array(signatures, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                ["id", "key", "n_shingles", "node", "prefix", "signature", "sketch"])
    return rows


def _marked_rows(marks: np.ndarray):
    """Rows whose key is among the marked ones, or falls on the same bit as one of them."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["key"].to_numpy() & (MARK_BITS - 1)
            yield batch.filter(pa.array((marks[at >> 3] >> (at & 7) & 1).astype(bool)))
    return rows


def marked(keys: DataFrame) -> np.ndarray:
    """One bit per hash value of the keys (8 MB, whatever their number)."""
    at = F.col("key").bitwiseAND(MARK_BITS - 1) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    marks = np.zeros((MARK_BITS // 32768, 4096), np.uint8)
    for row in parts.toLocalIterator():
        marks[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return marks.reshape(-1)


def may_overlap(a: np.ndarray, b: np.ndarray, least: int, depth: int = 3) -> bool:
    """Suffix filter: whether sorted sets can share ``least`` values, judged by how their halves differ in size."""
    if min(len(a), len(b)) < least:
        return False
    if not depth or not len(a):
        return True
    middle = a[len(a) // 2]
    i, j = len(a) // 2, int(np.searchsorted(b, middle))
    left, right = min(i, j), min(len(a) - i, len(b) - j)
    return (left + right >= least and may_overlap(a[:i], b[:j], least - right, depth - 1)
            and may_overlap(a[i:], b[j:], least - left, depth - 1))


def _close(percent: int):
    """Pairs that may be linked by their signatures."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [least_apart(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8))
                     for x, y in zip(batch["signature_a"], batch["signature_b"])]
            most = (100 - percent) * (batch["n_a"].to_numpy() + batch["n_b"].to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * np.array(apart, np.int64) <= most))
    return rows


def _linked(n: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for (_, x), (_, y) in zip(text_sets(batch["text_a"], n), text_sets(batch["text_b"], n)):
                least = -(-percent * (len(x) + len(y)) // (100 + percent))
                keep.append(may_overlap(x, y, least) and len(np.intersect1d(x, y, assume_unique=True)) >= least)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return rows


def _possible(percent: int, a: str, b: str) -> Column:
    """Length and positional filter: whether two sets can be linked if this is their first common n-gram.

    Every linked pair passes at its first common n-gram, so the others need not let it pass.
    """
    n_a, n_b, at_a, at_b = (F.col(x) for x in (f"{a}.n", f"{b}.n", f"{a}.at", f"{b}.at"))
    return ((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
            & ((100 + percent) * F.least(n_a - at_a, n_b - at_b) >= percent * (n_a + n_b)))


def _sketches_close(percent: int, a: str, b: str) -> Column:
    """Whether two sets can be linked by their sketches: each differing bit needs an n-gram that only one of them has."""
    apart = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_BITS // 64)])
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def first_meetings(rows: DataFrame, sketches: DataFrame) -> DataFrame:
    """The n-grams at which sets of different components can meet first, from rows (gram, node, n, at, component).

    Of n-grams that stand in the same sets, as those of a repeated passage do, only the first
    can be the first common one of any two sets. ``before`` holds the n-grams left that precede
    a row's own in its set: sets that share one of them have met there.
    """
    sets = (F.bit_xor(F.xxhash64("node")).alias("sets"), F.min(F.struct("node", "at")).alias("least"))
    grams = (rows.groupBy("gram", "component").agg(F.count("*").alias("count"), *sets).groupBy("gram")
             .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.sum("count").alias("count"), F.count("*").alias("groups"),
                  F.bit_xor("sets").alias("sets"), F.min("least").alias("least")).where("groups > 1"))
    first = (grams.groupBy("sets", "count", "least.node").agg(F.min_by(F.struct("gram", "largest"), "least.at").alias("first"))
             .select("first.gram", "first.largest"))
    earlier = Window.partitionBy("node").orderBy("at").rowsBetween(-BEFORE, -1)
    return rows.join(first, "gram").withColumn("before", F.collect_list("gram").over(earlier)).join(sketches, "node")


def _pairs(joined: DataFrame, a: str, b: str) -> DataFrame:
    a, b = F.col(f"{a}.node"), F.col(f"{b}.node")
    return joined.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def group_similar_texts(documents: DataFrame, text: str = "text", id: str = "doc_id", n: int = 5,
                        percent: int = 75) -> DataFrame:
    """Per row: its id, ``n_shingles`` (distinct word n-grams) and ``component_id``.

    Texts are lower-cased (A to Z) and cut at ASCII white space. Two texts are linked
    when their sets' intersection is at least ``percent`` of their union; a text of
    fewer than n words is one n-gram. ``component_id`` is the smallest id reachable
    by links. Texts without words, and null texts, are linked with nothing and keep
    their own id. Repeated rows stay and share a component; null ids are ignored as
    long as the component has another.
    """
    work = Workspace(documents.sparkSession, "similar")
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(id, text).alias("key"))
    id_type = texts.schema["id"].dataType.simpleString()
    weight = count_ngrams(texts.select("text"), n)
    sets = work.save(texts.mapInArrow(_prefix_rows(n, percent, weight),
                                      f"id {id_type}, key bigint, n_shingles bigint, node bigint, prefix array<bigint>, "
                                      "signature binary, sketch array<bigint>"), "sets")
    same, alike = Window.partitionBy("gram"), Window.partitionBy("gram", "size_class")
    # The least altered copy of a group has the fewest rarer n-grams before a shared one, and links to most others.
    leader = F.struct("at", F.xxhash64("node").alias("draw"), "node", "n")
    # Of two linked sets, the smaller has their first common n-gram this early.
    early = (100 + percent) * (F.col("n") - F.col("at")) >= 2 * percent * F.col("n")

    def shared_ngrams(part: int) -> DataFrame:
        """Prefix n-grams of one part of all hash values that stand in several sets."""
        rows = sets.select("node", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("at", "gram"))
        # Dealt before the window columns are made, so that only four numbers a row travel.
        return (rows.where(F.col("gram").bitwiseAND(SHUFFLES - 1) == part).repartition("gram")
                .withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same), "early": F.max(early).over(same)})
                .where("low <> high and early").select("gram", "node", "n", "at").distinct()
                .withColumn("size_class", F.floor(F.log("n") / math.log(100 / percent)) if percent < 100 else F.col("n"))
                .withColumn("leader", F.min(leader).over(alike)).drop("size_class"))

    shared = reduce(DataFrame.unionByName, [work.save(shared_ngrams(part), "shared") for part in range(SHUFFLES)])
    labels = work.save(sets.select("id", "key", "n_shingles", "node"), "labels")
    signatures = work.save(sets.where("node is not null").select("node", F.col("n_shingles").alias("n"), "signature", "sketch")
                           .dropDuplicates(["node"]), "signatures")
    work.drop("sets")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """Pairs that are linked. Texts are read again only for pairs whose signatures are close."""
        sides = [signatures.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("signature").alias(f"signature_{x}")) for x in "ab"]
        pairs = work.save(pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(_close(percent), "a bigint, b bigint"), f"{name}-pairs")
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = work.save(labels.join(nodes, "node").groupBy("node").agg(F.min("key").alias("key")), f"{name}-wanted")
        few = texts.select("key", "text").mapInArrow(_marked_rows(marked(wanted)), "key bigint, text string")
        found = work.save(few.join(wanted, "key").dropDuplicates(["key"]).select("node", "text"), f"{name}-texts")
        sides = [found.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
        links = work.save(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(
            _linked(n, percent), "a bigint, b bigint"), f"{name}-links")
        work.drop(f"{name}-pairs", f"{name}-wanted", f"{name}-texts")
        return links

    met = work.save(_pairs(shared.select(F.struct("node", "n", "at").alias("x"), "leader")
                           .where("x.node <> leader.node").where(_possible(percent, "x", "leader")), "x", "leader"), "met")
    groups = connected_components(verified(met, "first"), work)
    rows = work.save(shared.drop("leader").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "rows")
    work.drop("shared")
    meetings = work.save(first_meetings(rows, signatures.select("node", "sketch")), "meetings")
    work.drop("rows")
    # Pairs within a group need no comparison, so one side is always outside the n-gram's largest group.
    apart = meetings.where("component <> largest").alias("x").join(meetings.alias("y"), "gram").where(
        (F.col("x.component") != F.col("y.component")) & (F.expr("y.component = y.largest") | (F.col("x.node") < F.col("y.node")))
        & _possible(percent, "x", "y") & _sketches_close(percent, "x", "y") & ~F.arrays_overlap("x.before", "y.before"))
    more = verified(_pairs(apart, "x", "y").join(met, ["a", "b"], "left_anti"), "second")
    work.drop("meetings", "met", "signatures")
    groups = connected_components(groups.toDF("a", "b").unionByName(more), work)

    labels = labels.join(groups, "node", "left").select("id", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = labels.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return labels.join(smallest, "component", "left").select(
        F.col("id").alias(id), "n_shingles", F.coalesce("smallest", "id").alias("component_id"))
