"""Nearest neighbours by cosine over balanced posting lists.

A bounded sample is halved again and again at the median, so its leaves have equal
sizes; their means are the lists' centres. Vectors near a border stand in several
lists. Vectors are compared with every centre, and a query reads all lists whose distance
is within a ratio of the nearest one's. The read lists are scanned exactly. Equal vectors
are indexed once, however many rows share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.storage import Workspace

SAMPLE, LIST_SIZE, MOST_LISTS = 20_000, 256, 4096
#: Rows of one list that a task scans at once; longer lists are dealt over several tasks.
PART_SIZE = 50_000
#: Rows of the vectors' lists that are handed on at once.
BATCH = 20_000


def train_centres(sample: np.ndarray, lists: int, seed: int = 3) -> np.ndarray:
    """Means of ``lists`` equal parts of the sample, at unit length."""
    draw = np.random.default_rng(seed)
    leaves = [np.arange(len(sample))]
    while len(leaves) < min(lists, len(sample)):
        leaves.sort(key=len)
        part = leaves.pop()
        a, b = sample[draw.choice(part, 2, replace=False)]
        for _ in range(5):
            near_a = sample[part] @ (a - b) > 0
            if near_a.all() or not near_a.any():
                break
            a, b = sample[part[near_a]].mean(axis=0), sample[part[~near_a]].mean(axis=0)
        order = np.argsort(sample[part] @ (a - b), kind="stable")
        leaves += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
    means = np.array([sample[x].mean(axis=0) for x in leaves])
    return (means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def lists_within(centres: np.ndarray, vectors: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and list of all lists within ``ratio`` of each vector's nearest distance, the nearest ``most`` at most."""
    distance = np.sqrt(np.maximum(2 - 2 * vectors @ centres.T, 0))
    limit = distance.min(axis=1, keepdims=True) * ratio
    if most < distance.shape[1]:
        limit = np.minimum(limit, np.partition(distance, most - 1, axis=1)[:, most - 1:most])
    return np.nonzero(distance <= limit)


def _unit(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return (values / np.linalg.norm(values, axis=1, keepdims=True)).astype(np.float32)


def _list_rows(centres: np.ndarray, ratio: float, most: int, parts: int, every_part: bool):
    """Each vector once for each of its lists, in one part of the list or in every part."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1024):
                some = batch.slice(low, 1024)
                row, place = lists_within(centres, _unit(some["embedding"]), ratio, most)
                part = some["key"].to_numpy()[row] % parts
                if every_part:
                    row, place, part = np.repeat(row, parts), np.repeat(place, parts), np.tile(np.arange(parts), len(row))
                for at in range(0, len(row), BATCH):
                    now = slice(at, at + BATCH)
                    taken = some.take(pa.array(row[now]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(place[now].astype(np.int32)), pa.array(part[now].astype(np.int32)), *taken.columns],
                        ["list", "part", *taken.schema.names])
    return rows


def _scan(k: int):
    """The k best vectors of one list for each query that reads it, by exact cosine."""
    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        keys, out = vectors["key"].to_numpy(), []
        if len(keys) and len(queries):
            q, v = (t["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(t), -1)
                    for t in (queries, vectors))
            lengths = np.sqrt((v * v).sum(axis=1))
            for query, row in zip(queries["key"].to_pylist(), q):
                score = (v * row).sum(axis=1) / (lengths * np.sqrt((row * row).sum()))
                some = np.flatnonzero(score >= np.partition(score, -k)[-k]) if len(score) > k else np.arange(len(score))
                some = some[np.lexsort((keys[some], -score[some]))[:k]]
                out.append((np.full(len(some), query), keys[some], score[some]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query", "key", "score"), columns)))
    return best


def usable(embedding: str) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    value = F.col(embedding)
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return value.isNotNull() & ~F.coalesce(odd, F.lit(True)) & F.exists(value, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, id: str = "vec_id", embedding: str = "embedding", k: int = 5,
                    copies: int = 3, border: float = 1.03, ratio: float = 1.3) -> DataFrame:
    """The k nearest other rows of each query row: (query_id, rank, vec_id, score), score being their cosine.

    Every usable vector is indexed, in up to ``copies`` lists within ``border`` of its nearest
    distance. A query reads all lists within ``ratio``.
    Ties go to the smaller id. Vectors that are null, zero or hold null or non-finite components
    take no part, nor do null ids and vectors of another length than most. Repeated rows count once.
    """
    work = Workspace(vectors.sparkSession, "nearest")
    found = vectors.where(F.col(id).isNotNull() & usable(embedding)).select(F.col(id).alias("id"), F.col(embedding).alias("embedding"),
                                                                          F.coalesce(is_query, F.lit(False)).alias("asked"))
    dimension = found.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    found = found.where(F.size("embedding") == (dimension.n if dimension else 0))
    # Of equal vectors only the k + 1 smallest ids can be in a result.
    same = Window.partitionBy("embedding").orderBy("id")
    distinct = work.save(found.withColumn("place", F.dense_rank().over(same)).where(F.col("place") <= k + 1)
                         .groupBy("embedding").agg(F.sort_array(F.collect_set("id")).alias("ids"))
                         .select(F.col("ids")[0].cast("bigint").alias("key"), "ids", "embedding"), "distinct")
    queries = work.save(found.where("asked").select("id", "embedding").distinct().join(distinct.select("key", "embedding"), "embedding")
                        .select(F.col("id").alias("query_id"), "key"), "queries")
    total = distinct.count()
    if not total:
        return queries.select("query_id", F.lit(1).alias("rank"), F.col("key").alias("vec_id"), F.lit(0.0).alias("score"))
    drawn = distinct.select("embedding", "key").orderBy(F.xxhash64("key")).limit(SAMPLE).select("embedding").toArrow()
    lists = min(max(total // LIST_SIZE, 1), MOST_LISTS)
    centres = train_centres(_unit(drawn["embedding"].combine_chunks()), lists)
    parts = -(-total * copies // (lists * PART_SIZE))
    narrow = distinct.select("key", "embedding")
    schema = f"list int, part int, key bigint, embedding {distinct.schema['embedding'].dataType.simpleString()}"
    asked = narrow.join(queries.select("key").distinct(), "key").select("key", "embedding")
    stored = narrow.mapInArrow(_list_rows(centres, border, copies, parts, False), schema)
    read = asked.mapInArrow(_list_rows(centres, ratio, lists, parts, True), schema)
    on = ["list", "part"]
    hits = read.groupBy(*on).cogroup(stored.groupBy(*on)).applyInArrow(_scan(k + 1), "query bigint, key bigint, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    hits = (hits.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
            .join(distinct.select("key", "ids"), "key").select("query", F.explode("ids").alias("vec_id"), "score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.join(hits, F.col("key") == F.col("query")).where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

