"""Hard negatives for contrastive training: near rows of another label, in a window below each positive.

Anchors and rows are dealt to tasks in blocks, each pair of blocks to one task. A task
multiplies tiles of them as whole numbers by Strassen's method, which needs seven products
of half-size tiles in place of eight, and keeps the best rows of each anchor in bounded
heaps. Heaps of different tiles and tasks are merged, so no task ever sees all rows of an
anchor or a label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.storage import Workspace
from feedstar.llm.whole_vectors import common_length, finite, whole

#: Rows and anchors of one task, and of one tile within it.
ROWS, ANCHORS = 16_384, 65_536
TILE_ROWS, TILE_ANCHORS = 4096, 512
#: Tiles no wider than this are multiplied directly.
LEAF = 32
_NONE = np.iinfo(np.int64).min


def _even(matrix: np.ndarray) -> np.ndarray:
    rows, columns = (n % 2 for n in matrix.shape)
    return np.pad(matrix, ((0, rows), (0, columns))) if rows or columns else matrix


def _quarters(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    rows, columns = (n // 2 for n in matrix.shape)
    return matrix[:rows, :columns], matrix[:rows, columns:], matrix[rows:, :columns], matrix[rows:, columns:]


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Doubles are multiplied much faster; they are used where all sums are exact in them."""
    if a.size and b.size and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's method; odd sides are filled up with zeros.

    Sums may pass 64 bits on the way. They wrap around, so the result is exact wherever it fits.
    """
    rows, columns = a.shape[0], b.shape[1]
    if min(rows, columns, a.shape[1]) <= LEAF:
        return _direct(a, b)
    a11, a12, a21, a22 = _quarters(_even(a))
    b11, b12, b21, b22 = _quarters(_even(b))
    both = multiply(a11 + a22, b11 + b22)
    low_left = multiply(a21 + a22, b11)
    right = multiply(a11, b12 - b22)
    left = multiply(a22, b21 - b11)
    top = multiply(a11 + a12, b22)
    out = np.empty((2 * a11.shape[0], 2 * b11.shape[1]), np.int64)
    p11, p12, p21, p22 = _quarters(out)
    p11[:] = both + left - top + multiply(a12 - a22, b21 + b22)
    p12[:] = right + top
    p21[:] = low_left + left
    p22[:] = both - low_left + right + multiply(a21 - a11, b11 + b12)
    return out[:rows, :columns]


class Best:
    """Bounded heaps, one per anchor: the highest scores, ties by smaller id. Two can be merged."""

    def __init__(self, scores: np.ndarray, ids: np.ndarray):
        self.scores, self.ids = scores, ids

    @classmethod
    def of(cls, scores: np.ndarray, ids: np.ndarray, size: int) -> Best:
        """From a tile of scores (overwritten here) whose columns ascend by id."""
        at = np.arange(len(scores))
        tops, places = np.full((len(scores), size), _NONE), np.zeros((len(scores), size), np.int64)
        for i in range(min(size, scores.shape[1])):
            places[:, i] = scores.argmax(axis=1)  # the first of equals
            tops[:, i] = scores[at, places[:, i]]
            scores[at, places[:, i]] = _NONE
        return cls(tops, ids[places])

    def merge(self, other: Best) -> Best:
        scores, ids = np.hstack([self.scores, other.scores]), np.hstack([self.ids, other.ids])
        order = np.lexsort((ids, ~scores))[:, :self.scores.shape[1]]
        return Best(np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1))


def _tiles(anchors: pa.Table, rows: pa.Table, scale: int, length: int, wide: int, high: int):
    """Tiles of scores: range of anchors, the rows' ids, scores, and whether labels are equal. An anchor's own score is none."""
    rows = rows.sort_by("id")
    ids, anchor_ids = rows["id"].to_numpy(), anchors["id"].to_numpy()
    labels = np.unique(np.concatenate([t["label"].to_numpy() for t in (anchors, rows)]), return_inverse=True)[1]
    anchor_labels, row_labels = labels[:len(anchors)], labels[len(anchors):]
    for right in range(0, len(rows), wide):
        some = slice(right, right + wide)
        b = whole(rows["vector"].slice(right, wide), scale, length).T
        for low in range(0, len(anchors), high):
            these = slice(low, low + high)
            scores = multiply(whole(anchors["vector"].slice(low, high), scale, length), b)
            place = np.minimum(np.searchsorted(ids[some], anchor_ids[these]), len(ids[some]) - 1)
            own = np.flatnonzero(ids[some][place] == anchor_ids[these])
            scores[own, place[own]] = _NONE
            yield these, ids[some], scores, anchor_labels[these, None] == row_labels[None, some]


def _merged(heaps: dict[int, Best], key: int, found: Best) -> None:
    heaps[key] = heaps[key].merge(found) if key in heaps else found


def _positives(scale: int, length: int, size: int):
    """The best rows of each anchor's own label in one pair of blocks."""
    def mine(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        heaps: dict[int, Best] = {}
        if len(anchors) and len(rows):
            for these, ids, scores, same in _tiles(anchors, rows, scale, length, TILE_ROWS, TILE_ANCHORS):
                _merged(heaps, these.start, Best.of(np.where(same, scores, _NONE), ids, size))
        out = [np.empty(0, np.int64)] * 3
        if heaps:
            scores, ids = (np.vstack([getattr(heaps[at], x) for at in sorted(heaps)]) for x in ("scores", "ids"))
            row, place = np.nonzero(scores != _NONE)
            out = [anchors["id"].to_numpy()[row], ids[row, place], scores[row, place]]
        return pa.table(dict(zip(("anchor", "id", "score"), out)))
    return mine


def _negatives(scale: int, length: int, size: int, low: int, high: int):
    """For each positive of an anchor, the best rows of other labels within its window, in one pair of blocks."""
    def mine(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            lists = anchors["positives"].combine_chunks()
            counts = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten()
            positive, score = flat.field("id").to_numpy(), flat.field("score").to_numpy()
            owner, first = np.repeat(np.arange(len(anchors)), counts), np.r_[0, np.cumsum(counts)]
            # The window's ends, rounded inwards, without products that could pass 64 bits.
            least = score // 100 * low - (-(score % 100 * low) // 100)
            most = score // 100 * high + score % 100 * high // 100
            heaps: dict[int, Best] = {}
            for these, ids, scores, same in _tiles(anchors, rows, scale, length, TILE_ROWS, TILE_ANCHORS):
                scores[same] = _NONE
                for nth in range(counts[these].max()):
                    at = np.flatnonzero(counts[these] > nth)
                    window = first[these.start + at] + nth
                    part = scores[at]
                    part[(part < least[window, None]) | (part > most[window, None])] = _NONE
                    found = Best.of(part, ids, size)
                    _merged(heaps, (these.start, nth), found)
            for (start, nth), heap in heaps.items():
                at = start + np.flatnonzero(counts[start:start + TILE_ANCHORS] > nth)
                row, place = np.nonzero(heap.scores != _NONE)
                window = first[at[row]] + nth
                out.append((anchors["id"].to_numpy()[owner[window]], positive[window], score[window],
                            heap.ids[row, place], heap.scores[row, place]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor", "positive", "positive_score", "id", "score"), columns)))
    return mine


def _by_blocks(anchors: DataFrame, rows: DataFrame, key: str, rooms: int, function, schema: str) -> DataFrame:
    """Apply a function to every pair of a block of anchors and a block of rows in the same room.

    The hash of ``key`` decides the room. Rooms are split into as many blocks as their rows need,
    so one may hold any share of them. The table of the rooms' sizes is broadcast.
    """
    room = F.pmod(F.xxhash64(key), F.lit(rooms))
    anchors, rows = anchors.withColumn("room", room), rows.withColumn("room", room)
    sizes = F.broadcast(rows.groupBy("room").count().withColumnRenamed("count", "n")
                        .join(anchors.groupBy("room").count().withColumnRenamed("count", "m"), "room")
                        .select("room", F.ceil(F.col("n") / ROWS).cast("int").alias("n"), F.ceil(F.col("m") / ANCHORS).cast("int").alias("m")))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        return table.join(sizes, "room").withColumn("in_" + own, mine).withColumn(
            "in_" + other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).drop("n", "m")

    on = ["room", "in_n", "in_m"]
    return dealt(anchors, "m", "n").groupBy(*on).cogroup(dealt(rows, "n", "m").groupBy(*on)).applyInArrow(
        lambda a, b: function(a.drop_columns(on), b.drop_columns(on)), schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A row's score is its inner product with the anchor, components being floor(scale * x). An
    anchor's positives are the ``positives`` best other rows of its label. For each of them come
    the ``negatives`` best rows of other labels whose scores are ``low`` to ``high`` percent of the positive's.
    Higher scores come first, ties by smaller id. A positive without such rows is not listed.

    Rows with a null id, label or vector, or with null or non-finite components, take no part, nor
    do vectors of another length than most. Of rows that share an id, the least by label and vector counts.
    Ids are whole numbers. Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "negatives")
    found = vectors.where(finite(embedding) & F.col(id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id).cast("bigint").alias("id"), F.struct(F.col(label).alias("label"), F.col(embedding).alias("vector"),
                                                       F.coalesce(is_anchor, F.lit(False)).alias("asked")).alias("row"))
    rows = work.save(found.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "rows")
    length = common_length(rows, "vector")
    rows = rows.where(F.size("vector") == length)
    anchors, rows = work.save(rows.where("asked").drop("asked"), "asked"), rows.drop("asked")
    # Labels share rooms of about one block, so that positives are sought among few other rows.
    rooms = max(rows.count() // ROWS, 1)
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = _by_blocks(anchors, rows, "label", rooms, _positives(scale, length, positives), "anchor bigint, id bigint, score bigint")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    lists = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    anchors = work.save(anchors.join(lists, "id"), "anchors")
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    hard = _by_blocks(anchors, rows, "id", 1, _negatives(scale, length, negatives, low, high),
                      "anchor bigint, positive bigint, positive_score bigint, id bigint, score bigint")
    return hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
