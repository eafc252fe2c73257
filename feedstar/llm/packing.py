"""Packing token sequences with little padding by cutting-stock column generation.

Texts become token ids and are cut every ``size`` ids, so only their last pieces are
short. A histogram of piece lengths, of bounded size, is all that the driver sees. A linear
program over patterns (which lengths share a sequence) is solved by column generation,
where a knapsack finds the next useful pattern. Rounded patterns are then handed to the
pieces by their rank within their length class.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.storage import Workspace
from feedstar.llm.words import NOT_LETTERS, Words, gap_table, hash_ranges, split_words

END_OF_TEXT = 1
#: Lengths are rounded up to multiples of this many ids in the histogram.
STEP = 8
_KNOWN_WORDS = 600_000


class WordTokens:
    """Token ids of words, found once for each distinct word and kept for a bounded number of words.

    If the tokenizer ignores case and always splits between a letter and a mark after it, words are
    looked up in lower case and in these parts, so far fewer are distinct.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        marks = [chr(b) for b in np.flatnonzero(_MARKS)]
        whole = self._encode([f"Zebra{m}Quick{m}{m}" for m in marks])
        parts = [self._encode(["zebra", f"{m}quick", m + m]) for m in marks]
        self.plain = whole == [list(chain.from_iterable(x)) for x in parts]
        self.forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids, self.ends, self.used = np.empty(1 << 20, np.int32), np.zeros(_KNOWN_WORDS * 2, np.int64), 0

    def _add(self, hashes: list[int], texts: list[str]) -> None:
        found = self._encode(texts)
        known = len(self.place)
        ends = self.used + np.cumsum([len(x) for x in found])
        if known + len(found) >= len(self.ends):
            self.ends = np.r_[self.ends, np.zeros(len(self.ends) + len(found), np.int64)]
        if ends[-1] > len(self.ids):
            self.ids = np.r_[self.ids, np.empty(max(len(self.ids), ends[-1]), np.int32)]
        self.ids[self.used:ends[-1]] = np.fromiter(chain.from_iterable(found), np.int32, ends[-1] - self.used)
        self.ends[known + 1:known + 1 + len(found)] = ends
        self.place.update(zip(hashes, range(known, known + len(found))))
        self.used = int(ends[-1])

    def of(self, column: pa.Array) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
        """Slices of texts, with all their ids and the range of ids of each text."""
        # Special tokens are case-sensitive and hold marks.
        plain = self.plain and not pc.any(pc.match_substring(column, "<|")).as_py()
        for words in split_words(column, fold=plain):
            if len(self.place) > _KNOWN_WORDS:
                self.forget()
            starts, ends, all_hashes, bounds = words.starts, words.ends, words.hashes, words.bounds
            if plain and len(ends):
                cuts = np.flatnonzero(_LETTERS[words.data[:-1]] & _MARKS[words.data[1:]]) + 1
                cuts = cuts[np.searchsorted(starts, cuts) == np.searchsorted(ends, cuts, "right") + 1]  # not between two texts
                starts, ends = np.sort(np.r_[starts, cuts]), np.sort(np.r_[ends, cuts])
                all_hashes = hash_ranges(words.data, starts, ends)
                bounds = np.r_[np.searchsorted(starts, words.starts), len(starts)][bounds]
            hashes, first, inverse = np.unique(all_hashes, return_index=True, return_inverse=True)
            names = hashes.tolist()
            new = [i for i, h in enumerate(names) if h not in self.place]
            if new:
                data = words.data.tobytes()
                self._add([names[i] for i in new], [data[a:b].decode() for a, b in zip(starts[first[new]], ends[first[new]])])
            word = np.fromiter(map(self.place.__getitem__, names), np.int64, len(names))[inverse]
            low = self.ends[word]
            count = self.ends[word + 1] - low
            after = np.cumsum(count)
            ids = self.ids[np.repeat(low - after + count, count) + np.arange(count.sum())]
            yield words, ids, np.r_[0, after][bounds]


_MARKS, _LETTERS = gap_table(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"), ~NOT_LETTERS
_LETTERS[128:] = False


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    """One for all tasks that a worker process runs, so that common words are found once a worker."""
    return WordTokens(path)


def _piece_rows(tokenizer: str, size: int, with_ids: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part, number = _word_tokens(tokenizer), TaskContext.get().partitionId(), 0
        ranks = np.zeros(-(-size // STEP) + 1, np.int64)
        for batch in batches:
            for words, ids, ends in known.of(batch["text"]):
                ids = np.insert(ids, ends[1:], END_OF_TEXT)
                begins = ends + np.arange(len(ends))
                total = np.diff(begins)
                pieces = -(-total // size)
                row = np.repeat(np.arange(len(total)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                length = np.minimum(total[row] - start, size)
                kind = -(-length // STEP)
                order = np.argsort(kind, kind="stable")
                first = np.searchsorted(kind[order], kind[order])
                rank = np.empty(len(kind), np.int64)
                rank[order] = np.arange(len(kind)) - first
                rank += ranks[kind]
                ranks += np.bincount(kind, minlength=len(ranks))
                at = np.r_[begins[row] + start, len(ids)]
                checks = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(at, at[1:])]
                columns = {
                    "part": pa.array(np.full(len(row), part)), "number": pa.array(np.arange(number, number + len(row))),
                    "id": batch["id"].take(pa.array(words.first + row)), "start": pa.array(start), "length": pa.array(length),
                    "doc_tokens": pa.array(total[row]), "ids_crc32": pa.array(checks, pa.int64()), "kind": pa.array(kind),
                    "rank": pa.array(rank)}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_pydict(columns)
                number += len(row)
    return rows


def _best_pattern(worth: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the pattern of greatest total worth that fits the room."""
    best, took = np.zeros(room + 1), np.full(room + 1, -1)
    upto = np.searchsorted(sizes, np.arange(room + 1), "right").tolist()
    for r in range(1, room + 1):
        fits = upto[r]
        best[r] = best[r - 1]
        if fits:
            values = best[r - sizes[:fits]] + worth[:fits]
            i = int(values.argmax())
            if values[i] > best[r] + 1e-12:
                best[r], took[r] = values[i], i
    pattern, r = np.zeros(len(sizes), np.int64), room
    while r > 0:
        if took[r] < 0:
            r -= 1
        else:
            pattern[took[r]] += 1
            r -= sizes[took[r]]
    return float(best[room]), pattern


def plan_patterns(demand: np.ndarray, room: int, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that all ``demand[s]`` pieces of s units fit into few rooms.

    Column generation stops once the linear program is within ``gap`` of its bound: that of the
    duals, or the rooms that the pieces would fill without any gaps.
    Patterns are rounded down; what is left over is packed largest first.
    """
    sizes = np.flatnonzero(demand)
    if not len(sizes):
        return []
    need = demand[sizes].astype(float)
    basis = np.diag(room // sizes).astype(float)
    inverse, used = np.diag(1 / np.diag(basis)), need / np.diag(basis)
    for _ in range(20 * len(sizes)):  # any basis gives valid patterns, so a stalled search may end here
        if used.sum() <= (1 + gap) * (need @ sizes) / room:
            break
        value, pattern = _best_pattern(np.maximum(inverse.sum(axis=0), 0), sizes, room)
        step = inverse @ pattern
        useful = step > 1e-6
        if value <= 1 + gap or not useful.any():
            break
        ratio = np.where(useful, np.maximum(used, 0) / np.where(useful, step, 1), np.inf)
        out = int(ratio.argmin())
        row = inverse[out] / step[out]
        changed = inverse - np.outer(step, row)
        changed[out] = row
        used = changed @ need
        if not np.allclose(basis @ used + (pattern - basis[:, out]) * used[out], need, atol=0.5):
            used = inverse @ need  # rounding errors have added up: keep the last sound basis
            break
        inverse, basis[:, out] = changed, pattern
    left, plan = demand[sizes].astype(np.int64), []

    def use(pattern: np.ndarray, times: int) -> None:
        full = np.zeros(len(demand), np.int64)
        full[sizes] = pattern
        plan.append((full, times))

    for column, times in zip(basis.T.round().astype(np.int64), used):
        times = min([int(times + 1e-9), *(left[column > 0] // column[column > 0])])
        if times > 0:
            use(column, times)
            left -= column * times
    while left.any():
        pattern, free = np.zeros(len(sizes), np.int64), room
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], free // sizes[i])
            free -= pattern[i] * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        use(pattern, times)
        left -= pattern * times
    return plan


def _sequence_rows(plan: list[tuple[np.ndarray, int]], kinds: int):
    """Sequence and slot of each piece, from its rank among the pieces of its length class."""
    patterns = np.array([p for p, _ in plan]).reshape(-1, kinds)
    times = np.array([t for _, t in plan], np.int64)
    first = np.cumsum(times) - times
    ends = np.cumsum(patterns * times[:, None], axis=0)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, rank = batch["kind"].to_numpy(), batch["rank"].to_numpy()
            sequence, slot = np.zeros(len(kind), np.int64), np.zeros(len(kind), np.int64)
            for k in np.unique(kind):
                mine = np.flatnonzero(kind == k)
                p = np.searchsorted(ends[:, k], rank[mine], "right")
                within = rank[mine] - (ends[p, k] - patterns[p, k] * times[p])
                sequence[mine], slot[mine] = first[p] + within // patterns[p, k], within % patterns[p, k]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in ("part", "number", "id", "start", "length", "doc_tokens", "ids_crc32", "kind")],
                 pa.array(sequence), pa.array(slot)],
                ["part", "number", "id", "start", "length", "doc_tokens", "ids_crc32", "kind", "sequence_id", "slot"])
    return rows


def pack_texts(documents: DataFrame, tokenizer: str, text: str = "text", id: str = "doc_id", size: int = 2048,
               with_ids: bool = True) -> DataFrame:
    """Cut all texts into pieces and give each its place in a sequence of at most ``size`` ids.

    A text's ids are those of the tokenizer file, without special tokens, and a closing 1;
    null texts are empty. Returns a row per piece: the id, ``start`` (ids before it in its
    text), ``length``, ``ids``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there; pieces follow each other
    without gaps). Without ``with_ids`` the ids themselves are neither stored nor returned.
    Repeated rows are packed as often as they stand in the input. The tokenizer file must be
    readable on the executors, and must treat each run between white space by itself.
    """
    work = Workspace(documents.sparkSession, "packing")
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    narrow = f"part bigint, number bigint, id {id_type}, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint, kind bigint"
    pieces = work.save(texts.mapInArrow(_piece_rows(tokenizer, size, with_ids), f"{narrow}, rank bigint" + ", ids array<int>" * with_ids), "pieces")
    # Ranks within a task become ranks over all pieces once the earlier tasks' counts are added.
    counts = pieces.groupBy("kind", "part").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("kind").orderBy("part")) - F.col("n")
    counts = work.save(counts.withColumn("earlier", earlier), "counts")
    kinds = -(-size // STEP) + 1
    demand = np.zeros(kinds, np.int64)
    for row in counts.groupBy("kind").agg(F.sum("n").alias("n")).collect():
        demand[row.kind] = row.n
    plan = plan_patterns(demand, size // STEP)
    ranked = pieces.drop("ids").join(counts, ["kind", "part"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    placed = ranked.mapInArrow(_sequence_rows(plan, kinds), f"{narrow}, sequence_id bigint, slot bigint")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("kind"), "slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    if with_ids:
        placed = placed.join(pieces.select("part", "number", "ids"), ["part", "number"])
        columns.insert(2, "ids")
    return placed.select(F.col("id").alias(id), *columns)
