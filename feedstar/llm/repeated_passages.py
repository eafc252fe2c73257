"""Removing passages that occur more than once in a corpus, by matching phrases and windows.

Every text is cut into phrases at positions that depend only on nearby words, so
equal passages have equal phrases wherever they start. Phrases are grouped by
their anchor, a run of ``SEED`` words. Where all phrases of an anchor are equal,
all are copies. A passage may end inside a phrase, so phrases that share only
their anchor are compared window by window. Only those windows are ever shuffled.

The result is exact: a word is removed if and only if it lies in a window of
``length`` words whose word sequence starts at another position too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.storage import Workspace
from feedstar.llm.words import mix, ngram_hashes, split_words

SEED = 8
_KEY = ["key_a", "key_b"]
_POSITION = np.uint64((1 << 21) - 1)


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest key of each run of ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return np.minimum(keys[:len(keys) - (width - size)], keys[width - size:]) if width > size else keys


def phrases(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, anchor and text hash of each phrase of neighbouring texts.

    ``hashes`` has the words of all texts and ``bounds`` each text's range in them.
    A window's anchor is its seed with the lowest hash (the first of equals). A
    phrase is the text under all neighbouring windows with one anchor.
    """
    seeds = ngram_hashes(hashes, SEED)
    width = length - SEED + 1
    at = [np.empty(0, np.int64)]
    step = int(_POSITION) - width
    for low in range(0, len(seeds) - width + 1, step):
        part = seeds[low:low + step + width - 1]
        keys = (part & ~_POSITION) | np.arange(len(part), dtype=np.uint64)
        at.append((_lowest(keys, width) & _POSITION).astype(np.int64) + low)
    at = np.concatenate(at)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(at)]
    windows = np.flatnonzero(np.arange(len(at)) + length <= bounds[row + 1])
    at, row = at[windows], row[windows]
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (row[1:] != row[:-1])][:len(at)])
    count = np.diff(np.r_[first, len(at)])
    at, row, first = at[first], row[first], windows[first]
    sums = np.r_[np.uint64(0), np.cumsum(hashes * _factors(len(hashes)), dtype=np.uint64)]
    text = (sums[first + count + length - 1] - sums[first]) * _factors(len(hashes), inverse=True)[first]
    text = mix(text + (at - first).astype(np.uint64)) + count.astype(np.uint64)
    return row, first - bounds[row], count, seeds[at], text


_TABLES: dict[bool, np.ndarray] = {}
_BASE = 0xD1342543DE82EF95


def _factors(n: int, inverse: bool = False) -> np.ndarray:
    if inverse not in _TABLES or len(_TABLES[inverse]) < n:
        table = np.full(max(n, 1 << 16), pow(_BASE, -1, 1 << 64) if inverse else _BASE, np.uint64)
        table[0] = 1
        _TABLES[inverse] = np.multiply.accumulate(table)
    return _TABLES[inverse][:n]


def _table(batch: pa.RecordBatch, row: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows of numbers with the keys of the texts that they belong to."""
    keys = [batch[c].take(pa.array(row)) for c in _KEY]
    return pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns.values())], [*_KEY, *columns])


def _phrase_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"]):
                row, start, n, anchor, text = phrases(words.hashes, words.bounds, length)
                yield _table(batch, words.first + row, start=start.astype(np.int32), n=n.astype(np.int32),
                             anchor=anchor.view(np.int64), phrase=text.view(np.int64))
    return rows


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's range in the flat arrays of starts and numbers of windows."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    flat = column.flatten()
    return np.r_[0, np.cumsum(sizes)], flat.field("start").to_numpy(), flat.field("n").to_numpy()


def _window_rows(length: int):
    """The windows of phrases that must be compared one by one."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges, starts, sizes = _spans(batch["spans"])
            for words in split_words(batch["text"]):
                of = slice(ranges[words.first], ranges[words.last])
                row = np.repeat(np.arange(words.last - words.first), np.diff(ranges[words.first:words.last + 1]))
                n = sizes[of]
                row, start = np.repeat(row, n), np.repeat(starts[of] - np.cumsum(n) + n, n) + np.arange(n.sum())
                hashes = ngram_hashes(words.hashes, length)[words.bounds[row] + start]
                yield _table(batch, words.first + row, start=start.astype(np.int32), window=hashes.view(np.int64))
    return rows


def _cut_rows(length: int):
    """The texts without the words under their copied windows."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges, starts, sizes = _spans(batch["spans"])
            left: list[str | None] = [None] * len(batch)
            n_words, n_removed = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for words in split_words(batch["text"]):
                of = slice(ranges[words.first], ranges[words.last])
                base = np.repeat(words.bounds[:-1], np.diff(ranges[words.first:words.last + 1]))
                edges = np.bincount(base + starts[of], minlength=len(words.starts) + 1).astype(np.int64)
                edges -= np.bincount(base + starts[of] + sizes[of] + length - 1, minlength=len(edges))
                keep = np.cumsum(edges)[:-1] == 0
                gone = np.diff(np.r_[0, np.cumsum(~keep)][words.bounds])
                n_words[words.first:words.last], n_removed[words.first:words.last] = np.diff(words.bounds), gone
                for r in np.flatnonzero(gone):
                    low, high = words.bounds[r:r + 2]
                    ends = np.r_[words.starts[low + 1:high], words.ends[high - 1]]  # a word goes with the gap after it
                    turns = np.flatnonzero(np.diff(np.r_[False, keep[low:high], False].astype(np.int8)))
                    pieces = zip(words.starts[low + turns[::2]], ends[turns[1::2] - 1])
                    left[words.first + r] = b"".join(words.data[a:b].tobytes() for a, b in pieces).decode()
            text = pc.coalesce(pa.array(left, pa.string()), batch["text"].cast(pa.string()))
            yield pa.RecordBatch.from_arrays([batch["others"], text, pa.array(n_words), pa.array(n_removed)],
                                             ["others", "text", "n_words", "n_removed"])
    return rows


def remove_repeated_passages(documents: DataFrame, text: str = "text", id: str = "doc_id",
                             length: int = 35) -> DataFrame:
    """Cut every passage of at least ``length`` words that also occurs elsewhere, in all its places.

    Returns all columns of ``documents`` with the text that is left, and ``n_words``
    (before) and ``n_removed``. Words are runs without ASCII white space. Repeats
    within one text count, and so do overlapping ones. A text without repeats stays
    byte for byte as it was; null stays null and has 0 words. Ids may be null or
    repeated: identical rows are copies of each other. Input columns named
    ``n_words`` or ``n_removed`` are replaced.
    """
    work = Workspace(documents.sparkSession, "passages")
    documents = documents.drop("n_words", "n_removed")
    others = [F.col(c) for c in documents.columns if c != text] or [F.lit(0).alias("none")]
    # Two hashes of a row identify it, also where ids are null or repeated; equal rows share their spans.
    keyed = documents.select(F.xxhash64(id, text).alias("key_a"), F.xxhash64(F.lit(1), text, id).alias("key_b"),
                             F.col(text).alias("text"), F.struct(*others).alias("others"))
    texts = keyed.drop("others")
    found = work.save(texts.mapInArrow(
        _phrase_rows(length), "key_a bigint, key_b bigint, start int, n int, anchor bigint, phrase bigint"), "phrases")
    # An anchor that occurs once has no copied window. If all its phrases are equal, all are copies.
    anchors = (found.groupBy("anchor").agg(F.count("*").alias("places"), F.min("phrase").alias("low"),
                                           F.max("phrase").alias("high"))
               .where("places > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")))
    shared = work.save(found.join(anchors, "anchor").select(*_KEY, "start", "n", "mixed"), "shared")
    work.drop("phrases")
    windows = work.save(texts.join(_collected(shared.where("mixed")), _KEY).mapInArrow(
        _window_rows(length), "key_a bigint, key_b bigint, start int, window bigint"), "windows")
    copied = windows.groupBy("window").agg(F.count("*").alias("places")).where("places > 1").select("window")
    copies = windows.join(copied, "window", "left_semi").select(*_KEY, "start", F.lit(1).alias("n"))
    spans = _collected(shared.where("not mixed").drop("mixed").unionByName(copies))
    kind = keyed.schema["others"].dataType.simpleString()
    cut = keyed.join(spans, _KEY, "left").select("others", "text", "spans").mapInArrow(
        _cut_rows(length), f"others {kind}, text string, n_words bigint, n_removed bigint")
    return cut.select(*[F.col("text").alias(c) if c == text else F.col("others")[c].alias(c) for c in documents.columns],
                      "n_words", "n_removed")


def _collected(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_KEY).agg(F.collect_set(F.struct("start", "n")).alias("spans"))
