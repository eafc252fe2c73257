"""Dropping lines that stand in many documents, such as menus and notices.

Only hashes of lines are sorted over the cluster, never texts. They are dealt by range
of (line, document), so a line found in a third of all documents is spread over many
tasks. Each task streams its sorted range and counts every document once per line, at
its first occurrence. A line at the edge of a range may go on in the next one; the
counts of such edges, two per task at most, are added up afterwards. What comes out is
a compressed bitmap of the lines to keep for each document that loses any.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.storage import Workspace

_SPACE = b" \t\n\v\f\r"
_LINE, _DOCUMENT = ["line_a", "line_b"], ["key_a", "key_b"]
_ROWS = "line_a bigint, line_b bigint, key_a bigint, key_b bigint, place int, n_lines int"


def _with_keys(documents: DataFrame, text: str, id: str) -> DataFrame:
    """Two hashes of id and text tell documents apart, also where ids are null or repeated."""
    return documents.withColumns({"key_a": F.xxhash64(id, text), "key_b": F.xxhash64(F.lit(1), text, id)})


def _line_rows(min_chars: int):
    """A 128-bit hash and the place of each line that may be dropped."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, places, sizes, hashes = [], [], [], []
            for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                lines = text.split(b"\n")
                for place, line in enumerate(lines):
                    key = line.strip(_SPACE).lower()  # bytes: only A to Z change
                    if len(key) >= min_chars and (min_chars < 2 or len(key.decode(errors="replace")) >= min_chars):
                        of.append(row)
                        places.append(place)
                        sizes.append(len(lines))
                        hashes.append(hashlib.blake2b(key, digest_size=16).digest())
            line = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            keys = [batch[c].take(pa.array(of, pa.int32())) for c in _DOCUMENT]
            yield pa.RecordBatch.from_arrays(
                [pa.array(line[:, 0]), pa.array(line[:, 1]), *keys, pa.array(places, pa.int32()), pa.array(sizes, pa.int32())],
                [*_LINE, *_DOCUMENT, "place", "n_lines"])
    return rows


def _common_lines(min_documents: int):
    """From lines sorted by hash, document and place: those that stand in enough documents.

    ``documents`` is null for a line that goes. It is 0 for one that the next or the last
    task's counts decide, and the number of documents in the row that sums up such an edge.
    """
    def told(rows: pa.Table, documents: int | None) -> Iterator[pa.RecordBatch]:
        column = pa.array([documents] * len(rows), pa.int32())
        yield from rows.append_column("documents", column).combine_chunks().to_batches()

    def edge(rows: pa.Table, count: int, line: np.ndarray) -> Iterator[pa.RecordBatch]:
        total = pa.table([pa.array([x]) for x in (*line, 0, 0)] + [pa.array([0], pa.int32())] * 2, rows.schema)
        yield from told(total, count)
        if count < min_documents:
            yield from told(rows, 0)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, last, at_start = None, 0, None, True
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch[c].to_numpy() for c in _LINE + _DOCUMENT], axis=1)
            changed = keys != np.vstack([keys[:1] if last is None else last, keys[:-1]])
            new_line = changed[:, :2].any(axis=1)
            first_seen = changed.any(axis=1)
            first_seen[0] |= last is None
            group = np.cumsum(new_line)  # 0 is the line that the batch before ended with
            counts = np.bincount(group, first_seen).astype(np.int64)
            counts[0] += count
            table = pa.Table.from_batches([batch])
            if held is not None:
                table, group = pa.concat_tables([held, table]), np.r_[np.zeros(len(held), np.int64), group]
            if at_start and group[-1]:
                yield from edge(table.filter(pa.array(group == 0)), int(counts[0]), keys[0, :2] if last is None else last[0, :2])
                at_start = False
            yield from told(table.filter(pa.array(counts[group] >= min_documents)), None)
            held = table.filter(pa.array((group == group[-1]) & (counts[-1] < min_documents)))
            count, last = int(counts[-1]), keys[-1:]
        if last is not None:
            yield from edge(held, count, last[0, :2])
    return rows


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for places, n in zip(batch["places"], batch["n_lines"].to_pylist()):
            keep = np.ones(n, bool)
            keep[places.values.to_numpy()] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in _DOCUMENT), pa.array(maps, pa.binary())], [*_DOCUMENT, "keep"])


def common_line_bitmaps(documents: DataFrame, text: str = "text", id: str = "doc_id",
                        min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """For each document that loses lines: ``key_a`` and ``key_b``, which tell documents apart, and ``keep``.

    ``keep`` is a zlib-compressed bitmap with a one for each line that stays. Lines are what
    stands between line feeds. They are equal if they differ only in white space at their ends
    and in the case of A to Z. A line of ``min_chars`` characters or more, white space at its
    ends aside, that is found in ``min_documents`` documents goes from all of them. Repeats
    within a document count once, and so do repeated rows.
    """
    work = Workspace(documents.sparkSession, "lines")
    texts = _with_keys(documents.select(F.col(id).alias("id"), F.col(text).alias("text")), "text", "id").where("text <> ''")
    lines = work.save(texts.select("text", *_DOCUMENT).mapInArrow(_line_rows(min_chars), _ROWS), "lines")
    order = _LINE + _DOCUMENT
    found = work.save(lines.repartitionByRange(*order).sortWithinPartitions(*order, "place")
                      .mapInArrow(_common_lines(min_documents), _ROWS + ", documents int"), "found")
    work.drop("lines")
    edges = found.where("documents > 0").groupBy(*_LINE).agg(F.sum("documents").alias("n")).where(F.col("n") >= min_documents)
    late = found.where("documents = 0").join(F.broadcast(edges), _LINE, "left_semi")
    gone = found.where("documents is null").select(*_DOCUMENT, "place", "n_lines").unionByName(late.select(*_DOCUMENT, "place", "n_lines"))
    return (gone.groupBy(*_DOCUMENT).agg(F.collect_set("place").alias("places"), F.max("n_lines").alias("n_lines"))
            .mapInArrow(_bitmaps, "key_a bigint, key_b bigint, keep binary"))


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, n_lines, n_dropped = [], [], []
        for text, keep in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["keep"].to_pylist()):
            n, gone = (text or b"").count(b"\n") + 1, 0
            if keep is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n).tolist()
                text, gone = b"\n".join(line for line, stays in zip(text.split(b"\n"), bits) if stays), n - sum(bits)
            left.append(text)
            n_lines.append(n)
            n_dropped.append(gone)
        yield pa.RecordBatch.from_arrays(
            [batch["others"], pa.array(left, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["others", "text", "n_lines", "n_dropped"])


def drop_common_lines(documents: DataFrame, text: str = "text", id: str = "doc_id",
                      min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """All columns of ``documents`` with the lines left by :func:`common_line_bitmaps`, ``n_lines`` (before) and ``n_dropped``.

    A null text stays null; it and an empty text count as one line, which stays. A text that
    loses all its lines is empty. Input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    documents = documents.drop("n_lines", "n_dropped")
    bitmaps = common_line_bitmaps(documents, text, id, min_documents, min_chars)
    others = [F.col(c) for c in documents.columns if c != text] or [F.lit(0).alias("none")]
    keyed = _with_keys(documents.select(F.struct(*others).alias("others"), F.col(text).alias("text"), F.col(id).alias("id")), "text", "id")
    left = keyed.join(bitmaps, _DOCUMENT, "left").select("others", "text", "keep").mapInArrow(
        _kept_lines, keyed.select("others", "text").schema.add("n_lines", "long").add("n_dropped", "long"))
    return left.select(*[F.col("text").alias(c) if c == text else F.col("others")[c].alias(c) for c in documents.columns],
                       "n_lines", "n_dropped")
