"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, and a batch of vectors holds few distinct ones per
dimension. So each batch is stored once as a dictionary of values per dimension and
small codes into it. A round then tabulates the squared difference of every dictionary
value to every entry; the distance of a part to all entries is a sum of gathered table
rows. Tasks hand on only sums and counts per entry, so the driver sees codebooks alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.storage import Workspace
from feedstar.llm.whole_vectors import common_length, finite, whole

#: Vectors that share dictionaries (at most 65,536, the reach of a code), and those whose distances are held at once.
BLOCK, STEP = 16_384, 512


def _blocks(scale: int, length: int, width: int):
    """Vectors as blocks: their rows, codes, and the distinct values of each dimension."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                some = batch.slice(low, BLOCK)
                vectors = np.zeros((len(some), width), np.int64)
                vectors[:, :length] = whole(some["embedding"], scale, length)
                codes, values = np.empty(vectors.shape, np.uint16), []
                for d in range(width):
                    distinct, codes[:, d] = np.unique(vectors[:, d], return_inverse=True)
                    values.append(distinct)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), pa.concat_arrays([some["row"]])),
                     pa.array([codes.tobytes()]), pa.array([[v.tolist() for v in values]], pa.list_(pa.list_(pa.int64())))],
                    ["rows", "codes", "dictionaries"])
    return rows


def nearest_entries(codes: np.ndarray, values: list[np.ndarray], book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry and squared distance of each row's part, the lower of equally near ones.

    ``codes`` has the row's place in ``values`` for each dimension of the part; ``book`` has one entry per row.
    """
    tables = [(v[:, None] - book[:, d]) ** 2 for d, v in enumerate(values)]
    if sum(int(t.max()) for t in tables) < 2 ** 31:
        tables = [t.astype(np.int32) for t in tables]
    best, error = np.empty(len(codes), np.int64), np.empty(len(codes), np.int64)
    for low in range(0, len(codes), STEP):
        some = codes[low:low + STEP]
        distance = tables[0][some[:, 0]]
        for d in range(1, len(tables)):
            distance += tables[d][some[:, d]]
        near = distance.argmin(axis=1)
        best[low:low + STEP], error[low:low + STEP] = near, distance[np.arange(len(some)), near]
    return best, error


def _read(batches: Iterator[pa.RecordBatch], books: np.ndarray):
    """Each block's rows with the dictionary codes and values of every part."""
    parts, _, size = books.shape
    for batch in batches:
        for rows, codes, dictionaries in zip(batch["rows"], batch["codes"], batch["dictionaries"]):
            codes = np.frombuffer(codes.as_buffer(), np.uint16).reshape(-1, parts * size)
            values = [v.values.to_numpy() for v in dictionaries.values]
            cuts = [slice(p * size, (p + 1) * size) for p in range(parts)]
            yield rows.values, [(codes[:, cut], values[cut]) for cut in cuts]


def _sums(books: np.ndarray):
    """Per entry and position, the sum of the parts nearest to it; after the positions comes their number."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, size = books.shape
        total = np.zeros((parts, entries, size + 1), np.int64)
        for _, block in _read(batches, books):
            for p, (codes, values) in enumerate(block):
                best, _ = nearest_entries(codes, values, books[p])
                total[p, :, size] += np.bincount(best, minlength=entries)
                for d, v in enumerate(values):
                    # Values and block sizes are bounded, so these sums are exact as doubles.
                    total[p, :, d] += np.bincount(best, v[codes[:, d]], entries).astype(np.int64)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel()[cell])], ["cell", "total"])
    return rows


def _coded(books: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _read(batches, books):
            found = [nearest_entries(codes, values, book) for (codes, values), book in zip(block, books)]
            text = np.stack([best for best, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            step = 2 * len(books)
            code = [text[at:at + step] for at in range(0, len(text), step)]
            yield pa.RecordBatch.from_arrays([row, pa.array(code, pa.string()), pa.array(sum(error for _, error in found))],
                                             ["row", "code", "error"])
    return rows


def encode_vectors(vectors: DataFrame, id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                   scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Per vector: (id, code, error, label_error, codebooks_sha256).

    Components become floor(scale * x), and vectors are cut into ``parts`` equal parts. Each
    part's codebook starts with that part of the ``entries`` vectors of the smallest ids. In each
    round every part goes to its nearest entry, the lower of ties, and each entry becomes the
    rounded-down mean of its parts; unused ones stay. ``code`` has the final entries' numbers
    in two hex digits each, ``error`` the vector's squared distance to them, ``label_error`` the
    sum of errors over the label (null is a label too), and ``codebooks_sha256`` tells the codebooks apart.

    Vectors that are null or hold null or non-finite components are left out, and so are those of
    another length than most. A length that ``parts`` does not divide is filled up with zeros.
    Null ids come last. Repeated rows all take part. Other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("two hex digits tell at most 256 entries apart")
    work = Workspace(vectors.sparkSession, "codes")
    found = vectors.where(finite(embedding)).select(
        F.struct(F.col(id).alias("id"), F.col(label).alias("label")).alias("row"), F.col(embedding).alias("embedding"))
    length = common_length(found, "embedding")
    found = found.where(F.size("embedding") == length)
    size = max(-(-length // parts), 1)
    kind = found.schema["row"].dataType.simpleString()
    blocks = work.save(found.mapInArrow(_blocks(scale, length, parts * size),
                                        f"rows array<{kind}>, codes binary, dictionaries array<array<bigint>>"), "blocks")
    first = found.orderBy(F.col("row.id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()["embedding"]
    start = np.zeros((len(first), parts * size), np.int64)
    start[:, :length] = whole(first, scale, length)
    books = start.reshape(-1, parts, size).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        cells = blocks.mapInArrow(_sums(books), "cell bigint, total bigint")
        total = np.zeros((*books.shape[:2], size + 1), object)
        for cell, value in cells.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            total.flat[cell] = int(value)
        used = total[:, :, size] > 0
        books[used] = (total[:, :, :size][used] // total[:, :, size:][used]).astype(np.int64)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = work.save(blocks.mapInArrow(_coded(books), f"row {kind}, code string, error bigint")
                      .select("row.id", "row.label", "code", "error"), "coded")
    sums = coded.groupBy("label").agg(F.sum(F.col("error").cast("decimal(38,0)")).alias("label_error"))
    sums = sums.select(F.col("label").alias("of"), F.least("label_error", F.lit(2 ** 63 - 1)).cast("bigint").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
