"""Words of Arrow text columns as numpy arrays.

Whole texts are cut into words and hashed from their UTF-8 bytes, without a
Python object per word. A word is a maximal run of bytes that are not gaps;
by default the gaps are the ASCII white space ``[\\x20\\x09-\\x0D]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def gap_table(gaps: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(gaps)] = True
    return table


SPACES = gap_table(b" \t\n\v\f\r")
#: White space, digits and ASCII punctuation: what is left are runs of letters.
NOT_LETTERS = gap_table(bytes(b for b in range(128) if not chr(b).isalpha()))

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class Words(NamedTuple):
    """Words of rows ``first`` to ``last`` of a column; ``bounds`` has each row's range of words."""

    first: int
    last: int
    data: np.ndarray    # the rows' bytes
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    hashes: np.ndarray  # uint64
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value's differences over all of its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_FACTOR, SLICE_BYTES + 1), _powers(_INVERSE, SLICE_BYTES + 1)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range ``data[start:end]``; equal bytes have equal hashes anywhere.

    Ranges must ascend by their start. The sums run over slices, so memory stays
    bounded for any length of data.
    """
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = int(starts[done])
        upto = int(np.searchsorted(starts, low + SLICE_BYTES // 2, "left"))
        high = int(ends[done:upto].max())
        if high - low > SLICE_BYTES:  # a word of its own size: hash it by parts
            upto, high = done + 1, int(ends[done])
            if high - low > SLICE_BYTES:
                parts = np.arange(low, high, SLICE_BYTES)
                each = hash_ranges(data, parts, np.minimum(parts + SLICE_BYTES, high))
                out[done] = mix(each * (2 * np.arange(len(parts), dtype=np.uint64) + np.uint64(1))).sum()
                done = upto
                continue
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * _UP[:high - low], out=sums[1:])
        a, b = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = mix((sums[b] - sums[a]) * _DOWN[a])
        done = upto
    return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's offsets in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def split_words(column: pa.Array, gaps: np.ndarray = SPACES, fold: bool = False) -> Iterator[Words]:
    """Words of all rows, in slices of whole rows. ``fold`` lower-cases A to Z."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        part = data[offsets[first]:offsets[last]]
        if fold:
            part = _FOLD[part]
        rows = offsets[first:last + 1] - offsets[first]
        inside = ~gaps[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[rows] = True
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        stops[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Words(first, last, part, starts, ends, hash_ranges(part, starts, ends), np.searchsorted(starts, rows))
        first = last


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Order-sensitive hash of each run of n neighbouring hashes (rows are not kept apart)."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(_FACTOR) + hashes[i:len(hashes) - n + 1 + i]
    return mix(total)
