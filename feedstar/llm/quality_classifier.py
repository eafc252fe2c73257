"""Text quality: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader updates.

Each word stands once as itself and once as its shape (capitals, closing punctuation,
whether it repeats the word before), so the model also knows junk whose words it never
saw. Single words and pairs of both kinds are hashed into one weight table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.language_id import row_sums
from feedstar.llm.storage import Workspace
from feedstar.llm.training import CUT, best_cut, calibrated, labelled_sample
from feedstar.llm.words import SPACES, Words, mix, split_words

BUCKETS = 1 << 20
KINDS = 4  # words, word pairs, shapes, shape pairs


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float
    cut: float


def _shapes(words: Words) -> np.ndarray:
    """Capitals, up to two closing punctuation bytes, and whether the word before was the same."""
    letters = np.r_[0, np.cumsum((words.data >= 97) & (words.data <= 122))]
    capitals = np.r_[0, np.cumsum((words.data >= 65) & (words.data <= 90))]
    no_small = (letters[words.ends] == letters[words.starts])
    upper = no_small & (capitals[words.ends] > capitals[words.starts] + 1)
    last = words.data[words.ends - 1].astype(np.uint64)
    before = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    last[_WORD_BYTES[last]] = 0
    before[_WORD_BYTES[before] | (last == 0)] = 0
    again = np.r_[False, words.hashes[1:] == words.hashes[:-1]][:len(words.hashes)]
    return mix(last | before << np.uint64(8) | upper.astype(np.uint64) << np.uint64(16) | again.astype(np.uint64) << np.uint64(17))


_WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def features(words: Words) -> np.ndarray:
    """Weight table places of each word, by kind. A text's first word pairs with the text's start."""
    begins = np.zeros(len(words.hashes), bool)
    begins[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    out = []
    for kind, values in enumerate((words.hashes, _shapes(words))):
        before = np.where(begins, np.uint64(7), np.r_[np.uint64(7), values[:-1]][:len(values)])
        pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + values)
        out += [mix(values + np.uint64(kind)) % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS)]
    return np.stack(out, axis=1).astype(np.int32)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, places, shares = [], [], []
        for words in split_words(batch["text"], SPACES):
            rows = features(words)
            for a, b in zip(words.bounds, words.bounds[1:]):
                place, count = np.unique(rows[a:b], return_counts=True)
                size.append(int(b - a))
                places.append(place.tobytes())
                shares.append((count / max(b - a, 1)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["label"], batch["lang"], pa.array(size, pa.int64()), pa.array(places, pa.binary()),
             pa.array(shares, pa.binary())], ["doc_id", "label", "lang", "n_words", "places", "shares"])


def follow_the_leader(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 4, alpha: float = 2.0,
                      beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, seed: int = 5) -> QualityModel:
    """One regularised update per text; weights with little evidence stay exactly 0."""
    lead, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last place is the bias
    share = labels.mean() if len(labels) else 0.5
    balance = (0.5 / max(1 - share, 1e-9), 0.5 / max(share, 1e-9))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    draw = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in draw.permutation(len(texts)):
            places, values = np.r_[texts[i][0], BUCKETS], np.r_[texts[i][1], 1.0]
            z, n = lead[places], squares[places]
            w = weights(z, n)
            error = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - labels[i]
            grad = error * values * balance[labels[i]]
            total = n + grad ** 2
            lead[places] = z + grad - (np.sqrt(total) - np.sqrt(n)) / alpha * w
            squares[places] = total
    found = weights(lead, squares)
    return QualityModel(found[:-1].astype(np.float32), float(found[-1]), 0.0)


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = 8000, words: int = 8_000_000) -> QualityModel:
    """Learn ``labels.quality`` from at most ``rows`` labelled texts with at most ``words`` words.

    A fifth of them is held back to set the threshold.
    """
    work = Workspace(documents.sparkSession, "quality")
    sample = labelled_sample(documents, labels, "quality", _feature_rows, "places binary, shares binary", work, rows, words)
    work.drop("sample")
    texts = [(np.frombuffer(r.places, np.int32), np.frombuffer(r.shares, np.float32)) for r in sample]
    marks = np.array([r.label for r in sample], np.int64)
    held = np.arange(len(texts)) % 5 == 4
    model = follow_the_leader([t for t, h in zip(texts, held) if not h], marks[~held])
    value = np.array([model.weights[p] @ x for p, x in texts]) + model.bias
    cut = best_cut(value[held], marks[held]) if held.any() else None
    if cut is None:  # nothing to tell apart: take the commoner label for every text
        cut = float("inf") if len(marks) and marks.mean() < 0.5 else float("-inf")
    return model._replace(cut=cut)


def _score_rows(model: QualityModel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.full(len(batch), model.bias)
            for words in split_words(batch["text"], SPACES):
                each = model.weights[features(words)].sum(axis=1)
                value[words.first:words.last] += row_sums(each, words.bounds) / np.maximum(np.diff(words.bounds), 1)
            score = calibrated(value, model.cut)
            yield pa.RecordBatch.from_arrays([batch["others"], pa.array(score), pa.array((score >= CUT).astype(np.int32))],
                                             ["others", "score", "predicted"])
    return rows


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """All columns of ``documents`` with ``score`` (0 to 1, higher: likelier good) and ``predicted`` (1 from 0.7 on).

    Whole texts are read, and nothing but the text. Null and empty texts score as the
    model's bias alone. Input columns named ``score`` or ``predicted`` are replaced.
    """
    Workspace(documents.sparkSession, "quality")
    documents = documents.drop("score", "predicted")
    packed = documents.select(F.struct("*").alias("others"), F.col(text).alias("text"))
    kind = packed.schema["others"].dataType.simpleString()
    found = packed.mapInArrow(_score_rows(model), f"others {kind}, score double, predicted int")
    return found.select("others.*", "score", "predicted")
