"""Toxic texts: a convolutional classifier over hashed word embeddings, trained in numpy.

A word's embedding is the sum of two rows of a hashed table, one for the word and
one for its first letters, so unseen endings of a known stem still count. Filters of
several widths run over the whole text and each keeps its strongest response. The
output is calibrated by the text's language, which is itself predicted from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.language_id import LanguageModel, language_evidence, train_language_model
from feedstar.llm.storage import Workspace
from feedstar.llm.training import CUT, best_cut, calibrated, labelled_sample
from feedstar.llm.words import NOT_LETTERS, Words, hash_ranges, split_words

BUCKETS, DEPTH = 1 << 17, 8
WIDTHS, FILTERS = (1, 2, 3), 8
STEM_BYTES = 4


class ToxicityModel(NamedTuple):
    embeddings: np.ndarray                         # BUCKETS x DEPTH, words and stems together
    filters: list[tuple[np.ndarray, np.ndarray]]   # by width: (width * DEPTH) x FILTERS, and the bias
    output: np.ndarray
    bias: float
    languages: LanguageModel
    cuts: np.ndarray                               # by language, then for texts of no known language


def features(words: Words) -> np.ndarray:
    """Table rows of each word: its own and its stem's."""
    stems = hash_ranges(words.data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES))
    half = np.uint64(BUCKETS // 2)
    return np.stack([words.hashes % half, stems % half + half], axis=1).astype(np.int32)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for words in split_words(batch["text"], NOT_LETTERS, fold=True):
            rows = features(words)
            found += [rows[a:b].tobytes() for a, b in zip(words.bounds, words.bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["label"], batch["lang"], pa.array([len(x) // 8 for x in found], pa.int64()),
             pa.array(found, pa.binary())], ["doc_id", "label", "lang", "n_words", "features"])


def _responses(vectors: np.ndarray, bounds: np.ndarray, width: int, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Each filter's rectified response at each place; 0 where it would reach into the next text."""
    n = len(vectors) - width + 1
    out = np.zeros((len(vectors), len(bias)), np.float32)
    if n > 0:
        out[:n] = bias
        for i in range(width):
            out[:n] += vectors[i:n + i] @ weights[i * DEPTH:(i + 1) * DEPTH]
        np.maximum(out, 0, out=out)
    for i in range(1, width):
        out[np.maximum(bounds[1:][np.diff(bounds) > 0] - i, 0)] = 0
    return out


def _pooled(responses: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    out = np.zeros((len(bounds) - 1, responses.shape[1]), np.float32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.maximum.reduceat(responses, bounds[full], axis=0)
    return out


def logits(model: ToxicityModel, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    vectors = model.embeddings[rows[:, 0]] + model.embeddings[rows[:, 1]]
    pooled = [_pooled(_responses(vectors, bounds, k, *model.filters[i]), bounds) for i, k in enumerate(WIDTHS)]
    return np.concatenate(pooled, axis=1) @ model.output + model.bias


def _start_embeddings(texts: list[np.ndarray], labels: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Small random rows whose first value is the smoothed log odds of label 1 among the texts with that row."""
    counts = np.zeros((2, BUCKETS))
    for rows, label in zip(texts, labels):
        counts[label, np.unique(rows)] += 1
    share = (counts + 2 * counts.sum(axis=0) / max(counts.sum(), 1) + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 3)
    table = draw.normal(0, 0.05, (BUCKETS, DEPTH)).astype(np.float32)
    table[:, 0] = np.where(counts.sum(axis=0) >= 3, np.log(share[1] / share[0]), 0).clip(-1, 4) / 2
    return table


def train_network(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.05,
                  seed: int = 11) -> ToxicityModel:
    """Fit embeddings, filters and output by Adagrad on the log loss; max pooling passes gradients to one place a filter."""
    draw = np.random.default_rng(seed)
    table = _start_embeddings(texts, labels, draw)
    filters = []
    for k in WIDTHS:
        weights = draw.normal(0, 0.2, (k * DEPTH, FILTERS)).astype(np.float32)
        weights[::DEPTH] = np.abs(weights[::DEPTH]) + 0.3
        filters.append((weights, np.zeros(FILTERS, np.float32)))
    output = np.full(FILTERS * len(WIDTHS), 0.1, np.float32)
    bias = np.full(1, -1.0, np.float32)
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    dense = [x for pair in filters for x in pair] + [output, bias]
    sums, table_sums = [np.full_like(x, 1e-2) for x in dense], np.full(BUCKETS, 1e-2, np.float32)
    for _ in range(epochs):
        order = draw.permutation(len(texts))
        for some in np.split(order, range(batch, len(order), batch)):
            if not len(some):
                continue
            rows = np.concatenate([texts[i] for i in some])
            bounds = np.r_[0, np.cumsum([len(texts[i]) for i in some])]
            if not len(rows):
                continue
            vectors = table[rows[:, 0]] + table[rows[:, 1]]
            pooled, places = [], []
            for k, (weights, shift) in zip(WIDTHS, filters):
                found = _responses(vectors, bounds, k, weights, shift)
                places.append(np.stack([found[a:b].argmax(axis=0) + a if b > a else np.full(FILTERS, -1)
                                        for a, b in zip(bounds, bounds[1:])]))
                pooled.append(_pooled(found, bounds))
            hidden = np.concatenate(pooled, axis=1)
            error = (1 / (1 + np.exp(-(hidden @ output + bias).clip(-30, 30))) - labels[some]) * balance[some] / len(some)
            back = np.outer(error, output) * (hidden > 0)
            grads, moved, by = [], [], []
            for i, k in enumerate(WIDTHS):
                mine, at = back[:, i * FILTERS:(i + 1) * FILTERS], places[i]
                text, which = np.nonzero(mine)
                g, at = mine[text, which], at[text, which]
                grad = np.zeros_like(filters[i][0])
                for j in range(k):
                    part = grad[j * DEPTH:(j + 1) * DEPTH]
                    np.add.at(part.T, which, g[:, None] * vectors[at + j])
                    moved.append(at + j)
                    by.append(g[:, None] * filters[i][0][j * DEPTH:(j + 1) * DEPTH].T[which])
                grads += [grad, mine.sum(axis=0)]
            grads += [hidden.T @ error, error.sum(keepdims=True)]
            for value, grad, total in zip(dense, grads, sums):
                total += grad ** 2
                value -= rate * grad / np.sqrt(total)
            moved, by = rows[np.concatenate(moved)], np.concatenate(by)
            touched, place = np.unique(moved, return_inverse=True)
            change = np.zeros((len(touched), DEPTH), np.float32)
            np.add.at(change, place.reshape(moved.shape)[:, 0], by)
            np.add.at(change, place.reshape(moved.shape)[:, 1], by)
            table_sums[touched] += (change ** 2).mean(axis=1)
            table[touched] -= rate * change / np.sqrt(table_sums[touched])[:, None]
    return ToxicityModel(table, filters, output, float(bias[0]), LanguageModel([], {}), np.zeros(1))


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = 8000, words: int = 8_000_000) -> ToxicityModel:
    """Learn ``labels.toxic`` from at most ``rows`` labelled texts with at most ``words`` words.

    Languages are learned from at most five times as many labelled texts.
    A fifth of them is held back to set the threshold of each language (one for all
    where a language has fewer than 20 such texts or only one label).
    """
    work = Workspace(documents.sparkSession, "toxicity")
    known = labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(5 * rows)
    languages = train_language_model(documents.join(F.broadcast(known), "doc_id", "left_semi"))
    sample = labelled_sample(documents, labels, "toxic", _feature_rows, "features binary", work, rows, words)
    work.drop("sample")
    texts = [np.frombuffer(r.features, np.int32).reshape(-1, 2) for r in sample]
    marks = np.array([r.label for r in sample], np.int64)
    held = np.arange(len(texts)) % 5 == 4
    model = train_network([t for t, h in zip(texts, held) if not h], marks[~held])
    value = np.array([logits(model, t, np.array([0, len(t)]))[0] for t in texts])
    everywhere = best_cut(value[held], marks[held]) if held.any() else None
    if everywhere is None:  # nothing to tell apart: take the commoner label for every text
        everywhere = float("inf") if not len(marks) or marks.mean() < 0.5 else float("-inf")
    known = np.array([r.lang or "" for r in sample])
    cuts = []
    for name in languages.languages:
        mine = held & (known == name)
        cut = best_cut(value[mine], marks[mine]) if mine.sum() >= 20 else None
        cuts.append(everywhere if cut is None else cut)
    return model._replace(languages=languages, cuts=np.array([*cuts, everywhere]))


def _score_rows(model: ToxicityModel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, language = np.zeros(len(batch)), np.full(len(batch), -1)
            for words in split_words(batch["text"], NOT_LETTERS, fold=True):
                of = slice(words.first, words.last)
                value[of] = logits(model, features(words), words.bounds)
                if model.languages.languages:
                    language[of] = np.where(np.diff(words.bounds) > 0, language_evidence(model.languages, words).argmax(axis=1), -1)
            score = calibrated(value, model.cuts[language])
            yield pa.RecordBatch.from_arrays([batch["others"], pa.array(score), pa.array((score >= CUT).astype(np.int32))],
                                             ["others", "score", "predicted"])
    return rows


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """All columns of ``documents`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.7 on).

    Whole texts are read, and nothing but the text. Empty and null texts score as texts
    without any filter's response. Input columns named ``score`` or ``predicted`` are replaced.
    """
    Workspace(documents.sparkSession, "toxicity")
    documents = documents.drop("score", "predicted")
    packed = documents.select(F.struct("*").alias("others"), F.col(text).alias("text"))
    kind = packed.schema["others"].dataType.simpleString()
    found = packed.mapInArrow(_score_rows(model), f"others {kind}, score double, predicted int")
    return found.select("others.*", "score", "predicted")
