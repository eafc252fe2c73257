"""Language of a text: word frequencies first, shorter and shorter character n-grams for unseen words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.storage import Workspace
from feedstar.llm.words import NOT_LETTERS, Words, hash_ranges, split_words

ORDERS = (4, 3, 2, 1)
UNKNOWN = "und"
_LETTER_OR_NUMBER_SIGN = re.compile(r"[^\W\d_]+")
#: How many words' worth of the frequencies over all languages each language starts with.
PRIOR = 100.0


class LanguageModel(NamedTuple):
    """Log frequencies by language of words (order 0) and character n-grams, each under its sorted hash."""

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray]]


def _ngrams(words: Words, which: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each n-gram of the chosen words, and the place of its word among them."""
    begins = np.flatnonzero((words.data & 0xC0) != 0x80)  # of characters
    begins = np.r_[begins, len(words.data)]
    low, high = np.searchsorted(begins, words.starts[which]), np.searchsorted(begins, words.ends[which])
    count = np.maximum(high - low - n + 1, 0)
    word = np.repeat(np.arange(len(which)), count)
    at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    return hash_ranges(words.data, begins[at], begins[at + n]), word


def _has_letter(text: str | None) -> bool:
    """Whether there is a letter; signs such as ½ and Ⅷ are none."""
    return any(c.isalpha() for found in _LETTER_OR_NUMBER_SIGN.finditer(text or "") for c in found.group())


def _lower(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.cast(pa.large_string()))


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = batch["lang"].dictionary_encode()
        codes = language.indices.to_numpy()
        for words in split_words(_lower(batch["text"]), NOT_LETTERS):
            row = np.repeat(codes[words.first:words.last], np.diff(words.bounds))
            for code in np.unique(row):
                mine = np.flatnonzero(row == code)
                hashes, first, count = np.unique(words.hashes[mine], return_index=True, return_counts=True)
                which = np.sort(mine[first])
                times = count[np.argsort(mine[first], kind="stable")]
                found = [(0, hashes, count)]
                for n in ORDERS:
                    grams, word = _ngrams(words, which, n)
                    keys, place = np.unique(grams, return_inverse=True)
                    found.append((n, keys, np.bincount(place, weights=times[word], minlength=len(keys)).astype(np.int64)))
                order = np.repeat([x[0] for x in found], [len(x[1]) for x in found]).astype(np.int32)
                name = pa.array([language.dictionary[code].as_py()] * len(order), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [name, pa.array(order), pa.array(np.concatenate([x[1] for x in found]).view(np.int64)),
                     pa.array(np.concatenate([x[2] for x in found]))], ["lang", "n", "hash", "count"])


def train_language_model(documents: DataFrame, rows: int = 3000, entries: int = 200_000, id: str = "doc_id") -> LanguageModel:
    """Learn from about ``rows`` texts of each language (all, where there are fewer), drawn by a hash of id and text.

    The model keeps at most ``entries`` words and as many n-grams of each length, the most frequent ones of
    each language in equal shares. Entries that a language lacks count as rare in it as their share over all
    languages makes likely, so a language with little text draws no texts of others.
    """
    known = documents.where("lang is not null and text is not null").select("lang", "text", F.xxhash64(id, "text").alias("draw"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts"))
    # A few numbers, unless the column holds no languages; then the join is left to Spark.
    languages = sizes.count()
    drawn = (known.join(F.broadcast(sizes) if languages <= 10_000 else sizes, "lang")
             .where(F.pmod("draw", F.lit(1 << 30)) < F.lit(rows * (1 << 30)) / F.col("texts")))
    counts = drawn.select("lang", "text").mapInArrow(_count_rows, "lang string, n int, hash bigint, count bigint")
    work = Workspace(documents.sparkSession, "language")
    counts = work.save(counts.groupBy("lang", "n", "hash").agg(F.sum("count").alias("count")), "counts")
    most = Window.partitionBy("lang").orderBy(F.desc("count"), "hash")
    kept = [counts.where(F.col("n") == n).withColumn("place", F.row_number().over(most))
            .where(F.col("place") <= max(entries // max(languages, 1), 1)).toPandas() for n in (0, *ORDERS)]
    work.drop("counts")
    languages = sorted(set(pd.concat(kept)["lang"]))
    tables = {}
    for n, found in zip((0, *ORDERS), kept):
        hashes, place = np.unique(found["hash"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        table = np.zeros((len(hashes), len(languages)))
        np.add.at(table, (place, np.searchsorted(languages, found["lang"].to_numpy(str)) if len(found) else place),
                  found["count"].to_numpy(float))
        table += PRIOR * table.sum(axis=1, keepdims=True) / max(table.sum(), 1)
        tables[n] = hashes, np.log(table / table.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, tables)


def _lookup(model: LanguageModel, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, table = model.tables[n]
    if not len(keys):
        return np.zeros(len(hashes), bool), np.zeros((len(hashes), len(model.languages)), np.float32)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return keys[at] == hashes, table[at]


def language_evidence(model: LanguageModel, words: Words) -> np.ndarray:
    """Sum of the words' log frequencies, by row and language."""
    hashes, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    known, value = _lookup(model, 0, hashes)
    value[~known] = 0
    open_words = np.flatnonzero(~known)
    open_words = open_words[np.argsort(first[open_words])]
    for n in ORDERS:
        if not len(open_words):
            break
        grams, word = _ngrams(words, first[open_words], n)
        seen, each = _lookup(model, n, grams)
        hits = np.bincount(word[seen], minlength=len(open_words))
        for k in range(len(model.languages)):
            total = np.bincount(word[seen], weights=each[seen, k], minlength=len(open_words))
            value[open_words, k] = total / np.maximum(hits, 1)
        open_words = open_words[hits == 0]
    return row_sums(value[place], words.bounds)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values in each row's range; 0 for empty ranges."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0, dtype=np.float64)
    return out


def _predict_rows(model: LanguageModel):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch["text"]
            evidence = np.zeros((len(batch), len(model.languages)))
            for words in split_words(_lower(text), NOT_LETTERS):
                evidence[words.first:words.last] = language_evidence(model, words)
            share = np.exp(evidence - evidence.max(axis=1, keepdims=True, initial=-np.inf))
            share /= share.sum(axis=1, keepdims=True)
            none = np.array([not _has_letter(t.as_py()) for t in text]) | (not model.languages)
            names = np.array([*model.languages, UNKNOWN], object)
            best = np.where(none, -1, share.argmax(axis=1) if model.languages else -1)
            score = np.where(none, 0.0, share.max(axis=1, initial=0))
            yield pa.RecordBatch.from_arrays([batch["others"], pa.array(names[best], pa.string()), pa.array(score)],
                                             ["others", "lang_pred", "score"])
    return rows


def predict_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The columns of ``documents`` but the text, with ``lang_pred`` and ``score`` (its share of the evidence, 0 to 1).

    Null texts and texts without a letter are ``und`` with score 0, and so is every text
    if the model has seen none. Of equally likely languages the first by name is taken.
    Input columns named ``lang_pred`` or ``score`` are replaced.
    """
    Workspace(documents.sparkSession, "language")
    documents = documents.drop("lang_pred", "score")
    others = [c for c in documents.columns if c != text]
    packed = documents.select(F.struct(*others or [F.lit(0).alias("none")]).alias("others"), F.col(text).alias("text"))
    kind = packed.schema["others"].dataType.simpleString()
    found = packed.mapInArrow(_predict_rows(model), f"others {kind}, lang_pred string, score double")
    return found.select(*[F.col("others")[c].alias(c) for c in others], "lang_pred", "score")
