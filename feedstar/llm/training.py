"""What the text classifiers share: bounded training samples and calibrated scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.storage import Workspace

#: A calibrated score at or above this predicts label 1.
CUT = 0.7


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, features, kind: str, work: Workspace,
                    rows: int = 8000, words: int = 8_000_000) -> list:
    """Features of at most ``rows`` labelled texts with at most ``words`` words in total, drawn by a hash of their id.

    ``features`` maps Arrow batches with ``text`` to the same batches with ``kind`` columns,
    among them n_words. Rows without a label are left out; of repeated ids the highest label counts.
    So are texts with more than an eightieth of ``words`` (100,000 by default), so that no single
    text takes the place of the others.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = documents.select("doc_id", "text", "lang").join(F.broadcast(drawn), "doc_id")
    found = work.save(texts.mapInArrow(features, f"doc_id bigint, label int, lang string, n_words bigint, {kind}"), "sample")
    found = found.where(F.col("n_words") <= words // 80)
    so_far = F.sum("n_words").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    return found.withColumn("so_far", so_far).where(F.col("so_far") <= words).collect()


def best_cut(values: np.ndarray, labels: np.ndarray) -> float | None:
    """The value that best separates the labels, weighing both alike; None without both labels."""
    if len(np.unique(labels)) < 2:
        return None
    order = np.argsort(values, kind="stable")
    values, labels = values[order], labels[order]
    below = np.cumsum(labels == 0) / (labels == 0).sum() - np.cumsum(labels == 1) / (labels == 1).sum()
    below[:-1][values[1:] == values[:-1]] = -2
    gaps = np.r_[np.diff(values), 0]
    at = max(range(len(values)), key=lambda i: (round(below[i], 9), gaps[i]))
    return float(values[at] + gaps[at] / 2)


def calibrated(values: np.ndarray, cut: np.ndarray | float) -> np.ndarray:
    """Scores from 0 to 1 that rise with the values and reach ``CUT`` at their cut."""
    shifted = np.clip(values - cut + np.log(CUT / (1 - CUT)), -40, 40)
    return 1 / (1 + np.exp(-shifted))
