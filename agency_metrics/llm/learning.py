"""Shared parts of the trained scores: folds, labelled rows and small solvers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: Column, folds: int) -> Column:
    """A fixed fold of each id, 0 to ``folds - 1``; a NULL id is in no fold."""
    return F.crc32(id_column.cast("string")) % folds


def in_fold(id_column: Column, folds: int, number: int) -> Column:
    return F.coalesce(fold(id_column, folds) == number, F.lit(False))


def sampled(rows: DataFrame, key: Column, share: float) -> DataFrame:
    """About ``share`` of the rows, chosen by a hash of ``key``, so that every run takes the same ones."""
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, max_rows: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, label`` of documents to learn from, about ``max_rows`` at most.

    ``usable`` is a condition on ``doc_id``.  Labels other than 0 and 1 and
    labels without an id are left out; an id labelled twice takes the larger
    label.  The sample of labels is bounded, so it is broadcast to the texts.
    """
    known = (
        labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & usable)
        .groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    chosen = sampled(known, F.col("doc_id"), max_rows / max(1, known.count()))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression, the intercept last; without both labels, only an intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    share = (y.sum() + 0.5) / (len(y) + 1)
    w[-1] = np.log(share / (1 - share))
    if len(np.unique(y)) < 2:
        return w
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
