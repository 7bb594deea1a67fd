"""Score documents for quality from statistics of their text.

Statistics of each whole text (shares of capitals, signs and digits, word
lengths, repetition of words and lines) are mapped to random Fourier features,
whose inner products approximate a Gaussian kernel.  Ridge regression on them
needs only sums, so every partition of the labelled rows adds up its part of
the normal equations.  Isotonic regression on rows kept apart turns the ridge
scores into probabilities.

NULL texts count as empty; every row is scored on its own, so repeats, NULL
ids and other columns change nothing.  Without labelled rows every score is
0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.llm.learning import in_fold, labelled_texts, sigmoid
from agency_metrics.session import checkpoint_root
from agency_metrics.sources.tables import read_table

#: Rows to learn from, at most; the folds of the ids, of which the first is held out.
MAX_TRAINING_ROWS = 20_000
FOLDS, HELD_OUT = 3, 1
#: Random Fourier features, the width of the kernel in standard deviations, the ridge penalty per row.
FEATURES = 256
WIDTH = 4.0
RIDGE = 1e-4
#: Steps of the calibration, at most.
BINS = 200

LOWER, UPPER, DIGIT, SPACE, STOP, SIGN = range(6)


def _kinds() -> np.ndarray:
    """The kind of character each UTF-8 byte belongs to; bytes of other alphabets count as lower-case letters."""
    kinds = np.full(256, LOWER)
    for b in range(128):
        c = chr(b)
        kinds[b] = (UPPER if c.isupper() else DIGIT if c.isdigit() else SPACE if c.isspace()
                    else STOP if c in ".,;:'\"?-" else LOWER if c.isalpha() else SIGN)
    return kinds


KINDS = _kinds()


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text as prose or noise, each of about the same range."""
    text = text or ""
    octets = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
    shares = np.bincount(KINDS, weights=octets, minlength=6) / max(1, octets.sum())
    words = text.split()
    lines = text.split("\n")
    counts = Counter(words)
    n = max(1, len(words))
    return [
        *np.sqrt(shares).tolist(),
        np.log1p(len(words)) / 5,
        min(len(text) / n, 40) / 10,
        np.log(max(1, len(counts))) / max(1.0, np.log(n + 1)),
        max(counts.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(lines)) / len(lines),
        min(len(lines) / n, 1.0),
    ]


def fourier_features(x: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The random features of rows of statistics, and a constant; the same directions on every call."""
    random = np.random.default_rng(7)
    directions = random.normal(0, 1 / WIDTH, (x.shape[1], FEATURES))
    turns = random.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos((x - mean) / spread @ directions + turns) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(x))])


def ridge_weights(rows: DataFrame, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Solve the normal equations, summed by partition, over rows of ``label, stats``."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 3))
        for batch in batches:
            if len(batch):
                z = fourier_features(np.stack(batch["stats"].to_numpy()), mean, spread)
                total += z.T @ np.column_stack([z, batch["label"], np.ones(len(z))])
        yield pd.DataFrame({"part": [total.tobytes()]})

    # The labelled sample is bounded, and so is the number of its partitions.
    parts = rows.coalesce(16).mapInPandas(summed, "part binary").collect()
    total = sum(np.frombuffer(p.part).reshape(FEATURES + 1, -1) for p in parts)
    gram, target, n = total[:, :-2], total[:, -2], total[-1, -1]
    return np.linalg.solve(gram + RIDGE * max(n, 1) * np.eye(FEATURES + 1), target)


def isotonic_steps(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and the rising probabilities at them, by pooling neighbours that fall (with a mild prior)."""
    order = np.argsort(score, kind="stable")
    prior = label.mean()
    blocks: list[list[float]] = []  # sum of labels, rows, sum of scores
    for part in np.array_split(order, min(BINS, max(1, len(order) // 10))):
        blocks.append([label[part].sum() + prior, len(part) + 1, score[part].sum() + score[part].mean()])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    y, n, x = np.array(blocks).T
    return x / n, y / n


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> Callable[[np.ndarray], np.ndarray]:
    """A function from rows of statistics to scores."""
    checkpoint_root(docs.sparkSession)
    texts = labelled_texts(docs, labels, label_col, ~in_fold(F.col("doc_id"), FOLDS, HELD_OUT), max_rows, id_col, text_col)
    stats = F.pandas_udf(lambda batch: pd.Series([statistics(t) for t in batch]), "array<double>")
    rows = texts.select("label", stats("text").alias("stats"),
                        (F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(3)) == 0).alias("apart")).checkpoint()
    size = len(statistics(""))
    figures = rows.agg(*[f(F.col("stats")[i]) for i in range(size) for f in (F.avg, F.stddev_pop)]).first()
    if figures[0] is None:
        return lambda x: np.full(len(x), 0.5)
    mean, spread = np.array(figures[::2], dtype=float), np.maximum(np.array(figures[1::2], dtype=float), 1e-3)
    weights = ridge_weights(rows.where("not apart"), mean, spread)
    apart = rows.where("apart").select("label", "stats").toPandas()
    if apart.empty:
        return lambda x: np.clip(fourier_features(x, mean, spread) @ weights, 0, 1)
    raw = fourier_features(np.stack(apart["stats"].to_numpy()), mean, spread) @ weights
    at, chance = isotonic_steps(raw, apart["label"].to_numpy(dtype=float))

    def score(x: np.ndarray) -> np.ndarray:
        ridge = fourier_features(x, mean, spread) @ weights
        # Within a flat step of the calibration, the ridge score keeps the order.
        return 0.999 * np.interp(ridge, at, chance) + 0.001 * sigmoid(4 * ridge - 2)

    return score


def quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            label_col: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> Column:
    """A column of ``docs``: the chance, 0 to 1, that a text is labelled 1."""
    score = fit_quality(docs, labels, id_col, text_col, label_col, max_rows)

    @F.pandas_udf("double")
    def scored(batch: pd.Series) -> pd.Series:
        return pd.Series(score(np.array([statistics(t) for t in batch]).reshape(len(batch), -1)) if len(batch) else [], dtype=float)

    return scored(docs[text_col])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good every document is, as the quality labels mark it."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", quality(docs, read_table(spark, tables_dir, "labels")).alias("score"))
    return found.select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
