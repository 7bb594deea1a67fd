"""Mine hard negatives: rows that score nearly as high for an anchor as its positives, but have another label.

Vectors are scaled to integers and scored by their inner product.  Most pairs
are settled without it: every vector is rotated at random and stored as
one-bit codes, the signs of its components and then the signs of what each
code leaves over, with the vector's alignment to every code.  Counting the bits
in which two codes agree estimates the product; by the Cauchy-Schwarz
inequality the estimate is wrong by no more than the lengths of the leftovers
allow.  A pair whose whole interval lies outside what its anchor still looks
for is left out, all others are scored exactly, so the codes change the work
and never the result.

Anchors are taken in blocks of bounded size, which every task receives, and
each block sweeps over all rows twice: once for the positives, which set the
range of scores to look for, and once for the negatives.  Tasks keep only the
best few per anchor and positive.

Rows without a label or vector and rows with a NULL or non-finite component
take no part.  Shorter vectors count as filled up with zeros.  A repeated id
counts once in a list, at its best score; an anchor whose id repeats is asked
once.  Rows without an id take no part.  Ties go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agency_metrics.session import checkpoint_root, new_work_dir

#: Vectors are multiplied by this before they are rounded down to integers.
SCALE = 256
POSITIVES = NEGATIVES = 5
#: A negative scores at least this share of the positive's score.
LEAST_PERCENT = 80
#: One-bit codes for each vector; each takes about 0.6 off the leftover's length.
CODES = 4
#: Anchors in a block, about.
BLOCK = 2048
#: Pairs estimated and pairs scored at once, which bounds the memory of a task.
PAIRS, SCORED = 1 << 21, 1 << 15
#: Covers the rounding of estimates, as a share of the product of two lengths.
ROUNDING = 1e-4

FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, row_id bigint, score bigint"
NEVER = np.iinfo(np.int64).max


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(0).standard_normal((size, size)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray, codes: int = CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bits ``[row, code, byte]`` and alignments ``[row, code]`` of vectors, and the lengths of leftover and vector."""
    left = vectors @ turn
    lengths, bits, alignments = np.linalg.norm(left, axis=1), [], []
    for _ in range(codes):
        positive = left >= 0
        alignment = np.abs(left).mean(axis=1)
        left = left - np.where(positive, alignment[:, None], -alignment[:, None])
        bits.append(np.packbits(np.pad(positive, ((0, 0), (0, -positive.shape[1] % 64))), axis=1))
        alignments.append(alignment)
    return np.stack(bits, axis=1), np.stack(alignments, axis=1), np.column_stack([np.linalg.norm(left, axis=1), lengths])


def encoded(vectors: DataFrame, size: int, id_col: str, vector_col: str, label_col: str, scale: int, codes: int) -> DataFrame:
    """``row_id, label, vector, bits, alignments, lengths`` of the rows that take part; arrays are stored as bytes."""
    turn = rotation(size)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = np.array(batch["vector"].tolist(), dtype=np.int64).reshape(-1, size)
            parts = (whole, *encode(whole.astype(float), turn, codes))
            yield pd.DataFrame({"row_id": batch["row_id"], "label": batch["label"], **{
                name: [row.tobytes() for row in part] for name, part in zip(("vector", "bits", "alignments", "lengths"), parts)}})

    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")))
    rows = vectors.where(usable).select(
        F.col(id_col).cast("bigint").alias("row_id"), F.xxhash64(label_col).alias("label"),
        F.slice(F.concat(whole, F.array_repeat(F.lit(0).cast("bigint"), size)), 1, size).alias("vector"))
    return rows.mapInPandas(coded, "row_id bigint, label bigint, vector binary, bits binary, alignments binary, lengths binary")


class Rows:
    """Encoded rows as arrays."""

    def __init__(self, rows: pd.DataFrame, size: int, codes: int):
        def array(name: str, kind: str, *shape: int) -> np.ndarray:
            return np.frombuffer(b"".join(rows[name]), dtype=kind).reshape(len(rows), *shape)

        self.ids, self.labels = (rows[c].to_numpy(dtype=np.int64) for c in ("row_id", "label"))
        self.vectors = array("vector", "i8", size)
        self.bits = array("bits", "u8", codes, -(-size // 64))
        self.alignments = array("alignments", "f8", codes).astype(np.float32)
        self.left, self.lengths = array("lengths", "f8", 2).T

    def interval(self, other: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Estimated products with all rows of another set, and by how much they can be wrong."""
        size = np.float32(self.vectors.shape[1])
        about = np.zeros((len(self.ids), len(other.ids)), dtype=np.float32)
        for i in range(self.bits.shape[1]):
            row = np.zeros_like(about)
            for k in range(other.bits.shape[1]):
                differing = sum(np.bitwise_count(self.bits[:, i, None, w] ^ other.bits[None, :, k, w]).astype(np.float32)
                                for w in range(self.bits.shape[2]))
                row += (size - 2 * differing) * other.alignments[:, k]
            about += row * self.alignments[:, i, None]
        error = np.outer(self.lengths, other.left + ROUNDING * other.lengths) + np.outer(self.left, other.lengths + other.left)
        return about, error.astype(np.float32) + 1

    def scores(self, i: np.ndarray, other: Rows, k: np.ndarray) -> np.ndarray:
        """Exact products of pairs of rows."""
        found = [np.einsum("ij,ij->i", self.vectors[i[a:a + SCORED]], other.vectors[k[a:a + SCORED]]) for a in range(0, len(i), SCORED)]
        return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


class Lists:
    """The best rows so far for every anchor in each of its ranges of scores."""

    def __init__(self, low: np.ndarray, high: np.ndarray, length: int):
        self.low, self.high, self.length = low, high, length  # [anchor, range]
        self.needed = low.copy()
        self.rows = [np.zeros((3, 0), dtype=np.int64) for _ in range(low.shape[1])]  # anchor, score, id

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        for r, known in enumerate(self.rows):
            fits = (scores >= self.needed[anchors, r]) & (scores <= self.high[anchors, r])
            if not fits.any():
                continue
            a, s, i = np.concatenate([known, np.stack([anchors[fits], scores[fits], ids[fits]])], axis=1)
            order = np.lexsort((-s, i, a))  # the best of each id
            a, s, i = a[order], s[order], i[order]
            first = np.append(True, (a[1:] != a[:-1]) | (i[1:] != i[:-1]))
            a, s, i = a[first], s[first], i[first]
            order = np.lexsort((i, -s, a))
            a, s, i = a[order], s[order], i[order]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            last = place == self.length - 1
            self.needed[a[last], r] = s[last]
            self.rows[r] = np.stack([a, s, i])[:, place < self.length]


def swept(rows: DataFrame, block: pd.DataFrame, ranges: pd.DataFrame | None, length: int, size: int, codes: int,
          least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The best rows of every task for the anchors of a block.

    Without ``ranges`` they are rows of the anchor's label; else ranges are the
    anchors' positives, and the rows have other labels and nearly their scores.
    """

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Rows(block, size, codes)
        n = len(anchors.ids)
        if ranges is None:
            positives, high = np.zeros((n, 1), dtype=np.int64), np.full((n, 1), NEVER)
            low = -high
        else:
            slots = max(1, ranges["place"].max()) if len(ranges) else 1
            positives, high, low = np.zeros((n, slots), dtype=np.int64), np.full((n, slots), -NEVER), np.full((n, slots), NEVER)
            at = np.searchsorted(anchors.ids, ranges["anchor_id"]), ranges["place"] - 1
            score = ranges["score"].to_numpy(dtype=np.int64)
            positives[at], high[at], low[at] = ranges["row_id"], score, -(-least_percent * score // 100)
        lists, most = Lists(low, high, length), high.max(axis=1)
        step = max(1, PAIRS // max(1, n))
        for batch in batches:
            for start in range(0, len(batch), step):
                others = Rows(batch.iloc[start:start + step], size, codes)
                about, error = anchors.interval(others)
                wanted = (anchors.labels[:, None] == others.labels) == (ranges is None)
                wanted &= about + error >= lists.needed.min(axis=1)[:, None]
                wanted &= about - error <= most[:, None]
                wanted &= anchors.ids[:, None] != others.ids
                i, k = np.nonzero(wanted)
                lists.add(i, anchors.scores(i, others, k), others.ids[k])
        for r, (a, s, i) in enumerate(lists.rows):
            yield pd.DataFrame({"anchor_id": anchors.ids[a], "positive_id": positives[a, r], "positive_score": high[a, r], "row_id": i, "score": s})

    found = rows.mapInPandas(best, FOUND).groupBy("anchor_id", "positive_id", "positive_score", "row_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= length)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, scale: int = SCALE, codes: int = CODES, block_size: int = BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition on ``row_id``.  An anchor's positives are the
    rows of its label that score highest; negatives score no higher than the
    positive and at least ``least_percent`` of it.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    size = vectors.agg(F.max(F.size(vector_col))).first()[0]
    size = max(1, size or 0)
    rows = encoded(vectors, size, id_col, vector_col, label_col, scale, codes).checkpoint()
    anchors = rows.where(is_anchor).groupBy("row_id").agg(
        F.min(F.struct("label", "vector", "bits", "alignments", "lengths")).alias("row")).select("row_id", "row.*").checkpoint()
    folder, blocks = new_work_dir(spark, "hard-negatives"), math.ceil(anchors.count() / block_size) or 1
    for number in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("row_id"), F.lit(blocks)) == number).orderBy("row_id").toPandas()
        best = swept(rows, block, None, positives, size, codes).toPandas()
        swept(rows, block, best, negatives, size, codes, least_percent).select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("row_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{folder}/{number}")
    return spark.read.parquet(*(f"{folder}/{number}" for number in range(blocks)))
