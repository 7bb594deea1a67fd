"""Hard negatives against scoring every pair."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from agency_metrics.llm import hard_negatives


def _plain(rows, every=10):
    rows = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor, (label, v) in rows.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, (other, w) in rows.items() if i != anchor)
        for s, positive, _ in [x for x in scores if x[2] == label][:5]:
            fits = [x for x in scores if x[2] != label and -80 * s <= -100 * x[0] <= -100 * s][:5]
            found |= {(anchor, positive, rank, i, -s, -n) for rank, (n, i, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("size,block_size", [(8, 2048), (70, 5)])
def test_negatives_equal_scoring_every_pair(spark, size, block_size):
    random.seed(size)
    centres = [[random.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    rows = []
    for i in range(400):
        centre = centres[i % 6]
        v = [c + random.gauss(0, 0.5) for c in centre]
        norm = math.sqrt(sum(x * x for x in v))
        rows.append((i, [x / norm for x in v], i % 4))
    rows += [(i, rows[0][1], i % 3) for i in range(400, 440)]  # a group of copies
    rows += [(440, None, 1), (450, [1.0] * size, None), (460, [None] * size, 2), (470, [float("nan")] * size, 2), (480, [0.5] * 3, 1),
             (490, [float("inf")] + [0.0] * (size - 1), 1), (500, [], 1), (None, rows[0][1], 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, score string").repartition(6)
    found = hard_negatives.hard_negatives(vectors, F.col("row_id") % 10 == 0, block_size=block_size)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows)
    doubled = hard_negatives.hard_negatives(vectors.unionByName(vectors), F.col("row_id") % 10 == 0)
    assert {tuple(r) for r in doubled.collect()} == set(got)
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("row_id") % 10 == 0).count() == 0


def test_intervals_hold_every_product():
    rng = np.random.default_rng(1)
    whole = np.floor(256 * rng.standard_normal((200, 100)) / 10)
    bits, alignments, lengths = hard_negatives.encode(whole, hard_negatives.rotation(100))
    rows = hard_negatives.Rows.__new__(hard_negatives.Rows)
    rows.ids, rows.vectors = np.arange(200), whole.astype(np.int64)
    rows.bits, rows.alignments, (rows.left, rows.lengths) = bits.view(np.uint64), alignments.astype(np.float32), lengths.T
    about, error = rows.interval(rows)
    assert (np.abs(about - whole @ whole.T) <= error).all()
    assert np.median(error) < 0.4 * np.median(rows.lengths) ** 2
