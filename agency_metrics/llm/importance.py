"""Draw documents so that their words resemble those of a target collection.

Runs of words are hashed into a fixed number of buckets.  A bucket that the
target uses more than the corpus gains weight, one that it uses less loses
some; a document weighs as much as the mean of its runs.  Adding Gumbel noise
and keeping the highest scores draws documents without replacement in
proportion to the exponential of their weight.

The hash is CRC-32, which is linear, so each document is scanned once: the
running CRC at the end of every word is kept, and the CRC of any run of words
follows from the two around it by shifting the first over the run's length and
cancelling it from the second.

Ranks come from one distributed sort: each partition counts its own rows and
starts after those before it, so no task sees all documents.

NULL and blank texts have no runs and weigh 0.  Repeated rows are drawn one by
one, with the same noise where they repeat an id; a NULL id has the noise of
the empty text.  Ties go to the smaller id, a NULL id first.  An empty corpus
or target counts as evenly spread.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.session import checkpoint_root
from agency_metrics.sources.tables import read_table

BUCKETS = 10_000
RUN_WORDS = 2
#: Documents with fewer words are never drawn.
MIN_WORDS = 20
SHARE_PERCENT = 25
SEED = 7

#: Lower-cases A to Z and turns every other ASCII sign than letters and digits into a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
POLYNOMIAL = 0xEDB88320
#: Lengths are taken apart in digits of this base, with one table of shifts for each place.
DIGIT = 64
GAP = np.uint32(zlib.crc32(b" "))


@cache
def _shifts(place: int) -> np.ndarray:
    """``[digit, byte number, byte]``: what a byte of a CRC becomes after ``digit * 64**place`` further bytes."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    if place:
        for digit in (1, DIGIT - 1):
            bits = _moved(bits, np.full(32, digit), place - 1)
    else:
        for _ in range(8):
            bits = bits >> np.uint32(1) ^ (bits & np.uint32(1)) * np.uint32(POLYNOMIAL)
    table = np.zeros((DIGIT, 4, 256), dtype=np.uint32)
    table[0] = [np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)]
    for digit in range(1, DIGIT):
        for bit in range(32):
            table[digit] ^= (table[digit - 1] >> np.uint32(bit) & np.uint32(1)) * bits[bit]
    return table


def _moved(crcs: np.ndarray, digits: np.ndarray, place: int) -> np.ndarray:
    table, byte = _shifts(place), np.uint32(255)
    return (table[digits, 0, crcs & byte] ^ table[digits, 1, crcs >> np.uint32(8) & byte]
            ^ table[digits, 2, crcs >> np.uint32(16) & byte] ^ table[digits, 3, crcs >> np.uint32(24)])


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What CRCs contribute to the CRC of a text once so many further bytes have been read."""
    place = 0
    while lengths.any():
        crcs = _moved(crcs, lengths % DIGIT, place)
        lengths, place = lengths // DIGIT, place + 1
    return crcs


def run_crcs(text: str | None, run_words: int = RUN_WORDS) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the CRC-32 of every run of one to ``run_words`` of them, joined by a space."""
    words = (text or "").encode().translate(PLAIN).split()
    if not words:
        return 0, np.zeros(0, dtype=np.uint32)
    crc = 0
    ends = np.array([crc := zlib.crc32(word, zlib.crc32(b" ", crc)) for word in words], dtype=np.uint32)
    starts = shifted(np.append(np.uint32(0), ends[:-1]), np.ones(len(words), dtype=np.int64)) ^ GAP
    upto = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)  # bytes read at the end of each word
    begun = np.append(0, upto[:-1]) + 1
    runs = [ends[n:] ^ shifted(starts[:len(words) - n], upto[n:] - begun[:len(words) - n]) for n in range(min(run_words, len(words)))]
    return len(words), np.concatenate(runs)


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS, run_words: int = RUN_WORDS) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket; a table of fixed size."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(run_crcs(text, run_words)[1] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = texts.select(F.col(text_col).cast("string").alias("text")).where("text is not null").mapInPandas(counted, "bucket bigint, n bigint")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"].to_numpy(dtype=np.int64)] = found["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and the corpus, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + float(len(corpus))) / ((corpus + 1.0) * (target.sum() + float(len(target))))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(id_column: Column, seed: int = SEED) -> Column:
    """Thousandths of Gumbel noise fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def drawn(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
          share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED, buckets: int = BUCKETS,
          run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every document; rank is NULL for those not drawn.

    ``share_percent`` of the documents with ``min_words`` words are drawn.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, run_words), bucket_counts(target, target_text_col, buckets, run_words))

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weighed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                n_words, crcs = run_crcs(text, run_words)
                rows.append((n_words, len(crcs), int(gains[crcs % buckets].sum()) // max(1, len(crcs))))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    scored = docs.select(F.col(id_col).alias("doc_id"), weighed(F.col(text_col).cast("string")).alias("found")).select(
        "doc_id", "found.*").withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).checkpoint()
    usable = F.col("n_words") >= min_words
    placed = scored.orderBy(usable.desc(), F.desc("score"), "doc_id", "n_words", "n_features").checkpoint().withColumn(
        "place", F.monotonically_increasing_id())
    # The upper bits of these ids name the partition, the lower 33 the row in it.
    parts = placed.groupBy(F.shiftright("place", 33).alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(usable, 1)).alias("usable")).orderBy("part").collect()
    before = np.cumsum([0, *(p.n for p in parts)]).tolist()
    limit = share_percent * sum(p.usable for p in parts) // 100
    starts = docs.sparkSession.createDataFrame([(p.part, n) for p, n in zip(parts, before)], "part bigint, before bigint")
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(starts), F.shiftright("place", 33) == F.col("part")).select(
        "doc_id", "n_words", "n_features", "weight", "score", F.when(rank <= limit, rank).alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for their likeness to the benchmark's texts."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = drawn(docs, read_table(spark, tables_dir, "benchmark", ["text"]))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
