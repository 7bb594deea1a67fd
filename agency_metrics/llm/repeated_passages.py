"""Remove passages that occur more than once in a corpus, byte by byte.

Every byte covered by a string of ``length`` bytes (200) that also starts
anywhere else, in the same document or another, is removed.

Whether two positions start the same string is decided on names, 64-bit hashes
of strings, at growing lengths.  First come strings of half the length, and
only at chosen positions: in every full string the smallest of these names is
chosen, so equal strings choose the same one.  The neighbouring full strings
with one choice form a run.  Spark groups the runs by their choice, which
leaves three cases:

* the choice occurs once: no string of the run repeats;
* all runs with the choice have the same bytes: all their strings repeat;
* the runs differ: their strings are looked at more closely.

Strings left after half the length go through the same comparison with seven
eighths of it, whose runs are shorter, and what is still left is named one by
one, each string by the pair of names of its halves (the step of prefix
doubling, which ends here because the threshold is passed).

Texts are dealt into blocks once.  A block asks about its names, packed into a
few arrays, and the answers come back to it, so nothing is gathered outside the
tasks and what moves grows in proportion to the texts.  A name that repeats in
its block is sent once, so a string that fills a third of the corpus does not
fill one task.

NULL texts count as empty.  Documents with equal texts of at least ``length``
bytes lose all of it.  Rows are kept apart, so repeated ids or NULL ids change
nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.sources.tables import read_table

LENGTH = 200
#: Text bytes worked on at a time.
BLOCK_BYTES = 2 << 20
#: Text bytes for each bucket of names, at most: a task compares one bucket at a time.
BUCKET_BYTES = 32 << 20
#: Bits that number the bytes of a block, which is less than twice ``BLOCK_BYTES`` and a string.
PLACE_BITS = 23

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

#: What is known of a name: it occurs once, all its runs have the same bytes, or they differ.
ONCE, ALIKE, DIFFERENT = 0, 1, 2
ASKED = "bucket bigint, block bigint, part int, places binary, names binary, wholes binary, kinds binary, state array<binary>"
ANSWERED = "block bigint, part int, places binary, kinds binary, state array<binary>"


class Runs(NamedTuple):
    """First and last starts of runs of strings, their choices, and names of all their bytes."""

    low: np.ndarray
    high: np.ndarray
    choice: np.ndarray
    whole: np.ndarray


class Block:
    """Pieces of texts, side by side, with the names of their strings."""

    def __init__(self, pieces: list[bytes], length: int):
        self.length, self.half = length, length // 2
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        octets = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.starts = np.arange(len(octets)) + length <= np.repeat(np.cumsum(sizes), sizes)  # where a full string starts
        # Sums of bytes times powers of BASE, and what takes a string's sum back to power 0.
        n = len(octets)
        up, down = np.full(n, BASE, dtype=np.uint64), np.full(n, pow(BASE, -1, 1 << 64), dtype=np.uint64)
        up[:1] = down[:1] = 1
        self.sums = np.append(np.uint64(0), np.cumsum((octets.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(up)))
        self.down = np.multiply.accumulate(down)

    def names(self, size: int) -> np.ndarray:
        """A name for the string of ``size`` bytes at each byte."""
        n = len(self.down)
        ends = self.sums[size:]
        names = (np.append(ends, np.full(n - len(ends), self.sums[-1])) if n > len(ends) else ends[:n]) - self.sums[:n]
        names *= self.down
        names = (names ^ names >> np.uint64(32)) * MIX
        return names ^ names >> np.uint64(32)

    def runs(self, size: int, starts: np.ndarray) -> Runs:
        """Runs of neighbouring full strings at ``starts`` with one choice among names of ``size`` bytes."""
        names = self.names(size)
        place = _least_place(names, self.length - size + 1)[starts]
        first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        last = np.append(first[1:], len(starts))[:len(first)] - 1
        low, high = starts[first], starts[last]
        whole = (self.sums[high + self.length] - self.sums[low]) * self.down[low] + (high - low).astype(np.uint64)
        whole = (whole ^ whole >> np.uint64(32)) * MIX
        return Runs(low, high, names[place[first]], whole ^ whole >> np.uint64(29))

    def strings(self, starts: np.ndarray) -> Runs:
        """The full strings at ``starts`` as runs of one, named by the pair of names of their halves."""
        names = self.names(self.half)
        pair = (names[starts] * np.uint64(BASE) + names[starts + self.length - self.half]) * MIX
        return Runs(starts, starts, pair ^ pair >> np.uint64(32), np.zeros(0, dtype=np.uint64))


def _least_place(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of each value and the ``width - 1`` after it, the first among equals.

    Values are compared without their last bits, which hold the places, so the
    minimum of two arrays is all the work.
    """
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, size = values & ~low | np.arange(len(values), dtype=np.uint64), 1
    while size < width:
        step = min(size, width - size)
        np.minimum(least[:-step], least[step:], out=least[:-step])
        size += step
    return (least & low).astype(np.int32)


def _spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``low`` to its ``high``."""
    sizes = high - low + 1
    return np.repeat(low - np.append(0, np.cumsum(sizes))[:len(low)], sizes) + np.arange(sizes.sum())


def packed(places: np.ndarray) -> bytes:
    """Rising places in a few bits each."""
    return zlib.compress(np.diff(places, prepend=0).astype(np.uint32).tobytes(), 1)


def unpacked(places: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(places), dtype=np.uint32), dtype=np.int64)


def parts(texts: list[bytes], length: int, block_bytes: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The texts of one block in parts of bounded size: pieces, and where each starts among all bytes of the block.

    A text longer than a part is cut into pieces that overlap by one string.
    """
    offsets: list[int] = []
    pieces: list[bytes] = []
    size = begin = 0
    for octets in texts:
        for base in range(0, len(octets) - length + 1, block_bytes):
            offsets.append(begin + base)
            pieces.append(octets[base:base + block_bytes + length - 1])
            size += len(pieces[-1])
            if size >= block_bytes:
                yield np.array(offsets), pieces
                offsets, pieces, size = [], [], 0
        begin += len(octets)
    if pieces:
        yield np.array(offsets), pieces


def _dealt(names: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The bucket numbers of names, each with the places of its names."""
    bucket = (names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    numbers, first = np.unique(bucket[order], return_index=True)
    yield from zip(numbers.tolist(), np.split(order, first[1:]))


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group of equal neighbours begins, and its size."""
    new = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return new, np.diff(np.append(new, len(values)))


def _kinds(names: np.ndarray, wholes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Entries in the order of their names, where each name begins and how often it occurs, and what is known of it."""
    order = np.argsort(names, kind="stable")
    new, times = _groups(names[order])
    if not len(new):
        return order, new, times, known
    kinds = np.maximum(np.maximum.reduceat(known[order], new), np.where(times > 1, ALIKE, ONCE))
    if len(wholes):
        differ = np.minimum.reduceat(wholes[order], new) != np.maximum.reduceat(wholes[order], new)
        kinds = np.where(differ, DIFFERENT, kinds)
    return order, new, times, kinds.astype(np.uint8)


def questions(block: int, part: int, runs: Runs, found: tuple[np.ndarray, np.ndarray], buckets: int) -> Iterator[tuple]:
    """Rows of ``ASKED``: each name of a part once, dealt into buckets, and what the part needs to read the answers."""
    order, new, times, kinds = _kinds(runs.choice, runs.whole, np.zeros(len(runs.choice), dtype=np.uint8))
    first = order[new]
    back = np.empty(len(order), dtype=np.int64)
    back[order] = order - np.repeat(first, times)  # from each run to the first with its name
    by_place = np.argsort(first)
    first, kinds = first[by_place], kinds[by_place]
    for bucket, at in _dealt(runs.choice[first], buckets):
        wholes = runs.whole[first[at]] if len(runs.whole) else runs.whole
        yield bucket, block, part, packed(first[at]), runs.choice[first[at]].tobytes(), wholes.tobytes(), kinds[at].tobytes(), None
    state = [packed(runs.low), packed(runs.high), zlib.compress(back.astype(np.uint32).tobytes(), 1), *map(packed, found)]
    yield (block + part) % buckets, block, part, None, b"", b"", b"", state


def answers(bucket: pd.DataFrame) -> pd.DataFrame:
    """What the runs of all blocks tell about the names of one bucket, for each block that asked."""
    names, wholes = (np.frombuffer(b"".join(bucket[c]), dtype=np.uint64) for c in ("names", "wholes"))
    order, _, times, kinds = _kinds(names, wholes, np.frombuffer(b"".join(bucket["kinds"]), dtype=np.uint8))
    told = np.empty(len(names), dtype=np.uint8)
    told[order] = np.repeat(kinds, times)
    rows, begin = [], 0
    for block, part, places, asked, state in zip(*(bucket[c] for c in ("block", "part", "places", "kinds", "state"))):
        own = told[begin:begin + len(asked)]
        begin += len(asked)
        if places is None:
            rows.append((block, part, None, None, state))
        elif own.any():
            rows.append((block, part, packed(unpacked(places)[own > ONCE]), own[own > ONCE].tobytes(), None))
    return pd.DataFrame(rows, columns=["block", "part", "places", "kinds", "state"])


def settled(told: pd.DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """First and last starts of all runs of a part that repeat as a whole, and the starts of strings still open."""
    low, high, back, *found = next(s for s in told["state"] if s is not None)
    low, high, (found_low, found_high) = unpacked(low), unpacked(high), map(unpacked, found)
    kinds = np.zeros(len(low), dtype=np.uint8)
    for places, own in zip(told["places"], told["kinds"]):
        if places is not None:
            kinds[unpacked(places)] = np.frombuffer(own, dtype=np.uint8)
    kinds = kinds[np.arange(len(low)) - np.frombuffer(zlib.decompress(back), dtype=np.uint32)]
    again, differ = kinds == ALIKE, kinds == DIFFERENT
    return (np.sort(np.append(found_low, low[again])), np.sort(np.append(found_high, high[again]))), _spread(low[differ], high[differ])


def without(texts: list[bytes], spans: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, pa.Array]:
    """``n_bytes, runs, kept`` of the texts of a block without the bytes in spans (starts and ends)."""
    octets = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    change = np.zeros(len(octets) + 1, dtype=np.int32)
    for starts, stops in spans:
        np.add.at(change, starts, 1)
        np.add.at(change, stops, -1)
    gone = np.cumsum(change[:-1]) > 0
    opens = gone & ~np.append(False, gone[:-1])[:len(gone)]
    begins = (ends - sizes)[sizes > 0]
    opens[begins] = gone[begins]
    before = lambda flags: np.append(0, np.cumsum(flags))
    runs, kept = before(opens), before(~gone)
    left = octets[~gone].tobytes()
    return {"n_bytes": pa.array(sizes), "runs": pa.array(runs[ends] - runs[ends - sizes], pa.int64()),
            "kept": pa.array([left[a:b] for a, b in zip(kept[ends - sizes].tolist(), kept[ends].tolist())], pa.binary())}


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, runs`` (how many were removed) and ``kept``, the bytes that stay."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("octets"))
    text_bytes = rows.agg(F.sum(F.octet_length("octets"))).first()[0] or 0
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), text_bytes // BUCKET_BYTES)
    # Dealt and ordered by what a row holds, so that a repeated task finds the same blocks.
    rows = rows.withColumn("mark", F.xxhash64("doc_id", "octets"))
    texts = rows.withColumn("block", F.pmod("mark", F.lit(text_bytes // block_bytes + 1))).groupBy("block")

    def first_asked(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        asked = []
        for part, (_, pieces) in enumerate(parts(group.sort_values("mark")["octets"].tolist(), length, block_bytes)):
            block = Block(pieces, length)
            none = np.zeros(0, dtype=np.int64)
            asked += questions(int(key[0]), part, block.runs(length // 2, np.flatnonzero(block.starts)), (none, none), buckets)
        return pd.DataFrame(asked, columns=columns)

    def next_asked(size: int):
        def asked_again(key: tuple, group: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
            asked, of_part = [], dict(list(told.groupby("part")))
            for part, (_, pieces) in enumerate(parts(group.sort_values("mark")["octets"].tolist(), length, block_bytes)):
                found, starts = settled(of_part[part])
                runs = Runs(starts, starts, *[np.zeros(0, dtype=np.uint64)] * 2)
                if len(starts):
                    block = Block(pieces, length)
                    runs = block.runs(size, starts) if size < length else block.strings(starts)
                asked += questions(int(key[0]), part, runs, found, buckets)
            return pd.DataFrame(asked, columns=columns)
        return asked_again

    def cut(group: pa.Table, told: pa.Table) -> pa.Table:
        group = group.sort_by("mark")  # stays in Arrow, where ids keep their type
        octets = group["octets"].to_pylist()
        spans, of_part = [], dict(list(told.to_pandas().groupby("part")))
        for part, (offsets, pieces) in enumerate(parts(octets, length, block_bytes)):
            (low, high), _ = settled(of_part[part])
            ends = np.cumsum([len(p) for p in pieces])
            shift = (offsets - np.append(0, ends[:-1]))[np.searchsorted(ends, low, side="right")]
            spans.append((low + shift, high + shift + length))
        return pa.table({"doc_id": group["doc_id"], **without(octets, spans)})

    columns = ["bucket", "block", "part", "places", "names", "wholes", "kinds", "state"]
    told = texts.applyInPandas(first_asked, ASKED).groupBy("bucket").applyInPandas(answers, ANSWERED)
    for size in (length * 7 // 8, length):
        asked = texts.cogroup(told.groupBy("block")).applyInPandas(next_asked(size), ASKED)
        told = asked.groupBy("bucket").applyInPandas(answers, ANSWERED)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return texts.cogroup(told.groupBy("block")).applyInArrow(cut, f"doc_id {id_type}, n_bytes bigint, runs bigint, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what stays."""
    found = remove_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.col("runs").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
