"""Find near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are linked by meeting in the middle.  Two 64-bit fingerprints at
distance d have a common variant that is at most half of d away from one and
at most the other half away from the other.  So every fingerprint emits all
its variants within half the largest distance, the variants are shuffled, and
all fingerprints that meet at one are linked to one that is closest to it;
each link is then verified.  That gives one link per meeting fingerprint, not
one per pair, and still connects every pair within the distance.  Variants
are joined by sorting: Spark does not foresee how many there are, and might
broadcast them.

Emitting the variants of all fingerprints would dwarf the corpus, so a screen
goes first: fingerprints cut into eight blocks that differ in at most three
bits agree on five whole blocks, and one that shares no five blocks with
another has no neighbour.  Copies collapse to one fingerprint before either.

NULL and blank texts have fingerprint zero and link like any other.  Rows that
repeat an id are separate rows; a NULL id never names a component unless all
its ids are NULL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.llm.components import components
from agency_metrics.session import checkpoint_root
from agency_metrics.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SCREEN_BLOCKS = 8

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; zero without words."""
    words = WORD.findall((text or "").encode().lower())
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b - 1], 42) for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(octets), 65_536):
        ones += np.unpackbits(octets[i:i + 65_536], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed bigint) of every row."""

    @F.pandas_udf("bigint")
    def bits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), bits(F.col(text_col)).alias("bits"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _mask(bits: range) -> int:
    return sum(1 << b for b in bits)


def _over_all_tasks(prints: DataFrame) -> DataFrame:
    """The same rows, dealt over all shuffle partitions, since each is about to become many."""
    return prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _shared_blocks(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """The fingerprints that agree with another one on all but ``max_bits`` of the blocks."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [_mask(range(cuts[i], cuts[i + 1])) for i in range(blocks)]
    keep = [_signed(sum(kept)) for kept in combinations(masks, blocks - max_bits)]
    keys = prints.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in keep]))
                         .alias("which", "value"))
    shared = keys.groupBy("which", "value").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low <> high")
    return keys.join(shared.select("which", "value").hint("merge"), ["which", "value"], "left_semi").select("bits").distinct()


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """``bits, variant, near``: every value within half of ``max_bits`` (rounded up), near: within the half rounded down."""
    half = -(-max_bits // 2)
    flips = [_signed(sum(1 << b for b in chosen)) for n in range(half + 1) for chosen in combinations(range(64), n)]
    near = sum(1 for f in flips if (f & (1 << 64) - 1).bit_count() <= max_bits // 2)
    return prints.select("bits", F.posexplode(F.array(*map(F.lit, flips))).alias("place", "flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("variant"), (F.col("place") < near).alias("near"))


def differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def links(prints: DataFrame, max_bits: int = MAX_BITS, screen_blocks: int = SCREEN_BLOCKS) -> DataFrame:
    """Verified links ``a, b`` that connect all distinct fingerprints within ``max_bits`` of each other."""
    checkpoint_root(prints.sparkSession)
    close = _shared_blocks(_over_all_tasks(prints), max_bits, screen_blocks).checkpoint()
    met = _variants(_over_all_tasks(close), max_bits)
    hubs = met.groupBy("variant").agg(
        F.min(F.when(F.col("near"), F.col("bits"))).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1 and hub is not null")
    return (
        met.join(hubs.hint("merge"), "variant").where("bits <> hub")
        .select(F.greatest("bits", "hub").alias("a"), F.least("bits", "hub").alias("b")).distinct()
        .where(differing_bits("a", "b") <= max_bits)
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id, bits, component_id``, the smallest id reachable over links."""
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    classes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = components(links(classes.select("bits"), max_bits))
    named = classes.join(groups, classes.bits == groups.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(first, "component").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows left when each component keeps the document with its smallest id; rows without an id stay."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    # An id that repeats goes only if none of its rows names a component.
    gone = found.groupBy(F.col("doc_id").alias("gone_id")).agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("gone")).where("gone")
    return docs.join(gone.select("gone_id"), docs[id_col] == F.col("gone_id"), "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
