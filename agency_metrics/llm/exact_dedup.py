"""Find documents whose texts are identical and keep one of each.

A few texts (boilerplate, error pages) can make up a large share of a corpus,
so their digests are split off first: a Misra-Gries summary names every digest
above a share of the rows, an exact count verifies them and finds the row that
stays, and that small table is broadcast so their other copies are settled
where they are read.  All remaining digests are grouped by an ordinary shuffle.

NULL texts count as empty and equal each other.  Of equal texts the row with
the largest id stays, a NULL id counting as smallest; where that id itself
repeats, exactly one of the rows stays.  An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agency_metrics.session import checkpoint_root
from agency_metrics.sources.tables import read_table

#: A digest above this share of all rows is split off; at most 1 / FREQUENT_SHARE digests are broadcast.
FREQUENT_SHARE = 0.001

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, lower-case hex."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def frequent_winners(digests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """``text_sha256, winner_id, copies`` of every digest with more than ``share`` of the rows.

    ``digests`` has ``doc_id`` and ``text_sha256``.  The summary may also name
    rarer digests; their exact figures make them harmless.
    """
    named = digests.freqItems(["text_sha256"], share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    return (
        digests.join(F.broadcast(named), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("winner_id"), F.count(F.lit(1)).alias("copies"))
    )


def _split(rows: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that lose to a frequent digest's winner, and the rest with ``place`` 1 for the row that stays."""
    known = rows.join(F.broadcast(winners), "text_sha256", "left")
    loses = F.col("winner_id").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("winner_id"))
    same = Window.partitionBy("text_sha256")
    rest = known.where(~loses).withColumns({
        "place": F.row_number().over(same.orderBy(F.desc_nulls_last("doc_id"))),
        "winner_id": F.max("doc_id").over(same),
        "copies": F.coalesce("copies", F.count(F.lit(1)).over(same)),
    })
    return known.where(loses), rest


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    checkpoint_root(docs.sparkSession)
    digests = docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256")).checkpoint()
    losers, rest = _split(digests, frequent_winners(digests, share))
    result = lambda rows, kept: rows.select(
        "doc_id", F.col("winner_id").alias("keep_id"), F.col("copies").alias("group_size"), kept.alias("kept"), "text_sha256")
    return result(losers, F.lit(False)).unionByName(result(rest, F.col("place") == 1))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          share: float = FREQUENT_SHARE) -> DataFrame:
    """The rows that stay, with the columns they came with, whatever those are called."""
    rows = docs.select(
        F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256"), F.struct("*").alias("row"))
    _, rest = _split(rows, frequent_winners(rows.select("doc_id", "text_sha256"), share))
    return rest.where(F.col("place") == 1).select("row.*")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which of them stay."""
    return exact_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
