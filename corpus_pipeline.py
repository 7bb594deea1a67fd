"""Clean a folder's documents for language-model training and encode them.

The stages run in order, each on what the one before it kept; between stages
the documents are written as Parquet to the shared folder and read again, so a
lost executor costs at most one stage.  Every stage takes
``(spark, docs, tables_dir)`` and, but for the last, returns the columns of
``docs``.  Rows with NULL columns, repeated rows, empty tables and further
columns are handled as each operation's module says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agency_metrics.llm import bpe, decontamination, exact_dedup, simhash, toxicity
from agency_metrics.session import new_work_dir
from agency_metrics.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=simhash.SHINGLE_WORDS, max_bits=simhash.MAX_BITS)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, and the text they decode to."""
    return bpe.encode_documents(docs, bpe.default_tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
