"""Branch ranking by segment-weighted sums.

For each of four measures (premium, pay-in, pay-out, retention) every branch
gets its actual sum per segment, the sum times the segment's weight, the
total of the weighted sums and a rank.  One aggregate over one scan gives
all sixteen (measure, segment) sums; the four measures are then stacked as
rows, so the ranking window partitions by measure over one row per branch.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agency_metrics import defaults
from agency_metrics.functions.text import normalize_segment
from agency_metrics.operators.reshape import segment_sums
from agency_metrics.operators.validation import InputError, require_columns
from agency_metrics.session import checkpoint_root
from agency_metrics.sources.inputs import as_number, read_input
from agency_metrics.sources.tables import read_table

ACTUAL_TYPE = "decimal(29,2)"
WEIGHTED_TYPE = "decimal(38,2)"
# Measure name -> how it is computed from a transaction row.
MEASURES = (
    ("Prem", "gross_premium"),
    ("PII", "payin_amount"),
    ("PO", "payout_amount"),
    ("Ret", "payin_amount - payout_amount"),
)
TXN_COLUMNS = ("d_branch", "segment", "gross_premium", "payin_amount", "payout_amount")


def branch_measures(txn: DataFrame) -> DataFrame:
    """Branch, upper-cased (untrimmed) segment and the four measures of each transaction."""
    return txn.select("d_branch", normalize_segment("segment").alias("segment"), *[F.expr(e).alias(m) for m, e in MEASURES])


def _branch_sums(rows: DataFrame, measures: Sequence[str], segments: Sequence[str]) -> DataFrame:
    """Per branch (NULL branch included): the (measure, segment) sums and the row counts checks need."""
    counts = [F.count(F.lit(1)).alias("_rows"), F.count("segment").alias("_segments")]
    return segment_sums(rows, "d_branch", "segment", segments, [(m, m) for m in measures], ACTUAL_TYPE, counts)


def _rank(sums: DataFrame, measures: Sequence[str], weights: Sequence[tuple[str, int]]) -> DataFrame:
    segments = [s for s, _ in weights]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), *[F.col(f"`{m}|{s}`").alias(f"actual_{s}") for s in segments])
        for m in measures
    ])).alias("_r")
    branches = sums.where(F.col("d_branch").isNotNull())
    long = branches.select("d_branch", stacked).select("_r.measure", "d_branch", *[f"_r.actual_{s}" for s in segments])
    weighted = [(F.col(f"actual_{s}") * F.lit(w)).cast(WEIGHTED_TYPE).alias(f"weighted_{s}") for s, w in weights]
    with_weights = long.select("*", *weighted)
    total = functools.reduce(operator.add, [F.col(f"weighted_{s}") for s in segments]).cast(WEIGHTED_TYPE).alias("Total")
    with_total = with_weights.select("*", total)
    order = Window.partitionBy("measure").orderBy(F.col("Total").desc(), F.col("d_branch").asc())
    return with_total.withColumn("Rank", F.row_number().over(order).cast("int"))


def weighted_ranking(
    rows: DataFrame,
    measures: Sequence[str] = tuple(m for m, _ in MEASURES),
    weights: Sequence[tuple[str, int]] = defaults.SEGMENT_WEIGHTS,
    validate: bool = True,
) -> DataFrame:
    """Actual and weighted segment sums, total and rank per measure and branch.

    ``rows`` holds ``d_branch``, ``segment`` and one column per measure.
    Rows without a branch are dropped; segments outside ``weights`` add
    nothing, but their branch is still ranked.  Ties in the total are broken
    by branch name.  With ``validate``, an empty input or one whose branch or
    segment is NULL in every row is rejected.  The input is read once: the
    per-branch sums (one row per branch) are checkpointed, checked and ranked.
    """
    segments = [s for s, _ in weights]
    sums = _branch_sums(rows, measures, segments)
    if validate:
        checkpoint_root(rows.sparkSession)
        sums = sums.checkpoint(eager=True)
        totals = sums.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"),
            F.coalesce(F.sum(F.when(F.col("d_branch").isNotNull(), F.col("_rows"))), F.lit(0)).alias("d_branch"),
            F.coalesce(F.sum("_segments"), F.lit(0)).alias("segment"),
        ).first()
        if totals["_rows"] == 0:
            raise InputError("input table is empty")
        empty = [c for c in ("d_branch", "segment") if totals[c] == 0]
        if empty:
            raise InputError(f"no data in column(s): {', '.join(empty)}")
    return _rank(sums, measures, weights)


def ordered_ranking(ranking: DataFrame) -> DataFrame:
    """Ranking rows sorted for output: measure, then rank (highest weighted total first)."""
    return ranking.orderBy("measure", "Rank")


def branch_weighted_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch ranking over ``policy_transactions``; fails on empty or branch-less input."""
    txn = read_table(spark, tables_dir, "policy_transactions", TXN_COLUMNS)
    return weighted_ranking(branch_measures(txn))


def ranking_rows(df: DataFrame) -> DataFrame:
    """Branch, segment and the four measures from either input layout.

    A sheet with ``d_branch``, ``segment``, ``Prem``, ``PII``, ``PO`` and
    ``Ret`` is used as it is (segment upper-cased); otherwise the measures
    are computed from transaction columns.  Text amounts are parsed.
    """
    names = [m for m, _ in MEASURES]
    if set(names) <= set(df.columns):
        require_columns(df, ["d_branch", "segment", *names])
        return df.select("d_branch", normalize_segment("segment").alias("segment"),
                         *[as_number(df, m, ACTUAL_TYPE).alias(m) for m in names])
    require_columns(df, TXN_COLUMNS)
    typed = df.select("d_branch", "segment", *[as_number(df, c, "decimal(18,2)").alias(c) for c in TXN_COLUMNS[2:]])
    return branch_measures(typed)


def run_branch_ranking(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet"
) -> DataFrame:
    """Rank branches from transactions or a branch-segment sheet; one output folder per measure."""
    rows = ranking_rows(read_input(spark, input_path, input_format, origin=False))
    ranked = ordered_ranking(weighted_ranking(rows))
    ranked.write.mode("overwrite").partitionBy("measure").parquet(output_path)
    return spark.read.parquet(output_path)


def _ranking_sql() -> str:
    segs = defaults.SEGMENT_WEIGHTS
    blocks = []
    for m, expr in MEASURES:
        actual = ", ".join(
            f"CAST(COALESCE(SUM(CASE WHEN upper(segment) = '{s}' THEN {expr} END), 0) AS DECIMAL(29,2)) AS actual_{s}" for s, _ in segs
        )
        blocks.append(f"SELECT '{m}' AS measure, d_branch, {actual} FROM policy_transactions WHERE d_branch IS NOT NULL GROUP BY d_branch")
    weighted = ", ".join(f"CAST(actual_{s} * {w} AS DECIMAL(38,2)) AS weighted_{s}" for s, w in segs)
    total = " + ".join(f"actual_{s} * {w}" for s, w in segs)
    return f"""
WITH a AS ({" UNION ALL ".join(blocks)}),
t AS (SELECT *, {weighted}, CAST({total} AS DECIMAL(38,2)) AS Total FROM a)
SELECT *, CAST(row_number() OVER (PARTITION BY measure ORDER BY Total DESC, d_branch) AS INTEGER) AS Rank FROM t
"""


BRANCH_WEIGHTED_RANKING_SQL = _ranking_sql()
