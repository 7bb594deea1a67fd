"""Checks and summaries of the policy transaction table.

Row and branch counts, repeated loads, the de-duplicated table, postal-code
validity and the rollup by segment and postal code, and the month labels in
use.  Each is one aggregate over one scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agency_metrics.functions.dates import month_label_start
from agency_metrics.functions.text import normalize_segment, pincode_valid
from agency_metrics.operators.aggregates import SUM_MONEY, duplicate_keys
from agency_metrics.sources.tables import read_table


def profile(txn: DataFrame, branch: str = "d_branch") -> DataFrame:
    """Rows, columns and distinct branches (a NULL branch counts as one value)."""
    return txn.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(txn.columns)).cast("int").alias("n_columns"),
        F.count_distinct(F.struct(F.col(branch))).alias("n_branches"),
    )


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of ``policy_transactions``."""
    return profile(read_table(spark, tables_dir, "policy_transactions"))


TABLE_PROFILE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST((SELECT COUNT(*) FROM (DESCRIBE policy_transactions)) AS INTEGER) AS n_columns,
       CAST(COUNT(DISTINCT d_branch) + MAX(CASE WHEN d_branch IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_branches
FROM policy_transactions
"""


def duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids loaded more than once, with their row counts."""
    return duplicate_keys(read_table(spark, tables_dir, "policy_transactions", ["txn_id"]), ["txn_id"])


DUPLICATE_LOADS_SQL = """
SELECT txn_id, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM policy_transactions GROUP BY txn_id HAVING COUNT(*) > 1
"""


def drop_repeated_loads(txn: DataFrame) -> DataFrame:
    """One row per transaction id, for a table whose repeated loads are identical copies.

    Identical copies collapse under ``distinct``, which de-duplicates with hash
    aggregation on both sides of the shuffle.  Keeping the first row per key
    instead (``dedupe_keys``) plans sort-based aggregation over every column,
    which sorts the whole table; use it when copies may differ.
    """
    return txn.distinct()


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction id; repeated loads are identical copies."""
    return drop_repeated_loads(read_table(spark, tables_dir, "policy_transactions"))


def write_deduplicated(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the de-duplicated transaction table as Parquet."""
    dedupe_transactions(spark, tables_dir).write.mode("overwrite").parquet(output_path)


DEDUPE_TRANSACTIONS_SQL = """
SELECT DISTINCT txn_id, pk, policy_no, d_branch, d_region, emp_id, rm_code, rm_name, ref_pos_code,
       biz_type, segment, pincode, start_date_a, month_period, nop, gross_premium, payin_amount,
       payout_amount, loaded_at
FROM policy_transactions
"""


def pincode_counts(txn: DataFrame) -> DataFrame:
    """Each distinct postal code (NULL included) with its validity and row count."""
    return txn.groupBy("pincode").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "pincode", pincode_valid("pincode").alias("valid"), "n_rows"
    )


def pincode_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal-code validity and counts over ``policy_transactions``."""
    return pincode_counts(read_table(spark, tables_dir, "policy_transactions", ["pincode"]))


PINCODE_CHECK_SQL = """
SELECT pincode,
       COALESCE(regexp_full_match(pincode, '[1-9][0-9]{5}'), false) AS valid,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM policy_transactions GROUP BY pincode
"""


def pincode_segment_rollup(
    txn: DataFrame, rules: Mapping[str, Column] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Policy count and premium by segment and valid postal code, and the rows left out.

    ``rules`` maps an upper-cased segment to an extra condition its rows must
    meet to be counted (for instance only new business for one line); other
    segments are counted without one.  Returns the rollup and a one-row
    count of rows dropped for an invalid or missing postal code.
    """
    flagged = txn.withColumn("_valid", pincode_valid("pincode"))
    kept = flagged.where("_valid")
    for segment, condition in (rules or {}).items():
        kept = kept.where((normalize_segment("segment") != F.lit(segment)) | normalize_segment("segment").isNull() | condition)
    rollup = (
        kept
        .groupBy(normalize_segment("segment").alias("segment"), "pincode")
        .agg(F.count("nop").alias("nop"), F.sum("gross_premium").cast(SUM_MONEY).alias("gross_premium"))
    )
    left_out = flagged.agg(F.count_if(~F.col("_valid")).alias("n_left_out"))
    return rollup, left_out


def pincode_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy count and premium by segment and postal code over valid postal codes."""
    txn = read_table(spark, tables_dir, "policy_transactions", ["segment", "pincode", "nop", "gross_premium"])
    return pincode_segment_rollup(txn)[0]


PINCODE_ROLLUP_SQL = """
SELECT upper(segment) AS segment, pincode, CAST(COUNT(nop) AS BIGINT) AS nop,
       CAST(SUM(gross_premium) AS DECIMAL(28,2)) AS gross_premium
FROM policy_transactions
WHERE regexp_full_match(pincode, '[1-9][0-9]{5}')
GROUP BY upper(segment), pincode
"""


def month_labels(txn: DataFrame, label: str = "month_period") -> DataFrame:
    """Distinct non-NULL month labels in calendar order, with row counts.

    ``position`` orders by the month's first day, then the label; labels that
    are not ``MMM-yy`` or ``MMM-yyyy`` come last.  The window sorts one row
    per distinct label, a domain of a few dozen values.
    """
    counts = txn.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    with_start = counts.withColumn("month_start", month_label_start(label))
    order = Window.orderBy(F.col("month_start").asc_nulls_last(), F.col(label))
    return with_start.select(label, "month_start", F.row_number().over(order).cast("int").alias("position"), "n_rows")


def month_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month labels of ``policy_transactions`` in calendar order."""
    return month_labels(read_table(spark, tables_dir, "policy_transactions", ["month_period"]))


MONTH_START_SQL = """
CASE WHEN regexp_full_match({c}, '[A-Za-z]{{3}}-([0-9]{{2}}|[0-9]{{4}})')
      AND lower(substr({c}, 1, 3)) IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')
     THEN make_date(
        CASE WHEN length({c}) = 6 THEN 2000 + CAST(substr({c}, 5, 2) AS INTEGER) ELSE CAST(substr({c}, 5, 4) AS INTEGER) END,
        CAST((instr('janfebmaraprmayjunjulaugsepoctnovdec', lower(substr({c}, 1, 3))) + 2) / 3 AS INTEGER), 1)
END"""

MONTH_DOMAIN_SQL = f"""
WITH c AS (
  SELECT month_period, {MONTH_START_SQL.format(c='month_period')} AS month_start, CAST(COUNT(*) AS BIGINT) AS n_rows
  FROM policy_transactions WHERE month_period IS NOT NULL GROUP BY month_period
)
SELECT month_period, month_start,
       CAST(row_number() OVER (ORDER BY month_start NULLS LAST, month_period) AS INTEGER) AS position, n_rows
FROM c
"""


def run_pincode_rollup(spark: SparkSession, input_path: str, output_path: str) -> int:
    """Write the rollup by segment and valid postal code; return the rows left out.

    The rollup goes to ``<output_path>/rollup`` and the count of rows left out
    for an invalid or missing postal code to ``<output_path>/left_out``.
    """
    txn = spark.read.parquet(input_path).select("segment", "pincode", "nop", "gross_premium")
    rollup, left_out = pincode_segment_rollup(txn)
    out = output_path.rstrip("/")
    rollup.write.mode("overwrite").parquet(f"{out}/rollup")
    left_out.write.mode("overwrite").parquet(f"{out}/left_out")
    return spark.read.parquet(f"{out}/left_out").first()["n_left_out"]
