"""Monthly sales rollup per branch, RM and month label.

Counts active point-of-sale agents and policies and sums premium, pay-in and
pay-out over the reporting window, for new and renewal business only.  The
long rollup is the base; the wide pivot lays one column per metric and
month for BI tools.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics import defaults
from agency_metrics.operators.aggregates import sales_rollup
from agency_metrics.operators.filters import counted_sales
from agency_metrics.operators.reshape import conditional_month_pivot
from agency_metrics.sources.tables import read_table

ROLLUP_KEYS = ("d_branch", "rm_code", "rm_name", "month_period")
TXN_COLUMNS = (
    "d_branch", "rm_code", "rm_name", "month_period", "ref_pos_code", "nop",
    "gross_premium", "payin_amount", "payout_amount", "biz_type", "start_date_a",
)


def monthly_rm_rollup(
    txn: DataFrame,
    start: dt.date = defaults.ROLLUP_START,
    end: dt.date = defaults.ROLLUP_END,
    keys: Sequence[str] = ROLLUP_KEYS,
) -> DataFrame:
    """Active POS, NOP, premium, pay-in, pay-out and retention per branch, RM and month."""
    return sales_rollup(counted_sales(txn, start, end), keys)


def txn_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly RM rollup over ``policy_transactions``, repeated loads included."""
    return monthly_rm_rollup(read_table(spark, tables_dir, "policy_transactions", TXN_COLUMNS))


TXN_MONTHLY_ROLLUP_SQL = """
SELECT d_branch, rm_code, rm_name, month_period,
       CAST(COUNT(DISTINCT ref_pos_code) AS BIGINT) AS active_pos,
       CAST(COUNT(nop) AS BIGINT) AS nop,
       CAST(SUM(gross_premium) AS DECIMAL(28,2)) AS gp,
       CAST(SUM(payin_amount) AS DECIMAL(28,2)) AS pii,
       CAST(SUM(payout_amount) AS DECIMAL(28,2)) AS po,
       CAST(SUM(payin_amount) - SUM(payout_amount) AS DECIMAL(29,2)) AS ret
FROM policy_transactions
WHERE start_date_a BETWEEN DATE '2025-04-01' AND DATE '2025-10-31'
  AND biz_type IN ('N', 'R')
GROUP BY d_branch, rm_code, rm_name, month_period
"""


def rm_monthly_pivot_of(
    rollup: DataFrame,
    months: Sequence[str] = defaults.PIVOT_MONTHS,
) -> DataFrame:
    """Wide report: branch, RM code and name, then each metric for each listed month.

    Columns are ``ActivePOS_<m>``, ``NOP_<m>``, ``GP_<m>``, ``PII_<m>``,
    ``PO_<m>``, ``RET_<m>``; a month the RM lacks is NULL.  Ordered by branch
    (NULL first), then RM code and name.
    """
    metrics = [("ActivePOS", "active_pos"), ("NOP", "nop"), ("GP", "gp"), ("PII", "pii"), ("PO", "po"), ("RET", "ret")]
    wide = conditional_month_pivot(rollup, ["d_branch", "rm_code", "rm_name"], "month_period", months, metrics)
    return wide.orderBy(F.col("d_branch").asc_nulls_first(), F.col("rm_code").asc_nulls_first(), F.col("rm_name").asc_nulls_first())


def rm_monthly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six metrics by seven months (April to October 2025) per branch and RM."""
    return rm_monthly_pivot_of(txn_monthly_rollup(spark, tables_dir))


def _pivot_sql(months: Sequence[str] = defaults.PIVOT_MONTHS) -> str:
    metrics = [("ActivePOS", "active_pos", "BIGINT"), ("NOP", "nop", "BIGINT"), ("GP", "gp", "DECIMAL(38,2)"),
               ("PII", "pii", "DECIMAL(38,2)"), ("PO", "po", "DECIMAL(38,2)"), ("RET", "ret", "DECIMAL(38,2)")]
    cols = ",\n       ".join(
        f"CAST(SUM(CASE WHEN month_period = '{m}' THEN {c} END) AS {t}) AS \"{p}_{m}\"" for p, c, t in metrics for m in months
    )
    return f"""
WITH monthly AS ({TXN_MONTHLY_ROLLUP_SQL})
SELECT d_branch, rm_code, rm_name,
       {cols}
FROM monthly
GROUP BY d_branch, rm_code, rm_name
"""


RM_MONTHLY_PIVOT_SQL = _pivot_sql()


def approx_pos_rollup(
    txn: DataFrame,
    start: dt.date = defaults.ROLLUP_START,
    end: dt.date = defaults.ROLLUP_END,
    log_registers: int = defaults.APPROX_POS_LOG_REGISTERS,
    keys: Sequence[str] = ROLLUP_KEYS,
) -> DataFrame:
    """HyperLogLog estimate of distinct POS codes per branch, RM and month.

    Sketches merge map-side, so the estimate costs one shuffle of sketches
    regardless of how many codes or rows a group holds.  A sketch starts as a
    short list of codes and grows to its full size only in large groups, so
    small groups are cheap and counted almost exactly.
    """
    counted = counted_sales(txn, start, end)
    return counted.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg("ref_pos_code", log_registers)).alias("active_pos_est"))


def active_pos_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate active POS per branch, RM and month over ``policy_transactions``."""
    return approx_pos_rollup(read_table(spark, tables_dir, "policy_transactions", TXN_COLUMNS))


def retention_gaps_of(
    txn: DataFrame,
    start: dt.date = defaults.ROLLUP_START,
    end: dt.date = defaults.ROLLUP_END,
    keys: Sequence[str] = ROLLUP_KEYS,
) -> DataFrame:
    """Rollup groups whose two retention figures disagree.

    Cleaned export rows carry a row retention (pay-in minus pay-out, NULL when
    either is missing); the rollup subtracts the summed pay-out from the
    summed pay-in.  A pay-out missing on some rows makes the two differ.
    Returns each such group with both figures and their difference (a group
    where exactly one figure is NULL is listed with a NULL difference).
    """
    counted = counted_sales(txn, start, end)
    row_ret = F.col("payin_amount") - F.col("payout_amount")
    sums = counted.groupBy(*keys).agg(
        (F.sum("payin_amount") - F.sum("payout_amount")).cast("decimal(29,2)").alias("ret_of_sums"),
        F.sum(row_ret).cast("decimal(29,2)").alias("sum_of_row_ret"),
    )
    differ = ~F.col("ret_of_sums").eqNullSafe(F.col("sum_of_row_ret"))
    return sums.where(differ).withColumn(
        "difference", (F.col("ret_of_sums") - F.col("sum_of_row_ret")).cast("decimal(30,2)")
    )


def retention_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rollup groups of ``policy_transactions`` where the two retentions differ."""
    return retention_gaps_of(read_table(spark, tables_dir, "policy_transactions", TXN_COLUMNS))


RETENTION_GAPS_SQL = """
WITH g AS (
  SELECT d_branch, rm_code, rm_name, month_period,
         CAST(SUM(payin_amount) - SUM(payout_amount) AS DECIMAL(29,2)) AS ret_of_sums,
         CAST(SUM(payin_amount - payout_amount) AS DECIMAL(29,2)) AS sum_of_row_ret
  FROM policy_transactions
  WHERE start_date_a BETWEEN DATE '2025-04-01' AND DATE '2025-10-31' AND biz_type IN ('N', 'R')
  GROUP BY d_branch, rm_code, rm_name, month_period)
SELECT *, CAST(ret_of_sums - sum_of_row_ret AS DECIMAL(30,2)) AS difference
FROM g WHERE ret_of_sums IS DISTINCT FROM sum_of_row_ret
"""
