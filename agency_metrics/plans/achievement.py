"""The branch achievement report brought up to date from transactions.

Premium achieved with new and renewal business stands beside last year's
figure and the target of each branch and line of business.  Transactions and
report rows are laid under one another and aggregated together, so pairs that
only one side knows stay, and the report costs one shuffle after repeated
loads are removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics import defaults
from agency_metrics.functions.text import strip_name
from agency_metrics.operators.filters import counted_sales
from agency_metrics.plans.profiles import drop_repeated_loads
from agency_metrics.sources.tables import read_table

TXN_COLUMNS = ("txn_id", "d_branch", "segment", "biz_type", "start_date_a", "gross_premium")


def achievement(txn: DataFrame, report: DataFrame, start: dt.date = defaults.ROLLUP_START, end: dt.date = defaults.ROLLUP_END) -> DataFrame:
    """One row per branch and line of business, with the columns of the achievement report.

    A pair without sales has achieved 0; one without a target has neither
    variance nor percentage, and a target of 0 has no percentage.
    """
    branch = strip_name("d_branch").alias("d_branch")
    premium = lambda kind: F.when(F.col("biz_type") == kind, F.col("gross_premium"))
    sold = drop_repeated_loads(counted_sales(txn.select(*TXN_COLUMNS), start, end)).select(
        branch, F.upper(strip_name("segment")).alias("lob"), premium("N").alias("fresh"), premium("R").alias("renewals"))
    known = report.select(branch, F.upper(strip_name("lob")).alias("lob"), "py_achieved", "target")
    sums = sold.unionByName(known, allowMissingColumns=True).groupBy("d_branch", "lob").agg(
        F.coalesce(F.sum("fresh"), F.lit(0)).alias("fresh"), F.coalesce(F.sum("renewals"), F.lit(0)).alias("renewals"),
        F.max("py_achieved").alias("py_achieved"), F.max("target").alias("target"))
    total, target = (F.col("fresh") + F.col("renewals")).cast("double"), F.col("target")
    return sums.select(
        "d_branch", "lob", "py_achieved", total.alias("ytd_achieved"), "target",
        F.col("fresh").cast("double").alias("ytd_fresh_achieved"), F.col("renewals").cast("double").alias("ytd_renewals_achieved"),
        total.alias("total_ytd_achieved"), (total - target).alias("ytd_variance"),
        F.when(target != 0, total * 100 / target).alias("pct"))


def branch_achievement(spark: SparkSession, tables_dir: str, start: dt.date = defaults.ROLLUP_START,
                       end: dt.date = defaults.ROLLUP_END) -> DataFrame:
    """Premium achieved against target per branch and line of business."""
    return achievement(read_table(spark, tables_dir, "policy_transactions"), read_table(spark, tables_dir, "branch_report"), start, end)


def run_branch_achievement(spark: SparkSession, tables_dir: str, output_path: str, start: dt.date | None = None,
                           end: dt.date | None = None) -> None:
    """Write the report as Parquet, ready to be split by branch."""
    report = branch_achievement(spark, tables_dir, start or defaults.ROLLUP_START, end or defaults.ROLLUP_END)
    report.write.mode("overwrite").parquet(output_path)


BRANCH_ACHIEVEMENT_SQL = """
WITH t AS (SELECT DISTINCT * FROM policy_transactions
           WHERE start_date_a BETWEEN DATE '2025-04-01' AND DATE '2025-10-31' AND biz_type IN ('N', 'R')),
a AS (SELECT trim(d_branch) AS d_branch, upper(trim(segment)) AS lob, CASE WHEN biz_type = 'N' THEN gross_premium END AS fresh,
             CASE WHEN biz_type = 'R' THEN gross_premium END AS renewals, NULL::DOUBLE AS py_achieved, NULL::DOUBLE AS target FROM t
      UNION ALL SELECT trim(d_branch), upper(trim(lob)), NULL, NULL, py_achieved, target FROM branch_report),
g AS (SELECT d_branch, lob, COALESCE(SUM(fresh), 0) AS fresh, COALESCE(SUM(renewals), 0) AS renewals,
             MAX(py_achieved) AS py_achieved, MAX(target) AS target FROM a GROUP BY d_branch, lob),
s AS (SELECT *, CAST(fresh + renewals AS DOUBLE) AS total FROM g)
SELECT d_branch, lob, py_achieved, total AS ytd_achieved, target, CAST(fresh AS DOUBLE) AS ytd_fresh_achieved,
       CAST(renewals AS DOUBLE) AS ytd_renewals_achieved, total AS total_ytd_achieved, total - target AS ytd_variance,
       CASE WHEN target <> 0 THEN total * 100 / target END AS pct
FROM s
"""
