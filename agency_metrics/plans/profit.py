"""Monthly profit per branch: commission retained, less salaries and operating expenses.

Transactions, payroll and expense sheets are summed per branch and month on
their own and then added up, so no amount is repeated by a join, and amounts
without a branch or a month stay in groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.functions.text import strip_name
from agency_metrics.plans.expenses import CONFORMED_BY_FILE_SQL, conform
from agency_metrics.plans.profiles import drop_repeated_loads
from agency_metrics.sources.tables import read_table

TOTAL = "decimal(38,2)"
TXN_COLUMNS = ("txn_id", "d_branch", "start_date_a", "gross_premium", "payin_amount", "payout_amount")
AMOUNTS = ("gross_premium", "payin", "payout", "salary", "expenses")


def _keys(branch: str, month: str) -> list[Column]:
    name = F.upper(strip_name(branch))
    return [F.when(name != "", name).alias("branch"), F.trunc(month, "month").alias("month_start")]


def counted_expenses(raw: DataFrame) -> DataFrame:
    """``branch, month_start, expenses``; of a branch and month sent again only the latest sheet counts."""
    sums = conform(raw, keep=("source_file",)).groupBy(*_keys("actual_branch", "month_period")).agg(
        F.max(F.struct("source_file", "total_exp")).alias("latest"), F.sum("total_exp").alias("all_rows"))
    known = F.col("branch").isNotNull() & F.col("month_start").isNotNull()
    return sums.select("branch", "month_start", F.when(known, F.col("latest.total_exp")).otherwise(F.col("all_rows")).alias("expenses"))


def profit(txn: DataFrame, payroll: DataFrame, expenses: DataFrame) -> DataFrame:
    """One row per branch and month found in any input, repeated rows of transactions and payroll counted once."""
    sales = drop_repeated_loads(txn.select(*TXN_COLUMNS)).groupBy(*_keys("d_branch", "start_date_a")).agg(
        F.sum("gross_premium").alias("gross_premium"), F.sum("payin_amount").alias("payin"), F.sum("payout_amount").alias("payout"))
    salary = payroll.distinct().groupBy(*_keys("Cost_Centre", "dt_month_period")).agg(F.sum("Overall_salary").alias("salary"))
    parts = sales.unionByName(salary, allowMissingColumns=True).unionByName(counted_expenses(expenses), allowMissingColumns=True)
    totals = parts.groupBy("branch", "month_start").agg(*[F.coalesce(F.sum(a), F.lit(0)).cast(TOTAL).alias(a) for a in AMOUNTS])
    retention = F.col("payin") - F.col("payout")
    return totals.select(
        "branch", "month_start", "gross_premium", "payin", "payout", retention.cast(TOTAL).alias("retention"), "salary", "expenses",
        (retention - F.col("salary") - F.col("expenses")).cast(TOTAL).alias("profit"))


def branch_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit per branch and month over all transactions, payroll rows and expense sheets."""
    return profit(*(read_table(spark, tables_dir, t) for t in ("policy_transactions", "payroll", "branch_expense")))


def run_branch_profit(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the profit table as Parquet."""
    branch_profit(spark, tables_dir).write.mode("overwrite").parquet(output_path)


BRANCH_PROFIT_SQL = CONFORMED_BY_FILE_SQL + """,
e AS (SELECT NULLIF(upper(actual_branch), '') AS branch, CAST(date_trunc('month', month_period) AS DATE) AS month_start,
             source_file, total_exp FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY branch, month_start ORDER BY source_file DESC, total_exp DESC) AS place FROM e),
parts AS (
  SELECT NULLIF(upper(trim(d_branch)), '') AS branch, CAST(date_trunc('month', start_date_a) AS DATE) AS month_start,
         gross_premium, payin_amount AS payin, payout_amount AS payout, 0 AS salary, 0 AS expenses
  FROM (SELECT DISTINCT * FROM policy_transactions)
  UNION ALL
  SELECT NULLIF(upper(trim(Cost_Centre)), ''), CAST(date_trunc('month', dt_month_period) AS DATE), 0, 0, 0, Overall_salary, 0
  FROM (SELECT DISTINCT * FROM payroll)
  UNION ALL
  SELECT branch, month_start, 0, 0, 0, 0, total_exp FROM r WHERE place = 1 OR branch IS NULL OR month_start IS NULL),
t AS (SELECT branch, month_start, COALESCE(SUM(gross_premium), 0) AS gross_premium, COALESCE(SUM(payin), 0) AS payin,
             COALESCE(SUM(payout), 0) AS payout, COALESCE(SUM(salary), 0) AS salary, COALESCE(SUM(expenses), 0) AS expenses
      FROM parts GROUP BY branch, month_start)
SELECT branch, month_start, gross_premium, payin, payout, payin - payout AS retention, salary, expenses,
       payin - payout - salary - expenses AS profit
FROM t
"""
