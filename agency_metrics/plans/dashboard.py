"""Totals behind the sales dashboard, at every level the dashboard shows.

Company, regions, branches and relationship managers each have totals per month
and segment, per month, per segment, and over everything.  Agents cannot be
added up from one level to the next, since one may sell in several branches, so
they are counted anew for every row; all other measures add up.  Transactions
are first summed per agent and lowest level, which leaves fewer rows to spread
over the levels.  The number of tasks follows the number of sales, so a task
holds no more of them in a large table than in a small one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics import defaults
from agency_metrics.functions.text import strip_name
from agency_metrics.operators.filters import counted_sales
from agency_metrics.plans.profiles import drop_repeated_loads
from agency_metrics.sources.tables import read_table

LEVELS = {"company": None, "region": "d_region", "branch": "d_branch", "rm": "rm_code"}
TXN_COLUMNS = ("txn_id", "d_region", "d_branch", "rm_code", "ref_pos_code", "biz_type", "segment", "start_date_a", "nop",
               "gross_premium", "payin_amount", "payout_amount")
MONEY = {"gross_premium": "gross_premium", "payin": "payin_amount", "payout": "payout_amount"}
#: Sales for each task, about: every sale may add a row to each of the 16 kinds of total.
SALES_PER_TASK = 50_000
KEYS = ("level", "unit", "month_start", "segment", "all_months", "all_segments")


def totals(txn: DataFrame, start: dt.date = defaults.ROLLUP_START, end: dt.date = defaults.ROLLUP_END) -> DataFrame:
    """New and renewal business of a period: a row per level, unit, month and segment, and for all months or segments."""
    name = lambda column: F.nullif(strip_name(column), F.lit(""))
    sales = counted_sales(txn.select(*TXN_COLUMNS), start, end)
    tasks = max(sales.count() // SALES_PER_TASK, int(txn.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Shares of the sales: all up to the sums per agent is done where a share is, then an agent's sums come together.
    sales = drop_repeated_loads(sales.withColumn("share", F.pmod("txn_id", F.lit(8 * tasks))).repartition(tasks, "share"))
    lowest = sales.groupBy(
        *[name(c).alias(c) for c in LEVELS.values() if c], F.trunc("start_date_a", "month").alias("month_start"),
        F.upper(name("segment")).alias("segment"), "ref_pos_code", "share",
    ).agg(F.count("nop").alias("nop"), *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(m) for m, c in MONEY.items()])

    def view(level: str, column: str | None, all_months: bool, all_segments: bool) -> Column:
        shown = lambda c, hidden, kind: F.lit(None).cast(kind) if hidden else F.col(c)
        return F.struct(F.lit(level).alias("level"), shown(column, column is None, "string").alias("unit"),
                        shown("month_start", all_months, "date").alias("month_start"), shown("segment", all_segments, "string").alias("segment"),
                        F.lit(all_months).alias("all_months"), F.lit(all_segments).alias("all_segments"))

    views = F.array(*[view(level, column, m, s) for level, column in LEVELS.items() for m in (False, True) for s in (False, True)])
    spread = lowest.select(F.inline(views), "ref_pos_code", "share", "nop", *MONEY)
    add = [F.sum(m).cast("decimal(38,2)").alias(m) for m in MONEY]
    per_share = spread.groupBy(*KEYS, "ref_pos_code", "share").agg(F.sum("nop").alias("nop"), *add)
    per_agent = per_share.repartition(tasks, *KEYS, "ref_pos_code").groupBy(*KEYS, "ref_pos_code").agg(F.sum("nop").alias("nop"), *add)
    found = per_agent.groupBy(*KEYS).agg(F.count("ref_pos_code").alias("active_pos"), F.sum("nop").alias("nop"), *add)
    return found.select(*KEYS, "active_pos", "nop", *MONEY, (F.col("payin") - F.col("payout")).cast("decimal(38,2)").alias("retention"))


def dashboard_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard totals of ``policy_transactions`` for the reporting window."""
    return totals(read_table(spark, tables_dir, "policy_transactions"))


def run_dashboard_totals(spark: SparkSession, tables_dir: str, output_path: str, start: dt.date | None = None, end: dt.date | None = None) -> None:
    """Write the totals of a period, one folder per level."""
    found = totals(read_table(spark, tables_dir, "policy_transactions"), start or defaults.ROLLUP_START, end or defaults.ROLLUP_END)
    found.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("level").parquet(output_path)


_UNITS = " UNION ALL ".join(f"SELECT '{level}' AS level, {column or 'NULL'} AS unit, * FROM t" for level, column in LEVELS.items())

DASHBOARD_TOTALS_SQL = f"""
WITH t AS (
  SELECT NULLIF(trim(d_region), '') AS d_region, NULLIF(trim(d_branch), '') AS d_branch, NULLIF(trim(rm_code), '') AS rm_code,
         upper(NULLIF(trim(segment), '')) AS segment, CAST(date_trunc('month', start_date_a) AS DATE) AS month_start,
         ref_pos_code, nop, gross_premium, payin_amount, payout_amount
  FROM (SELECT DISTINCT * FROM policy_transactions)
  WHERE start_date_a BETWEEN DATE '2025-04-01' AND DATE '2025-10-31' AND biz_type IN ('N', 'R')),
u AS ({_UNITS})
SELECT level, unit, month_start, segment, grouping(month_start) = 1 AS all_months, grouping(segment) = 1 AS all_segments,
       COUNT(DISTINCT ref_pos_code) AS active_pos, COUNT(nop) AS nop, COALESCE(SUM(gross_premium), 0) AS gross_premium,
       COALESCE(SUM(payin_amount), 0) AS payin, COALESCE(SUM(payout_amount), 0) AS payout,
       COALESCE(SUM(payin_amount), 0) - COALESCE(SUM(payout_amount), 0) AS retention
FROM u GROUP BY GROUPING SETS ((level, unit, month_start, segment), (level, unit, month_start), (level, unit, segment), (level, unit))
"""
