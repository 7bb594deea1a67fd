"""How complete each month's sales figures were as late transactions loaded.

Transactions are summed per start month and months of delay; running totals
over those few rows give what a report made at that time would have shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agency_metrics.functions.dates import months_until_load
from agency_metrics.plans.profiles import drop_repeated_loads
from agency_metrics.sources.tables import read_table

TXN_COLUMNS = ("txn_id", "start_date_a", "loaded_at", "gross_premium", "payin_amount", "payout_amount")


def completeness(txn: DataFrame) -> DataFrame:
    """Per start month and months afterwards: transactions, premium and retention loaded by then, and their share."""
    once = drop_repeated_loads(txn.select(*TXN_COLUMNS).where("start_date_a is not null"))
    loaded = once.groupBy(F.trunc("start_date_a", "month").alias("month_start"), months_until_load("start_date_a", "loaded_at").alias("months_after")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in TXN_COLUMNS[3:]])
    month = Window.partitionBy("month_start")
    by_then = month.orderBy("months_after").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def money(column: str) -> Column:
        return F.coalesce(F.sum(column).over(by_then), F.lit(0))

    return loaded.select(
        "month_start", "months_after", F.sum("n").over(by_then).alias("n_txn"), money("gross_premium").cast("decimal(38,2)").alias("gross_premium"),
        (money("payin_amount") - money("payout_amount")).cast("decimal(38,2)").alias("retention"),
        (F.sum("n").over(by_then) / F.sum("n").over(month)).alias("share"))


def month_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of every month of ``policy_transactions``, month by month afterwards."""
    return completeness(read_table(spark, tables_dir, "policy_transactions"))


MONTH_COMPLETENESS_SQL = """
WITH t AS (SELECT DISTINCT * FROM policy_transactions WHERE start_date_a IS NOT NULL),
a AS (SELECT CAST(date_trunc('month', start_date_a) AS DATE) AS month_start,
             greatest(0, date_diff('month', start_date_a, CAST(timezone('UTC', loaded_at) AS DATE))) AS months_after,
             gross_premium, payin_amount, payout_amount FROM t),
points AS (SELECT DISTINCT month_start, months_after FROM a)
SELECT p.month_start, CAST(p.months_after AS INTEGER) AS months_after, COUNT(*) AS n_txn,
       COALESCE(SUM(gross_premium), 0) AS gross_premium, COALESCE(SUM(payin_amount), 0) - COALESCE(SUM(payout_amount), 0) AS retention,
       COUNT(*) / (SELECT COUNT(*) FROM a b WHERE b.month_start = p.month_start) AS share
FROM points p JOIN a ON a.month_start = p.month_start AND a.months_after <= p.months_after
GROUP BY p.month_start, p.months_after
"""
