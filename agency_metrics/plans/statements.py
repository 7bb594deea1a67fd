"""Monthly commission statements of point-of-sale agents.

A transaction is on the statement of the month in which it was loaded, so one
that comes late is on the next statement and those already issued stay as they
are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agency_metrics.plans.profiles import drop_repeated_loads
from agency_metrics.sources.tables import read_table, simple_schema

STATEMENT_SCHEMA = simple_schema(
    "ref_pos_code string, statement_month date, n_txn bigint, payout_current decimal(38,2), payout_earlier decimal(38,2), "
    "payout_total decimal(38,2), payout_to_date decimal(38,2)")


def statements(txn: DataFrame) -> DataFrame:
    """One row per agent and month with loads: payout for that month's and for earlier business, and the sum so far."""
    zone = txn.sparkSession.conf.get("spark.sql.session.timeZone")
    has_agent = ~F.coalesce("ref_pos_code", F.lit("")).isin("", "0")
    once = drop_repeated_loads(txn.select("txn_id", "ref_pos_code", "start_date_a", "payout_amount", "loaded_at").where(has_agent))
    dated = once.withColumn("statement_month", F.trunc(F.to_utc_timestamp("loaded_at", zone), "month"))
    late = F.coalesce(F.col("start_date_a") < F.col("statement_month"), F.lit(False))
    paid = lambda which: F.coalesce(F.sum(F.when(which, F.col("payout_amount"))), F.lit(0)).cast("decimal(38,2)")
    monthly = dated.groupBy("ref_pos_code", "statement_month").agg(
        F.count(F.lit(1)).alias("n_txn"), paid(~late).alias("payout_current"), paid(late).alias("payout_earlier"))
    so_far = Window.partitionBy("ref_pos_code").orderBy("statement_month").rowsBetween(Window.unboundedPreceding, 0)
    total = (F.col("payout_current") + F.col("payout_earlier")).cast("decimal(38,2)")
    return monthly.withColumn("payout_total", total).withColumn("payout_to_date", F.sum("payout_total").over(so_far).cast("decimal(38,2)"))


def agent_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements of all agents and months of ``policy_transactions``."""
    return statements(read_table(spark, tables_dir, "policy_transactions"))


def issue_statements(spark: SparkSession, txn: DataFrame, output_path: str) -> None:
    """Write the statements of every month after the last one issued, one folder per month.

    Run it once a month has ended: a month that has a folder is never written again.
    """
    month = F.date_format("statement_month", "yyyy-MM")
    stored = spark.createDataFrame([], STATEMENT_SCHEMA).withColumn("month", month)
    stored.coalesce(1).write.mode("ignore").parquet(f"{output_path.rstrip('/')}/month=none")
    issued = spark.read.schema(STATEMENT_SCHEMA).parquet(output_path).agg(F.max("statement_month")).first()[0]
    new = statements(txn)
    new = new if issued is None else new.where(F.col("statement_month") > F.lit(issued))
    new.withColumn("month", month).repartition("month").write.mode("append").partitionBy("month").parquet(output_path)


AGENT_STATEMENTS_SQL = """
WITH t AS (
  SELECT *, CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS statement_month
  FROM (SELECT txn_id, any_value(ref_pos_code) AS ref_pos_code, any_value(start_date_a) AS start_date_a,
               any_value(payout_amount) AS payout_amount, any_value(loaded_at) AS loaded_at
        FROM policy_transactions GROUP BY txn_id)
  WHERE ref_pos_code NOT IN ('', '0')),
m AS (
  SELECT ref_pos_code, statement_month, COUNT(*) AS n_txn,
         COALESCE(SUM(payout_amount) FILTER (WHERE start_date_a IS NULL OR start_date_a >= statement_month), 0) AS payout_current,
         COALESCE(SUM(payout_amount) FILTER (WHERE start_date_a < statement_month), 0) AS payout_earlier
  FROM t GROUP BY ALL)
SELECT *, payout_current + payout_earlier AS payout_total,
       SUM(payout_current + payout_earlier) OVER (PARTITION BY ref_pos_code ORDER BY statement_month) AS payout_to_date
FROM m
"""
