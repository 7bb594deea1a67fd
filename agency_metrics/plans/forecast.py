"""What each month's premium will come to once its late transactions have loaded.

Transactions load up to months after their policy starts, so a recent month
looks smaller than it will end up.  How much earlier months grew from one month
of age to the next tells how much a recent one still has to grow.  Transactions
are summed per start month and age first; all else works on those few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics import defaults
from agency_metrics.functions.dates import months_until_load
from agency_metrics.plans.profiles import drop_repeated_loads
from agency_metrics.sources.tables import read_table

TXN_COLUMNS = ("txn_id", "start_date_a", "loaded_at", "gross_premium")
MONEY = "decimal(38,2)"


def growth_factors(premiums: DataFrame) -> DataFrame:
    """``age, factor``: how premium grew from that age to the next, over all months old enough to show it.

    ``premiums`` has a row per start month and age at which premium loaded, and
    ``known_age``, the greatest age its month has reached.  An age without a row
    has factor 1: nothing loaded at the next age, or there was nothing to grow from.
    """
    next_ages = F.expr("explode(CASE WHEN known_age > 0 AND age <= known_age THEN sequence(greatest(age, 1), known_age) END)")
    reached = premiums.select("age", "premium", next_ages.alias("next_age"))
    before = F.sum(F.when(F.col("age") < F.col("next_age"), F.col("premium")))
    sums = reached.groupBy("next_age").agg(F.sum("premium").alias("after"), before.alias("before")).where("before <> 0 AND before <> after")
    return sums.select((F.col("next_age") - 1).alias("age"), (F.col("after").cast("double") / F.col("before").cast("double")).alias("factor"))


def forecast(txn: DataFrame, closing: dt.date = defaults.FORECAST_CLOSING) -> DataFrame:
    """One row per start month up to the month of ``closing``: premium loaded by then, forecast, and loaded to date.

    Loads after the closing month count only in ``actual_premium``.
    """
    closing = closing.replace(day=1)
    started = txn.select(*TXN_COLUMNS).where(F.col("start_date_a") < F.add_months(F.lit(closing), 1))
    month = F.trunc("start_date_a", "month")
    premiums = drop_repeated_loads(started).groupBy(month.alias("month_start"), months_until_load("start_date_a", "loaded_at").alias("age")).agg(
        F.coalesce(F.sum("gross_premium"), F.lit(0)).cast(MONEY).alias("premium"))
    known = F.months_between(F.lit(closing), "month_start").cast("int")
    premiums = premiums.withColumn("known_age", known)

    to_go = growth_factors(premiums).select(F.explode(F.sequence(F.lit(0), "age")).alias("known_age"), "age", "factor")
    # Multiplied in the order of the ages, so that every run rounds alike.
    factors = to_go.groupBy("known_age").agg(F.sort_array(F.collect_list(F.struct("age", "factor"))).alias("factors"))
    growth = factors.select("known_age", F.aggregate("factors", F.lit(1.0), lambda product, f: product * f["factor"]).alias("growth"))
    loaded = F.sum(F.when(F.col("age") <= F.col("known_age"), F.col("premium")))
    months = premiums.groupBy("month_start", "known_age").agg(
        F.coalesce(loaded, F.lit(0)).cast(MONEY).alias("loaded_premium"), F.sum("premium").cast(MONEY).alias("actual_premium"))
    return months.join(growth, "known_age", "left").select(
        "month_start", F.col("known_age").alias("age"), "loaded_premium",
        (F.col("loaded_premium").cast("double") * F.coalesce("growth", F.lit(1.0))).alias("forecast_premium"), "actual_premium")


def month_forecast(spark: SparkSession, tables_dir: str, closing: dt.date = defaults.FORECAST_CLOSING) -> DataFrame:
    """Premium forecast of every start month of ``policy_transactions`` as of the closing month."""
    return forecast(read_table(spark, tables_dir, "policy_transactions"), closing)


def run_month_forecast(spark: SparkSession, tables_dir: str, output_path: str, closing: dt.date | None = None) -> None:
    """Write the forecast as Parquet."""
    month_forecast(spark, tables_dir, closing or defaults.FORECAST_CLOSING).write.mode("overwrite").parquet(output_path)


MONTH_FORECAST_SQL = """
WITH RECURSIVE t AS (
  SELECT CAST(date_trunc('month', start_date_a) AS DATE) AS m, gross_premium AS g,
         greatest(0, date_diff('month', start_date_a, CAST(timezone('UTC', loaded_at) AS DATE))) AS a
  FROM (SELECT DISTINCT txn_id, start_date_a, loaded_at, gross_premium FROM policy_transactions)
  WHERE start_date_a < DATE '2025-11-01'),
months AS (SELECT m, date_diff('month', m, DATE '2025-10-01') AS top, COALESCE(SUM(g), 0) AS actual FROM t GROUP BY m),
ages AS (SELECT unnest(range(0, (SELECT MAX(top) + 1 FROM months))) AS a),
p AS (SELECT months.m, top, ages.a, COALESCE((SELECT SUM(g) FROM t WHERE t.m = months.m AND t.a <= ages.a), 0) AS p
      FROM months JOIN ages ON ages.a <= top),
f AS (SELECT y.a - 1 AS a, CASE WHEN SUM(x.p) = 0 THEN 1 ELSE CAST(SUM(y.p) AS DOUBLE) / CAST(SUM(x.p) AS DOUBLE) END AS f
      FROM p y JOIN p x ON x.m = y.m AND x.a = y.a - 1 GROUP BY y.a)
SELECT m AS month_start, CAST(top AS INTEGER) AS age, p AS loaded_premium,
       CAST(p AS DOUBLE) * COALESCE((SELECT product(f ORDER BY a) FROM f WHERE f.a >= top), 1) AS forecast_premium, actual AS actual_premium
FROM p JOIN months USING (m, top) WHERE a = top
"""
