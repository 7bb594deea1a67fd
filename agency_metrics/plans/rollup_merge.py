"""The monthly RM rollup kept as a table that is updated in place as transactions load.

Transactions arrive in batches (one per calendar month of ``loaded_at``).  One
pass over the transactions reduces all pending batches to partial totals per
rollup key and POS code in a detail table, partitioned by month label and
batch; writing a batch replaces only its own partitions, so applying it twice
leaves the same rows.  All pending batches are then merged at once: only the
labels that they touched are recomputed, from the detail partitions of those
labels and of the batches applied so far, and overwritten in the rollup table,
which is partitioned by month label.  Exact distinct POS counts survive the merge
because the detail keeps one row per POS code.

Partitions carry a marked copy of the label, so a NULL and an empty label stay
apart.  Applied batches are recorded in a log table after the merged partitions
are in place, so a stopped run resumes with the batches not yet applied.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics import defaults
from agency_metrics.operators.aggregates import DIFF_MONEY, SUM_MONEY
from agency_metrics.operators.filters import counted_sales
from agency_metrics.plans.rm_monthly import ROLLUP_KEYS, TXN_COLUMNS
from agency_metrics.session import new_work_dir
from agency_metrics.sources.tables import read_table, simple_schema
from agency_metrics.sources.writers import write_partitioned

DETAIL_SCHEMA = simple_schema(
    "d_branch string, rm_code string, rm_name string, ref_pos_code string, nop bigint, gp decimal(28,2), "
    "pii decimal(28,2), po decimal(28,2), month_period string, label string, batch string"
)
ROLLUP_SCHEMA = simple_schema(
    "d_branch string, rm_code string, rm_name string, active_pos bigint, nop bigint, gp decimal(28,2), "
    "pii decimal(28,2), po decimal(28,2), ret decimal(29,2), month_period string, label string"
)
LOG_SCHEMA = simple_schema("batch string")
OUTPUT_COLUMNS = ("d_branch", "rm_code", "rm_name", "month_period", "active_pos", "nop", "gp", "pii", "po", "ret")


class RollupTable:
    """Locations of the detail, rollup and log tables under one root folder."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.detail = f"{root}/detail"
        self.rollup = f"{root}/rollup"
        self.log = f"{root}/applied"


def _label() -> Column:
    """The month label as a partition value: marked, or ``none`` for NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col("month_period")), F.lit("none")).alias("label")


def batch_detail(
    txn: DataFrame,
    batch: Column,
    start: dt.date = defaults.ROLLUP_START,
    end: dt.date = defaults.ROLLUP_END,
) -> DataFrame:
    """Partial totals per batch, rollup key and POS code."""
    return (
        counted_sales(txn, start, end)
        .groupBy(*ROLLUP_KEYS, "ref_pos_code", batch.alias("batch"))
        .agg(
            F.count("nop").alias("nop"),
            F.sum("gross_premium").cast(SUM_MONEY).alias("gp"),
            F.sum("payin_amount").cast(SUM_MONEY).alias("pii"),
            F.sum("payout_amount").cast(SUM_MONEY).alias("po"),
        )
        .withColumn("label", _label())
        .select(*DETAIL_SCHEMA.fieldNames())
    )


def _rollup_of(detail: DataFrame) -> DataFrame:
    per_pos = detail.groupBy(*ROLLUP_KEYS, "ref_pos_code").agg(
        F.sum("nop").alias("nop"), F.sum("gp").alias("gp"), F.sum("pii").alias("pii"), F.sum("po").alias("po")
    )
    out = per_pos.groupBy(*ROLLUP_KEYS).agg(
        F.count("ref_pos_code").alias("active_pos"),
        F.sum("nop").cast("bigint").alias("nop"),
        F.sum("gp").cast(SUM_MONEY).alias("gp"),
        F.sum("pii").cast(SUM_MONEY).alias("pii"),
        F.sum("po").cast(SUM_MONEY).alias("po"),
    )
    return out.withColumn("ret", (F.col("pii") - F.col("po")).cast(DIFF_MONEY)).withColumn("label", _label()).select(*ROLLUP_SCHEMA.fieldNames())


def applied_batches(spark: SparkSession, table: RollupTable) -> set[str]:
    """Batches already applied."""
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(table.log)
    return {r.batch for r in spark.read.schema(LOG_SCHEMA).parquet(table.log).collect()}


def touched_details(spark: SparkSession, table: RollupTable, pending: Iterable[str], applied: Iterable[str]) -> DataFrame:
    """Details of pending and applied batches for every label that a pending one touches; other partitions are not read."""
    detail = spark.read.schema(DETAIL_SCHEMA).parquet(table.detail)
    labels = detail.where(F.col("batch").isin(*pending)).select("label").distinct()
    return detail.where(F.col("batch").isin(*{*pending, *applied})).join(labels, "label", "left_semi")


def _merge(spark: SparkSession, table: RollupTable, txn: DataFrame, batches: Sequence[str], batch: Column) -> None:
    """Write the details of ``txn``, then update the rollup table for all ``batches`` at once."""
    done = applied_batches(spark, table)
    write_partitioned(batch_detail(txn, batch), table.detail, ["label", "batch"], partitionOverwriteMode="dynamic")
    write_partitioned(_rollup_of(touched_details(spark, table, batches, done)), table.rollup, ["label"], partitionOverwriteMode="dynamic")
    # One file, so that the log gains all names or none.
    spark.createDataFrame([(b,) for b in batches], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(table.log)


def apply_batch(spark: SparkSession, table: RollupTable, txn_batch: DataFrame, batch: str) -> None:
    """Merge one batch of transactions into the rollup table; safe to repeat."""
    _merge(spark, table, txn_batch, [batch], F.lit(batch))


def loaded_in(txn: DataFrame, months: Sequence[str], column: str = "loaded_at") -> DataFrame:
    """Rows loaded in the calendar months ``months`` (``yyyy-MM``); the scan skips what lies outside their range."""
    first = dt.date.fromisoformat(f"{min(months)}-01")
    last = dt.date.fromisoformat(f"{max(months)}-01")
    following = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    lo = F.to_timestamp(F.lit(first.isoformat()))
    hi = F.to_timestamp(F.lit(following.isoformat()))
    return txn.where((F.col(column) >= lo) & (F.col(column) < hi) & F.date_format(column, "yyyy-MM").isin(*months))


def apply_batches(spark: SparkSession, table: RollupTable, txn: DataFrame, months: Sequence[str]) -> None:
    """Apply the batches of some load months, skipping those the log shows as applied."""
    done = applied_batches(spark, table)
    if pending := sorted(set(months) - done):
        _merge(spark, table, loaded_in(txn, pending), pending, F.date_format("loaded_at", "yyyy-MM"))


def read_rollup(spark: SparkSession, table: RollupTable) -> DataFrame:
    """The rollup table in the monthly rollup's column order."""
    return spark.read.schema(ROLLUP_SCHEMA).parquet(table.rollup).select(*OUTPUT_COLUMNS)


def load_months(txn: DataFrame, column: str = "loaded_at") -> list[str]:
    """The calendar months (``yyyy-MM``) in which rows were loaded, in order."""
    months = txn.select(F.date_format(column, "yyyy-MM").alias("m")).distinct().collect()
    return sorted(r[0] for r in months if r[0] is not None)


def rollup_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the rollup table from ``policy_transactions``: all load months but the newest, then the newest."""
    table = RollupTable(new_work_dir(spark, "rollup-merge"))
    txn = read_table(spark, tables_dir, "policy_transactions", [*TXN_COLUMNS, "loaded_at"])
    months = load_months(txn)
    for arrived in (months[:-1], months):
        apply_batches(spark, table, txn, arrived)
    return read_rollup(spark, table)
