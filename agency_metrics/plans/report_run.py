"""The management reports of one run: made from one state of the tables and published together.

Each run writes its reports into a folder of its own.  Naming that folder in the
list of published runs, in one file, is what publishes them, so readers see all
reports of a run or none, and a run that fails changes nothing for them.  Older
runs stay on disk for readers that have begun; they can be deleted once nobody
reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics import defaults
from agency_metrics.plans import achievement, branch_split, efficiency, payscale, profiles, profit, ranking, rm_monthly
from agency_metrics.session import new_work_dir
from agency_metrics.sources.tables import read_table, simple_schema, table_path

TABLES = ("policy_transactions", "payroll", "branch_expense", "branch_report")
PUBLISHED_SCHEMA = simple_schema("number bigint, run string")
RECONCILIATION = "reconciliation"
MONEY = "decimal(38,2)"

# The premium that each report shows, as an expression over its rows.
SHOWN_PREMIUM = {
    "txn_monthly_rollup": "gp",
    "rm_payscale": "gp",
    "rm_efficiency_report": "gross_premium",
    "branch_weighted_ranking": "CASE WHEN measure = 'Prem' THEN " + " + ".join(
        f"coalesce(actual_{segment}, 0)" for segment, _ in defaults.SEGMENT_WEIGHTS) + " END",
    "pincode_rollup": "gross_premium",
    "branch_achievement": "total_ytd_achieved",
    "branch_profit": "gross_premium",
}


def current_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The tables as they are now: Spark lists their files here, so files added later are not read."""
    return {name: read_table(spark, tables_dir, name) for name in TABLES}


def reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The management reports by name."""
    txn, payroll, expenses, report = (tables[name] for name in TABLES)
    return {
        "txn_monthly_rollup": rm_monthly.monthly_rm_rollup(txn),
        "rm_payscale": payscale.payscale(payscale.salary_groups(payroll), payscale.sales_groups(txn)),
        "rm_efficiency_report": efficiency.efficiency_report_from(payroll, txn),
        "branch_weighted_ranking": ranking.weighted_ranking(ranking.branch_measures(txn)),
        "pincode_rollup": profiles.pincode_segment_rollup(txn)[0],
        "branch_achievement": achievement.achievement(txn, report),
        "branch_profit": profit.profit(txn, payroll, expenses),
    }


def reconciliation(written: dict[str, DataFrame], txn: DataFrame) -> DataFrame:
    """Rows and premium of each report beside the premium of all transactions, repeated loads counted once."""
    money = lambda amount: F.coalesce(F.sum(F.expr(amount).cast(MONEY)), F.lit(0)).cast(MONEY)
    table = profiles.drop_repeated_loads(txn.select("txn_id", "gross_premium")).agg(money("gross_premium").alias("p")).first().p
    found = None
    for name, rows in written.items():
        line = rows.agg(F.count(F.lit(1)).alias("n_rows"), money(SHOWN_PREMIUM[name]).alias("gross_premium")).select(
            F.lit(name).alias("report"), "n_rows", "gross_premium")
        found = line if found is None else found.unionByName(line)
    total = F.lit(table).cast(MONEY)
    return found.select("*", total.alias("table_premium"), (F.col("gross_premium") - total).cast(MONEY).alias("difference"))


def _published(spark: SparkSession, output_path: str) -> DataFrame:
    path = f"{output_path.rstrip('/')}/published"
    spark.createDataFrame([], PUBLISHED_SCHEMA).coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(path)


def published_run(spark: SparkSession, output_path: str) -> str | None:
    """Folder of the reports published last, or None before the first run."""
    last = _published(spark, output_path).agg(F.max(F.struct("number", "run")).alias("last")).first().last
    return last and f"{output_path.rstrip('/')}/runs/{last.run}"


def publish_reports(spark: SparkSession, tables: dict[str, DataFrame], output_path: str) -> str:
    """Write all reports, the achievement report also per branch, and the reconciliation; then publish them.

    Returns the folder of the run, which holds ``<report>.parquet`` for each report.
    """
    root, run = output_path.rstrip("/"), uuid.uuid4().hex
    folder = f"{root}/runs/{run}"
    written = {}
    for name, rows in reports(tables).items():
        rows.write.parquet(table_path(folder, name))
        written[name] = read_table(spark, folder, name)
    branch_split.split_by_branch(spark, written["branch_achievement"], f"{folder}/achievement_by_branch")
    reconciliation(written, tables["policy_transactions"]).coalesce(1).write.parquet(table_path(folder, RECONCILIATION))
    number = (_published(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(number, run)], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return folder


def run_reports(spark: SparkSession, tables_dir: str, output_path: str) -> str:
    """Publish the reports of the tables as they are now; returns the folder of the run."""
    return publish_reports(spark, current_tables(spark, tables_dir), output_path)


def report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the reports into a fresh folder and return their reconciliation."""
    out = new_work_dir(spark, "reports")
    return read_table(spark, run_reports(spark, tables_dir, out), RECONCILIATION)


def _reconciliation_sql() -> str:
    queries = {
        "txn_monthly_rollup": rm_monthly.TXN_MONTHLY_ROLLUP_SQL,
        "rm_payscale": payscale.RM_PAYSCALE_SQL,
        "rm_efficiency_report": efficiency.RM_EFFICIENCY_REPORT_SQL,
        "branch_weighted_ranking": ranking.BRANCH_WEIGHTED_RANKING_SQL,
        "pincode_rollup": profiles.PINCODE_ROLLUP_SQL,
        "branch_achievement": achievement.BRANCH_ACHIEVEMENT_SQL,
        "branch_profit": profit.BRANCH_PROFIT_SQL,
    }
    lines = " UNION ALL ".join(
        f"SELECT '{name}' AS report, COUNT(*) AS n_rows, COALESCE(SUM(CAST({SHOWN_PREMIUM[name]} AS DECIMAL(38,2))), 0) AS gross_premium FROM ({sql})"
        for name, sql in queries.items())
    return f"""
WITH shown AS ({lines}),
whole AS (SELECT COALESCE(SUM(gross_premium), 0) AS table_premium FROM (SELECT DISTINCT txn_id, gross_premium FROM policy_transactions))
SELECT report, n_rows, gross_premium, table_premium, gross_premium - table_premium AS difference FROM shown, whole
"""


REPORT_RUN_SQL = _reconciliation_sql()
