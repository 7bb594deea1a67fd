"""Command-line entry points: each job reads an input location and writes an output location.

Examples::

    python -m agency_metrics.cli policy-prep --input exports.parquet --output out/ --as-of 2025-12-31
    python -m agency_metrics.cli payscale --tables /data/reporting --output out/payscale --start 2025-04-01 --end 2025-08-31
    python -m agency_metrics.cli efficiency-report --input report_input.parquet --output out/report
    python -m agency_metrics.cli branch-ranking --input transactions.parquet --output out/ranking
    python -m agency_metrics.cli branch-split --input branch_report.parquet --output out/split

Spark settings come from ``spark-submit`` or the environment; the session is
created with the recommended settings in :mod:`agency_metrics.session`.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys
from pathlib import Path

from pyspark.sql import functions as F

from agency_metrics.session import build_session


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="agency_metrics", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, tables: bool = False) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        if tables:
            p.add_argument("--tables", required=True, help="folder of <table>.parquet tables")
        else:
            p.add_argument("--input", required=True, help="input location")
            p.add_argument("--format", default="parquet", choices=["parquet", "csv", "xlsx"],
                           help="input format: Parquet, CSV files with a header, or a folder of .xlsx workbooks")
        p.add_argument("--output", required=True, help="output location")
        return p

    job("policy-prep", "clean export rows into per-file prepared and cleaned CSV, with status and control totals"
        ).add_argument("--as-of", type=_date, default=None)
    job("policy-load", "load export rows into the policy table (rerunnable)").add_argument("--as-of", type=_date, default=None)
    job("expense-conform", "conform branch expense rows into the 25-column table (CSV)")
    job("efficiency-report", "RM efficiency report from report input rows")
    job("branch-ranking", "segment-weighted branch ranking, one output per measure")
    job("branch-split", "one output per branch of a report, with a manifest")
    job("dedupe-transactions", "transaction table with repeated loads removed", tables=True)
    job("pincode-rollup", "policy count and premium by segment and valid postal code, with rows left out")
    scan = job("workbook-scan", "decode a folder of .xlsx workbooks into rows and per-file status")
    scan.add_argument("--columns", required=True, help="comma-separated header names to read")
    rollup = job("monthly-rollup", "monthly RM rollup over the reporting window", tables=True)
    rollup.add_argument("--start", type=_date, default=None)
    rollup.add_argument("--end", type=_date, default=None)
    table = job("rollup-table", "keep the monthly RM rollup table current, one load month at a time (resumable)",
                tables=True)
    table.add_argument("--months", default=None, help="comma-separated load months yyyy-MM (default: all)")
    ingest = sub.add_parser("ingest-stream", help="ingest export files landing in a folder into the policy table")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--output", required=True, help="root for policies/, quarantine/ and checkpoint/")
    ingest.add_argument("--format", default="parquet", choices=["parquet", "csv", "xlsx"])
    ingest.add_argument("--as-of", type=_date, default=None)
    ingest.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    feed = sub.add_parser("txn-stream", help="running per-RM monthly totals from transaction files landing in a folder")
    feed.add_argument("--landing", required=True)
    feed.add_argument("--output", required=True, help="root for deltas/, totals/ and checkpoint/")
    feed.add_argument("--continuous", action="store_true")
    pay = job("payscale", "monthly RM performance beside salary", tables=True)
    pay.add_argument("--start", type=_date, default=None)
    pay.add_argument("--end", type=_date, default=None)
    for name, help_text in (
        ("report-input", "input rows of the efficiency report, from payroll and transactions"),
        ("monthly-pivot", "wide monthly report, one column per metric and month"),
        ("branch-achievement", "branch achievement report brought up to date, ready for branch-split"),
    ):
        dated = job(name, help_text, tables=True)
        dated.add_argument("--start", type=_date, default=None)
        dated.add_argument("--end", type=_date, default=None)
        if name == "monthly-pivot":
            dated.add_argument("--months", default=None, help="comma-separated month labels (default: April to October 2025)")
    job("branch-profit", "monthly profit per branch", tables=True)
    job("agent-statements", "issue commission statements for the months since the last run", tables=True)
    period = job("dashboard-totals", "sales totals at every level of the dashboard", tables=True)
    period.add_argument("--start", type=_date, default=None)
    period.add_argument("--end", type=_date, default=None)
    job("policy-current", "keep one current row per customer and instalment number").add_argument("--as-of", type=_date, default=None)
    job("month-forecast", "what each month's premium will come to once late transactions have loaded", tables=True
        ).add_argument("--closing", type=_date, default=None, help="a day of the closing month (default: October 2025)")
    job("report-run", "make the management reports from one state of the tables and publish them together", tables=True)
    # A file, since arguments show in process lists and event logs.
    job("shareable-copy", "copy transactions and payroll with persons and policies replaced by pseudonyms", tables=True
        ).add_argument("--secret-file", required=True, help="local file whose bytes are the secret behind the pseudonyms")
    books = sub.add_parser("workbook-prep", help="prepare a folder of export workbooks for loading, one output per workbook")
    books.add_argument("--input", required=True)
    books.add_argument("--output", required=True, help="root for prepared/ and failed/")
    books.add_argument("--as-of", type=_date, default=None)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"agency_metrics {args.job}")
    result: object = "done"
    if args.job == "policy-prep":
        from agency_metrics.plans.policy_prep import run_policy_prep

        status = run_policy_prep(spark, args.input, args.output, args.as_of, args.format)
        result = status.groupBy("ok").agg(F.count(F.lit(1)).alias("files"), F.sum("n_rows").alias("rows")).collect()
        result = [r.asDict() for r in result]
    elif args.job == "policy-load":
        from agency_metrics.plans.policy_load import run_policy_load

        run_policy_load(spark, args.input, args.output, args.as_of, args.format)
    elif args.job == "expense-conform":
        from agency_metrics.plans.expenses import run_branch_cost_conform

        result = {"unmapped_headers": run_branch_cost_conform(spark, args.input, args.output, args.format)}
    elif args.job == "efficiency-report":
        from agency_metrics.plans.efficiency import run_efficiency_report

        run_efficiency_report(spark, args.input, args.output, args.format)
    elif args.job == "branch-ranking":
        from agency_metrics.plans.ranking import run_branch_ranking

        run_branch_ranking(spark, args.input, args.output, args.format)
    elif args.job == "branch-split":
        from agency_metrics.plans.branch_split import run_branch_split

        run_branch_split(spark, args.input, args.output, input_format=args.format)
    elif args.job == "pincode-rollup":
        from agency_metrics.plans.profiles import run_pincode_rollup

        result = {"n_left_out": run_pincode_rollup(spark, args.input, args.output)}
    elif args.job == "workbook-scan":
        from agency_metrics.sources.workbooks import scan_workbook_folder

        scan_workbook_folder(spark, args.input, args.columns.split(","), args.output)
    elif args.job == "dedupe-transactions":
        from agency_metrics.plans.profiles import write_deduplicated

        write_deduplicated(spark, args.tables, args.output)
    elif args.job == "monthly-rollup":
        from agency_metrics import defaults
        from agency_metrics.plans.rm_monthly import monthly_rm_rollup
        from agency_metrics.sources.tables import read_table

        txn = read_table(spark, args.tables, "policy_transactions")
        out = monthly_rm_rollup(txn, args.start or defaults.ROLLUP_START, args.end or defaults.ROLLUP_END)
        out.write.mode("overwrite").parquet(args.output)
    elif args.job == "rollup-table":
        from agency_metrics.plans.rollup_merge import RollupTable, apply_batches, load_months
        from agency_metrics.sources.tables import read_table

        txn = read_table(spark, args.tables, "policy_transactions")
        months = args.months.split(",") if args.months else load_months(txn)
        apply_batches(spark, RollupTable(args.output), txn, months)
    elif args.job == "ingest-stream":
        from agency_metrics.streaming.policy_ingest import start_policy_ingest

        out = args.output.rstrip("/")
        query = start_policy_ingest(spark, args.landing, f"{out}/policies", f"{out}/quarantine", f"{out}/checkpoint",
                                    args.as_of, available_now=not args.continuous, file_format=args.format)
        query.awaitTermination()
    elif args.job == "txn-stream":
        from agency_metrics.streaming.txn_rollup import current_totals, start_txn_rollup

        out = args.output.rstrip("/")
        query = start_txn_rollup(spark, args.landing, f"{out}/deltas", f"{out}/checkpoint",
                                 available_now=not args.continuous)
        query.awaitTermination()
        current_totals(spark, f"{out}/deltas").write.mode("overwrite").parquet(f"{out}/totals")
    elif args.job == "payscale":
        from agency_metrics import defaults
        from agency_metrics.plans.payscale import rm_payscale

        out = rm_payscale(spark, args.tables, args.start or defaults.PAYROLL_START, args.end or defaults.PAYROLL_END)
        out.write.mode("overwrite").parquet(args.output)
    elif args.job == "report-input":
        from agency_metrics import defaults
        from agency_metrics.plans.payscale import rm_report_input

        out = rm_report_input(spark, args.tables, args.start or defaults.PAYROLL_START, args.end or defaults.PAYROLL_END)
        out.write.mode("overwrite").parquet(args.output)
    elif args.job == "monthly-pivot":
        from agency_metrics import defaults
        from agency_metrics.plans.rm_monthly import monthly_rm_rollup, rm_monthly_pivot_of
        from agency_metrics.sources.tables import read_table

        rollup = monthly_rm_rollup(read_table(spark, args.tables, "policy_transactions"),
                                   args.start or defaults.ROLLUP_START, args.end or defaults.ROLLUP_END)
        months = args.months.split(",") if args.months else defaults.PIVOT_MONTHS
        rm_monthly_pivot_of(rollup, months).write.mode("overwrite").parquet(args.output)
    elif args.job == "branch-achievement":
        from agency_metrics.plans.achievement import run_branch_achievement

        run_branch_achievement(spark, args.tables, args.output, args.start, args.end)
    elif args.job == "branch-profit":
        from agency_metrics.plans.profit import run_branch_profit

        run_branch_profit(spark, args.tables, args.output)
    elif args.job == "agent-statements":
        from agency_metrics.plans.statements import issue_statements
        from agency_metrics.sources.tables import read_table

        issue_statements(spark, read_table(spark, args.tables, "policy_transactions"), args.output)
    elif args.job == "dashboard-totals":
        from agency_metrics.plans.dashboard import run_dashboard_totals

        run_dashboard_totals(spark, args.tables, args.output, args.start, args.end)
    elif args.job == "month-forecast":
        from agency_metrics.plans.forecast import run_month_forecast

        run_month_forecast(spark, args.tables, args.output, args.closing)
    elif args.job == "report-run":
        from agency_metrics.plans.report_run import run_reports

        result = {"published": run_reports(spark, args.tables, args.output)}
    elif args.job == "shareable-copy":
        from agency_metrics.plans.sharing import write_shareable_copy

        write_shareable_copy(spark, args.tables, args.output, Path(args.secret_file).read_bytes())
    elif args.job == "policy-current":
        from agency_metrics.plans.policy_current import run_policy_current

        run_policy_current(spark, args.input, args.output, args.as_of, args.format)
    elif args.job == "workbook-prep":
        from agency_metrics.plans.workbook_prep import prepare_workbooks

        prepare_workbooks(spark, args.input, args.output, args.as_of)
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
