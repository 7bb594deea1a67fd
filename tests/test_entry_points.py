import csv
import os

import pytest

from agency_metrics import cli
from agency_metrics.operators.validation import InputError
from agency_metrics.plans import efficiency, expenses, payscale, policy_prep


def test_run_policy_prep_writes_per_file_outputs(spark, sf_mid, tmp_path):
    out = tmp_path / "prep"
    status = {r.source_file: r.ok for r in policy_prep.run_policy_prep(spark, f"{sf_mid}/policy_export.parquet", str(out)).collect()}
    accepted = {f for f, ok in status.items() if ok}
    for name in ("prepared", "cleaned"):
        files, seen = [p for p in (out / name).iterdir() if p.suffix == ".csv"], []
        for part in files:
            with open(part, encoding="utf-8", newline="") as fh:
                rows = [(r["source_file"], int(r["row_no"])) for r in csv.DictReader(fh)]
            assert rows == sorted(rows)
            seen += rows
        assert {f for f, _ in seen} == accepted and len(seen) == len(set(seen))
        assert len(files) < len(accepted)  # small outputs share a file
    assert accepted != set(status)
    totals = spark.read.parquet(str(out / "control_totals")).collect()
    assert {r.source_file for r in totals} == accepted


def test_run_expense_conform_writes_csv_with_header(spark, sf_small, tmp_path):
    out = tmp_path / "expenses"
    unmapped = expenses.run_branch_cost_conform(spark, f"{sf_small}/branch_expense.parquet", str(out))
    assert unmapped == ["source_file", "remarks"]
    parts = [p for p in out.iterdir() if p.name.endswith(".csv")]
    with open(parts[0], encoding="utf-8", newline="") as fh:
        header = next(csv.reader(fh))
    assert header == list(expenses.OUTPUT_COLUMNS)
    rows = sum(sum(1 for _ in open(p, encoding="utf-8")) - 1 for p in parts)
    assert rows == spark.read.parquet(f"{sf_small}/branch_expense.parquet").count()


def test_run_efficiency_report_checks_columns(spark, sf_small, tmp_path):
    rows = payscale.rm_report_input(spark, sf_small)
    good = tmp_path / "input"
    rows.write.parquet(str(good))
    report = efficiency.run_efficiency_report(spark, str(good), str(tmp_path / "report"))
    assert report.count() == efficiency.rm_efficiency_report(spark, sf_small).count()
    bad = tmp_path / "bad"
    rows.drop("Overall_Salary").write.parquet(str(bad))
    with pytest.raises(InputError, match="Overall_Salary"):
        efficiency.run_efficiency_report(spark, str(bad), str(tmp_path / "report2"))


def test_cli_monthly_rollup(spark, sf_small, tmp_path):
    out = str(tmp_path / "rollup")
    assert cli.main(["monthly-rollup", "--tables", sf_small, "--output", out, "--start", "2025-04-01", "--end", "2025-10-31"]) == 0
    assert os.path.isdir(out)
    assert spark.read.parquet(out).count() > 0


def test_run_pincode_rollup_counts_left_out(spark, sf_small, tmp_path):
    from agency_metrics.plans import profiles

    n = profiles.run_pincode_rollup(spark, f"{sf_small}/policy_transactions.parquet", str(tmp_path / "pin"))
    txn = spark.read.parquet(f"{sf_small}/policy_transactions.parquet")
    valid = profiles.pincode_check(spark, sf_small).where("valid").groupBy().sum("n_rows").first()[0]
    assert n == txn.count() - valid


def test_cli_rollup_table_resumes(spark, sf_small, tmp_path):
    from agency_metrics.plans import rollup_merge, rm_monthly

    out = str(tmp_path / "table")
    months = rollup_merge.load_months(spark.read.parquet(f"{sf_small}/policy_transactions.parquet"))
    assert cli.main(["rollup-table", "--tables", sf_small, "--output", out, "--months", ",".join(months[:2])]) == 0
    assert cli.main(["rollup-table", "--tables", sf_small, "--output", out]) == 0
    got = rollup_merge.read_rollup(spark, rollup_merge.RollupTable(out))
    want = rm_monthly.txn_monthly_rollup(spark, sf_small)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_cli_goes_from_tables_to_the_efficiency_report(spark, sf_small, tmp_path):
    rows, report = str(tmp_path / "rows"), str(tmp_path / "report")
    assert cli.main(["report-input", "--tables", sf_small, "--output", rows]) == 0
    assert cli.main(["efficiency-report", "--input", rows, "--output", report]) == 0
    assert os.path.isdir(report)


def test_cli_branch_and_policy_jobs(spark, sf_small, tmp_path):
    achieved, split = str(tmp_path / "achieved"), str(tmp_path / "split")
    assert cli.main(["branch-achievement", "--tables", sf_small, "--output", achieved]) == 0
    assert cli.main(["branch-split", "--input", achieved, "--output", split]) == 0
    assert spark.read.parquet(f"{split}/branches").count() == spark.read.parquet(achieved).count()
    assert cli.main(["branch-profit", "--tables", sf_small, "--output", str(tmp_path / "profit")]) == 0
    assert cli.main(["policy-current", "--input", f"{sf_small}/policy_export.parquet", "--output", str(tmp_path / "current")]) == 0
    wide = str(tmp_path / "wide")
    assert cli.main(["monthly-pivot", "--tables", sf_small, "--output", wide, "--months", "May-25,Jun-25"]) == 0
    assert "GP_Jun-25" in spark.read.parquet(wide).columns and "GP_Jul-25" not in spark.read.parquet(wide).columns
