"""Branch profit, branch achievement and completeness of months."""

import datetime as dt
from decimal import Decimal

import pytest
from comparison import assert_same_rows

from agency_metrics.plans import achievement, completeness, payscale, policy_current, profit
from agency_metrics.plans.policy_prep import latest_export_date
from agency_metrics.sources.tables import read_table


@pytest.mark.parametrize("query, sql", [
    (profit.branch_profit, profit.BRANCH_PROFIT_SQL),
    (achievement.branch_achievement, achievement.BRANCH_ACHIEVEMENT_SQL),
    (completeness.month_completeness, completeness.MONTH_COMPLETENESS_SQL),
    (policy_current.policy_current, policy_current.POLICY_CURRENT_SQL),
    (payscale.rm_report_input, payscale.RM_REPORT_INPUT_SQL),
])
def test_rows_match_sql(spark, sf_mid, query, sql):
    assert assert_same_rows(query(spark, sf_mid), sql, sf_mid) > 0


def test_achievement_has_the_columns_of_the_report(spark, sf_small):
    got = achievement.branch_achievement(spark, sf_small)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in read_table(spark, sf_small, "branch_report").schema]


def test_no_amount_is_lost_without_branch_or_month(spark, sf_mid):
    total = profit.branch_profit(spark, sf_mid).groupBy().sum("gross_premium", "salary").first()
    txn = read_table(spark, sf_mid, "policy_transactions").distinct().groupBy().sum("gross_premium").first()[0]
    pay = read_table(spark, sf_mid, "payroll").distinct().groupBy().sum("Overall_salary").first()[0]
    assert tuple(total) == (txn, pay)


def test_report_input_counts_every_agent_once(spark, sf_mid):
    rows = payscale.rm_report_input(spark, sf_mid).selectExpr("sum(`Active POS`)").first()[0]
    sales = payscale.sales_groups(read_table(spark, sf_mid, "policy_transactions")).groupBy().sum("Active_POS").first()[0]
    assert rows == sales


def test_order_and_repeats_of_exports_make_no_difference(spark, sf_small, tmp_path):
    raw = read_table(spark, sf_small, "policy_export")
    as_of = latest_export_date(raw)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    late, early = raw.where(raw.source_file.isin(files[len(files) // 2:])), raw.where(raw.source_file.isin(files[:len(files) // 2]))
    table = str(tmp_path / "t")
    for part in (late, early, late):
        policy_current.update_policies(spark, part, table, as_of)
    assert_same_rows(policy_current.read_current(spark, table), policy_current.POLICY_CURRENT_SQL, sf_small)
    aside = spark.read.parquet(f"{table}/unidentified")
    assert aside.where("c_no <> '' and inst_no <> ''").count() == 0
    assert policy_current.applied_files(spark, table).groupBy().max("step").first()[0] == 2


def test_only_the_latest_sheet_of_a_branch_month_counts(spark):
    raw = spark.createDataFrame(
        [("s1", "North", "Jun-25", "10"), ("s2", " north", "Jun-25", "7"), ("s1", None, "Jun-25", "1"), ("s2", "", "Jun-25", "2")],
        "source_file string, branch_name string, month string, total string")
    got = {(r.branch, r.month_start, r.expenses) for r in profit.counted_expenses(raw).collect()}
    assert got == {("NORTH", dt.date(2025, 6, 1), Decimal("7.00")), (None, dt.date(2025, 6, 1), Decimal("3.00"))}
