"""Dashboard totals and agents' statements equal their SQL, and issued statements stay as they are."""

from comparison import assert_same_rows

from pyspark.sql import functions as F

from agency_metrics import cli
from agency_metrics.plans import dashboard, statements
from agency_metrics.sources.tables import read_table


def test_dashboard_totals(spark, sf_mid):
    found = dashboard.dashboard_totals(spark, sf_mid)
    assert_same_rows(found, dashboard.DASHBOARD_TOTALS_SQL, sf_mid)
    whole = found.where("all_months and all_segments").groupBy("level").agg(F.sum("gross_premium").alias("s")).select("s").distinct()
    assert whole.count() == 1


def test_dashboard_tasks_follow_the_number_of_sales(spark, sf_small, monkeypatch):
    monkeypatch.setattr(dashboard, "SALES_PER_TASK", 50)
    found = dashboard.dashboard_totals(spark, sf_small)
    sales = read_table(spark, sf_small, "policy_transactions").where("biz_type IN ('N', 'R') AND start_date_a BETWEEN '2025-04-01' AND '2025-10-31'")
    tasks = sales.count() // 50
    assert found._jdf.queryExecution().executedPlan().toString().count(f", {tasks}), REPARTITION_BY_NUM") >= 2
    assert_same_rows(found, dashboard.DASHBOARD_TOTALS_SQL, sf_small)


def test_agent_statements(spark, sf_mid):
    assert_same_rows(statements.agent_statements(spark, sf_mid), statements.AGENT_STATEMENTS_SQL, sf_mid)


def test_issued_statements_stay(spark, sf_small, tmp_path):
    txn, out = read_table(spark, sf_small, "policy_transactions"), str(tmp_path / "statements")
    early = txn.where("loaded_at < '2025-09-01'")
    for arrived in (early, early.unionByName(txn.where("loaded_at >= '2025-09-01'").withColumn("payout_amount", F.col("payout_amount") + 1)), txn):
        statements.issue_statements(spark, arrived, out)
    stored = spark.read.schema(statements.STATEMENT_SCHEMA).parquet(out).select(*statements.STATEMENT_SCHEMA.fieldNames())
    assert stored.groupBy("ref_pos_code", "statement_month").count().where("count > 1").count() == 0
    assert stored.count() == statements.statements(txn).count()
    before = stored.where("statement_month < '2025-09-01'")
    assert before.exceptAll(statements.statements(early).select(*before.columns)).count() == 0


def test_cli_issues_statements(spark, sf_small, tmp_path):
    out = str(tmp_path / "statements")
    assert cli.main(["agent-statements", "--tables", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == statements.agent_statements(spark, sf_small).count()
