"""Physical-plan checks: pushdown, pruning, one scan where promised, no Python in SQL jobs."""

import contextlib
import io

import pytest

from agency_metrics.plans import expenses, payscale, policy_prep, profiles, ranking, rm_monthly


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_rollup_pushes_window_and_prunes_columns(spark, sf_small):
    plan = _formatted(rm_monthly.txn_monthly_rollup(spark, sf_small))
    assert "PushedFilters: [IsNotNull(start_date_a), GreaterThanOrEqual(start_date_a,2025-04-01)" in plan
    assert "In(biz_type, [N,R])" in plan
    assert "loaded_at" not in plan and "pincode" not in plan
    assert "Expand" not in plan


def test_payroll_window_pushed_into_both_scans(spark, sf_small):
    plan = _plan(payscale.rm_payscale(spark, sf_small))
    assert plan.count("GreaterThanOrEqual(dt_month_period,2025-04-01)") == 1
    assert plan.count("GreaterThanOrEqual(start_date_a,2025-04-01)") == 1
    assert plan.count("FileScan parquet") == 2
    assert "Union" not in plan


def test_ranking_scans_once(spark, sf_small):
    txn = spark.read.parquet(f"{sf_small}/policy_transactions.parquet")
    sums = ranking._branch_sums(ranking.branch_measures(txn), [m for m, _ in ranking.MEASURES], ["HEALTH", "LIFE", "MOTOR", "SME"])
    plan = _plan(sums)
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [rm_monthly.txn_monthly_rollup, payscale.rm_payscale, ranking.branch_weighted_ranking, profiles.pincode_rollup,
     expenses.branch_cost_conform, policy_prep.policy_clean, policy_prep.control_totals],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_conform_is_one_stage(spark, sf_small):
    plan = _plan(expenses.branch_cost_conform(spark, sf_small))
    assert "Exchange" not in plan


def test_file_status_is_one_aggregate(spark, sf_small):
    plan = _plan(policy_prep.batch_ingest_status(spark, sf_small))
    assert plan.count("Exchange") == 1 and plan.count("FileScan parquet") == 1


def test_unmatched_groups_join_once(spark, sf_small):
    plan = _plan(payscale.payscale_unmatched(spark, sf_small))
    assert plan.count("FileScan parquet") == 2 and "Union" not in plan


def test_report_input_windows_share_the_join_shuffle(spark, sf_small):
    plan = _plan(payscale.rm_report_input(spark, sf_small))
    assert plan.count("Exchange") == 5 and plan.count("FileScan parquet") == 2
