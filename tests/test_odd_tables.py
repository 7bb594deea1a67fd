"""Jobs over the odd tables (NULLs, repeated rows, repeated keys) equal their DuckDB SQL."""

import os

import pytest
from comparison import assert_same_rows

from agency_metrics.plans import branch_split, efficiency, expenses, payscale, policy_prep, profiles, ranking, rm_monthly

CASES = [
    (rm_monthly.txn_monthly_rollup, rm_monthly.TXN_MONTHLY_ROLLUP_SQL),
    (profiles.pincode_check, profiles.PINCODE_CHECK_SQL),
    (profiles.month_domain, profiles.MONTH_DOMAIN_SQL),
    (payscale.rm_payscale, payscale.RM_PAYSCALE_SQL),
    (efficiency.rm_efficiency_report, efficiency.RM_EFFICIENCY_REPORT_SQL),
    (ranking.branch_weighted_ranking, ranking.BRANCH_WEIGHTED_RANKING_SQL),
    (branch_split.branch_split, branch_split.BRANCH_SPLIT_SQL),
    (expenses.branch_cost_conform, expenses.BRANCH_COST_CONFORM_SQL),
    (policy_prep.policy_clean, policy_prep.POLICY_CLEAN_SQL),
    (policy_prep.pk_collisions, policy_prep.PK_COLLISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, data_root, job, sql):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no odd tables")
    assert_same_rows(job(spark, tables), sql, tables)
