import datetime as dt
from decimal import Decimal

from comparison import assert_same_rows

from agency_metrics.plans import rm_monthly


def test_rollup_matches_sql(spark, sf_mid):
    df = rm_monthly.txn_monthly_rollup(spark, sf_mid)
    assert df.columns == ["d_branch", "rm_code", "rm_name", "month_period", "active_pos", "nop", "gp", "pii", "po", "ret"]
    assert dict(df.dtypes)["ret"] == "decimal(29,2)"
    assert assert_same_rows(df, rm_monthly.TXN_MONTHLY_ROLLUP_SQL, sf_mid) > 0


def test_pivot_matches_sql(spark, sf_mid):
    df = rm_monthly.rm_monthly_pivot(spark, sf_mid)
    assert len(df.columns) == 45
    assert df.columns[3] == "ActivePOS_Apr-25" and df.columns[-1] == "RET_Oct-25"
    assert_same_rows(df, rm_monthly.RM_MONTHLY_PIVOT_SQL, sf_mid)


def test_rollup_rules_on_hand_made_rows(spark):
    schema = (
        "d_branch string, rm_code string, rm_name string, month_period string, ref_pos_code string, nop int, "
        "gross_premium decimal(18,2), payin_amount decimal(18,2), payout_amount decimal(18,2), biz_type string, start_date_a date"
    )
    d = dt.date(2025, 5, 3)
    rows = [
        ("A", "RM1", "X", "May-25", "0", 1, Decimal("10"), Decimal("100"), Decimal("30"), "N", d),
        ("A", "RM1", "X", "May-25", "0", None, Decimal("5"), Decimal("50"), None, "R", d),
        ("A", "RM1", "X", "May-25", None, 0, None, None, None, "N", d),
        ("A", "RM1", "X", "May-25", "P9", 2, Decimal("1"), Decimal("1"), Decimal("1"), "n", d),  # lower case: dropped
        ("A", "RM1", "X", "May-25", "P9", 2, Decimal("1"), Decimal("1"), Decimal("1"), "R ", d),  # trailing space: dropped
        ("A", "RM1", "X", "May-25", "P9", 2, Decimal("1"), Decimal("1"), Decimal("1"), None, d),
        ("A", "RM1", "X", "May-25", "P9", 2, Decimal("1"), Decimal("1"), Decimal("1"), "N", dt.date(2025, 3, 31)),
        (None, None, None, None, "P1", 1, Decimal("2"), None, None, "N", dt.date(2025, 10, 31)),
    ]
    out = {r["d_branch"]: r for r in rm_monthly.monthly_rm_rollup(spark.createDataFrame(rows, schema)).collect()}
    a = out["A"]
    assert (a.active_pos, a.nop, a.gp, a.pii, a.po, a.ret) == (1, 2, Decimal("15.00"), Decimal("150.00"), Decimal("30.00"), Decimal("120.00"))
    n = out[None]
    assert (n.active_pos, n.nop, n.gp, n.pii, n.po, n.ret) == (1, 1, Decimal("2.00"), None, None, None)


def test_approx_within_bound(spark, sf_mid):
    exact = {tuple(r[:4]): r.active_pos for r in rm_monthly.txn_monthly_rollup(spark, sf_mid).collect()}
    est = {tuple(r[:4]): r.active_pos_est for r in rm_monthly.active_pos_approx(spark, sf_mid).collect()}
    assert exact.keys() == est.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= max(1, 0.05 * v), (k, v, est[k])


def test_retention_gaps(spark, sf_mid):
    df = rm_monthly.retention_gaps(spark, sf_mid)
    assert assert_same_rows(df, rm_monthly.RETENTION_GAPS_SQL, sf_mid) > 0


def test_retention_gap_rule(spark):
    schema = ("d_branch string, rm_code string, rm_name string, month_period string, ref_pos_code string, nop int, "
              "gross_premium decimal(18,2), payin_amount decimal(18,2), payout_amount decimal(18,2), biz_type string, "
              "start_date_a date")
    d = dt.date(2025, 5, 1)
    rows = [("A", "R", "X", "May-25", None, None, None, Decimal(100), Decimal(30), "N", d),
            ("A", "R", "X", "May-25", None, None, None, Decimal(50), None, "N", d),
            ("B", "R", "X", "May-25", None, None, None, Decimal(10), Decimal(5), "N", d)]
    got = rm_monthly.retention_gaps_of(spark.createDataFrame(rows, schema)).collect()
    assert [(r.d_branch, r.ret_of_sums, r.sum_of_row_ret, r.difference) for r in got] == [
        ("A", Decimal("120.00"), Decimal("70.00"), Decimal("50.00"))]
