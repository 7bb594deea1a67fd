from decimal import Decimal

from comparison import assert_same_rows

from agency_metrics.plans import payscale


def test_salary_rollup(spark, sf_mid):
    assert assert_same_rows(payscale.salary_rollup(spark, sf_mid), payscale.SALARY_ROLLUP_SQL, sf_mid) > 0


def test_rm_payscale(spark, sf_mid):
    df = payscale.rm_payscale(spark, sf_mid)
    assert df.columns == ["Branch", "Employee_Code", "RM_code", "Employee_Name", "month_period", "Total_salary",
                          "rm_name", "Active_POS", "NOP", "gp", "Payin", "Payout", "Retentions"]
    assert assert_same_rows(df, payscale.RM_PAYSCALE_SQL, sf_mid) > 0


def test_unmatched(spark, sf_mid):
    assert assert_same_rows(payscale.payscale_unmatched(spark, sf_mid), payscale.PAYSCALE_UNMATCHED_SQL, sf_mid) > 0


def test_fanout(spark, sf_mid):
    assert_same_rows(payscale.payscale_fanout(spark, sf_mid), payscale.PAYSCALE_FANOUT_SQL, sf_mid)


def test_fanout_keeps_each_amount_once(spark):
    salary = spark.createDataFrame(
        [("B1", "E1", "RM1", "Ann", "May-25", Decimal("1000")), (None, None, "RM9", "Bo", "May-25", Decimal("5"))],
        "Cost_Centre string, Employee_Code string, RM_code string, Employee_Name string, month_period string, Total_salary decimal(28,2)",
    )
    sales = spark.createDataFrame(
        [(b, "E1", "RM1", "Ann", "May-25", "R1", 1, 1, Decimal("1"), Decimal("10"), Decimal("2"), Decimal("8")) for b in ("B1", "B2")]
        + [("B3", None, "0", "DIRECT", "May-25", "R1", 1, 1, Decimal("1"), Decimal("4"), Decimal("1"), Decimal("3"))],
        "d_branch string, emp_id string, rm_code string, rm_name string, month_period string, d_region string, "
        "Active_POS bigint, NOP bigint, gp decimal(28,2), Payin decimal(28,2), Payout decimal(28,2), Retentions decimal(29,2)",
    )
    joined = payscale.payscale(salary, sales.drop("d_region")).collect()
    assert len(joined) == 4
    assert sum(r.Total_salary for r in joined if r.Employee_Code == "E1") == Decimal("2000")
    rows = payscale.report_input(salary, sales).collect()
    assert len(rows) == 4
    assert sum(r.Overall_Salary or 0 for r in rows) == Decimal("1005")
    assert sum(r.Retention or 0 for r in rows) == Decimal("19")
