import datetime as dt
from decimal import Decimal

from comparison import assert_same_rows

from agency_metrics.plans import expenses


def test_conform(spark, sf_mid):
    df = expenses.branch_cost_conform(spark, sf_mid)
    assert df.columns == list(expenses.OUTPUT_COLUMNS) and len(df.columns) == 25
    assert_same_rows(df, expenses.BRANCH_COST_CONFORM_SQL, sf_mid)


def test_total_mismatch(spark, sf_mid):
    assert_same_rows(expenses.expense_total_mismatch(spark, sf_mid), expenses.EXPENSE_TOTAL_MISMATCH_SQL, sf_mid)


def test_unmapped(spark, sf_mid):
    assert [r[0] for r in expenses.expense_unmapped_headers(spark, sf_mid).collect()] == ["source_file", "remarks"]


def test_header_spelling():
    assert expenses.snake_header("Diwali Expenses (Festival Expenses)") == "diwali_expenses_festival_expenses"
    assert expenses.snake_header("Printing & Stationery Exp.") == "printing_stationery_exp"
    assert len(expenses.table_header_map()) == 26


def test_conform_rules(spark):
    rows = [
        ("  North ", "nan", "3.9", "Jun-25", "12.5", "1,200"),
        (None, "x", "-3.9", " jul-2025 ", None, "4,832"),
        ("a", "b", "five", "June 2025", "-", "7"),
        ("a", "b", "12.0", "2025-06-15 00:00:00", "NIL", "7"),
        ("a", "b", None, "June-25", "nan", "7"),
        ("a", "b", "1", "2025-06", "3", "7"),
        ("a", "b", "1", "6/15/2025", "3", "7"),
        ("a", "b", "1", "nan", "3", "7"),
    ]
    raw = spark.createDataFrame(rows, "RegionName string, `Branch manager` string, `No. of Employees` string, Month string, Rent string, Total string")
    got = expenses.conform(raw).collect()
    assert got[0].region_name == "North" and got[0].branch_manager == "" and got[1].region_name == ""
    assert [r.no_of_emp for r in got[:4]] == [3, -3, 0, 12]
    assert [r.month_period for r in got] == [dt.date(2025, 6, 1), dt.date(2025, 7, 1), dt.date(2025, 6, 1),
                                              dt.date(2025, 6, 15), None, None, dt.date(2025, 6, 15), None]
    assert [r.rent for r in got[:5]] == [Decimal("12.50"), 0, 0, 0, 0]
    assert got[0].total_exp == 0 and got[2].total_exp == Decimal("7.00")
    assert got[0].actual_branch == "" and got[0].water_charges == 0


def test_latest_submission(spark, sf_mid):
    df = expenses.branch_expense_latest(spark, sf_mid)
    assert df.columns == ["source_file", *expenses.OUTPUT_COLUMNS]
    assert_same_rows(df, expenses.BRANCH_EXPENSE_LATEST_SQL, sf_mid)
    dated = df.where("month_period is not null")
    assert dated.count() == dated.select("actual_branch", "month_period").distinct().count()


def test_latest_submission_rules(spark):
    rows = [("s_2025_01.xlsx", "A", "Jan-25", "10"), ("s_2025_02.xlsx", "A", "January 2025", "12"),
            ("s_2025_02.xlsx", "A", "junk", "1"), ("s_2025_03.xlsx", "A", "junk", "2"), ("s_2025_02.xlsx", "B", "Jan-25", "5")]
    raw = spark.createDataFrame(rows, "source_file string, branch_name string, month string, total string")
    got = sorted((r.source_file, r.actual_branch, str(r.month_period), int(r.total_exp)) for r in expenses.latest_submissions(raw).collect())
    assert got == [("s_2025_02.xlsx", "A", "2025-01-01", 12), ("s_2025_02.xlsx", "A", "None", 1),
                   ("s_2025_02.xlsx", "B", "2025-01-01", 5), ("s_2025_03.xlsx", "A", "None", 2)]


def test_rows_without_a_branch_name_are_not_resubmissions(spark):
    df = spark.createDataFrame([("s1", None, "Jan-25", "10"), ("s2", "nan", "Jan-25", "12")], "source_file string, branch_name string, month string, total string")
    assert expenses.latest_submissions(df).count() == 2
    assert expenses.unmapped_headers(spark.createDataFrame([(1, 2, 3)], "Month int, month_x int, Rent int"), stored=True) == ["Month", "month_x", "Rent"]
