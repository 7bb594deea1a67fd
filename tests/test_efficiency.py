import datetime as dt
from decimal import Decimal

from comparison import assert_same_rows

from pyspark.sql import functions as F

from agency_metrics.plans import efficiency, payscale


def test_report_input(spark, sf_mid):
    assert assert_same_rows(payscale.rm_report_input(spark, sf_mid), payscale.RM_REPORT_INPUT_SQL, sf_mid) > 0


def test_modal_attributes(spark, sf_mid):
    df = efficiency.rm_modal_attributes(spark, sf_mid)
    assert df.columns == ["d_region", "d_branch", "rm_code", "rm_name", "emp_id"]
    assert_same_rows(df, efficiency.RM_MODAL_ATTRIBUTES_SQL, sf_mid)


def test_consolidate(spark, sf_mid):
    assert_same_rows(efficiency.rm_month_consolidate(spark, sf_mid), efficiency.RM_MONTH_CONSOLIDATE_SQL, sf_mid)


def test_report(spark, sf_mid):
    df = efficiency.rm_efficiency_report(spark, sf_mid)
    assert len(df.columns) == 23
    assert_same_rows(df, efficiency.RM_EFFICIENCY_REPORT_SQL, sf_mid)


def test_band_counts(spark, sf_mid):
    assert_same_rows(efficiency.efficiency_band_counts(spark, sf_mid), efficiency.EFFICIENCY_BAND_COUNTS_SQL, sf_mid)


def test_unpivot(spark, sf_mid):
    assert_same_rows(efficiency.unpivot_report_metrics(spark, sf_mid), efficiency.UNPIVOT_METRICS_SQL, sf_mid)


def _rows(spark, rows):
    schema = ("emp_id string, rm_code string, rm_name string, d_branch string, d_region string, month_period string, "
              "`Active POS` bigint, NOP bigint, `Gross Premium` decimal(28,2), Payin decimal(28,2), Payout decimal(28,2), "
              "Retention decimal(28,2), Overall_Salary decimal(28,2)")
    return spark.createDataFrame(rows, schema)


def test_modal_ties_and_unknown(spark):
    z = Decimal(0)
    rows = [
        ("b", "R1", None, None, None, "Apr-25", 1, 1, z, z, z, z, z),
        ("a", "R1", None, None, None, "Apr-25", 1, 1, z, z, z, z, z),
        (None, "R1", None, None, None, "Apr-25", 1, 1, z, z, z, z, z),
        (None, None, "x", None, None, "Apr-25", 1, 1, z, z, z, z, z),
    ]
    got = efficiency.modal_attributes(_rows(spark, rows)).collect()
    assert len(got) == 1
    assert (got[0].emp_id, got[0].rm_name, got[0].d_region) == ("a", "Unknown", "Unknown")


def test_gap_month_is_a_decline_and_bands(spark):
    d = Decimal
    rows = [
        ("E1", "R1", "A", "B", "G", "Apr-25", 10, 1, d(1), d(1), d(0), d("125"), d("1000")),
        ("E1", "R1", "A", "B", "G", "Jun-25", 5, 1, d(1), d(1), d(0), d("500"), d("0")),
        ("E2", "R2", "C", "B", "G", "May-25", 1, 1, d(1), d(1), d(0), d("1990"), d("1000")),
    ]
    rep = {(r.rm_code, r.month_period): r for r in efficiency.efficiency_report_of(efficiency.consolidate(_rows(spark, rows))).collect()}
    assert len(rep) == 6
    assert rep[("R1", "May-25")].active_pos == 0 and rep[("R1", "May-25")].active_pos_declined
    assert not rep[("R1", "Jun-25")].active_pos_declined
    assert not rep[("R1", "Apr-25")].active_pos_declined
    assert rep[("R1", "Apr-25")].month_start == dt.date(2025, 4, 1)
    assert (rep[("R1", "Apr-25")].efficiency, rep[("R1", "Apr-25")].band) == (0.12, "average")
    assert (rep[("R1", "Jun-25")].efficiency, rep[("R1", "Jun-25")].band) == (0.0, "poor")
    assert (rep[("R2", "May-25")].efficiency, rep[("R2", "May-25")].band) == (1.99, "average")


def test_wide_report_matches_long(spark, sf_mid):
    wide = efficiency.rm_efficiency_wide(spark, sf_mid)
    long = efficiency.rm_efficiency_report(spark, sf_mid)
    months = efficiency.report_months(long)
    assert wide.columns[:5] == ["d_region", "d_branch", "rm_code", "rm_name", "emp_id"]
    assert wide.columns[5] == f"Active POS - {months[0]}" and wide.columns[-1] == f"Efficiency - {months[-1]}"
    assert len(wide.columns) == 5 + 8 * len(months)
    assert wide.count() == long.select("rm_code").distinct().count()
    payin_wide = wide.select(sum(F.col(f"`Payin - {m}`") for m in months).alias("t")).groupBy().sum("t").first()[0]
    payin_long = long.groupBy().sum("payin").first()[0]
    assert payin_wide == payin_long


def test_any_number_of_month_labels(spark):
    # Labels made up for this test, most of them no months.
    rows = spark.range(60_000).selectExpr(
        "'North' as d_region", "'B' as d_branch", "concat('R', id % 3) as rm_code", "'N' as rm_name", "'E' as emp_id", "concat('label ', id) as month_period",
        *[f"cast(1 as {t}) as {c}" for _, c, t in efficiency.METRICS])
    dense = efficiency.densify_months(rows)
    assert dense.count() == 180_000
    assert dense.where("nop = 1").count() == 60_000
