"""Premium forecasts and published reports equal their SQL; later loads and failed runs change nothing."""

import datetime as dt

import pytest
from comparison import assert_same_rows
from pyspark.sql import functions as F

from agency_metrics import cli
from agency_metrics.plans import forecast, report_run
from agency_metrics.sources.tables import read_table


def test_month_forecast(spark, sf_mid):
    assert assert_same_rows(forecast.month_forecast(spark, sf_mid).withColumn("forecast_premium", F.round("forecast_premium", 4)),
                            f"SELECT * REPLACE (round(forecast_premium, 4) AS forecast_premium) FROM ({forecast.MONTH_FORECAST_SQL})", sf_mid) > 5


def test_forecast_grows_recent_months_as_earlier_ones_grew(spark):
    day = dt.datetime.fromisoformat
    rows = [(1, "2025-01-05", "2025-01-06", 100), (2, "2025-01-07", "2025-02-03", 50), (3, "2025-01-09", "2025-03-03", 30),
            (4, "2025-02-05", "2025-02-06", 200), (5, "2025-02-07", "2025-03-03", 100), (6, "2025-03-05", "2025-02-20", 10),
            (6, "2025-03-05", "2025-02-20", 10), (7, "2025-03-06", "2025-04-02", 999), (8, "2025-04-01", "2025-04-02", 5)]
    txn = spark.createDataFrame([(i, day(s).date(), day(at), p) for i, s, at, p in rows],
                                "txn_id bigint, start_date_a date, loaded_at timestamp, gross_premium int")
    got = {r.month_start.month: (r.age, int(r.loaded_premium), round(r.forecast_premium, 6), int(r.actual_premium))
           for r in forecast.forecast(txn, dt.date(2025, 3, 31)).collect()}
    # From age 0 to 1 premium grew from 300 to 450, from age 1 to 2 from 150 to 180.
    assert got == {1: (2, 180, 180.0, 180), 2: (1, 300, 360.0, 300), 3: (0, 10, 18.0, 1009)}


def test_loads_after_the_closing_month_change_no_forecast(spark, sf_small):
    txn, closing = read_table(spark, sf_small, "policy_transactions"), dt.date(2025, 6, 1)
    columns = ["month_start", "age", "loaded_premium", F.round("forecast_premium", 4)]
    late = txn.where("loaded_at >= '2025-07-01'").withColumn("gross_premium", F.lit(7).cast("decimal(18,2)"))
    changed = txn.where("loaded_at < '2025-07-01'").unionByName(late)
    assert sorted(forecast.forecast(txn, closing).select(*columns).collect()) == sorted(forecast.forecast(changed, closing).select(*columns).collect())


def test_report_run(spark, sf_mid):
    assert assert_same_rows(report_run.report_run(spark, sf_mid), report_run.REPORT_RUN_SQL, sf_mid) == 7


def test_reports_are_published_together_or_not_at_all(spark, sf_small, tmp_path, monkeypatch):
    out = str(tmp_path / "reports")
    assert report_run.published_run(spark, out) is None
    assert cli.main(["report-run", "--tables", sf_small, "--output", out]) == 0
    first = report_run.published_run(spark, out)
    assert spark.read.parquet(f"{first}/achievement_by_branch/branches").count() == read_table(spark, first, "branch_achievement").count()

    tables = report_run.current_tables(spark, sf_small)
    whole = report_run.reports(tables)
    broken = whole | {"branch_profit": whole["branch_profit"].withColumn("profit", F.raise_error(F.lit("made up for the test")))}
    with monkeypatch.context() as patch:
        patch.setattr(report_run, "reports", lambda _: broken)
        with pytest.raises(Exception, match="made up for the test"):
            report_run.publish_reports(spark, tables, out)
    assert report_run.published_run(spark, out) == first

    again = report_run.publish_reports(spark, tables, out)
    assert report_run.published_run(spark, out) == again != first
    for name in (*report_run.SHOWN_PREMIUM, report_run.RECONCILIATION):
        old, new = (read_table(spark, folder, name) for folder in (first, again))
        assert old.exceptAll(new).count() == new.exceptAll(old).count() == 0, name


def test_reports_read_the_tables_as_they_were_at_the_start(spark, sf_small, tmp_path):
    txn = read_table(spark, sf_small, "policy_transactions")
    path = str(tmp_path / "policy_transactions.parquet")
    txn.write.parquet(path)
    for name in report_run.TABLES[1:]:
        read_table(spark, sf_small, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    tables = report_run.current_tables(spark, str(tmp_path))
    txn.withColumn("txn_id", -F.col("txn_id") - 1).write.mode("append").parquet(path)
    folder = report_run.publish_reports(spark, tables, str(tmp_path / "out"))
    want = report_run.report_run(spark, sf_small)
    assert sorted(read_table(spark, folder, report_run.RECONCILIATION).collect()) == sorted(want.collect())
