import contextlib
import io

from comparison import assert_same_rows

from pyspark.sql import functions as F

from agency_metrics.plans import rm_monthly, rollup_merge
from agency_metrics.sources.tables import read_table


def test_rollup_merge_equals_full_rollup(spark, sf_mid):
    assert_same_rows(rollup_merge.rollup_merge(spark, sf_mid), rm_monthly.TXN_MONTHLY_ROLLUP_SQL, sf_mid)


def test_rollup_merge_reapply_and_resume(spark, sf_small, tmp_path):
    table = rollup_merge.RollupTable(str(tmp_path / "r"))
    txn = read_table(spark, sf_small, "policy_transactions")
    months = rollup_merge.load_months(txn)
    rollup_merge.apply_batches(spark, table, txn, months[:3])
    first = rollup_merge.read_rollup(spark, table).collect()
    rollup_merge.apply_batch(spark, table, rollup_merge.loaded_in(txn, [months[1]]), months[1])
    assert sorted(map(tuple, rollup_merge.read_rollup(spark, table).collect()), key=str) == sorted(map(tuple, first), key=str)
    rollup_merge.apply_batches(spark, table, txn, months)
    assert rollup_merge.applied_batches(spark, table) == set(months)
    assert_same_rows(rollup_merge.read_rollup(spark, table), rm_monthly.TXN_MONTHLY_ROLLUP_SQL, sf_small)


def test_month_batch_is_pushed_down(spark, sf_small):
    txn = read_table(spark, sf_small, "policy_transactions")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        rollup_merge.loaded_in(txn, ["2025-12"]).explain("formatted")
    assert "GreaterThanOrEqual(loaded_at" in buf.getvalue() and "LessThan(loaded_at" in buf.getvalue()
    months = rollup_merge.load_months(txn)
    assert sum(rollup_merge.loaded_in(txn, [m]).count() for m in months) == txn.count()


def test_details_are_read_by_partition_and_labels_stay_apart(spark, sf_small, tmp_path):
    txn = read_table(spark, sf_small, "policy_transactions").where("biz_type = 'N' and start_date_a between '2025-05-01' and '2025-05-31'").limit(3)
    odd = [txn.withColumn("month_period", F.lit(label).cast("string")) for label in (None, "", "none", "A/B")]
    rows = odd[0].unionByName(odd[1]).unionByName(odd[2]).unionByName(odd[3])
    table = rollup_merge.RollupTable(str(tmp_path / "r"))
    rollup_merge.apply_batches(spark, table, rows, rollup_merge.load_months(rows))
    got = rollup_merge.read_rollup(spark, table).groupBy("month_period").count().collect()
    assert {r.month_period for r in got} == {None, "", "none", "A/B"} and len({r["count"] for r in got}) == 1
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        rollup_merge.touched_details(spark, table, ["2025-06"], ["2025-05"]).explain("formatted")
    assert "PartitionFilters: [" in buf.getvalue() and "PartitionFilters: []" not in buf.getvalue()


def test_pending_batches_are_merged_at_once(spark, sf_small, tmp_path, monkeypatch):
    writes = []
    monkeypatch.setattr(rollup_merge, "write_partitioned", lambda df, path, *a, f=rollup_merge.write_partitioned, **k: (writes.append(path), f(df, path, *a, **k)))
    table = rollup_merge.RollupTable(str(tmp_path / "r"))
    txn = read_table(spark, sf_small, "policy_transactions")
    rollup_merge.apply_batches(spark, table, txn, rollup_merge.load_months(txn))
    assert writes == [table.detail, table.rollup]
    assert_same_rows(rollup_merge.read_rollup(spark, table), rm_monthly.TXN_MONTHLY_ROLLUP_SQL, sf_small)
