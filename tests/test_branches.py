import pytest
from comparison import assert_same_rows

from agency_metrics.operators.validation import InputError
from agency_metrics.plans import branch_split, ranking


def test_ranking(spark, sf_mid):
    df = ranking.branch_weighted_ranking(spark, sf_mid)
    assert df.columns == ["measure", "d_branch", "actual_HEALTH", "actual_LIFE", "actual_MOTOR", "actual_SME",
                          "weighted_HEALTH", "weighted_LIFE", "weighted_MOTOR", "weighted_SME", "Total", "Rank"]
    types = dict(df.dtypes)
    assert types["actual_SME"] == "decimal(29,2)" and types["Total"] == "decimal(38,2)" and types["Rank"] == "int"
    assert_same_rows(df, ranking.BRANCH_WEIGHTED_RANKING_SQL, sf_mid)


def test_ranking_rules(spark):
    rows = [("A", "Health", 100), ("B", "MOTOR", 400), ("C", "Travel", 999), (None, "HEALTH", 5), ("D", "motor ", 7)]
    df = spark.createDataFrame(rows, "d_branch string, segment string, gross_premium int").selectExpr(
        "d_branch", "segment", "cast(gross_premium as decimal(18,2)) as gross_premium",
        "cast(gross_premium as decimal(18,2)) as payin_amount", "cast(null as decimal(18,2)) as payout_amount")
    got = {(r.measure, r.d_branch): r for r in ranking.weighted_ranking(ranking.branch_measures(df)).collect()}
    assert [got[("Prem", b)].Rank for b in "ABCD"] == [1, 2, 3, 4]
    assert [int(got[("Prem", b)].Total) for b in "ABCD"] == [400, 400, 0, 0]
    assert int(got[("Ret", "A")].actual_HEALTH) == 0


def _txn(spark, rows):
    return spark.createDataFrame(rows, "d_branch string, segment string, gross_premium decimal(18,2), "
                                       "payin_amount decimal(18,2), payout_amount decimal(18,2)")


def test_ranking_rejects_branchless_input(spark):
    for rows in ([(None, "HEALTH", None, None, None)], [("A", None, None, None, None)], []):
        with pytest.raises(InputError):
            ranking.weighted_ranking(ranking.branch_measures(_txn(spark, rows))).collect()


def test_run_ranking_writes_one_output_per_measure(spark, sf_small, tmp_path):
    out = tmp_path / "ranking"
    back = ranking.run_branch_ranking(spark, f"{sf_small}/policy_transactions.parquet", str(out))
    assert sorted(p.name for p in out.iterdir() if p.name.startswith("measure=")) == [
        "measure=PII", "measure=PO", "measure=Prem", "measure=Ret"]
    assert back.count() == ranking.branch_weighted_ranking(spark, sf_small).count()


def test_manifest(spark, sf_mid):
    assert_same_rows(branch_split.branch_manifest(spark, sf_mid), branch_split.BRANCH_MANIFEST_SQL, sf_mid)


def test_split_round_trip(spark, sf_mid):
    df = branch_split.branch_split(spark, sf_mid)
    assert df.columns[0] == "d_branch" and len(df.columns) == 10
    assert_same_rows(df, branch_split.BRANCH_SPLIT_SQL, sf_mid)


def test_split_keeps_lookalike_and_null_branches(spark, tmp_path):
    rows = [("A B", "x"), ("A/B", "y"), (None, "z"), ("A B ", "w"), ("a=b%", "v")]
    df = spark.createDataFrame(rows, "d_branch string, lob string")
    back = branch_split.split_by_branch(spark, df, str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    assert len([p for p in (tmp_path / "out" / "branches").iterdir() if p.name.startswith("d_branch_folder=")]) == 5


def test_split_keeps_branches_apart_and_leaves_nothing_old(spark, tmp_path):
    from agency_metrics.plans.branch_split import split_by_branch

    out = str(tmp_path / "split")
    rows = [("", 1), (None, 2), ("A B", 3), ("A/B", 4), ("none", 5)]
    report = spark.createDataFrame(rows, "d_branch string, target int")
    assert set(map(tuple, split_by_branch(spark, report, out).collect())) == set(rows)
    assert "d_branch" in spark.read.parquet(*[str(next((tmp_path / "split" / "branches").glob("*=none")))]).columns
    assert [tuple(r) for r in split_by_branch(spark, report.where("target = 3"), out).collect()] == [("A B", 3)]
