import datetime as dt

from comparison import assert_same_rows

from agency_metrics.plans import policy_load, policy_prep
from agency_metrics.sources.csv_io import round_trip


def test_csv_round_trip(spark, sf_mid):
    df = policy_prep.csv_round_trip(spark, sf_mid)
    assert df.dtypes == spark.read.parquet(f"{sf_mid}/policy_export.parquet").dtypes
    assert_same_rows(df, policy_prep.CSV_ROUND_TRIP_SQL, sf_mid)


def test_csv_keeps_awkward_text(spark, tmp_path):
    # Made-up values chosen to break naive CSV handling.
    vals = [None, "", " ", "  lead", "trail  ", "\ttab\t", "line\nbreak", "cr\r\nlf", 'say "hi"', "a,b", "naïve ✓",
            "x" * 5000, "\\", '\\"', '""', "\n"]
    ts = dt.datetime(2025, 1, 2, 3, 4, 5, 123456)
    df = spark.createDataFrame([(i, v, ts) for i, v in enumerate(vals)], "i int, v string, t timestamp")
    back = round_trip(spark, df, str(tmp_path / "csv"))
    got = sorted((r.i, r.v, r.t) for r in back.collect())
    assert got == [(i, v, ts) for i, v in enumerate(vals)]


def test_policy_load_matches_sql(spark, sf_mid):
    df = policy_load.policy_load(spark, sf_mid)
    assert df.schema == policy_load.POLICY_SCHEMA or [f.name for f in df.schema] == policy_load.POLICY_SCHEMA.fieldNames()
    assert_same_rows(df, policy_prep.POLICY_LOAD_SQL, sf_mid)


def test_policy_load_rerun_and_growth(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/policy_export.parquet")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    first = raw.where(raw.source_file.isin(files[: len(files) // 2]))
    table, rejected = str(tmp_path / "t"), str(tmp_path / "r")
    as_of = dt.date(2026, 1, 1)
    policy_load.load_policies(first, table, rejected, as_of)
    n_first = policy_load.read_policy_table(spark, table).count()
    policy_load.load_policies(first, table, rejected, as_of)
    assert policy_load.read_policy_table(spark, table).count() == n_first
    policy_load.load_policies(raw, table, rejected, as_of)
    full = policy_load.read_policy_table(spark, table)
    expected = policy_load.policy_rows(raw, as_of)[0]
    assert full.count() == expected.count()
    assert full.groupBy("source_file", "row_no").count().where("count > 1").count() == 0
    assert full.exceptAll(expected.select(*full.columns)).count() == 0
    bad = {r.source_file for r in policy_load.read_rejected(spark, rejected).collect()}
    assert bad == {r.source_file for r in policy_prep.ingest_status(policy_prep.normalize_missing(raw)).collect() if not r.ok}


def test_a_file_sent_again_is_in_one_table_only(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    from agency_metrics.plans import policy_load
    from agency_metrics.sources.tables import read_table

    raw = read_table(spark, sf_small, "policy_export")
    names = [r.source_file for r in policy_load.file_states(raw).where("n_bad = 0").orderBy("source_file").limit(2).collect()]
    good = raw.where(F.col("source_file").isin(names))
    spoil = lambda name: good.withColumn("payin_amount", F.when(F.col("source_file") == name, "pending").otherwise(F.col("payin_amount")))
    table, rejected = str(tmp_path / "policies"), str(tmp_path / "rejected")
    for name in names:
        policy_load.load_policies(spoil(name), table, rejected)
        assert {r.source_file for r in policy_load.read_rejected(spark, rejected).collect()} == {name}
        loaded = {r.source_file for r in policy_load.read_policy_table(spark, table).select("source_file").distinct().collect()}
        assert loaded == set(names) - {name}
