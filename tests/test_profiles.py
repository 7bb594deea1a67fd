from comparison import assert_same_rows

from agency_metrics.plans import profiles


def test_table_profile(spark, sf_mid):
    df = profiles.table_profile(spark, sf_mid)
    assert df.dtypes == [("n_rows", "bigint"), ("n_columns", "int"), ("n_branches", "bigint")]
    assert_same_rows(df, profiles.TABLE_PROFILE_SQL, sf_mid)


def test_duplicate_loads(spark, sf_mid):
    assert assert_same_rows(profiles.duplicate_loads(spark, sf_mid), profiles.DUPLICATE_LOADS_SQL, sf_mid) > 0


def test_dedupe(spark, sf_mid):
    assert_same_rows(profiles.dedupe_transactions(spark, sf_mid), profiles.DEDUPE_TRANSACTIONS_SQL, sf_mid)


def test_pincode_check(spark, sf_mid):
    assert_same_rows(profiles.pincode_check(spark, sf_mid), profiles.PINCODE_CHECK_SQL, sf_mid)


def test_pincode_rollup(spark, sf_mid):
    assert_same_rows(profiles.pincode_rollup(spark, sf_mid), profiles.PINCODE_ROLLUP_SQL, sf_mid)


def test_month_domain(spark, sf_mid):
    assert_same_rows(profiles.month_domain(spark, sf_mid), profiles.MONTH_DOMAIN_SQL, sf_mid)


def test_pincode_rules(spark):
    vals = ["110001", "011001", "11000", "1100011", " 110001", "110001\n", "11000a", "١١٠٠٠١", None]
    df = spark.createDataFrame([(v, None, None, None) for v in vals], "pincode string, segment string, nop int, gross_premium decimal(18,2)")
    got = {r.pincode: r.valid for r in profiles.pincode_counts(df).collect()}
    assert got == {"110001": True, "011001": False, "11000": False, "1100011": False, " 110001": False,
                   "110001\n": False, "11000a": False, "١١٠٠٠١": False, None: False}
    rollup, left_out = profiles.pincode_segment_rollup(df)
    assert rollup.count() == 1 and left_out.first().n_left_out == 8


def test_dedupe_is_hash_based_and_one_row_per_id(spark, sf_mid):
    df = profiles.dedupe_transactions(spark, sf_mid)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert df.count() == df.select("txn_id").distinct().count()


def test_pincode_rollup_segment_rule(spark):
    from pyspark.sql import functions as F

    rows = [("Life", "110001", 1, "N"), ("LIFE", "110001", 1, "R"), ("Motor", "110001", 1, "R"), (None, "110001", 1, "R")]
    df = spark.createDataFrame(rows, "segment string, pincode string, nop int, biz_type string").withColumn(
        "gross_premium", F.lit(1).cast("decimal(18,2)"))
    rollup, _ = profiles.pincode_segment_rollup(df, {"LIFE": F.col("biz_type") == "N"})
    got = {(r.segment, r.nop) for r in rollup.collect()}
    assert got == {("LIFE", 1), ("MOTOR", 1), (None, 1)}
