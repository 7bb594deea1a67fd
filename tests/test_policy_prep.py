import datetime as dt
from decimal import Decimal

from comparison import assert_same_rows

from agency_metrics.plans import policy_prep as pp


def test_status(spark, sf_mid):
    df = pp.batch_ingest_status(spark, sf_mid)
    assert df.dtypes == [("source_file", "string"), ("ok", "boolean"), ("n_rows", "bigint"), ("n_bad", "bigint")]
    assert_same_rows(df, pp.BATCH_INGEST_STATUS_SQL, sf_mid)
    assert {r.ok for r in df.collect()} == {True, False}


def test_control_totals(spark, sf_mid):
    assert_same_rows(pp.control_totals(spark, sf_mid), pp.CONTROL_TOTALS_SQL, sf_mid)


def test_prep(spark, sf_mid):
    df = pp.policy_prep(spark, sf_mid)
    assert [c for c, _ in df.dtypes][-3:] == ["pk", "retention", "entry_date_db"]
    assert dict(df.dtypes)["retention"] == "decimal(19,2)"
    assert assert_same_rows(df, pp.POLICY_PREP_SQL, sf_mid) > 0


def test_clean(spark, sf_mid):
    assert_same_rows(pp.policy_clean(spark, sf_mid), pp.POLICY_CLEAN_SQL, sf_mid)


def test_pk_collisions(spark, sf_mid):
    assert_same_rows(pp.pk_collisions(spark, sf_mid), pp.PK_COLLISIONS_SQL, sf_mid)


def test_id_rules(spark):
    vals = ["100234.0", "12.50", "007", "1e3", "C-9", "NaN", None, "9007199254740993", " 1005878276 ", "1002345678.5",
            "-0.0", ".5", "3.0", "nan", "12d"]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    got = [r[0] for r in df.select(pp.normalize_id("x")).collect()]
    assert got == ["100234", "12.5", "7", "1000", "C-9", "", "", "9007199254740993", "1005878276", "1002345678.5",
                   "0", "0.5", "3", "", "12d"]


def _raw(spark, rows):
    schema = ("source_file string, row_no int, exported_at timestamp, c_no string, inst_no string, policy_no string, "
              "start_date string, expiry_date string, tp_expiry_date string, rm_code string, ref_pos_code string, "
              "d_branch string, segment string, biz_type string, nop string, gross_premium string, payin_amount string, "
              "payout_amount string, remarks string")
    return spark.createDataFrame(rows, schema)


def test_prep_and_clean_rules(spark):
    ts = dt.datetime(2025, 5, 1, 10, 0)
    rows = [
        ("a.xlsx", 2, ts, "12", "3.0", "P1", "2025-04-05", "4/5/2026", "blank", "DIRECT", "direct", "B", "s", "N", "1",
         "10", " 100 ", "30", None),
        ("a.xlsx", 3, ts, "1", "23", None, "not a date", "2025-04-05 00:00:00", "", "RM1", "DIRECT", "B", "s", "N", "-1",
         "N/A", "N/A", "nan", "x"),
        ("b.xlsx", 2, ts, "5", "1", "P2", "2025-04-05", None, None, "RM1", "0", "B", "s", "N", None, "1", "pending", "1", None),
    ]
    rows_n = pp.normalize_missing(_raw(spark, rows))
    status = {r.source_file: (r.ok, r.n_rows, r.n_bad) for r in pp.ingest_status(rows_n).collect()}
    assert status == {"a.xlsx": (True, 2, 0), "b.xlsx": (False, 1, 1)}
    prep = pp.prepare(pp.accepted_rows(rows_n), dt.date(2025, 6, 1)).orderBy("row_no").collect()
    assert len(prep) == 2
    a, b = prep
    assert (a.c_no, a.inst_no, a.pk, a.policy_no) == ("~12", "~3", "~123", "~P1")
    assert (a.start_date, a.expiry_date, a.tp_expiry_date) == ("~2025-04-05", "~2026-04-05", "")
    assert (a.payin_amount, a.retention, a.nop, a.entry_date_db) == (Decimal("100.00"), Decimal("70.00"), 0, "2025-06-01")
    assert (b.pk, b.policy_no, b.start_date, b.expiry_date, b.payin_amount, b.retention, b.nop) == (
        "~123", "", "", "~2025-04-05", None, None, 0)
    cleaned = pp.clean(pp.prepare(pp.accepted_rows(rows_n), dt.date(2025, 6, 1))).orderBy("row_no").collect()
    assert (cleaned[0].c_no, cleaned[0].pk, cleaned[0].tp_expiry_date, cleaned[0].rm_code, cleaned[0].ref_pos_code) == (
        "12", "123", None, "0", "direct")
    assert (cleaned[1].policy_no, cleaned[1].ref_pos_code) == ("", "0")
    typed = pp.typed_policies(pp.clean(pp.prepare(pp.accepted_rows(rows_n), dt.date(2025, 6, 1)))).orderBy("row_no").collect()
    assert typed[0].start_date == dt.date(2025, 4, 5) and typed[1].start_date is None
    assert typed[0].gross_premium == Decimal("10.00") and typed[1].gross_premium is None
    assert typed[0].entry_date_db == dt.date(2025, 6, 1)


def test_missing_tokens_are_a_parameter(spark):
    df = spark.createDataFrame([("a.xlsx", "N/A", "-")], "source_file string, x string, y string")
    default = pp.normalize_missing(df).first()
    custom = pp.normalize_missing(df, tokens=("-",)).first()
    assert (default.x, default.y) == (None, "-") and (custom.x, custom.y) == ("N/A", None)
