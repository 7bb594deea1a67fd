"""Small named rules and operators on hand-made rows."""

import pytest

from agency_metrics.functions import composite_key, recode_direct, safe_branch_name, strip_load_marker
from agency_metrics.functions.numbers import reset_policy_count
from agency_metrics.operators.aggregates import dedupe_keys, duplicate_keys
from agency_metrics.operators.filters import filter_branch
from agency_metrics.operators.validation import InputError, require_columns, require_data


def test_key_and_marker_rules(spark):
    df = spark.createDataFrame([("12", "3.0"), ("1", "23"), (None, None)], "c string, i string")
    assert [r[0] for r in df.select(composite_key("c", "i")).collect()] == ["123", "123", ""]
    assert [r[0] for r in df.select(composite_key("c", "i", "-")).collect()] == ["12-3", "1-23", "-"]
    m = spark.createDataFrame([("~a~b",), (None,)], "x string")
    assert [r[0] for r in m.select(strip_load_marker("x")).collect()] == ["ab", None]


def test_code_rules(spark):
    df = spark.createDataFrame([("DIRECT",), ("direct",), ("DIRECT1",), (None,)], "x string")
    assert [r[0] for r in df.select(recode_direct("x")).collect()] == ["0", "direct", "DIRECT1", None]
    b = spark.createDataFrame([("A B",), ("A/B",), ("A\\B",), (None,)], "x string")
    assert [r[0] for r in b.select(safe_branch_name("x")).collect()] == ["A_B", "A_B", "A_B", None]
    n = spark.createDataFrame([(1,), (0,), (-1,), (None,)], "x int")
    assert [r[0] for r in n.select(reset_policy_count("x")).collect()] == [0, 0, 0, None]


def test_branch_filter_and_keys(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), (None, 2), ("B", 3)], "d_branch string, v int")
    assert filter_branch(df, "A").count() == 2 and filter_branch(df, None).count() == 1
    assert [tuple(r) for r in duplicate_keys(df, ["d_branch"]).collect()] == [("A", 2)]
    assert dedupe_keys(df, ["d_branch"]).count() == 3


def test_input_checks(spark):
    df = spark.createDataFrame([(None, "x")], "d_branch string, segment string")
    with pytest.raises(InputError, match="lob"):
        require_columns(df, ["d_branch", "lob"])
    with pytest.raises(InputError, match="d_branch"):
        require_data(df, ["d_branch", "segment"])
    with pytest.raises(InputError, match="empty"):
        require_data(df.limit(0), ["segment"])
    assert require_data(df, ["segment"])["segment"] == 1


def test_null_keys_never_match_and_all_rows_stay(spark):
    from agency_metrics.operators.joins import full_join_nulls_apart

    left = spark.createDataFrame([("E1", "m1", 1), (None, "m1", 2), ("E2", None, 3), (None, "m1", 4)], "lk string, lm string, lv int")
    right = spark.createDataFrame([("E1", "m1", 10), (None, "m1", 2), ("E1", "m1", 11)], "rk string, rm string, rv int")
    rows = full_join_nulls_apart(left, right, ["lk", "lm"], ["rk", "rm"]).collect()
    pairs = sorted(((r.lv, r.rv) for r in rows), key=str)
    assert pairs == sorted([(1, 10), (1, 11), (2, None), (3, None), (4, None), (None, 2)], key=str)
    assert set(rows[0].asDict()) == {"lk", "lm", "lv", "rk", "rm", "rv"}


def test_ids_in_exponent_form_stay_exact(spark):
    from agency_metrics.functions.text import normalize_id

    ids = {"1e3": "1000", "1.25E1": "12.5", "1e-20": "0." + "0" * 19 + "1", "1e25": "1" + "0" * 25, "-0e5": "0", "12.5e-1": "1.25",
           "NAN": "NAN", "nan": "", " 007 ": "7", "1e99999": "1e99999", "+.5e1": "5"}
    df = spark.createDataFrame([(k,) for k in ids], "c string")
    assert {r.c: r.n for r in df.select("c", normalize_id("c").alias("n")).collect()} == ids


def test_month_labels_end_where_the_text_ends(spark):
    from agency_metrics.functions.dates import month_label_start

    df = spark.createDataFrame([("Apr-25",), ("Apr-25\n",)], "m string")
    assert [str(r[0]) for r in df.select(month_label_start("m")).collect()] == ["2025-04-01", "None"]
