"""Copies for outsiders hide persons and policies and still join and add up."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from agency_metrics import cli
from agency_metrics.functions.pseudonyms import KEPT_TEXTS, with_pseudonyms
from agency_metrics.plans import sharing
from agency_metrics.sources.tables import read_table

SECRET = b"made up for this test, not a real secret"
OTHER = SECRET[::-1]


def test_pseudonyms_are_keyed_hashes(spark):
    texts = ["E100", "e100", "E100 ", "é", None, "", "0", "DIRECT", "direct"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "code string, `a.b` int")
    for secret in (SECRET, SECRET * 3):
        got = with_pseudonyms(rows, {"code": "employee"}, secret)
        assert got.columns == rows.columns
        want = [t if t is None or t in KEPT_TEXTS else "p" + hmac.new(secret, f"employee:{t}".encode(), hashlib.sha256).hexdigest()[:32] for t in texts]
        assert [r.code for r in got.collect()] == want


def test_short_secrets_are_refused(spark):
    with pytest.raises(ValueError):
        with_pseudonyms(spark.range(1), {}, b"short")


def test_copy_joins_and_adds_up(spark, sf_small, tmp_path):
    secret_file, out = tmp_path / "secret", str(tmp_path / "copy")
    secret_file.write_bytes(SECRET)
    assert cli.main(["shareable-copy", "--tables", sf_small, "--output", out, "--secret-file", str(secret_file)]) == 0
    for table, kinds in sharing.SHARED_TABLES.items():
        before, after = read_table(spark, sf_small, table), read_table(spark, out, table)
        assert after.schema == before.schema
        open_columns = [c for c in before.columns if c not in kinds]
        assert before.select(open_columns).exceptAll(after.select(open_columns)).count() == 0
        for column in kinds:
            sizes = lambda t: sorted(r[0] for r in t.groupBy(column).count().select("count").collect())
            assert sizes(before) == sizes(after)
            hidden = ~F.col(column).isin(*KEPT_TEXTS)
            assert after.where(hidden).join(before.where(hidden), column, "left_semi").count() == 0

    def joined(folder: str) -> list:
        txn = read_table(spark, folder, "policy_transactions")
        paid = read_table(spark, folder, "payroll").withColumnRenamed("RM_code", "paid_code")
        return txn.join(paid, F.col("emp_id") == F.col("Employee_Code")).agg(
            F.count(F.lit(1)), F.sum("Overall_salary"), F.count_if(F.col("rm_code") == F.col("paid_code"))).collect()

    assert joined(sf_small) == joined(out)


def test_secret_decides_the_pseudonyms_and_shows_in_no_plan(spark, sf_small, capsys):
    txn, kinds = read_table(spark, sf_small, "policy_transactions"), {"rm_name": "name"}
    names = lambda secret: {r[0] for r in with_pseudonyms(txn, kinds, secret).where("rm_name not in ('DIRECT', '0', '')").select("rm_name").distinct().collect()}
    assert names(SECRET) == names(SECRET)
    assert not names(SECRET) & names(OTHER)
    copy = with_pseudonyms(txn, kinds, SECRET)
    copy.explain("extended")
    plan, padded = capsys.readouterr().out, bytes(b ^ 0x36 for b in SECRET)
    assert "Project" in plan
    assert not any(shown in plan for shown in (SECRET.decode(), padded.decode("latin-1"), padded.hex().upper(), str(padded)))
