"""Property tests: id rules against plain Python, idempotence, partitioning independence."""

from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from agency_metrics.functions import normalize_id
from agency_metrics.plans import branch_split, rm_monthly


def _python_rule(x):
    """Plain-Python statement of the id rule for plain decimal text and other text."""
    if x is None or x.lower() == "nan":
        return ""
    t = x.strip(" \t\n\r\f\v")
    try:
        if t and all(ch in "0123456789.+-eE" for ch in t):
            d = Decimal(t)
            if d == 0:
                return "0"
            if d == d.to_integral_value():
                return str(d.quantize(Decimal(1)))
            return format(d.normalize(), "f")
    except InvalidOperation:
        pass
    return x


ids = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=10**20).map(str),
    st.integers(min_value=0, max_value=10**9).map(lambda n: f"{n}.0"),
    st.tuples(st.integers(0, 10**6), st.integers(0, 999)).map(lambda t: f"{t[0]}.{t[1]:03d}"),
    st.integers(0, 10**6).map(lambda n: f"00{n}"),
    st.integers(0, 10**6).map(lambda n: f" {n} "),
    st.sampled_from(["C-12", "nan", "NaN", "abc", "1e3", "-0.0", ".5", "12d", ""]),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(ids, min_size=1, max_size=30))
def test_normalize_id_matches_python_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    once = [r[0] for r in df.select(normalize_id("x")).collect()]
    assert once == [_python_rule(v) for v in values]
    twice = [r[0] for r in spark.createDataFrame([(v,) for v in once], "x string").select(normalize_id("x")).collect()]
    assert twice == once


def test_rollup_does_not_depend_on_partitioning(spark, sf_small):
    txn = spark.read.parquet(f"{sf_small}/policy_transactions.parquet")
    base = sorted(map(tuple, rm_monthly.monthly_rm_rollup(txn).collect()), key=str)
    for n in (1, 7, 29):
        shuffled = txn.repartition(n, "txn_id")
        assert sorted(map(tuple, rm_monthly.monthly_rm_rollup(shuffled).collect()), key=str) == base


def test_pivot_totals_equal_long_totals(spark, sf_small):
    long = rm_monthly.txn_monthly_rollup(spark, sf_small)
    wide = rm_monthly.rm_monthly_pivot(spark, sf_small)
    months = ["Apr-25", "May-25", "Jun-25", "Jul-25", "Aug-25", "Sep-25", "Oct-25"]
    long_total = sum(r.gp or 0 for r in long.where(long.month_period.isin(months)).collect())
    wide_total = sum(sum((r[f"GP_{m}"] or 0) for m in months) for r in wide.collect())
    assert long_total == wide_total


def test_split_keeps_every_row(spark, sf_small):
    report = spark.read.parquet(f"{sf_small}/branch_report.parquet")
    back = branch_split.branch_split(spark, sf_small)
    assert back.exceptAll(report).count() == 0 and report.exceptAll(back).count() == 0
