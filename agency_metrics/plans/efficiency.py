"""RM efficiency report: metrics per RM and month, efficiency, bands and declines.

Input rows carry an RM's identity, a month label and seven metrics.  The job
picks each RM's usual attributes, sums the metrics per RM and month, gives
every RM every month (zeros where it has none), scores efficiency as
retention per unit of salary, bands it, and flags metrics that fell since
the previous month.  The report is long (one row per RM and month); the
wide view with one column per metric and month is derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agency_metrics.functions.dates import month_label_start
from agency_metrics.functions.numbers import efficiency_band, efficiency_ratio
from agency_metrics.operators.aggregates import modal_value
from agency_metrics.operators.reshape import unpivot_metrics
from agency_metrics.operators.validation import require_columns
from agency_metrics.plans import payscale
from agency_metrics.session import checkpoint_root
from agency_metrics.sources.inputs import as_number, read_input

REQUIRED_COLUMNS = (
    "emp_id", "rm_code", "rm_name", "d_branch", "d_region", "month_period",
    "Active POS", "NOP", "Gross Premium", "Payin", "Payout", "Retention", "Overall_Salary",
)
ATTRIBUTES = ("emp_id", "rm_name", "d_region", "d_branch")
ID_COLUMNS = ("d_region", "d_branch", "rm_code", "rm_name", "emp_id")
# Input metric name -> report column and type.
METRICS = (
    ("Active POS", "active_pos", "bigint"),
    ("NOP", "nop", "bigint"),
    ("Gross Premium", "gross_premium", "decimal(38,2)"),
    ("Payin", "payin", "decimal(38,2)"),
    ("Payout", "payout", "decimal(38,2)"),
    ("Retention", "retention", "decimal(38,2)"),
    ("Overall_Salary", "overall_salary", "decimal(38,2)"),
)
#: Groups into which month labels are dealt when every RM gets every label.
LABEL_GROUPS = 16
METRIC_COLUMNS = tuple(c for _, c, _ in METRICS)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def modal_attributes(rows: DataFrame) -> DataFrame:
    """Per RM code: the most frequent non-NULL emp_id, name, region and branch, each on its own.

    Ties go to the smallest value; ``Unknown`` when every value is NULL.  The
    mode buffers merge map-side, so a busy RM code does not gather its rows.
    """
    keyed = rows.where(F.col("rm_code").isNotNull())
    attrs = keyed.groupBy("rm_code").agg(*[modal_value(a) for a in ATTRIBUTES])
    return attrs.select("d_region", "d_branch", "rm_code", "rm_name", "emp_id")


def consolidate(rows: DataFrame) -> DataFrame:
    """One row per RM code and month label, the seven metrics summed (0 if all NULL), attributes attached."""
    require_columns(rows, REQUIRED_COLUMNS)
    keyed = rows.where(F.col("rm_code").isNotNull() & F.col("month_period").isNotNull())
    sums = keyed.groupBy("rm_code", "month_period").agg(
        *[F.coalesce(F.sum(_q(src)), F.lit(0)).cast(t).alias(dst) for src, dst, t in METRICS]
    )
    attrs = modal_attributes(rows).withColumnRenamed("rm_code", "_rm")
    joined = sums.join(attrs, sums["rm_code"] == attrs["_rm"], "left")
    return joined.select(*ID_COLUMNS, "month_period", *METRIC_COLUMNS)


def densify_months(consolidated: DataFrame) -> DataFrame:
    """Every RM gets every month label found in the input, with zero metrics where it had none.

    Labels are free text, so there may be many.  They are dealt into groups and
    every RM is joined with each group, which spreads the work without bringing
    the labels to the driver; then the RM's own rows are joined back on (RM,
    month).
    """
    group = F.pmod(F.xxhash64("month_period"), F.lit(LABEL_GROUPS)).cast("int").alias("label_group")
    labels = consolidated.select("month_period", group).distinct()
    # Attributes are the same on every row of an RM, so distinct ids give one row per RM.
    rms = consolidated.select(*ID_COLUMNS).distinct()
    every_group = F.explode(F.sequence(F.lit(0), F.lit(LABEL_GROUPS - 1))).alias("label_group")
    grid = rms.select(*ID_COLUMNS, every_group).join(labels, "label_group").drop("label_group")
    metrics = consolidated.select("rm_code", "month_period", *METRIC_COLUMNS)
    dense = grid.join(metrics, ["rm_code", "month_period"], "left")
    filled = [F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for _, c, t in METRICS]
    return dense.select(*ID_COLUMNS, "month_period", month_label_start("month_period").alias("month_start"), *filled)


def efficiency_report_of(consolidated: DataFrame) -> DataFrame:
    """Long report: one row per RM and month with efficiency, band and decline flags.

    ``<metric>_declined`` is true when the metric is strictly below the same
    RM's value in the previous month (by first day, then label); false in
    the first month.  The window partitions by RM, a few dozen rows each.
    """
    dense = densify_months(_materialized(consolidated))
    order = Window.partitionBy("rm_code").orderBy(F.col("month_start").asc_nulls_last(), F.col("month_period"))
    eff = efficiency_ratio("retention", "overall_salary")
    declines = [F.coalesce(F.col(c) < F.lag(c).over(order), F.lit(False)).alias(f"{c}_declined") for c in METRIC_COLUMNS]
    return dense.select(
        *ID_COLUMNS, "month_period", "month_start", *METRIC_COLUMNS,
        eff.alias("efficiency"), efficiency_band(eff).alias("band"), *declines,
    )


def ordered_report(report: DataFrame) -> DataFrame:
    """The long report sorted for output: region, branch, RM, then calendar month."""
    return report.orderBy(
        F.col("d_region").asc_nulls_first(), F.col("d_branch").asc_nulls_first(), "rm_code",
        F.col("month_start").asc_nulls_last(), "month_period",
    )


def band_counts(report: DataFrame) -> DataFrame:
    """RMs per efficiency band and month."""
    return report.groupBy("month_period", "band").agg(F.count(F.lit(1)).alias("n_rms"))


def melt_metrics(consolidated: DataFrame) -> DataFrame:
    """One row per consolidated row and metric, labelled ``<metric> - <month>``."""
    long = unpivot_metrics(
        consolidated, [*ID_COLUMNS, "month_period"], [(name, c) for name, c, _ in METRICS], "decimal(38,2)",
    )
    return long.select(
        "d_region", "d_branch", "rm_code", "rm_name", "emp_id", "month_period", "metric",
        F.concat_ws(" - ", F.col("metric"), F.col("month_period")).alias("metric_month"), "value",
    )


def wide_report(report: DataFrame, months: Sequence[str]) -> DataFrame:
    """One row per RM, columns ``<metric> - <month>`` metric by metric, efficiency last.

    The month list is given (see :func:`report_months`), so no job runs to
    discover the pivot values and the columns come out in calendar order.
    """
    named = [(name, c) for name, c, _ in METRICS] + [("Efficiency", "efficiency")]
    cols = [
        F.first(F.when(F.col("month_period") == m, F.col(c)), ignorenulls=True).alias(f"{name} - {m}")
        for name, c in named
        for m in months
    ]
    return report.groupBy(*ID_COLUMNS).agg(*cols)


def _materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read from there.

    Used for small aggregated tables that several branches of a job read, so
    the large scans behind them run once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def report_months(report: DataFrame) -> list[str]:
    """Month labels of a report in calendar order (unparseable labels last, by label)."""
    months = report.select("month_period", "month_start").distinct().collect()
    return [m for m, _ in sorted(((r[0], r[1]) for r in months), key=lambda x: (x[1] is None, x[1] or 0, x[0]))]


def _input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _materialized(payscale.rm_report_input(spark, tables_dir))


def rm_modal_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each RM's usual employee code, name, region and branch."""
    return modal_attributes(_input(spark, tables_dir))


def rm_month_consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per RM and month with the RM's usual attributes."""
    return consolidate(_input(spark, tables_dir))


def rm_efficiency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Efficiency report over the payroll join of ``payroll`` and ``policy_transactions``."""
    return efficiency_report_of(consolidate(_input(spark, tables_dir)))


def efficiency_report_from(payroll: DataFrame, txn: DataFrame) -> DataFrame:
    """Efficiency report over the payroll join of the given tables, with the default window."""
    rows = payscale.report_input(payscale.salary_groups(payroll), payscale.sales_groups_with_region(txn))
    return efficiency_report_of(consolidate(_materialized(rows)))


def rm_efficiency_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The efficiency report laid out wide: one row per RM, one column per metric and month."""
    report = _materialized(rm_efficiency_report(spark, tables_dir))
    return wide_report(report, report_months(report))


def efficiency_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMs per efficiency band, month by month."""
    return band_counts(rm_efficiency_report(spark, tables_dir))


def unpivot_report_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated RM-month metrics melted to one row per metric."""
    return melt_metrics(consolidate(_input(spark, tables_dir)))


def run_efficiency_report(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet"
) -> DataFrame:
    """Read report input rows, check the columns, compute and write the report.

    The input is Parquet, CSV or a folder of ``.xlsx`` sheets.  The long
    report is written as Parquet to ``<output_path>/long`` and the wide view
    (one row per RM) to ``<output_path>/wide``.  The returned frame reads the
    long report back.
    """
    rows = read_input(spark, input_path, input_format, origin=False)
    require_columns(rows, REQUIRED_COLUMNS)
    typed = rows.select(
        *[F.col(c).cast("string") for c in ("emp_id", "rm_code", "rm_name", "d_branch", "d_region", "month_period")],
        *[as_number(rows, src, t if t == "bigint" else "decimal(28,2)").alias(src) for src, _, t in METRICS],
    )
    out = output_path.rstrip("/")
    ordered_report(efficiency_report_of(consolidate(typed))).write.mode("overwrite").parquet(f"{out}/long")
    long = spark.read.parquet(f"{out}/long")
    wide_report(long, report_months(long)).write.mode("overwrite").parquet(f"{out}/wide")
    return long


def _modal_sql(attr: str) -> str:
    return f"""m_{attr} AS (
  SELECT rm_code, v FROM (
    SELECT rm_code, {attr} AS v,
           row_number() OVER (PARTITION BY rm_code ORDER BY COUNT(*) DESC, {attr}) AS rn
    FROM k WHERE {attr} IS NOT NULL GROUP BY rm_code, {attr}) WHERE rn = 1)"""


_MODAL_CTES = f"""r AS ({payscale.RM_REPORT_INPUT_SQL}),
k AS (SELECT * FROM r WHERE rm_code IS NOT NULL),
{", ".join(_modal_sql(a) for a in ATTRIBUTES)},
attrs AS (
  SELECT COALESCE(m_d_region.v, 'Unknown') AS d_region, COALESCE(m_d_branch.v, 'Unknown') AS d_branch, ids.rm_code,
         COALESCE(m_rm_name.v, 'Unknown') AS rm_name, COALESCE(m_emp_id.v, 'Unknown') AS emp_id
  FROM (SELECT DISTINCT rm_code FROM k) ids
  LEFT JOIN m_emp_id USING (rm_code) LEFT JOIN m_rm_name USING (rm_code)
  LEFT JOIN m_d_region USING (rm_code) LEFT JOIN m_d_branch USING (rm_code))"""

RM_MODAL_ATTRIBUTES_SQL = f"WITH {_MODAL_CTES}\nSELECT * FROM attrs"

_CONSOLIDATE_CTES = f"""{_MODAL_CTES},
sums AS (
  SELECT rm_code, month_period,
         {", ".join(f'CAST(COALESCE(SUM("{src}"), 0) AS {t.upper()}) AS {dst}' for src, dst, t in METRICS)}
  FROM r WHERE rm_code IS NOT NULL AND month_period IS NOT NULL GROUP BY rm_code, month_period),
cons AS (
  SELECT a.d_region, a.d_branch, s.rm_code, a.rm_name, a.emp_id, s.month_period, {", ".join(f"s.{c}" for c in METRIC_COLUMNS)}
  FROM sums s LEFT JOIN attrs a ON s.rm_code = a.rm_code)"""

RM_MONTH_CONSOLIDATE_SQL = f"WITH {_CONSOLIDATE_CTES}\nSELECT * FROM cons"

_MONTH_START = """CASE WHEN regexp_full_match(month_period, '[A-Za-z]{3}-([0-9]{2}|[0-9]{4})')
      AND lower(substr(month_period, 1, 3)) IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')
     THEN make_date(
        CASE WHEN length(month_period) = 6 THEN 2000 + CAST(substr(month_period, 5, 2) AS INTEGER)
             ELSE CAST(substr(month_period, 5, 4) AS INTEGER) END,
        CAST((instr('janfebmaraprmayjunjulaugsepoctnovdec', lower(substr(month_period, 1, 3))) + 2) / 3 AS INTEGER), 1)
END"""

_REPORT_CTES = f"""{_CONSOLIDATE_CTES},
rms AS (SELECT DISTINCT d_region, d_branch, rm_code, rm_name, emp_id FROM cons),
months AS (SELECT DISTINCT month_period, {_MONTH_START} AS month_start FROM cons),
dense AS (
  SELECT rms.d_region, rms.d_branch, rms.rm_code, rms.rm_name, rms.emp_id, months.month_period, months.month_start,
         {", ".join(f"COALESCE(c.{col}, 0) AS {col}" for col in METRIC_COLUMNS)}
  FROM rms CROSS JOIN months
  LEFT JOIN cons c ON c.rm_code = rms.rm_code AND c.month_period = months.month_period),
rep AS (
  SELECT d_region, d_branch, rm_code, rm_name, emp_id, month_period, month_start,
         {", ".join(f"CAST({c} AS {t.upper()}) AS {c}" for _, c, t in METRICS)},
         CASE WHEN overall_salary = 0 THEN 0.0
              ELSE round_even(CAST(retention AS DOUBLE) / CAST(overall_salary AS DOUBLE) * 100, 0) / 100 END + 0.0 AS efficiency,
         {", ".join(f"COALESCE({c} < lag({c}) OVER w, false) AS {c}_declined" for c in METRIC_COLUMNS)}
  FROM dense
  WINDOW w AS (PARTITION BY rm_code ORDER BY month_start NULLS LAST, month_period))"""

RM_EFFICIENCY_REPORT_SQL = f"""WITH {_REPORT_CTES}
SELECT d_region, d_branch, rm_code, rm_name, emp_id, month_period, month_start, {", ".join(METRIC_COLUMNS)}, efficiency,
       CASE WHEN efficiency <= 0 THEN 'poor' WHEN efficiency > 1.99 THEN 'good' ELSE 'average' END AS band,
       {", ".join(f"{c}_declined" for c in METRIC_COLUMNS)}
FROM rep"""

EFFICIENCY_BAND_COUNTS_SQL = f"""WITH {_REPORT_CTES}
SELECT month_period, CASE WHEN efficiency <= 0 THEN 'poor' WHEN efficiency > 1.99 THEN 'good' ELSE 'average' END AS band,
       CAST(COUNT(*) AS BIGINT) AS n_rms
FROM rep GROUP BY 1, 2"""

UNPIVOT_METRICS_SQL = f"""WITH {_CONSOLIDATE_CTES}
""" + "\nUNION ALL\n".join(
    f"""SELECT d_region, d_branch, rm_code, rm_name, emp_id, month_period, '{name}' AS metric,
       '{name} - ' || month_period AS metric_month, CAST({c} AS DECIMAL(38,2)) AS value FROM cons"""
    for name, c, _ in METRICS
)
