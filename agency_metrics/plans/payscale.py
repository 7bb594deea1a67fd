"""Monthly RM performance beside monthly salary.

Payroll is summed per cost centre, employee, RM code, name and month; sales
per branch, employee, RM code, RM name and month.  The two are full-joined
on employee and month label, keeping salary without sales and sales without
salary.  Both sides are aggregated before the join, so the join moves one
row per group, not per transaction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agency_metrics import defaults
from agency_metrics.operators.aggregates import DIFF_MONEY, SUM_MONEY, sales_rollup
from agency_metrics.operators.filters import counted_sales, filter_date_window
from agency_metrics.operators.joins import full_join_nulls_apart, join_on_keys, with_join_keys
from agency_metrics.sources.tables import read_table

SALARY_KEYS = ("Cost_Centre", "Employee_Code", "RM_code", "Employee_Name", "month_period")
SALES_KEYS = ("d_branch", "emp_id", "rm_code", "rm_name", "month_period")
SALES_NAMES = ("Active_POS", "NOP", "gp", "Payin", "Payout", "Retentions")
TXN_COLUMNS = (
    "d_branch", "d_region", "emp_id", "rm_code", "rm_name", "month_period", "ref_pos_code", "nop",
    "gross_premium", "payin_amount", "payout_amount", "biz_type", "start_date_a",
)
PAYROLL_COLUMNS = SALARY_KEYS + ("dt_month_period", "Overall_salary")


def salary_groups(
    payroll: DataFrame,
    start: dt.date = defaults.PAYROLL_START,
    end: dt.date = defaults.PAYROLL_END,
) -> DataFrame:
    """Total salary per cost centre, employee, RM code, name and month label in the window."""
    inside = filter_date_window(payroll, "dt_month_period", start, end)
    return inside.groupBy(*SALARY_KEYS).agg(F.sum("Overall_salary").cast(SUM_MONEY).alias("Total_salary"))


def sales_groups(
    txn: DataFrame,
    start: dt.date = defaults.PAYROLL_START,
    end: dt.date = defaults.PAYROLL_END,
    more: Sequence[Column] = (),
) -> DataFrame:
    """Sales metrics per branch, employee, RM code, RM name and month label in the window."""
    return sales_rollup(counted_sales(txn, start, end), SALES_KEYS, SALES_NAMES, more)


def sales_groups_with_region(txn: DataFrame, start: dt.date = defaults.PAYROLL_START, end: dt.date = defaults.PAYROLL_END) -> DataFrame:
    """Sales groups, each with the region of most of its transactions."""
    return sales_groups(txn, start, end, [F.mode("d_region", True).alias("d_region")])


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Columns renamed with ``prefix``, plus ``<prefix>present`` marking the side's rows."""
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns], F.lit(True).alias(prefix + "present"))


def _payscale_join(salary: DataFrame, sales: DataFrame) -> DataFrame:
    s, f = _prefixed(salary, "s_"), _prefixed(sales, "f_")
    return full_join_nulls_apart(s, f, ["s_Employee_Code", "s_month_period"], ["f_emp_id", "f_month_period"])


def _payscale_columns() -> list[Column]:
    return [
        F.coalesce("f_d_branch", "s_Cost_Centre").alias("Branch"),
        F.coalesce("s_Employee_Code", "f_emp_id").alias("Employee_Code"),
        F.coalesce("s_RM_code", "f_rm_code").alias("RM_code"),
        F.col("s_Employee_Name").alias("Employee_Name"),
        F.coalesce("s_month_period", "f_month_period").alias("month_period"),
        F.col("s_Total_salary").alias("Total_salary"),
        F.col("f_rm_name").alias("rm_name"),
        *[F.col("f_" + n).alias(n) for n in SALES_NAMES],
    ]


def payscale(salary: DataFrame, sales: DataFrame) -> DataFrame:
    """Salary groups full-joined to sales groups on employee code and month label.

    A NULL code never matches.  An employee with several groups on either
    side gets every pairing, so a salary or a sales group can repeat.
    """
    return _payscale_join(salary, sales).select(*_payscale_columns())


def rm_payscale(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = defaults.PAYROLL_START,
    end: dt.date = defaults.PAYROLL_END,
) -> DataFrame:
    """Monthly RM performance beside salary for the window (April to August 2025 by default)."""
    payroll = read_table(spark, tables_dir, "payroll", PAYROLL_COLUMNS)
    txn = read_table(spark, tables_dir, "policy_transactions", TXN_COLUMNS)
    return payscale(salary_groups(payroll, start, end), sales_groups(txn, start, end))


def salary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly salary per cost centre and employee over the payroll window."""
    return salary_groups(read_table(spark, tables_dir, "payroll", PAYROLL_COLUMNS))


SALARY_ROLLUP_SQL = """
SELECT Cost_Centre, Employee_Code, RM_code, Employee_Name, month_period,
       CAST(SUM(Overall_salary) AS DECIMAL(28,2)) AS Total_salary
FROM payroll
WHERE dt_month_period BETWEEN DATE '2025-04-01' AND DATE '2025-08-31'
GROUP BY Cost_Centre, Employee_Code, RM_code, Employee_Name, month_period
"""

_SALES_GROUPS_SQL = """
SELECT d_branch, emp_id, rm_code, rm_name, month_period,
       CAST(COUNT(DISTINCT ref_pos_code) AS BIGINT) AS Active_POS,
       CAST(COUNT(nop) AS BIGINT) AS NOP,
       CAST(SUM(gross_premium) AS DECIMAL(28,2)) AS gp,
       CAST(SUM(payin_amount) AS DECIMAL(28,2)) AS Payin,
       CAST(SUM(payout_amount) AS DECIMAL(28,2)) AS Payout,
       CAST(SUM(payin_amount) - SUM(payout_amount) AS DECIMAL(29,2)) AS Retentions
FROM policy_transactions
WHERE start_date_a BETWEEN DATE '2025-04-01' AND DATE '2025-08-31' AND biz_type IN ('N', 'R')
GROUP BY d_branch, emp_id, rm_code, rm_name, month_period
"""

RM_PAYSCALE_SQL = f"""
WITH s AS ({SALARY_ROLLUP_SQL}), f AS ({_SALES_GROUPS_SQL})
SELECT COALESCE(f.d_branch, s.Cost_Centre) AS Branch,
       COALESCE(s.Employee_Code, f.emp_id) AS Employee_Code,
       COALESCE(s.RM_code, f.rm_code) AS RM_code,
       s.Employee_Name,
       COALESCE(s.month_period, f.month_period) AS month_period,
       s.Total_salary, f.rm_name, f.Active_POS, f.NOP, f.gp, f.Payin, f.Payout, f.Retentions
FROM s FULL JOIN f ON s.Employee_Code = f.emp_id AND s.month_period = f.month_period
"""


def unmatched_groups(salary: DataFrame, sales: DataFrame) -> DataFrame:
    """Salary groups without sales (side ``salary``) and sales groups without salary (``sales``).

    One pass over the join: each unmatched row yields its side's fields.
    """
    joined = _payscale_join(salary, sales)

    def side(name: str, present: str, code: str, month: str, branch: str, rm: str, amount: str) -> Column:
        fields = F.struct(
            F.lit(name).alias("side"),
            F.col(code).alias("employee_code"),
            F.col(month).alias("month_period"),
            F.col(branch).alias("branch"),
            F.col(rm).alias("rm_code"),
            F.col(amount).cast(DIFF_MONEY).alias("amount"),
        )
        return F.when(F.col(present).isNull(), fields)

    sides = F.array(
        side("salary", "f_present", "s_Employee_Code", "s_month_period", "s_Cost_Centre", "s_RM_code", "s_Total_salary"),
        side("sales", "s_present", "f_emp_id", "f_month_period", "f_d_branch", "f_rm_code", "f_Retentions"),
    )
    exploded = joined.select(F.explode(sides).alias("_u")).where(F.col("_u").isNotNull())
    return exploded.select("_u.*")


def payscale_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary with no sales and sales with no salary in the payroll window."""
    payroll = read_table(spark, tables_dir, "payroll", PAYROLL_COLUMNS)
    txn = read_table(spark, tables_dir, "policy_transactions", TXN_COLUMNS)
    return unmatched_groups(salary_groups(payroll), sales_groups(txn))


PAYSCALE_UNMATCHED_SQL = f"""
WITH s AS ({SALARY_ROLLUP_SQL}), f AS ({_SALES_GROUPS_SQL})
SELECT 'salary' AS side, Employee_Code AS employee_code, month_period, Cost_Centre AS branch,
       RM_code AS rm_code, CAST(Total_salary AS DECIMAL(29,2)) AS amount
FROM s WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.emp_id = s.Employee_Code AND f.month_period = s.month_period)
UNION ALL
SELECT 'sales', emp_id, month_period, d_branch, rm_code, Retentions
FROM f WHERE NOT EXISTS (SELECT 1 FROM s WHERE f.emp_id = s.Employee_Code AND f.month_period = s.month_period)
"""


def fanout_pairs(salary: DataFrame, sales: DataFrame) -> DataFrame:
    """Employee-months with several salary or sales groups, which the payroll join repeats."""
    s = (
        salary.where(F.col("Employee_Code").isNotNull() & F.col("month_period").isNotNull())
        .groupBy(F.col("Employee_Code").alias("employee_code"), "month_period")
        .agg(F.count(F.lit(1)).alias("n_salary_groups"))
    )
    f = (
        sales.where(F.col("emp_id").isNotNull() & F.col("month_period").isNotNull())
        .groupBy(F.col("emp_id").alias("employee_code"), "month_period")
        .agg(F.count(F.lit(1)).alias("n_sales_groups"))
    )
    both = s.join(f, ["employee_code", "month_period"], "inner")
    return both.where(F.col("n_salary_groups") * F.col("n_sales_groups") > 1)


def payscale_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-months where the payroll join repeats salary or sales."""
    payroll = read_table(spark, tables_dir, "payroll", PAYROLL_COLUMNS)
    txn = read_table(spark, tables_dir, "policy_transactions", TXN_COLUMNS)
    return fanout_pairs(salary_groups(payroll), sales_groups(txn))


PAYSCALE_FANOUT_SQL = f"""
WITH s AS ({SALARY_ROLLUP_SQL}), f AS ({_SALES_GROUPS_SQL}),
a AS (SELECT Employee_Code AS employee_code, month_period, CAST(COUNT(*) AS BIGINT) AS n_salary_groups
      FROM s WHERE Employee_Code IS NOT NULL AND month_period IS NOT NULL GROUP BY 1, 2),
b AS (SELECT emp_id AS employee_code, month_period, CAST(COUNT(*) AS BIGINT) AS n_sales_groups
      FROM f WHERE emp_id IS NOT NULL AND month_period IS NOT NULL GROUP BY 1, 2)
SELECT a.employee_code, a.month_period, n_salary_groups, n_sales_groups
FROM a JOIN b ON a.employee_code = b.employee_code AND a.month_period = b.month_period
WHERE n_salary_groups * n_sales_groups > 1
"""


def report_input(salary: DataFrame, sales: DataFrame) -> DataFrame:
    """Rows for the RM efficiency report, built from the payroll join.

    ``sales`` must carry ``d_region``.  Where an employee-month fans out, each
    salary group's amount stays on one joined row (its pairing with the first
    sales group) and each sales group's metrics on one joined row (its pairing
    with the first salary group), so summing the report counts each once.
    The ranks are windows over the join keys, so the windows and the join
    share one shuffle per side.
    """
    s = with_join_keys(_prefixed(salary, "s_"), ["s_Employee_Code", "s_month_period"], "_sk", "S")
    f = with_join_keys(_prefixed(sales, "f_"), ["f_emp_id", "f_month_period"], "_fk", "F")
    s_order = [F.col("s_" + c).asc_nulls_first() for c in SALARY_KEYS]
    f_order = [F.col("f_" + c).asc_nulls_first() for c in SALES_KEYS]
    s = s.withColumn("s_rank", F.row_number().over(Window.partitionBy("_sk0", "_sk1").orderBy(*s_order)))
    f = f.withColumn("f_rank", F.row_number().over(Window.partitionBy("_fk0", "_fk1").orderBy(*f_order)))
    j = join_on_keys(s, f, "_sk", "_fk", 2, "full")
    keep_salary = F.coalesce(F.col("f_rank"), F.lit(1)) == 1
    keep_sales = F.coalesce(F.col("s_rank"), F.lit(1)) == 1

    def sales_metric(name: str) -> Column:
        return F.when(keep_sales, F.col("f_" + name))

    return j.select(
        F.coalesce("s_Employee_Code", "f_emp_id").alias("emp_id"),
        F.coalesce("s_RM_code", "f_rm_code").alias("rm_code"),
        F.coalesce("f_rm_name", "s_Employee_Name").alias("rm_name"),
        F.coalesce("f_d_branch", "s_Cost_Centre").alias("d_branch"),
        F.col("f_d_region").alias("d_region"),
        F.coalesce("s_month_period", "f_month_period").alias("month_period"),
        sales_metric("Active_POS").alias("Active POS"),
        sales_metric("NOP").alias("NOP"),
        sales_metric("gp").alias("Gross Premium"),
        sales_metric("Payin").alias("Payin"),
        sales_metric("Payout").alias("Payout"),
        sales_metric("Retentions").alias("Retention"),
        F.when(keep_salary, F.col("s_Total_salary")).alias("Overall_Salary"),
    )


def rm_report_input(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = defaults.PAYROLL_START,
    end: dt.date = defaults.PAYROLL_END,
) -> DataFrame:
    """Report input from ``payroll`` and ``policy_transactions`` over the payroll window.

    Each sales group carries the region (``d_region``) of most of its transactions.
    """
    payroll = read_table(spark, tables_dir, "payroll", PAYROLL_COLUMNS)
    txn = read_table(spark, tables_dir, "policy_transactions", TXN_COLUMNS)
    return report_input(salary_groups(payroll, start, end), sales_groups_with_region(txn, start, end))


_SALES_KEYS = ", ".join(SALES_KEYS)
_SALES_GROUPS_WITH_REGION_SQL = f"""
SELECT g.*, r.d_region FROM ({_SALES_GROUPS_SQL}) g JOIN (
  SELECT {_SALES_KEYS}, d_region,
         row_number() OVER (PARTITION BY {_SALES_KEYS} ORDER BY d_region IS NULL, COUNT(*) DESC, d_region) AS place
  FROM policy_transactions
  WHERE start_date_a BETWEEN DATE '2025-04-01' AND DATE '2025-08-31' AND biz_type IN ('N', 'R')
  GROUP BY {_SALES_KEYS}, d_region) r
ON r.place = 1 AND {" AND ".join(f"g.{k} IS NOT DISTINCT FROM r.{k}" for k in SALES_KEYS)}
"""

RM_REPORT_INPUT_SQL = f"""
WITH s AS ({SALARY_ROLLUP_SQL}), f AS ({_SALES_GROUPS_WITH_REGION_SQL}),
sr AS (SELECT *, CASE WHEN Employee_Code IS NOT NULL AND month_period IS NOT NULL THEN row_number() OVER (
         PARTITION BY Employee_Code, month_period
         ORDER BY Cost_Centre NULLS FIRST, Employee_Code NULLS FIRST, RM_code NULLS FIRST,
                  Employee_Name NULLS FIRST, month_period NULLS FIRST) END AS rk FROM s),
fr AS (SELECT *, CASE WHEN emp_id IS NOT NULL AND month_period IS NOT NULL THEN row_number() OVER (
         PARTITION BY emp_id, month_period
         ORDER BY d_branch NULLS FIRST, emp_id NULLS FIRST, rm_code NULLS FIRST, rm_name NULLS FIRST,
                  month_period NULLS FIRST) END AS rk FROM f)
SELECT COALESCE(sr.Employee_Code, fr.emp_id) AS emp_id,
       COALESCE(sr.RM_code, fr.rm_code) AS rm_code,
       COALESCE(fr.rm_name, sr.Employee_Name) AS rm_name,
       COALESCE(fr.d_branch, sr.Cost_Centre) AS d_branch,
       fr.d_region,
       COALESCE(sr.month_period, fr.month_period) AS month_period,
       CASE WHEN COALESCE(sr.rk, 1) = 1 THEN fr.Active_POS END AS "Active POS",
       CASE WHEN COALESCE(sr.rk, 1) = 1 THEN fr.NOP END AS "NOP",
       CASE WHEN COALESCE(sr.rk, 1) = 1 THEN fr.gp END AS "Gross Premium",
       CASE WHEN COALESCE(sr.rk, 1) = 1 THEN fr.Payin END AS "Payin",
       CASE WHEN COALESCE(sr.rk, 1) = 1 THEN fr.Payout END AS "Payout",
       CASE WHEN COALESCE(sr.rk, 1) = 1 THEN fr.Retentions END AS "Retention",
       CASE WHEN COALESCE(fr.rk, 1) = 1 THEN sr.Total_salary END AS "Overall_Salary"
FROM sr FULL JOIN fr ON sr.Employee_Code = fr.emp_id AND sr.month_period = fr.month_period
"""
