"""Branch expense sheets conformed into a typed 25-column table.

Sheet headers map to table columns by exact name, absent headers get
defaults, text is cleaned, head counts and amounts parse leniently (bad or
missing values give 0) and the month is read from several spellings.  The
whole conform step is one projection, so it runs in a single stage with no
shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.functions.dates import parse_expense_month
from agency_metrics.functions.numbers import MONEY, lenient_amount, lenient_int
from agency_metrics.functions.text import clean_text
from agency_metrics.sources.inputs import read_input
from agency_metrics.sources.tables import read_table
from agency_metrics.sources.writers import write_csv

# Expense sheet header -> table column, as the sheets name them.
HEADER_MAP = {
    "RegionName": "region_name",
    "Branch Name/Code": "branch_name",
    "Branch_name": "actual_branch",
    "Actual Branch Name": "branch_location",
    "Branch manager": "branch_manager",
    "RH Name": "rh_name_name",
    "No. of Employees": "no_of_emp",
    "Month": "month_period",
    "Courier Charges": "courier_charges",
    "Internet Charges": "internet_charges",
    "Telephone Expenses": "telephone_expenses",
    "Diwali Expenses (Festival Expenses)": "festival_expenses",
    "Electricity Charges": "electricity_charges",
    "Food & refreshment Expenses": "food_refreshment",
    "Housekeeping Expenses": "housekeeping_expenses",
    "Office Expenses": "office_expenses",
    "Printing & Stationery Exp.": "printing_Stationery",
    "Staff Welfare Expenses": "staff_exp",
    "Stipend Expenses": "stipend_expenses",
    "Misc. Exp": "misc_exp",
    "Repair & maintenance": "repair_maintenance_period",
    "travelling and conveyance Exp": "travelling_conveyance_exp",
    "Hotel accomodation": "hotel_accomodation",
    "Water Charges": "water_charges",
    "Rent": "rent",
    "Total": "total_exp",
}

TEXT_COLUMNS = ("region_name", "branch_name", "actual_branch", "branch_location", "branch_manager", "rh_name_name")
AMOUNT_COLUMNS = (
    "courier_charges", "internet_charges", "telephone_expenses", "festival_expenses", "electricity_charges",
    "food_refreshment", "housekeeping_expenses", "office_expenses", "printing_Stationery", "staff_exp",
    "stipend_expenses", "misc_exp", "travelling_conveyance_exp", "hotel_accomodation", "water_charges", "rent",
    "total_exp",
)
OUTPUT_COLUMNS = TEXT_COLUMNS + ("no_of_emp", "month_period") + AMOUNT_COLUMNS
ITEM_COLUMNS = tuple(c for c in AMOUNT_COLUMNS if c != "total_exp")


def snake_header(header: str) -> str:
    """A sheet header as stored in tables: lower case, each run of other characters one ``_``."""
    return re.sub(r"[^0-9a-z]+", "_", header.lower()).strip("_")


def table_header_map(header_map: dict[str, str] = HEADER_MAP) -> dict[str, str]:
    """The header map keyed by the headers' table spelling (``Branch Name/Code`` -> ``branch_name_code``)."""
    return {snake_header(h): c for h, c in header_map.items()}


def _sources(columns: list[str], header_map: dict[str, str]) -> dict[str, str]:
    """Output column -> input column, matching the sheet spelling or the table spelling exactly."""
    found: dict[str, str] = {}
    for spelling in (table_header_map(header_map), header_map):
        for header, out in spelling.items():
            if header in columns and out not in found:
                found[out] = header
    return found


def conform(raw: DataFrame, header_map: dict[str, str] = HEADER_MAP, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed 25-column expense table; unmapped input columns are dropped unless listed in ``keep``."""
    src = _sources(raw.columns, header_map)

    def col(out: str) -> Column | None:
        return F.col(f"`{src[out]}`") if out in src else None

    cols = []
    for out in TEXT_COLUMNS:
        c = col(out)
        cols.append((clean_text(c) if c is not None else F.lit("")).alias(out))
    c = col("no_of_emp")
    cols.append((lenient_int(c) if c is not None else F.lit(0)).cast("int").alias("no_of_emp"))
    c = col("month_period")
    cols.append((parse_expense_month(c) if c is not None else F.lit(None).cast("date")).alias("month_period"))
    for out in AMOUNT_COLUMNS:
        c = col(out)
        cols.append((lenient_amount(c) if c is not None else F.lit(0).cast(MONEY)).alias(out))
    return raw.select(*[F.col(k) for k in keep], *cols)


def unmapped_headers(raw: DataFrame, header_map: dict[str, str] = HEADER_MAP, stored: bool = False) -> list[str]:
    """Input columns that the header map does not cover (exact, case-sensitive).

    A stored table spells headers one way only; other inputs may also use the
    sheets' own spelling.
    """
    known = set(table_header_map(header_map)) | (set() if stored else set(header_map))
    return [c for c in raw.columns if c not in known]


def branch_cost_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed ``branch_expense``."""
    return conform(read_table(spark, tables_dir, "branch_expense"))


def expense_unmapped_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of ``branch_expense`` outside the header map, one row each."""
    names = unmapped_headers(read_table(spark, tables_dir, "branch_expense"), stored=True)
    return spark.createDataFrame([(n,) for n in names], "column_name string")


def total_mismatches(conformed: DataFrame) -> DataFrame:
    """Rows whose stated total differs from the sum of the expense items."""
    items = sum((F.col(c) for c in ITEM_COLUMNS[1:]), F.col(ITEM_COLUMNS[0])).cast("decimal(28,2)")
    with_items = conformed.select("actual_branch", "month_period", "total_exp", items.alias("items_total"))
    return with_items.where(F.col("total_exp") != F.col("items_total")).select(
        "*", (F.col("total_exp") - F.col("items_total")).cast("decimal(29,2)").alias("difference")
    )


def expense_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed expense rows whose total is not the sum of their items."""
    return total_mismatches(branch_cost_conform(spark, tables_dir))


def run_branch_cost_conform(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet") -> list[str]:
    """Conform the expense rows at ``input_path`` and write UTF-8 CSV with a header and no index.

    The input is Parquet, CSV or a folder of ``.xlsx`` sheets.  Returns the
    unmapped headers, which are reported but do not fail the job.
    """
    raw = read_input(spark, input_path, input_format, origin=False)
    unmapped = unmapped_headers(raw)
    write_csv(conform(raw), output_path)
    return unmapped


_DEC = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _amount_sql(c: str) -> str:
    return f"COALESCE(CASE WHEN regexp_matches({c}, {_DEC}) THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END, 0)::DECIMAL(18,2)"


# Headers of the stored expense table that the map knows; the sheets carry no
# stipend or water column.
_STORED_HEADERS = tuple(h for h in table_header_map() if h not in ("stipend_expenses", "water_charges"))


def _conform_sql(present: tuple[str, ...] = _STORED_HEADERS) -> str:
    tmap = {v: k for k, v in table_header_map().items() if k in present}
    text = ", ".join(
        f"regexp_replace(CASE WHEN {tmap[c]} IS NULL OR {tmap[c]} = 'nan' THEN '' ELSE {tmap[c]} END, '^\\s+|\\s+$', '', 'g') AS {c}"
        for c in TEXT_COLUMNS
    )
    emp = (f"COALESCE(TRY_CAST(trunc(CASE WHEN regexp_matches(no_of_employees, {_DEC}) "
           f"THEN TRY_CAST(trim(no_of_employees) AS DECIMAL(38,10)) END) AS INTEGER), 0) AS no_of_emp")
    amounts = ", ".join(
        f"{_amount_sql(tmap[c])} AS {c}" if c in tmap else f"CAST(0 AS DECIMAL(18,2)) AS {c}" for c in AMOUNT_COLUMNS
    )
    return f"SELECT {text}, {emp}, month_period_parsed AS month_period, {amounts} FROM branch_expense_months"


_MONTHS_SQL = r"""
WITH b AS (SELECT *, regexp_replace(month, '^\s+|\s+$', '', 'g') AS t FROM branch_expense),
branch_expense_months AS (
  SELECT *, CASE
    WHEN month IS NULL OR lower(month) = 'nan' THEN NULL
    WHEN length(t) - length(replace(t, '-', '')) = 1 THEN
      CASE WHEN regexp_full_match(t, '[A-Za-z]{3}-([0-9]{2}|[0-9]{4})')
            AND lower(substr(t, 1, 3)) IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec')
           THEN make_date(CASE WHEN length(t) = 6 THEN 2000 + CAST(substr(t, 5, 2) AS INTEGER) ELSE CAST(substr(t, 5, 4) AS INTEGER) END,
                          CAST((instr('janfebmaraprmayjunjulaugsepoctnovdec', lower(substr(t, 1, 3))) + 2) / 3 AS INTEGER), 1) END
    ELSE COALESCE(
      CAST(try_strptime(t, '%B %Y') AS DATE), CAST(try_strptime(t, '%b %Y') AS DATE),
      CAST(try_strptime(t, '%Y-%m-%d') AS DATE), CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE),
      CAST(try_strptime(t, '%m/%d/%Y') AS DATE))
  END AS month_period_parsed FROM b)
"""

BRANCH_COST_CONFORM_SQL = _MONTHS_SQL + _conform_sql()

EXPENSE_TOTAL_MISMATCH_SQL = f"""{_MONTHS_SQL}, c AS ({_conform_sql()}),
i AS (SELECT actual_branch, month_period, total_exp, CAST({" + ".join(ITEM_COLUMNS)} AS DECIMAL(28,2)) AS items_total FROM c)
SELECT actual_branch, month_period, total_exp, items_total, CAST(total_exp - items_total AS DECIMAL(29,2)) AS difference
FROM i WHERE total_exp <> items_total
"""



def latest_submissions(raw: DataFrame, header_map: dict[str, str] = HEADER_MAP, file_column: str = "source_file") -> DataFrame:
    """Conformed expense rows with resubmissions resolved: one row per branch and month.

    Sheets are named so that a later sheet sorts after an earlier one; for a
    branch (``actual_branch``) and month sent more than once, the row of the
    latest sheet is kept (ties within a sheet go to the greatest row).  Rows
    without a branch name or a readable month are kept as they are, since they
    cannot be matched.  The choice is a ``max`` over a struct, which merges map-side
    like a sum, so a busy branch does not gather its rows in one task.
    """
    typed = conform(raw, header_map, keep=(file_column,))
    value_cols = [c for c in OUTPUT_COLUMNS if c not in ("actual_branch", "month_period")]
    matched = F.col("month_period").isNotNull() & (F.col("actual_branch") != "")
    dated = typed.where(matched)
    latest = dated.groupBy("actual_branch", "month_period").agg(
        F.max(F.struct(file_column, *value_cols)).alias("_latest")
    )
    picked = latest.select(
        F.col(f"_latest.{file_column}").alias(file_column),
        *[F.col(f"_latest.{c}").alias(c) if c in value_cols else F.col(c) for c in OUTPUT_COLUMNS],
    )
    undated = typed.where(~matched).select(file_column, *OUTPUT_COLUMNS)
    return picked.unionByName(undated)


def branch_expense_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed ``branch_expense`` keeping the latest sheet's row per branch and month."""
    return latest_submissions(read_table(spark, tables_dir, "branch_expense"))


CONFORMED_BY_FILE_SQL = _MONTHS_SQL + ", c AS (" + _conform_sql().replace("SELECT ", "SELECT source_file, ", 1) + ")"

BRANCH_EXPENSE_LATEST_SQL = CONFORMED_BY_FILE_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY actual_branch, month_period
                                   ORDER BY source_file DESC, """ + ", ".join(
    f"{c} DESC" for c in OUTPUT_COLUMNS if c not in ("actual_branch", "month_period")) + """) AS rn
      FROM c WHERE month_period IS NOT NULL AND actual_branch <> '')
SELECT source_file, """ + ", ".join(OUTPUT_COLUMNS) + """ FROM r WHERE rn = 1
UNION ALL
SELECT source_file, """ + ", ".join(OUTPUT_COLUMNS) + """ FROM c WHERE month_period IS NULL OR actual_branch = ''
"""
