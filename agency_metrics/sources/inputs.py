"""Reading job inputs from Parquet, CSV or folders of ``.xlsx`` workbooks.

Spreadsheet and CSV inputs arrive as text: every column is a string, cells
that are wholly a missing-value token (``N/A``, ``nan``, ...) become NULL,
and each row keeps the name of the file it came from (``source_file``) and,
for workbooks, its sheet row (``row_no``) unless the sheet has such a column.
Jobs cast the columns they compute with.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from agency_metrics import defaults
from agency_metrics.functions.numbers import decimal_or_null
from agency_metrics.functions.text import missing_to_null
from agency_metrics.session import checkpoint_root
from agency_metrics.sources.workbooks import read_workbooks, workbook_header_names, workbook_rows

FORMATS = ("parquet", "csv", "xlsx")

CSV_TEXT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}


def _tokens_to_null(df: DataFrame, tokens: Iterable[str], keep: Sequence[str]) -> DataFrame:
    tokens = list(tokens)
    return df.select(*[
        missing_to_null(F.col(f"`{f.name}`"), tokens).alias(f.name)
        if isinstance(f.dataType, StringType) and f.name not in keep else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def read_csv_text(
    spark: SparkSession, path: str, tokens: Iterable[str] = defaults.MISSING_TOKENS, origin: bool = True
) -> DataFrame:
    """CSV files with a header row, every column as text, missing-value tokens as NULL.

    With ``origin``, a ``source_file`` column names each row's file (unless
    the files have such a column).
    """
    df = spark.read.options(**CSV_TEXT_OPTIONS).csv(path)
    if origin and "source_file" not in df.columns:
        df = df.withColumn("source_file", F.element_at(F.split(F.input_file_name(), "/"), -1))
    return _tokens_to_null(df, tokens, keep=("source_file",))


def read_workbook_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    tokens: Iterable[str] = defaults.MISSING_TOKENS,
    origin: bool = True,
) -> DataFrame:
    """Rows of the workbooks under ``path`` as text.

    With ``origin``, rows keep the workbook name (``source_file``) and the sheet
    row (``row_no``, unless the sheet has a column of that name).
    """
    checkpoint_root(spark)
    rows = workbook_rows(read_workbooks(spark, path, columns).checkpoint())
    if origin and "row_no" not in columns:
        rows = rows.withColumnRenamed("sheet_row", "row_no")
    else:
        rows = rows.drop("sheet_row")
    if not origin and "source_file" not in columns:
        rows = rows.drop("source_file")
    return _tokens_to_null(rows, tokens, keep=("source_file",))


def read_input(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    columns: Sequence[str] | None = None,
    origin: bool = True,
) -> DataFrame:
    """A job input in one of :data:`FORMATS`.

    ``columns`` names the headers to read from workbooks; without it, every
    header found in the workbooks is read.  ``origin`` adds the file name (and
    sheet row) to text inputs.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv_text(spark, path, origin=origin)
    if fmt == "xlsx":
        return read_workbook_text(spark, path, columns or workbook_header_names(spark, path), origin=origin)
    raise ValueError(f"unknown input format {fmt!r}; expected one of {', '.join(FORMATS)}")


def as_number(df: DataFrame, column: str, dtype: str) -> Column:
    """``column`` as ``dtype``: parsed leniently when it is text (bad text gives NULL), cast otherwise."""
    field = df.schema[column]
    col = F.col(f"`{column}`")
    if isinstance(field.dataType, StringType):
        return decimal_or_null(col, "decimal(38,10)").cast(dtype)
    return col.cast(dtype)
