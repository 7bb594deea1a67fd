"""Reading the reporting tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TABLES = ("policy_transactions", "policy_export", "payroll", "branch_expense", "branch_report")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table; selecting ``columns`` here lets the scan prune the rest."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def simple_schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, ..."`` text, built without a session.

    Types: string, int, bigint, double, boolean, date, timestamp, binary, decimal(p,s).
    """
    fields = []
    for part in ddl.split(", "):
        name, type_text = part.strip().split(" ", 1)
        fields.append(StructField(name, _simple_type(type_text.strip()), True))
    return StructType(fields)


def _simple_type(text: str) -> DataType:
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", text)
    if match:
        return DecimalType(int(match.group(1)), int(match.group(2)))
    return {
        "string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
        "boolean": BooleanType(), "date": DateType(), "timestamp": TimestampType(), "binary": BinaryType(),
    }[text]
