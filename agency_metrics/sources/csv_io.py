"""CSV files that read back exactly as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from agency_metrics.sources.writers import CSV_TIMESTAMP_FORMAT, write_csv

# Spark's CSV reader turns a quoted empty field into the reader's emptyValue
# and then treats a value equal to nullValue ('') as NULL, so '' and NULL
# would collapse.  Reading "" as this marker first keeps them apart; the
# marker (a lone NUL character) is not a value text columns hold.
_EMPTY_MARKER = "\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": _EMPTY_MARKER,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def read_csv_exact(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with the given schema; NULL and '' stay apart."""
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    cols = [
        F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV files with a header under ``path`` and read them back typed."""
    write_csv(df, path)
    return read_csv_exact(spark, path, df.schema)
