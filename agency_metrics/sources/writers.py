"""Writers for partitioned tables and CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# CSV options that round-trip text exactly: no trimming, RFC 4180 quoting
# (a quote doubles), NULL as an empty unquoted field, '' as "", and
# timestamps with microseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str], fmt: str = "parquet", **options: str) -> None:
    """Write one folder per key value (NULL included) and replace what was there.

    Everything under ``path`` is replaced, whatever the session's overwrite
    mode; pass ``partitionOverwriteMode="dynamic"`` to replace only the
    folders of the keys in ``df``.

    The rebalance hint groups rows by key before the write so each folder
    gets few files, while AQE splits a hot key's rows over several tasks
    instead of one.
    """
    balanced = df.hint("rebalance", *keys)
    options = {"partitionOverwriteMode": "static", **options}
    balanced.write.mode("overwrite").options(**options).partitionBy(*keys).format(fmt).save(path)


def write_together(df: DataFrame, path: str, key: str, order: Sequence[str] = (), fmt: str = "parquet", **options: str) -> None:
    """Write rows with the same key next to each other, in files whose number follows the size of the data.

    Small groups share a file and large ones fill several; every file keeps
    the key column, so a group is found by a filter.
    """
    df.hint("rebalance", key).sortWithinPartitions(key, *order).write.mode("overwrite").options(**options).format(fmt).save(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 CSV with a header row and no index column."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
