"""Input checks that reject a table before any work is done."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class InputError(ValueError):
    """The input table cannot be processed."""


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Fail naming every missing column (exact case); otherwise return ``df``."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise InputError(f"missing required columns: {', '.join(missing)}")
    return df


def require_data(df: DataFrame, non_null: Iterable[str] = ()) -> dict[str, int]:
    """Fail on an empty table or on a column that is NULL in every row.

    One aggregate job returns the row count and each column's non-NULL count.
    """
    cols = list(non_null)
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols]).first()
    counts = row.asDict()
    if counts["_rows"] == 0:
        raise InputError("input table is empty")
    empty = [c for c in cols if counts[c] == 0]
    if empty:
        raise InputError(f"no data in column(s): {', '.join(empty)}")
    return counts
