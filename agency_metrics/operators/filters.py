"""Row filters.  All are plain predicates, so Catalyst pushes them into the scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agency_metrics import defaults


def filter_date_window(df: DataFrame, column: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose date ``column`` lies in [start, end]; NULL dates are dropped."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def filter_biz_type(df: DataFrame, column: str = "biz_type", codes: Iterable[str] = defaults.COUNTED_BIZ_TYPES) -> DataFrame:
    """Rows whose business type is exactly one of ``codes`` (case and spaces matter)."""
    return df.where(F.col(column).isin(*codes))


def filter_branch(df: DataFrame, branch: str | None, column: str = "d_branch") -> DataFrame:
    """One branch's rows; ``None`` selects the rows without a branch."""
    return df.where(F.col(column).eqNullSafe(F.lit(branch)))


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Rows where none of ``keys`` is NULL."""
    return df.na.drop(how="any", subset=list(keys))


def counted_sales(
    txn: DataFrame,
    start: dt.date,
    end: dt.date,
    date_column: str = "start_date_a",
    codes: Iterable[str] = defaults.COUNTED_BIZ_TYPES,
) -> DataFrame:
    """Transactions of the counted business types starting inside the window."""
    return filter_biz_type(filter_date_window(txn, date_column, start, end), "biz_type", codes)
