"""Pivot and unpivot steps.  Reports are computed long and widened last."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_month_pivot(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    months: Sequence[str],
    metrics: Sequence[tuple[str, str]],
) -> DataFrame:
    """One column ``<prefix>_<month>`` per (metric, month), metric by metric.

    ``metrics`` pairs an output prefix with a column.  A month the group lacks
    is NULL.  The month list is given, so no job runs to discover it.
    """
    cols = [
        F.sum(F.when(F.col(label) == m, F.col(c))).alias(f"{prefix}_{m}")
        for prefix, c in metrics
        for m in months
    ]
    return df.groupBy(*keys).agg(*cols)


def unpivot_metrics(
    df: DataFrame,
    ids: Sequence[str],
    metrics: Sequence[tuple[str, str]],
    value_type: str,
    metric_name: str = "metric",
    value_name: str = "value",
) -> DataFrame:
    """One row per input row and metric; ``metrics`` pairs a display name with a column."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias(metric_name), F.col(c).cast(value_type).alias(value_name)) for name, c in metrics])
    ).alias("_m")
    return df.select(*ids, stacked).select(*ids, f"_m.{metric_name}", f"_m.{value_name}")


def segment_sums(
    df: DataFrame,
    key: str,
    segment: str,
    segments: Iterable[str],
    measures: Sequence[tuple[str, str]],
    dtype: str,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per ``key``: sum of each measure for each listed segment, 0 when none.

    One aggregate over one scan gives every (measure, segment) column
    ``<measure>|<segment>``; segments outside the list add nothing.  ``extra``
    aggregates are computed in the same pass.
    """
    cols = [
        F.coalesce(F.sum(F.when(F.col(segment) == s, F.col(c))), F.lit(0)).cast(dtype).alias(f"{m}|{s}")
        for m, c in measures
        for s in segments
    ]
    return df.groupBy(key).agg(*cols, *extra)
