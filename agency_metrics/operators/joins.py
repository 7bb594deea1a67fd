"""Join steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def with_join_keys(df: DataFrame, keys: Sequence[str], prefix: str, tag: str) -> DataFrame:
    """Adds text join keys ``<prefix>0..n``: the keys, or a row marker when any key is NULL.

    A NULL key never matches, yet hash partitioning would send every such
    row to one partition.  The marker (``tag`` plus the row's content as
    JSON) is unique per distinct row and differs between sides with different
    tags, so such rows spread out and still match nothing.  Windows and joins
    that partition by these columns share one shuffle.
    """
    marker = F.concat(F.lit(f"\u0000{tag}:"), F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    any_null = _any_null(keys)
    cols = [
        F.when(any_null, marker if i == 0 else F.lit("")).otherwise(F.col(k).cast("string")).alias(f"{prefix}{i}")
        for i, k in enumerate(keys)
    ]
    return df.select("*", *cols)


def join_on_keys(left: DataFrame, right: DataFrame, left_prefix: str, right_prefix: str, n: int, how: str) -> DataFrame:
    """Equi-join on key columns made by :func:`with_join_keys`; the key columns are dropped."""
    cond = None
    for i in range(n):
        term = F.col(f"{left_prefix}{i}") == F.col(f"{right_prefix}{i}")
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, how)
    return joined.drop(*[f"{left_prefix}{i}" for i in range(n)], *[f"{right_prefix}{i}" for i in range(n)])


def full_join_nulls_apart(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str]) -> DataFrame:
    """Full outer equi-join on text keys where a NULL key never matches, without piling NULL keys up.

    Key names must differ between the two sides.
    """
    lft = with_join_keys(left, left_keys, "_lk", "L")
    rgt = with_join_keys(right, right_keys, "_rk", "R")
    return join_on_keys(lft, rgt, "_lk", "_rk", len(left_keys), "full")
