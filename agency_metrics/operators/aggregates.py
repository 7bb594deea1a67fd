"""Group-by steps shared by the jobs.

Aggregates run partially on the map side before the shuffle, so a hot key
(direct sales, one big branch) is folded into one row per task before it
moves.  A single ``count_distinct`` next to sums is planned by Spark as one
aggregate on (keys, distinct column) followed by one on the keys, without
row duplication.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_MONEY = "decimal(28,2)"
DIFF_MONEY = "decimal(29,2)"


def sales_metrics(
    pos: str = "ref_pos_code",
    nop: str = "nop",
    premium: str = "gross_premium",
    payin: str = "payin_amount",
    payout: str = "payout_amount",
    names: tuple[str, str, str, str, str] = ("active_pos", "nop", "gp", "pii", "po"),
) -> list[Column]:
    """Active POS (distinct non-NULL codes), policy count (non-NULL markers) and three sums."""
    n_pos, n_nop, n_gp, n_pii, n_po = names
    return [
        F.count_distinct(F.col(pos)).alias(n_pos),
        F.count(F.col(nop)).alias(n_nop),
        F.sum(premium).cast(SUM_MONEY).alias(n_gp),
        F.sum(payin).cast(SUM_MONEY).alias(n_pii),
        F.sum(payout).cast(SUM_MONEY).alias(n_po),
    ]


def sales_rollup(
    txn: DataFrame,
    keys: Iterable[str],
    names: tuple[str, str, str, str, str, str] = ("active_pos", "nop", "gp", "pii", "po", "ret"),
    more: Iterable[Column] = (),
) -> DataFrame:
    """Sales metrics per group; retention is the difference of the summed pay-in and pay-out.

    NULL keys form groups of their own; ``more`` are further aggregates.
    """
    keys = list(keys)
    *metric_names, ret = names
    pii, po = metric_names[3], metric_names[4]
    out = txn.groupBy(*keys).agg(*sales_metrics(names=tuple(metric_names)), *more)
    return out.withColumn(ret, (F.col(pii) - F.col(po)).cast(DIFF_MONEY))


def duplicate_keys(df: DataFrame, keys: Iterable[str], count_name: str = "n_rows") -> DataFrame:
    """Keys found in more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def dedupe_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """One row per key.  Meant for keys whose rows are copies of each other."""
    return df.dropDuplicates(list(keys))


def modal_value(column: str, default: str = "Unknown") -> Column:
    """Most frequent non-NULL value, ties to the smallest value; ``default`` if none."""
    return F.coalesce(F.mode(F.col(column), True).cast("string"), F.lit(default)).alias(column)
