"""Number rules: strict and lenient amounts, head counts, efficiency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agency_metrics import defaults
from agency_metrics.functions.text import DECIMAL_TEXT, strip_space

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c: Column | str, dtype: str = MONEY) -> Column:
    """The value as a decimal when the text is a decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), strip_space(c).try_cast(dtype))


def bad_amount(c: Column | str) -> Column:
    """True when a non-NULL value is not a decimal number; such a value fails its file."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(DECIMAL_TEXT)


def lenient_amount(c: Column | str, dtype: str = MONEY) -> Column:
    """Decimal value of the text, or 0 when missing or unparseable (``'4,832'``, ``'-'``)."""
    return F.coalesce(decimal_or_null(_col(c).cast("string"), dtype), F.lit(0).cast(dtype))


def lenient_int(c: Column | str) -> Column:
    """Whole number truncated toward zero (``'12.9'`` -> 12, ``'-3.9'`` -> -3), else 0."""
    d = decimal_or_null(_col(c).cast("string"), "decimal(38,10)")
    return F.coalesce(d.try_cast("int"), F.lit(0))


def reset_policy_count(c: Column | str) -> Column:
    """Every non-NULL policy-count marker becomes 0; NULL stays NULL (counted, never summed)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.lit(0)).cast("int")


def efficiency_ratio(retention: Column | str, salary: Column | str) -> Column:
    """Retention per unit of salary as a double, to 2 decimals, 0 when salary is 0.

    Rounding scales by 100 and rounds half to even, then scales back; adding
    0.0 turns a negative zero into zero.
    """
    r = _col(retention).cast("double")
    s = _col(salary).cast("double")
    ratio = F.rint(F.try_divide(r, s) * 100.0) / 100.0
    return F.when((s == 0) | s.isNull(), F.lit(0.0)).otherwise(F.coalesce(ratio, F.lit(0.0))) + F.lit(0.0)


def efficiency_band(
    efficiency: Column | str,
    poor_max: float = defaults.BAND_POOR_MAX,
    good_above: float = defaults.BAND_GOOD_ABOVE,
) -> Column:
    """``poor`` at or below ``poor_max``, ``good`` above ``good_above``, else ``average``."""
    e = F.coalesce(_col(efficiency), F.lit(0.0))
    return F.when(e <= poor_max, F.lit("poor")).when(e > good_above, F.lit("good")).otherwise(F.lit("average"))
