"""Date and month-label rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from agency_metrics import defaults
from agency_metrics.functions.text import strip_space

# English month abbreviations and full names, January to December.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_number(name: Column, names: Iterable[str]) -> Column:
    """1-12 for a (lower-cased) month name from ``names``, else NULL."""
    pairs = []
    for i, n in enumerate(names, start=1):
        pairs += [F.lit(n), F.lit(i)]
    return F.element_at(F.create_map(*pairs), name)


def _first_of_month(year: Column, month: Column) -> Column:
    ok = month.isNotNull() & year.between(1, 9999)
    return F.when(ok, F.make_date(F.when(ok, year), F.when(ok, month), F.lit(1)))


def month_label_start(c: Column | str) -> Column:
    """First day of the month for labels ``MMM-yy`` or ``MMM-yyyy`` (any case, yy is 20yy), else NULL."""
    c = _col(c)
    m = F.regexp_extract(c, r"^([A-Za-z]{3})-([0-9]{2}|[0-9]{4})\z", 1)
    y = F.regexp_extract(c, r"^([A-Za-z]{3})-([0-9]{2}|[0-9]{4})\z", 2)
    year = F.when(F.length(y) == 2, F.lit(2000) + y.cast("int")).otherwise(y.try_cast("int"))
    return F.when(m != "", _first_of_month(year, _month_number(F.lower(m), MONTH_ABBREVIATIONS)))


# Text shapes of known date formats.  Parsing is only tried on text of the
# right shape, since a failed parse costs far more than a pattern test.
_FORMAT_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z",
    "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z",
}


def _try_format(c: Column, fmt: str) -> Column:
    parsed = F.try_to_timestamp(c, F.lit(fmt)).cast("date")
    shape = _FORMAT_SHAPES.get(fmt)
    return F.when(c.rlike(shape), parsed) if shape else parsed


def parse_policy_date(c: Column | str, formats: Iterable[str] = defaults.POLICY_DATE_FORMATS) -> Column:
    """Date from the first matching format, else NULL; a time of day is dropped."""
    c = _col(c)
    return F.coalesce(*[_try_format(c, f) for f in formats])


def parse_expense_month(c: Column | str) -> Column:
    """Month of an expense sheet row as a date.

    Trimmed text with exactly one ``-`` must be ``MMM-yy`` or ``MMM-yyyy`` (any
    case; yy is 20yy) and gives the month's first day, so ``June-25`` and
    ``2025-06`` are NULL.  Other text may be ``MMMM yyyy`` or ``MMM yyyy``
    (first day), or ``yyyy-MM-dd`` (optionally with `` HH:mm:ss``) or
    ``M/d/yyyy`` (that day).  NULL, ``nan`` and anything else give NULL.
    """
    c = _col(c).cast("string")
    t = strip_space(c)
    one_dash = F.size(F.split(t, "-")) == 2
    dashed = month_label_start(t)
    spaced_name = F.lower(F.regexp_extract(t, r"^([A-Za-z]+) ([0-9]{4})\z", 1))
    spaced_year = F.regexp_extract(t, r"^([A-Za-z]+) ([0-9]{4})\z", 2).try_cast("int")
    spaced_month = F.coalesce(_month_number(spaced_name, MONTH_NAMES), _month_number(spaced_name, MONTH_ABBREVIATIONS))
    spaced = F.when(spaced_name != "", _first_of_month(spaced_year, spaced_month))
    full_date = parse_policy_date(t)
    other = F.coalesce(spaced, full_date)
    return F.when(c.isNull() | (F.lower(c) == "nan"), F.lit(None).cast("date")).when(one_dash, dashed).otherwise(other)


def months_until_load(start: Column | str, loaded_at: Column | str) -> Column:
    """Calendar months from the month of ``start`` to that of ``loaded_at`` in UTC; 0 if loaded earlier."""
    month_number = lambda day: F.year(day) * 12 + F.month(day)
    loaded = F.to_utc_timestamp(_col(loaded_at), F.current_timezone())
    return F.greatest(F.lit(0), month_number(loaded) - month_number(_col(start)))
