"""Text rules: missing-value tokens, id normalisation, load markers, codes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from agency_metrics import defaults

# A decimal number in plain or exponent form, surrounding white space allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space, the characters ``\s`` matches.
_WHITE_SPACE = " \t\n\r\f\x0b"


def strip_space(c: Column | str) -> Column:
    """Removes surrounding ASCII white space (tabs and line breaks too); a set trim, no regex."""
    return F.trim(_col(c), F.lit(_WHITE_SPACE))


def missing_to_null(c: Column | str, tokens: Iterable[str] = defaults.MISSING_TOKENS) -> Column:
    """NULL when the whole value is one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number (surrounding white space allowed)."""
    return _col(c).rlike(DECIMAL_TEXT)


# Sign, integer digits without leading zeros, fraction digits without
# trailing zeros of a plain decimal number (white space already stripped).
_PLAIN_PARTS = r"^([+-]?)0*([0-9]*?)(?:\.([0-9]*?)0*)?$"


# Sign, integer digits, fraction digits and exponent of a number in exponent form.
_EXPONENT_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]{1,3})$"


def _without_exponent(t: Column) -> Column:
    """A number in exponent form written out, by moving its decimal point as text."""
    part = lambda i: F.regexp_extract(t, _EXPONENT_PARTS, i)
    digits, point = F.concat(part(2), part(3)), F.length(part(2)) + part(4).try_cast("int")
    padded = F.concat(F.repeat(F.lit("0"), -point), digits, F.repeat(F.lit("0"), point - F.length(digits)))
    whole = F.greatest(point, F.lit(0))
    return F.concat(part(1), F.substring(padded, F.lit(1), whole), F.lit("."), F.substring(padded, whole + 1, F.length(padded)))


def _shortest(t: Column) -> Column:
    """A plain decimal number without needless zeros, point or plus sign."""
    sign, int_part, frac_part = (F.regexp_extract(t, _PLAIN_PARTS, i) for i in (1, 2, 3))
    return F.when((int_part == "") & (frac_part == ""), F.lit("0")).otherwise(
        F.concat(
            F.when(sign == "-", F.lit("-")).otherwise(F.lit("")),
            F.when(int_part == "", F.lit("0")).otherwise(int_part),
            F.when(frac_part != "", F.concat(F.lit("."), frac_part)).otherwise(F.lit("")),
        )
    )


def normalize_id(c: Column | str) -> Column:
    """Shortest plain form of a numeric id; other text kept; NULL, ``nan`` or ``NaN`` gives ''.

    ``100234.0`` -> ``100234``, ``007`` -> ``7``, ``12.50`` -> ``12.5``,
    ``1e3`` -> ``1000``.  Numbers are rewritten as text, so ids of any length
    stay exact; exponents of more than three digits are kept as they are.
    """
    c = _col(c)
    t = strip_space(c)
    return (
        F.when(c.isNull() | c.isin("nan", "NaN"), F.lit(""))
        .when(c.rlike(_PLAIN_DECIMAL), _shortest(t))
        # The rare exponent form is worked out in a lambda, which keeps it out of the generated code of all rows.
        .when(c.rlike(DECIMAL_TEXT) & t.rlike(_EXPONENT_PARTS),
              F.transform(F.array(t), lambda x: _shortest(_without_exponent(x)))[0])
        .otherwise(c)
    )


def composite_key(c_no: Column | str, inst_no: Column | str, sep: str = "") -> Column:
    """Policy key: normalised customer number, ``sep``, normalised instalment number.

    With the default empty separator, (12, 3) and (1, 23) give the same key;
    see the key-collision job.
    """
    return F.concat_ws(sep, normalize_id(c_no), normalize_id(inst_no))


def add_load_marker(c: Column | str) -> Column:
    """``'~'`` plus the text, or ``''`` when NULL or empty (marks text for bulk loaders)."""
    s = _col(c).cast("string")
    return F.when(s.isNull() | (s == ""), F.lit("")).otherwise(F.concat(F.lit("~"), s))


def strip_load_marker(c: Column | str) -> Column:
    """Removes every ``~``; NULL stays NULL."""
    return F.replace(_col(c), F.lit("~"), F.lit(""))


def recode_direct(c: Column | str, code: str = defaults.DIRECT_CODE, replacement: str = defaults.DIRECT_REPLACEMENT) -> Column:
    """Exactly ``DIRECT`` becomes ``'0'``; any other value, NULL included, is kept."""
    c = _col(c)
    return F.when(c == code, F.lit(replacement)).otherwise(c)


def placeholder_to_null(c: Column | str, placeholders: Iterable[str] = defaults.TP_EXPIRY_PLACEHOLDERS) -> Column:
    """NULL for exact placeholder values such as ``''``, ``blank`` or ``empty``."""
    c = _col(c)
    return F.when(~c.isin(*placeholders), c)


def strip_name(c: Column | str) -> Column:
    """A name without surrounding white space of any script; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def clean_text(c: Column | str) -> Column:
    """NULL or exactly ``nan`` becomes ``''``; then surrounding white space is removed."""
    c = _col(c).cast("string")
    base = F.when(c.isNull() | (c == "nan"), F.lit("")).otherwise(c)
    return strip_name(base)


def normalize_segment(c: Column | str) -> Column:
    """Upper-cases a segment without trimming it, so ``'Motor '`` stays apart from ``MOTOR``."""
    return F.upper(_col(c))


def safe_branch_name(c: Column | str) -> Column:
    """File-safe branch label: ``/``, ``\\`` and space become ``_``; NULL stays NULL."""
    return F.translate(_col(c), "/\\ ", "___")


def pincode_valid(c: Column | str, pattern: str = defaults.PINCODE_PATTERN) -> Column:
    """True for exactly six ASCII digits, the first not zero; false otherwise and for NULL."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))
