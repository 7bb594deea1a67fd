"""``Column -> Column`` rules shared by the jobs."""

from agency_metrics.functions.dates import month_label_start, parse_expense_month, parse_policy_date
from agency_metrics.functions.numbers import (
    bad_amount,
    decimal_or_null,
    efficiency_band,
    efficiency_ratio,
    lenient_amount,
    lenient_int,
    reset_policy_count,
)
from agency_metrics.functions.text import (
    add_load_marker,
    clean_text,
    composite_key,
    is_decimal_text,
    missing_to_null,
    normalize_id,
    normalize_segment,
    pincode_valid,
    placeholder_to_null,
    recode_direct,
    safe_branch_name,
    strip_load_marker,
    strip_name,
    strip_space,
)

__all__ = [
    "add_load_marker",
    "bad_amount",
    "clean_text",
    "composite_key",
    "decimal_or_null",
    "efficiency_band",
    "efficiency_ratio",
    "is_decimal_text",
    "lenient_amount",
    "lenient_int",
    "missing_to_null",
    "month_label_start",
    "normalize_id",
    "normalize_segment",
    "parse_expense_month",
    "parse_policy_date",
    "pincode_valid",
    "placeholder_to_null",
    "recode_direct",
    "reset_policy_count",
    "safe_branch_name",
    "strip_load_marker",
    "strip_name",
    "strip_space",
]
