"""Business rules that the jobs use as default parameters.

Every job takes these as arguments, so a caller can change a window, a code
list or a weight without touching the job.
"""

from __future__ import annotations

import datetime as _dt

# Reporting window of the monthly RM rollup (inclusive), on start_date_a.
ROLLUP_START = _dt.date(2025, 4, 1)
ROLLUP_END = _dt.date(2025, 10, 31)

# Window of the payroll join (inclusive), on dt_month_period and start_date_a.
PAYROLL_START = _dt.date(2025, 4, 1)
PAYROLL_END = _dt.date(2025, 8, 31)

# Closing month of the premium forecast: later loads change no forecast.
FORECAST_CLOSING = _dt.date(2025, 10, 1)

# Business types counted by the rollups: new and renewal.  Matched exactly.
COUNTED_BIZ_TYPES = ("N", "R")

# Month labels of the wide monthly pivot, in report order.
PIVOT_MONTHS = ("Apr-25", "May-25", "Jun-25", "Jul-25", "Aug-25", "Sep-25", "Oct-25")

# Segment weights of the branch ranking, in report order.
SEGMENT_WEIGHTS = (("HEALTH", 4), ("LIFE", 2), ("MOTOR", 1), ("SME", 2))

# Efficiency bands: poor at or below POOR_MAX, good above GOOD_ABOVE.
BAND_POOR_MAX = 0.0
BAND_GOOD_ABOVE = 1.99

# Cell texts that spreadsheet readers treat as a missing value.
MISSING_TOKENS = ("", "N/A", "n/a", "NA", "#N/A", "NULL", "null", "None", "nan", "NaN", "<NA>")

# Third-party expiry placeholders turned into NULL by the second cleaning pass.
TP_EXPIRY_PLACEHOLDERS = ("", "blank", "empty")

# Code used for direct sales in exports, and its replacement in the database.
DIRECT_CODE = "DIRECT"
DIRECT_REPLACEMENT = "0"

# Date formats accepted for policy dates.
POLICY_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")

# Valid postal code: six ASCII digits, the first not zero.
PINCODE_PATTERN = r"^[1-9][0-9]{5}\z"

# Log2 of the registers in the sketch of the approximate distinct POS count: a standard error below 1%.
APPROX_POS_LOG_REGISTERS = 14

# Lateness bound of the transaction feed in days: a row arrives at most this
# long after its start date.  The stream keeps its duplicate state this long.
TXN_MAX_LATENESS_DAYS = 150
