"""Dates and numbers in workbook cells come back as text."""

import io
import zipfile

import pytest

from agency_metrics.sources.workbooks import date_text, decode_workbook

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


@pytest.mark.parametrize("days, from_1904, text", [
    ("45752", False, "2025-04-05"), ("45752.5", False, "2025-04-05 12:00:00"), ("1", False, "1900-01-01"), ("61", False, "1900-03-01"),
    ("44290", True, "2025-04-05"), ("0.25", False, "06:00:00"), ("99999999", False, "99999999"),
])
def test_date_text(days, from_1904, text):
    assert date_text(days, from_1904) == text


def test_only_date_styles_turn_numbers_into_dates():
    formats = ("General", "yyyy\\-mm\\-dd", '0.00" days"', "[h]:mm", "[Red]dd/mm/yy")
    own = "".join(f"<numFmt numFmtId=\"{200 + i}\" formatCode='{f}'/>" for i, f in enumerate(formats))
    styles = "".join(f'<xf numFmtId="{n}"/>' for n in (0, 14, *range(200, 205)))
    cells = "".join(f'<c s="{i}"><v>45752</v></c>' for i in range(7))
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as zf:
        zf.writestr("xl/styles.xml", f'<styleSheet xmlns="{NS}"><numFmts>{own}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{NS}"><sheetData><row r="1">{cells}</row></sheetData></worksheet>')
    day = "2025-04-05"
    assert list(decode_workbook(book.getvalue())) == [(1, ["45752", day, "45752", day, "45752", "45752", day])]
