"""Workbooks are decoded row by row, and one that breaks half-way gives no rows.

The workbooks are made up for these tests.
"""

import io
import tracemalloc
import zipfile

from agency_metrics.sources.workbooks import ROWS_PER_BATCH, decode_workbook, read_workbooks, scan_workbook_folder, workbook_status

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def _workbook(n_rows: int, end: str = "</sheetData></worksheet>") -> bytes:
    row = lambda i, a, b: f'<row r="{i}"><c r="A{i}" t="inlineStr"><is><t>{a}</t></is></c><c r="B{i}"><v>{b}</v></c></row>'
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w", zipfile.ZIP_DEFLATED) as zf:
        with zf.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(f'<worksheet xmlns="{NS}"><sheetData>{row(1, "name", "amount").replace("<v>amount</v>", "<v>amount</v>")}'.encode())
            for i in range(2, n_rows + 2):
                sheet.write(row(i, f"n{i % 7}", i).encode())
            sheet.write(end.encode())
    return book.getvalue()


def test_memory_does_not_grow_with_the_rows():
    def peak(n_rows: int) -> int:
        content = _workbook(n_rows)
        tracemalloc.start()
        try:
            assert sum(1 for _ in decode_workbook(content)) == n_rows + 1
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(40_000) < 1.5 * peak(4_000) + 100_000


def test_a_workbook_that_breaks_half_way_gives_no_rows(spark, tmp_path):
    books = tmp_path / "books"
    (books / "more").mkdir(parents=True)
    (books / "good.xlsx").write_bytes(_workbook(30))
    (books / "broken.xlsx").write_bytes(_workbook(3 * ROWS_PER_BATCH, end="<row"))
    (books / "more" / "broken.xlsx").write_bytes(_workbook(5))
    rows = scan_workbook_folder(spark, str(books), ["name", "amount"], str(tmp_path / "out"))
    assert sorted((r.source_file, n) for r, n in [(r, r["count"]) for r in rows.groupBy("source_file").count().collect()]) == [
        ("broken.xlsx", 5), ("good.xlsx", 30)]
    status = sorted((r.source_file, r.ok, r.n_rows) for r in workbook_status(read_workbooks(spark, str(books), ["name"])).collect())
    assert status == [("broken.xlsx", False, 0), ("broken.xlsx", True, 5), ("good.xlsx", True, 30)]
