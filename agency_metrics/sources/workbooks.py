"""Spreadsheet workbooks (``.xlsx``) read as Spark jobs.

A folder of workbooks is read with the ``binaryFile`` source, so files are
spread over tasks and decoded where they land; a workbook cannot be split, so
parallelism comes from the number of files.  Only the first sheet is read,
row 1 being the header.  Rows leave the task while the sheet is being decoded,
so its memory holds the packed file, the texts the workbook shares between
cells, and one batch of rows.  A file that fails to decode yields a row with
its error instead of failing the job; rows decoded before the failure are left
out when the rows are read, so a broken workbook gives none.

Cell text follows the Office Open XML conventions: strings are inline or
shared strings, and characters XML cannot carry are written ``_xHHHH_``.  A
date is stored as a number of days whose cell style shows it as a date; it is
read as ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from typing import IO
from xml.etree import ElementTree as ET

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_NOT_XML = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")

# Most rows one sheet can hold (including the header row).
SHEET_MAX_ROWS = 1_048_576


# Number formats that show dates or times, by their fixed numbers (46 is a duration).
_DATE_FORMATS = {*range(14, 23), *range(27, 37), 45, 47, *range(50, 59)}
# Parts of a number format that are shown as they are, or give a colour or language.
_FORMAT_TEXT = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_DURATION = re.compile(r"\[(h+|m+|s+)\]", re.IGNORECASE)

# Decoded rows that travel together.
ROWS_PER_BATCH = 10_000


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text_of(node: ET.Element) -> str:
    """Text of a string item: plain ``<t>`` or rich-text runs, phonetic hints skipped."""
    parts = []
    for child in node:
        tag = child.tag.rsplit("}", 1)[-1]
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            for t in child.iter(f"{{{_NS}}}t"):
                parts.append(t.text or "")
    return _unescape("".join(parts))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find(f"{{{_NS}}}sheets/{{{_NS}}}sheet")
        rid = sheet.get(f"{{{_REL_NS}}}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{{{_PKG_REL_NS}}}Relationship"):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else "xl/" + target
    except KeyError:
        pass
    return "xl/worksheets/sheet1.xml"


def _date_styles(zf: zipfile.ZipFile) -> list[bool]:
    """For each cell style whether it shows numbers as dates."""
    if "xl/styles.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/styles.xml"))
    own = {f.get("numFmtId"): f.get("formatCode") or "" for f in root.iter(f"{{{_NS}}}numFmt")}

    def shows_date(number: str) -> bool:
        if number not in own:
            return int(number) in _DATE_FORMATS
        return not _DURATION.search(own[number]) and bool(re.search("[ymdhs]", _FORMAT_TEXT.sub("", own[number]), re.IGNORECASE))

    return [shows_date(xf.get("numFmtId", "0")) for xf in root.iterfind(f"{{{_NS}}}cellXfs/{{{_NS}}}xf")]


def _counts_from_1904(zf: zipfile.ZipFile) -> bool:
    if "xl/workbook.xml" not in zf.namelist():
        return False
    settings = ET.fromstring(zf.read("xl/workbook.xml")).find(f"{{{_NS}}}workbookPr")
    return settings is not None and settings.get("date1904") in ("1", "true")


def date_text(days: str, from_1904: bool = False) -> str:
    """The date or time that a number of days stands for; a number outside the calendar stays as it is."""
    whole, seconds = divmod(round(float(days) * 86400), 86400)
    if not whole and seconds:
        return str(dt.timedelta(seconds=seconds)).zfill(8)
    if not from_1904 and whole < 60:
        whole += 1  # this calendar has a 29 February 1900
    try:
        moment = (dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30)) + dt.timedelta(whole, seconds)
    except OverflowError:
        return days
    return moment.isoformat(" ").removesuffix(" 00:00:00")


def _children(xml: IO[bytes], parent_tag: str, tag: str) -> Iterator[tuple[ET.Element, ET.Element]]:
    """Each ``tag`` element with its parent, as soon as it is read; clearing the parent frees what has been read."""
    parent = None
    for event, node in ET.iterparse(xml, events=("start", "end")):
        name = node.tag.rsplit("}", 1)[-1]
        if event == "start" and name == parent_tag:
            parent = node
        elif event == "end" and name == tag and parent is not None:
            yield parent, node


def _cell_text(node: ET.Element, shared: list[str], dates: list[bool], from_1904: bool) -> str | None:
    kind = node.get("t", "n")
    if kind == "inlineStr":
        is_node = node.find(f"{{{_NS}}}is")
        return _text_of(is_node) if is_node is not None else None
    v = node.find(f"{{{_NS}}}v")
    raw = v.text if v is not None else None
    if raw is None:
        return None
    if kind == "s":
        return shared[int(raw)]
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    if kind == "d":
        return raw.replace("T", " ").removesuffix(" 00:00:00")
    if kind == "n" and dates and dates[int(node.get("s", 0))]:
        return date_text(raw, from_1904)
    return _unescape(raw)


def decode_workbook(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Rows of the first sheet as (sheet row number, cell texts); empty cells are None."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        with zf.open("xl/sharedStrings.xml") as strings:
            for parent, node in _children(strings, "sst", "si"):
                shared.append(_text_of(node))
                parent.clear()
    dates, from_1904 = _date_styles(zf), _counts_from_1904(zf)
    with zf.open(_first_sheet_path(zf)) as sheet:
        row_no = 0
        for rows, row in _children(sheet, "sheetData", "row"):
            row_no = int(row.get("r") or row_no + 1)
            cells: dict[int, str] = {}
            for place, cell in enumerate(row.iterfind(f"{{{_NS}}}c")):
                value = _cell_text(cell, shared, dates, from_1904)
                if value is not None:
                    cells[_column_index(cell.get("r")) if cell.get("r") else place] = value
            rows.clear()
            if cells:
                yield row_no, [cells.get(i) for i in range(max(cells) + 1)]


def workbook_schema(columns: Sequence[str]) -> StructType:
    """Schema of decoded rows: location, file, sheet row, one text column per header, error."""
    return StructType(
        [StructField("workbook_path", StringType()), StructField("source_file", StringType()), StructField("sheet_row", IntegerType())]
        + [StructField(c, StringType()) for c in columns]
        + [StructField("error", StringType())]
    )


def _decode_file(path: str, content: bytes, columns: Sequence[str]) -> Iterator[list[tuple]]:
    """The rows of one workbook in batches, and a row with the error if a part of it cannot be read."""
    name = os.path.basename(path)
    rows: list[tuple] = []
    places: list[int | None] | None = None
    try:
        for sheet_row, cells in decode_workbook(content):
            if places is None:
                positions = {h: i for i, h in enumerate(cells)}
                places = [positions.get(c) for c in columns]
                continue
            rows.append((path, name, sheet_row, *[cells[i] if i is not None and i < len(cells) else None for i in places], None))
            if len(rows) == ROWS_PER_BATCH:
                yield rows
                rows = []
    except Exception as exc:  # a bad file fails alone and is reported
        rows = [(path, name, None, *[None] * len(columns), f"{type(exc).__name__}: {exc}")]
    if rows:
        yield rows


def _decode_batches(columns: Sequence[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("workbook_path", pa.string()), ("source_file", pa.string()), ("sheet_row", pa.int32())]
                       + [(c, pa.string()) for c in columns] + [("error", pa.string())])
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            for rows in _decode_file(path, content.as_py(), columns):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def decode_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode a frame of ``binaryFile`` rows (``path``, ``content``), batch or streaming, into workbook rows."""
    cols = list(columns)
    return files.select("path", "content").mapInArrow(lambda it: _decode_batches(cols, it), workbook_schema(cols))


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str], glob: str = "*.xlsx") -> DataFrame:
    """Decoded rows of every workbook under ``path`` plus one error row per unreadable file.

    Data rows have ``error`` NULL.  A file that breaks half-way has both, so
    read the data through :func:`workbook_rows`, which leaves such files out.
    Columns missing from a workbook's header are NULL.  Store the result
    first, so that files are decoded once.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return decode_files(files, columns)


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("source_file", pa.string()), ("position", pa.int32()), ("column_name", pa.string())])
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            name = os.path.basename(path)
            try:
                header = next(iter(decode_workbook(contents[i].as_py())), (0, []))[1]
            except Exception:  # an unreadable file has no header; its rows are reported by read_workbooks
                header = []
            recs = [{"source_file": name, "position": j, "column_name": h} for j, h in enumerate(header) if h is not None]
            yield pa.RecordBatch.from_pylist(recs, schema=schema)


def workbook_headers(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Header cells (row 1) of every workbook under ``path``: file, position, name."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    schema = StructType([StructField("source_file", StringType()), StructField("position", IntegerType()),
                         StructField("column_name", StringType())])
    return files.select("path", "content").mapInArrow(_header_batches, schema)


def workbook_header_names(spark: SparkSession, path: str, glob: str = "*.xlsx") -> list[str]:
    """Distinct header names of the workbooks, in order of first position (a few dozen names)."""
    names = workbook_headers(spark, path, glob).groupBy("column_name").agg(F.min("position").alias("p")).collect()
    return [r["column_name"] for r in sorted(names, key=lambda r: (r["p"], r["column_name"]))]


def workbook_rows(decoded: DataFrame) -> DataFrame:
    """Data rows of the readable workbooks; none of a workbook that broke half-way."""
    broken = decoded.where(F.col("error").isNotNull()).select("workbook_path").distinct()
    return decoded.where(F.col("error").isNull()).join(broken, "workbook_path", "left_anti").drop("workbook_path", "error")


def workbook_status(decoded: DataFrame) -> DataFrame:
    """Per workbook: whether it was read, its data rows and the error if any."""
    return decoded.groupBy("workbook_path", "source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("error").alias("error"),
    ).select("source_file", F.col("error").isNull().alias("ok"),
             F.when(F.col("error").isNull(), F.col("n")).otherwise(0).alias("n_rows"), "error")


def scan_workbook_folder(spark: SparkSession, path: str, columns: Sequence[str], output_path: str, glob: str = "*.xlsx") -> DataFrame:
    """Decode every workbook under ``path`` once; write rows and per-file status.

    Rows go to ``<output_path>/rows`` and the status (one row per workbook,
    with the error of an unreadable one) to ``<output_path>/status``.  Returns
    the rows read back.
    """
    out = output_path.rstrip("/")
    decoded = read_workbooks(spark, path, columns, glob)
    decoded.write.mode("overwrite").parquet(f"{out}/decoded")
    stored = spark.read.schema(workbook_schema(columns)).parquet(f"{out}/decoded")
    workbook_status(stored).write.mode("overwrite").parquet(f"{out}/status")
    workbook_rows(stored).write.mode("overwrite").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")
