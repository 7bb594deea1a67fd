"""Archived pages against a plain loop over the rows; licences and archives of empty tables and very long texts."""

import hashlib

import pytest

from agency_metrics.llm import licenses, warc
from agency_metrics.sources.tables import read_table, table_path

PAGES = "page_id bigint, url string, html string"


def expected(pages: list[tuple]) -> dict:
    """What each page's record must say, found by looking at all pages in order of their ids."""
    first, want = {}, {}
    for page_id, html in sorted(pages):
        payload = (html or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        earlier = first.setdefault(digest, page_id) if len(payload) >= 100 else page_id
        kind, refers_to = ("response", None) if earlier == page_id else ("revisit", earlier)
        want[page_id] = (len(payload), digest, kind, refers_to)
    return want


def archived(spark, tables_dir: str) -> dict:
    rows = warc.archived_pages(spark, tables_dir).collect()
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    assert len(found) == len(rows)
    return found


def test_archived_pages_of_a_table(spark, sf_small):
    pages = [(r.page_id, r.html) for r in read_table(spark, sf_small, "pages").select("page_id", "html").collect()]
    assert archived(spark, sf_small) == expected(pages)


@pytest.mark.parametrize("htmls", [
    [],
    # Sizes around the limit in bytes, signs of several bytes, line ends as in record headers, and a text of 3 MB twice.
    [None, "", None, "a" * 99, "a" * 99, "a" * 100, "a" * 100, "é" * 50, "é" * 50, "é" * 49, "é" * 49,
     "WARC/1.1\r\n\r\n" * 20, "WARC/1.1\r\n\r\n" * 20, "long " * 600_000, "long " * 600_000, "a" * 100],
])
def test_archived_pages_of_odd_rows(spark, tmp_path, htmls):
    pages = [(7 * i % 17, html) for i, html in enumerate(htmls)]
    rows = [(page_id, None if page_id % 3 else f"http://x/{page_id} b", html) for page_id, html in pages]
    spark.createDataFrame(rows, PAGES).write.parquet(table_path(str(tmp_path), "pages"))
    assert archived(spark, str(tmp_path)) == expected(pages)


def test_licences_of_empty_tables_and_long_texts(spark):
    schema = "doc_id bigint, text string"
    assert licenses.licences(spark.createDataFrame([], schema)).count() == 0
    filler = "Plain words that license nothing. " * 60_000
    rows = [(1, filler), (2, filler + "\nReleased under the MIT License.\n" + filler), (3, "word " * 400_000)]
    assert {r.doc_id: r.licence for r in licenses.licences(spark.createDataFrame(rows, schema)).collect()} == {1: None, 2: "MIT", 3: None}
