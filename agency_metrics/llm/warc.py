"""Write web pages to WARC archives and read archives as a Spark data source.

Writing: pages with equal payloads are stored once; later copies become
``revisit`` records that refer to the first.  Records are lines of Spark's text
writer (WARC ends a record with two line breaks), so any store Spark writes to
will do, and a lost task leaves no half-written archive.

Reading: ``spark.read.format("warc")`` plans partitions of whole archive
files, small ones together.  Filters on header columns (``record_type``,
``record_id``, ``target_uri``, ``refers_to``, ``payload_digest``) are pushed
into the reader, which parses a record's headers first and skips the payload of
records that fail them, and of all records with the option ``payload=false``.

A NULL payload counts as empty.  Payloads shorter than ``MIN_REVISIT_BYTES``
are always stored.  A page whose id repeats is stored as often as it occurs; a
page without an id never stands for others that have one.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from agency_metrics.llm.exact_dedup import FREQUENT_SHARE
from agency_metrics.session import checkpoint_root, new_work_dir
from agency_metrics.sources.tables import read_table

MIN_REVISIT_BYTES = 100
END_OF_RECORD = "\r\n\r\n"
SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary")
#: The columns filters can be pushed down on, and the headers they come from.
HEADERS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
#: Bytes of archive files planned into one partition, and of payload returned in one batch.
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 8 << 20


def _record(kind: Column, headers: dict[str, Column], block: Column) -> Column:
    """One WARC record; headers that are NULL are left out."""
    lines = [F.concat(F.lit(f"\r\n{name}: "), value) for name, value in headers.items()]
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, *[F.coalesce(x, F.lit("")) for x in lines],
                    F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(END_OF_RECORD), block)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per page to archive files in the new folder ``path``."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    checkpoint_root(pages.sparkSession)
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("bigint")})
    # Only payloads that repeat need a first page; their table holds no payload.
    first = (
        rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select(F.col("digest").alias("same"), "first_id", "n")
    )
    first = first.checkpoint()
    # Pages with a very common payload meet its first page where they are read, all others after a shuffle.
    often = F.col("n") > FREQUENT_SHARE * rows.count()
    common = rows.join(F.broadcast(first.where(often)), F.col("digest") == F.col("same"), "left")
    rest = common.where("same is null").select(*rows.columns).join(first.where(~often), F.col("digest") == F.col("same"), "left")
    joined = common.where("same is not null").unionByName(rest)
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END_OF_RECORD), F.col("payload"))
    record = _record(
        F.when(again, "revisit").otherwise("response"),
        {
            "WARC-Record-ID": name(F.col("page_id")),
            "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            "WARC-Target-URI": F.regexp_replace("url", r"\s+", "%20"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
            "WARC-Refers-To": F.when(again, name(F.col("first_id"))),
            "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "X-Payload-Length": F.col("size").cast("string"),
            "Content-Type": F.lit("application/http; msgtype=response"),
        },
        F.when(again, "").otherwise(http),
    )
    joined.select(record.alias("value")).write.option("lineSep", END_OF_RECORD).text(path, compression="gzip")


@dataclass
class Archives(InputPartition):
    """Files that one task reads, one after the other."""

    paths: list[str]


class WarcReader(DataSourceReader):
    """Plans archive files and reads their records."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if column not in HEADERS or isinstance(f, IsNotNull):
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[InputPartition]:
        store, root = pafs.FileSystem.from_uri(self.path)
        found = store.get_file_info(root)
        files = [found] if found.is_file else store.get_file_info(pafs.FileSelector(root, recursive=True))
        parts: list[list[str]] = [[]]
        size = 0
        for f in sorted((f for f in files if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path):
            if parts[-1] and size + f.size > PARTITION_BYTES:
                parts.append([])
                size = 0
            parts[-1].append(f.path)
            size += f.size
        return [Archives(p) for p in parts]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                file = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
                for row in self._records(file):
                    rows.append(row)
                    size += len(row[-1] or b"") + 200
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        yield _batch(rows)

    def _records(self, file: io.BufferedIOBase) -> Iterator[tuple]:
        while headers := _headers(file):
            length = int(headers.get("content-length", 0))
            values = {column: _bare(headers.get(header)) for column, header in HEADERS.items()}
            if any(values[column] not in wanted for column, wanted in self.wanted.items()):
                file.seek(length, io.SEEK_CUR)
                continue
            payload = None
            if self.payload and values["record_type"] != "revisit":
                payload = file.read(length)
                if headers.get("content-type", "").startswith("application/http"):
                    payload = payload.partition(b"\r\n\r\n")[2]
            else:
                file.seek(length, io.SEEK_CUR)
            size = headers.get("x-payload-length")
            yield *values.values(), int(size) if size else None if payload is None else len(payload), payload


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    """The headers of the next record by lower-case name; empty at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return {}
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:80]!r}")
    headers = {"version": line.decode().strip()}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def _bare(value: str | None) -> str | None:
    """A header value without the brackets of an id or the name of a digest's method."""
    return value.removeprefix("<").removesuffix(">").removeprefix("sha256:") if value is not None else None


ARROW_SCHEMA = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(ARROW_SCHEMA)
    return pa.record_batch([pa.array(list(c), type=f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``: a file or folder of plain or gzip-compressed archives."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archives at ``path``; turns on filter pushdown for Python data sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    uri = path if "://" in path else "file://" + quote(path.removeprefix("file:"))
    return spark.read.format("warc").option("payload", str(payload).lower()).load(uri)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder, and read every record back."""
    path = new_work_dir(spark, "warc") + "/archives"
    write_archives(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]), path)
    records = read_archives(spark, path)
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("bigint")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "target_uri")
