"""Continuous ingest of policy export files into the policy table.

Export files land in a folder as they are produced (one landing file per
export file, whole).  A file-source stream picks them up in arrival order;
each micro-batch is checked per ``source_file`` and cleaned exactly like the
batch load.  Accepted files are written to the policy table and rejected
ones to a quarantine table, both partitioned by ``source_file`` with dynamic
partition overwrite.  A micro-batch that is replayed after a stop rewrites
the same partitions with the same rows, and the checkpoint records which
files were consumed, so stopping at any moment and restarting gives the same
final table with no row lost or doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agency_metrics.plans.policy_load import load_policies
from agency_metrics.plans.policy_prep import FILE
from agency_metrics.plans.workbook_prep import EXPORT_SCHEMA, EXPORT_TEXT_COLUMNS, workbook_batch_rows
from agency_metrics.sources.inputs import CSV_TEXT_OPTIONS
from agency_metrics.sources.tables import simple_schema
from agency_metrics.sources.workbooks import decode_files
from agency_metrics.sources.writers import write_partitioned
from agency_metrics.streaming.batches import batch_limit

BINARY_FILE_SCHEMA = simple_schema("path string, modificationTime timestamp, length bigint, content binary")


def ingest_batch(batch: DataFrame, table_path: str, quarantine_path: str, as_of: dt.date | None) -> None:
    """Apply one micro-batch: accepted files to the table, rejected files to quarantine."""
    batch = batch.persist()
    try:
        load_policies(batch, table_path, quarantine_path, as_of)
    finally:
        batch.unpersist()


def ingest_workbook_batch(
    decoded: DataFrame, table_path: str, quarantine_path: str, unreadable_path: str, as_of: dt.date | None
) -> None:
    """Apply one micro-batch of decoded workbooks; unreadable workbooks are recorded with their error."""
    decoded = decoded.persist()
    try:
        rows, unreadable = workbook_batch_rows(decoded)
        ingest_batch(rows, table_path, quarantine_path, as_of)
        write_partitioned(unreadable, unreadable_path, [FILE], partitionOverwriteMode="dynamic")
    finally:
        decoded.unpersist()


def load_date_of_stream(spark: SparkSession, checkpoint_path: str) -> dt.date:
    """The day on which the stream first started, kept beside its checkpoint."""
    path = f"{checkpoint_path.rstrip('/')}-load-date"
    spark.range(1).select(F.current_date().alias("day")).write.mode("ignore").parquet(path)
    return spark.read.parquet(path).first()["day"]


def start_policy_ingest(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    as_of: dt.date | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    file_format: str = "parquet",
    unreadable_path: str | None = None,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landed files are done.

    All rows get the load date ``as_of``, by default the day on which the
    stream first started, also when it is restarted or repeats a batch later.
    A micro-batch takes ``files_per_batch`` files, by default as many as make up a fixed size.
    ``file_format`` is ``parquet`` or ``csv`` for landed tables of export rows,
    or ``xlsx`` for landed export workbooks (one export file each), which are
    decoded inside the micro-batch; unreadable workbooks go to
    ``unreadable_path`` (default: ``<quarantine_path>_unreadable``).
    """
    as_of = as_of or load_date_of_stream(spark, checkpoint_path)
    if file_format == "xlsx":
        files = (
            spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.xlsx")
            .options(**batch_limit(files_per_batch))
            .load(landing_path)
        )
        stream = decode_files(files, EXPORT_TEXT_COLUMNS)
        bad_path = unreadable_path or quarantine_path.rstrip("/") + "_unreadable"

        def apply(df: DataFrame, _batch_id: int) -> None:
            ingest_workbook_batch(df, table_path, quarantine_path, bad_path, as_of)
    else:
        reader = spark.readStream.schema(EXPORT_SCHEMA).options(**batch_limit(files_per_batch))
        if file_format == "csv":
            reader = reader.options(**CSV_TEXT_OPTIONS)
        stream = reader.format(file_format).load(landing_path)

        def apply(df: DataFrame, _batch_id: int) -> None:
            ingest_batch(df, table_path, quarantine_path, as_of)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
