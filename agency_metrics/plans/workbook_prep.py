"""Policy exports prepared for loading straight from their workbooks.

Spreadsheets store dates and amounts as numbers; the workbook reader turns them
back into text, so the rules of :mod:`agency_metrics.plans.policy_prep` apply
unchanged.  Workbooks are decoded once, into the shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.plans.policy_prep import FILE, accepted_rows, ingest_status, load_date_of, normalize_missing, prepare
from agency_metrics.session import new_work_dir
from agency_metrics.sources.tables import simple_schema
from agency_metrics.sources.workbooks import read_workbooks, workbook_rows, workbook_schema
from agency_metrics.sources.writers import write_partitioned

EXPORT_SCHEMA = simple_schema(
    "source_file string, row_no int, exported_at timestamp, c_no string, inst_no string, policy_no string, "
    "start_date string, expiry_date string, tp_expiry_date string, rm_code string, ref_pos_code string, "
    "d_branch string, segment string, biz_type string, nop string, gross_premium string, payin_amount string, "
    "payout_amount string, remarks string"
)
EXPORT_TEXT_COLUMNS = tuple(f.name for f in EXPORT_SCHEMA.fields if f.name != FILE)


def workbook_batch_rows(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Export rows typed like the export table, and unreadable workbooks, from decoded workbook rows.

    ``row_no`` comes from the sheet's ``row_no`` column, else the sheet row;
    ``exported_at`` text is read as UTC.
    """
    rows = workbook_rows(decoded)
    exported = F.coalesce(*[F.try_to_timestamp(F.concat("exported_at", F.lit("Z")), F.lit(f)) for f in ("yyyy-MM-dd HH:mm:ssX", "yyyy-MM-ddX")])
    typed = rows.select(
        FILE,
        F.coalesce(F.col("row_no").try_cast("int"), F.col("sheet_row")).alias("row_no"),
        exported.alias("exported_at"),
        *[c for c in EXPORT_TEXT_COLUMNS if c not in ("row_no", "exported_at")],
    )
    unreadable = decoded.where(F.col("error").isNotNull()).select(FILE, "error")
    return typed, unreadable


def prepare_workbooks(spark: SparkSession, folder: str, output_path: str, as_of: dt.date | None = None) -> DataFrame:
    """Prepare every workbook under ``folder``; returns the prepared rows.

    ``<output_path>/prepared`` gets one folder per accepted workbook, and
    ``<output_path>/failed`` the unreadable and rejected workbooks with the
    reason.
    """
    out, decoded_path = output_path.rstrip("/"), new_work_dir(spark, "workbook-prep") + "/decoded"
    read_workbooks(spark, folder, EXPORT_TEXT_COLUMNS).write.parquet(decoded_path)
    typed, unreadable = workbook_batch_rows(spark.read.schema(workbook_schema(EXPORT_TEXT_COLUMNS)).parquet(decoded_path))
    rows = normalize_missing(typed)
    rejected = ingest_status(rows).where(~F.col("ok")).select(
        FILE, F.concat("n_bad", F.lit(" rows with a pay-in or pay-out that is no amount")).alias("reason"))
    unreadable.withColumnRenamed("error", "reason").unionByName(rejected).write.mode("overwrite").parquet(f"{out}/failed")
    prepared = prepare(accepted_rows(rows), load_date_of(rows, as_of))
    write_partitioned(prepared.withColumn("workbook", F.col(FILE)), f"{out}/prepared", ["workbook"])
    return spark.read.schema(prepared.schema).parquet(f"{out}/prepared").select(*prepared.columns)
