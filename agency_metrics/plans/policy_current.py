"""A policy table with one current row per customer and instalment number.

Exports repeat and correct earlier records.  Of the rows of one record the
newest export counts, then the greatest file name and row number, so the order
in which files arrive makes no difference and applying a file again changes
nothing.  Records are told apart by both numbers, since different pairs can
share a composite key.

An update stores the rows of the files that are new beside the table, where
they are merged with those of other updates at times, so one new file does not
rewrite the table.  A read takes the newest row of each record from the few
blocks there are.  The log names the files of each update once its rows are in
place: a run that stops half-way changes nothing and is repeated by the next
one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.plans.policy_load import POLICY_SCHEMA, policy_rows
from agency_metrics.plans.policy_prep import FILE, POLICY_LOAD_SQL, latest_export_date, load_date_of, read_exports
from agency_metrics.session import checkpoint_root, new_work_dir
from agency_metrics.sources.layers import LayeredTable
from agency_metrics.sources.tables import read_table, simple_schema
from agency_metrics.sources.writers import write_partitioned

RECORD = ("c_no", "inst_no")
LOG_SCHEMA = simple_schema("step bigint, source_file string, exported_at timestamp")


def applied_files(spark: SparkSession, table_path: str) -> DataFrame:
    """``step, source_file, exported_at`` of the accepted files that the table holds."""
    path = f"{table_path}/files"
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current rows; none before the first update."""
    return newest(stored_rows(spark, table_path).read(last_step(applied_files(spark, table_path)) - 1))


def last_step(applied: DataFrame) -> int:
    """The number of the last complete update; 0 before the first."""
    return applied.agg(F.max("step")).first()[0] or 0


def stored_rows(spark: SparkSession, table_path: str) -> LayeredTable:
    """The identified rows of all updates, of which only the newest per record survive merges."""
    return LayeredTable(spark, f"{table_path.rstrip('/')}/rows", POLICY_SCHEMA, newest)


def newest(rows: DataFrame) -> DataFrame:
    """One row per record: that of the newest export."""
    latest = F.max_by(F.struct(*rows.columns), F.struct("exported_at", FILE, "row_no"))
    return rows.groupBy(*RECORD).agg(latest.alias("row")).select("row.*")


def update_policies(spark: SparkSession, raw: DataFrame, table_path: str, as_of: dt.date | None = None) -> None:
    """Merge the export files in ``raw`` that the table does not hold yet.

    Rows without a customer or instalment number are set aside in
    ``<table_path>/unidentified``.  A file that was rejected, or is exported
    anew under its old name, counts as new.
    """
    table_path = table_path.rstrip("/")
    checkpoint_root(spark)
    applied = applied_files(spark, table_path)
    accepted, _ = policy_rows(raw.join(applied, [FILE, "exported_at"], "left_anti"), as_of)
    rows = accepted.select(*POLICY_SCHEMA.fieldNames()).checkpoint()
    files = rows.select(FILE, "exported_at").distinct()
    if files.isEmpty():
        return
    step = last_step(applied) + 1
    identified = (F.coalesce("c_no", F.lit("")) != "") & (F.coalesce("inst_no", F.lit("")) != "")
    aside = rows.where(~identified).withColumn("export", F.col(FILE))
    write_partitioned(aside, f"{table_path}/unidentified", ["export"], partitionOverwriteMode="dynamic")
    stored_rows(spark, table_path).add(newest(rows.where(identified)), step - 1)
    # One file, so that the log gains all names or none.
    files.select(F.lit(step).cast("bigint").alias("step"), FILE, "exported_at").coalesce(1).write.mode("append").parquet(f"{table_path}/files")


def policy_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current policies after the exports before the newest month, and then those of that month, have arrived."""
    table_path = new_work_dir(spark, "policy-current")
    raw = read_table(spark, tables_dir, "policy_export")
    as_of = latest_export_date(raw)
    late = F.col("exported_at") >= F.lit(as_of.replace(day=1)).cast("timestamp")
    for arrived in (raw.where(~late), raw.where(late)):
        update_policies(spark, arrived, table_path, as_of)
    return read_current(spark, table_path)


def run_policy_current(spark: SparkSession, input_path: str, table_path: str, as_of: dt.date | None = None,
                       input_format: str = "parquet") -> None:
    """Bring the table at ``table_path`` up to date with the export files at ``input_path``."""
    raw = read_exports(spark, input_path, input_format)
    update_policies(spark, raw, table_path, load_date_of(raw, as_of))


POLICY_CURRENT_SQL = f"""
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (PARTITION BY c_no, inst_no ORDER BY exported_at DESC, source_file DESC, row_no DESC) AS place
  FROM ({POLICY_LOAD_SQL}) WHERE c_no <> '' AND inst_no <> '')
WHERE place = 1
"""
