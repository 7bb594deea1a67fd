"""Loading cleaned policy exports into a typed policy table, safely rerunnable.

The policy table is partitioned by ``source_file``.  Each run overwrites
only the partitions of the files it loads (dynamic partition overwrite), and
a partition is swapped in whole when the write job commits.  So a rerun over
the same files rewrites identical rows, a run over more files adds theirs,
and a run stopped half-way is repaired by running it again: a key
(``source_file``, ``row_no``) never appears twice and no file is ever
half-loaded.  Rejected files are recorded with their bad-row counts in a
second table, partitioned the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from agency_metrics.plans.policy_prep import (
    FILE,
    clean,
    file_summary,
    latest_export_date,
    normalize_missing,
    prepare,
    read_exports,
    typed_policies,
)
from agency_metrics.session import checkpoint_root, new_work_dir
from agency_metrics.sources.tables import read_table, simple_schema
from agency_metrics.sources.writers import write_partitioned

POLICY_SCHEMA = simple_schema(
    "source_file string, row_no int, exported_at timestamp, c_no string, inst_no string, policy_no string, "
    "start_date date, expiry_date date, tp_expiry_date date, rm_code string, ref_pos_code string, d_branch string, "
    "segment string, biz_type string, nop int, gross_premium decimal(18,2), payin_amount decimal(18,2), "
    "payout_amount decimal(18,2), remarks string, pk string, retention decimal(19,2), entry_date_db date"
)
REJECTED_SCHEMA = simple_schema("source_file string, n_rows bigint, n_bad bigint")


def file_states(raw: DataFrame) -> DataFrame:
    """``source_file, n_rows, n_bad, exported_at`` of every export file, worked out once and kept."""
    checkpoint_root(raw.sparkSession)
    exported = F.max("exported_at") if "exported_at" in raw.columns else F.lit(None).cast("timestamp")
    return file_summary(normalize_missing(raw), exported.alias("exported_at")).select(FILE, "n_rows", "n_bad", "exported_at").checkpoint()


def policy_rows(raw: DataFrame, as_of: dt.date | None, states: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed policy rows of the accepted files, and the rejected files with their counts."""
    rejected = (file_states(raw) if states is None else states).where("n_bad > 0").select(FILE, "n_rows", "n_bad")
    accepted = normalize_missing(raw).join(rejected.select(FILE), FILE, "left_anti")
    return typed_policies(clean(prepare(accepted, as_of))), rejected


def load_policies(raw: DataFrame, table_path: str, rejected_path: str, as_of: dt.date | None = None,
                  states: DataFrame | None = None) -> None:
    """Write the accepted files' rows into the policy table and record every file's status.

    Only partitions of files present in ``raw`` are replaced, in both tables:
    a rejected file leaves one marker row in the policy table and an accepted
    one a status without bad rows, so a file that is sent again in another
    state is never in both.  The export is read twice, to check the files and
    to load them; ``states`` spares the first if :func:`file_states` has run.
    Rows are stamped ``as_of``, by default the day of the load.
    """
    states = file_states(raw) if states is None else states
    typed, rejected = policy_rows(raw, as_of, states)
    markers = rejected.select(FILE, F.lit(True).alias("rejected"))
    write_partitioned(typed.unionByName(markers, allowMissingColumns=True), table_path, [FILE], partitionOverwriteMode="dynamic")
    write_partitioned(states.select(FILE, "n_rows", "n_bad"), rejected_path, [FILE], partitionOverwriteMode="dynamic")


def read_policy_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The policy table with its columns in load order."""
    stored = spark.read.schema(StructType([*POLICY_SCHEMA.fields, StructField("rejected", BooleanType())])).parquet(table_path)
    return stored.where(F.col("rejected").isNull()).select(*POLICY_SCHEMA.fieldNames())


def read_rejected(spark: SparkSession, rejected_path: str) -> DataFrame:
    """Rejected export files with their row and bad-row counts."""
    return spark.read.schema(REJECTED_SCHEMA).parquet(rejected_path).where("n_bad > 0").select(*REJECTED_SCHEMA.fieldNames())


def policy_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``policy_export`` into a fresh policy table (dated the newest export) and read it back."""
    root = new_work_dir(spark, "policy-load")
    raw = read_table(spark, tables_dir, "policy_export")
    states = file_states(raw)
    load_policies(raw, f"{root}/policies", f"{root}/rejected", latest_export_date(states), states)
    return read_policy_table(spark, f"{root}/policies")


def run_policy_load(
    spark: SparkSession, input_path: str, output_path: str, as_of: dt.date | None = None, input_format: str = "parquet"
) -> DataFrame:
    """Load the export rows at ``input_path`` into ``<output_path>/policies``; rejected files go to ``rejected``."""
    raw = read_exports(spark, input_path, input_format)
    out = output_path.rstrip("/")
    load_policies(raw, f"{out}/policies", f"{out}/rejected", as_of)
    return read_policy_table(spark, f"{out}/policies")
