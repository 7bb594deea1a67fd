"""Split the branch achievement report into one output per branch.

The report is written once, partitioned on a marked copy of ``d_branch``, so
each branch gets its own folder, NULL and '' apart, and every column stays in
its files.  Spark escapes characters that are unsafe in paths, so
``Kelmar East`` and ``Kelmar/East`` stay apart.  The manifest lists each
branch with its row count and the file-safe label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agency_metrics.functions.text import safe_branch_name
from agency_metrics.operators.validation import require_columns
from agency_metrics.session import new_work_dir
from agency_metrics.sources.inputs import read_input
from agency_metrics.sources.tables import read_table
from agency_metrics.sources.writers import write_partitioned

BRANCH = "d_branch"


def manifest(report: DataFrame, branch: str = BRANCH) -> DataFrame:
    """Distinct branches (NULL as one row) with row counts and file-safe names."""
    counts = report.groupBy(branch).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(branch, "n_rows", safe_branch_name(branch).alias("safe_name"))


def branch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of ``branch_report``."""
    return manifest(read_table(spark, tables_dir, "branch_report", [BRANCH]))


BRANCH_MANIFEST_SQL = """
SELECT d_branch, CAST(COUNT(*) AS BIGINT) AS n_rows,
       replace(replace(replace(d_branch, '/', '_'), '\\', '_'), ' ', '_') AS safe_name
FROM branch_report GROUP BY d_branch
"""


def split_by_branch(
    spark: SparkSession, report: DataFrame, output_path: str, branch: str = BRANCH
) -> DataFrame:
    """Write one output folder per branch value and a ``_manifest``; return the rows read back.

    A folder is named ``=`` and the branch, or ``none`` for a NULL branch.
    Outputs of an earlier run are replaced, also those of branches that have
    gone.
    """
    require_columns(report, [branch])
    data_path = output_path.rstrip("/") + "/branches"
    folder = f"{branch}_folder"
    marked = report.withColumn(folder, F.coalesce(F.concat(F.lit("="), F.col(branch)), F.lit("none")))
    write_partitioned(marked, data_path, [folder])
    manifest(report, branch).write.mode("overwrite").parquet(output_path.rstrip("/") + "/_manifest")
    back = spark.read.schema(report.schema).parquet(data_path)
    return back.select(*report.columns)


def run_branch_split(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet"
) -> DataFrame:
    """Split a report (Parquet, CSV or ``.xlsx`` folder) into per-branch outputs under ``output_path``."""
    report = read_input(spark, input_path, input_format, origin=False)
    return split_by_branch(spark, report, output_path)


def branch_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split ``branch_report`` into a fresh folder and read every output back."""
    out = new_work_dir(spark, "branch-split")
    return split_by_branch(spark, read_table(spark, tables_dir, "branch_report"), out)


BRANCH_SPLIT_SQL = "SELECT * FROM branch_report"
