"""Copies of transactions and payroll for people outside the company.

Persons and policies are replaced by pseudonyms; everything else stays, so the
copies join, group and add up as the originals do.  The secret behind the
pseudonyms is written nowhere: keep it to give rows added later the same ones.
"""

from __future__ import annotations

import functools
import secrets

from pyspark.sql import DataFrame, SparkSession

from agency_metrics.functions.pseudonyms import with_pseudonyms
from agency_metrics.session import new_work_dir
from agency_metrics.sources.tables import read_table, table_path

# Column -> kind of value.  Columns of one kind share their pseudonyms.
SHARED_TABLES = {
    "policy_transactions": {
        "pk": "policy key", "policy_no": "policy", "emp_id": "employee", "rm_code": "manager code", "rm_name": "name", "ref_pos_code": "agent"},
    "payroll": {"Employee_Code": "employee", "RM_code": "manager code", "Employee_Name": "name"},
}


@functools.cache
def session_secret() -> bytes:
    """A random secret that lasts as long as this process, for copies that need not match later ones."""
    return secrets.token_bytes(32)


def write_shareable_copy(spark: SparkSession, tables_dir: str, output_path: str, secret: bytes) -> None:
    """Write the copy of each table under its own name into ``output_path``."""
    for table, kinds in SHARED_TABLES.items():
        with_pseudonyms(read_table(spark, tables_dir, table), kinds, secret).write.mode("overwrite").parquet(table_path(output_path, table))


def shareable_copy(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Copy both tables into a fresh folder and return the transactions read back.

    Without a secret, one is made up that lasts as long as this process.
    """
    out = new_work_dir(spark, "shareable")
    write_shareable_copy(spark, tables_dir, out, secret or session_secret())
    return read_table(spark, out, "policy_transactions")
