"""Policy export cleaning: from raw spreadsheet rows to load-ready and typed rows.

Export rows arrive as text.  Missing-value tokens become NULL, then each
export file is checked: one unparseable pay-in or pay-out rejects the whole
file.  Accepted rows get normalised ids, a composite key, parsed dates, load
markers, typed amounts, retention and the load date (``policy_prep``).  A
second pass strips the markers and recodes direct sales (``policy_clean``),
and the load step types the dates and premium (``typed_policies``).

File acceptance is one aggregate per ``source_file`` (merged map-side, so a
big file does not gather in one task) joined back to the rows; the
per-file table is small and AQE broadcasts it when its measured size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from agency_metrics import defaults
from agency_metrics.functions.dates import parse_policy_date
from agency_metrics.functions.numbers import MONEY, bad_amount, decimal_or_null, reset_policy_count
from agency_metrics.functions.text import (
    add_load_marker,
    missing_to_null,
    normalize_id,
    placeholder_to_null,
    recode_direct,
    strip_load_marker,
)
from agency_metrics.session import new_work_dir
from agency_metrics.sources.csv_io import round_trip
from agency_metrics.operators.validation import require_columns
from agency_metrics.sources.inputs import read_input
from agency_metrics.sources.tables import read_table
from agency_metrics.sources.writers import CSV_WRITE_OPTIONS, write_together

FILE = "source_file"
DATE_COLUMNS = ("start_date", "expiry_date", "tp_expiry_date")
MARKED_COLUMNS = ("c_no", "inst_no", "pk", "policy_no") + DATE_COLUMNS
DIRECT_COLUMNS = ("rm_code", "ref_pos_code")


def normalize_missing(
    raw: DataFrame, keep: tuple[str, ...] = (FILE,), tokens: tuple[str, ...] = defaults.MISSING_TOKENS
) -> DataFrame:
    """Every text column except ``keep``: values that are wholly one of ``tokens`` become NULL."""
    cols = [
        missing_to_null(F.col(f.name), tokens).alias(f.name)
        if isinstance(f.dataType, StringType) and f.name not in keep else F.col(f.name)
        for f in raw.schema.fields
    ]
    return raw.select(*cols)


def _is_bad_row() -> Column:
    return bad_amount("payin_amount") | bad_amount("payout_amount")


def file_summary(rows: DataFrame, *more: Column) -> DataFrame:
    """Per export file: rows, rows with a bad pay-in or pay-out, and money totals.

    ``rows`` must have missing tokens already turned into NULL.  One
    aggregate gives both the status and the control totals, and ``more`` if
    given.
    """
    payin, payout = decimal_or_null("payin_amount"), decimal_or_null("payout_amount")
    return rows.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(_is_bad_row()).alias("n_bad"),
        F.coalesce(F.sum(payin), F.lit(0)).cast("decimal(28,2)").alias("payin_total"),
        F.coalesce(F.sum(payout), F.lit(0)).cast("decimal(28,2)").alias("payout_total"),
        F.coalesce(F.sum(decimal_or_null("gross_premium")), F.lit(0)).cast("decimal(28,2)").alias("gross_premium_total"),
        F.coalesce(F.sum(payin - payout), F.lit(0)).cast("decimal(29,2)").alias("retention_total"),
        *more,
    )


def ingest_status(rows: DataFrame) -> DataFrame:
    """Per export file: whether it loads, its rows and its rows with bad amounts."""
    s = file_summary(rows)
    return s.select(FILE, (F.col("n_bad") == 0).alias("ok"), "n_rows", "n_bad")


def control_totals_of(rows: DataFrame) -> DataFrame:
    """Row count and money totals of each accepted export file."""
    s = file_summary(rows).where(F.col("n_bad") == 0)
    return s.select(FILE, "n_rows", "payin_total", "payout_total", "gross_premium_total", "retention_total")


def accepted_rows(rows: DataFrame) -> DataFrame:
    """Rows of files with no bad pay-in or pay-out."""
    bad_files = rows.where(_is_bad_row()).select(FILE).distinct()
    return rows.join(bad_files, FILE, "left_anti")


def latest_export_date(raw: DataFrame) -> dt.date:
    """UTC date of the newest export, used as the load date of a run over a fixed set of files."""
    tz = raw.sparkSession.conf.get("spark.sql.session.timeZone")
    value = raw.agg(F.to_utc_timestamp(F.max("exported_at"), tz).cast("date")).first()[0]
    return value or dt.date.today()


def prepare(rows: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Load-ready rows: ids, key, dates, markers, amounts, retention and load date.

    Expects accepted rows with missing tokens already NULL.  Columns keep
    their input order; ``pk``, ``retention`` and ``entry_date_db`` follow.
    Normalised ids, dates and amounts are computed once as columns and then
    reused by the markers, the key and retention.
    """
    staged = rows.select(
        "*",
        normalize_id("c_no").alias("_c"),
        normalize_id("inst_no").alias("_i"),
        *[F.date_format(parse_policy_date(d), "yyyy-MM-dd").alias(f"_{d}") for d in DATE_COLUMNS],
        decimal_or_null("payin_amount", MONEY).alias("_payin"),
        decimal_or_null("payout_amount", MONEY).alias("_payout"),
    )
    replaced: dict[str, Column] = {
        "c_no": add_load_marker("_c"),
        "inst_no": add_load_marker("_i"),
        "policy_no": add_load_marker("policy_no"),
        **{d: add_load_marker(f"_{d}") for d in DATE_COLUMNS},
        "payin_amount": F.col("_payin"),
        "payout_amount": F.col("_payout"),
        "nop": reset_policy_count("nop"),
    }
    load_date = F.lit(as_of.isoformat()) if as_of else F.date_format(F.current_date(), "yyyy-MM-dd")
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in rows.columns]
    return staged.select(
        *cols,
        add_load_marker(F.concat("_c", "_i")).alias("pk"),
        (F.col("_payin") - F.col("_payout")).cast("decimal(19,2)").alias("retention"),
        load_date.alias("entry_date_db"),
    )


def clean(prepared: DataFrame) -> DataFrame:
    """Second pass: markers stripped, direct sales recoded, placeholder expiry dates NULL."""
    replaced: dict[str, Column] = {c: strip_load_marker(c) for c in MARKED_COLUMNS}
    replaced["tp_expiry_date"] = placeholder_to_null(strip_load_marker("tp_expiry_date"))
    for c in DIRECT_COLUMNS:
        replaced[c] = recode_direct(c)
    return prepared.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in prepared.columns])


def typed_policies(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with dates, load date and premium typed."""
    replaced: dict[str, Column] = {d: F.try_to_date(d, "yyyy-MM-dd") for d in DATE_COLUMNS}
    replaced["entry_date_db"] = F.try_to_date("entry_date_db", "yyyy-MM-dd")
    replaced["gross_premium"] = decimal_or_null("gross_premium", MONEY)
    return cleaned.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in cleaned.columns])


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_missing(read_table(spark, tables_dir, "policy_export"))


def policy_prep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load-ready rows of every accepted file of ``policy_export``, dated the newest export."""
    raw = read_table(spark, tables_dir, "policy_export")
    return prepare(accepted_rows(normalize_missing(raw)), latest_export_date(raw))


def policy_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second cleaning pass over ``policy_prep``."""
    return clean(policy_prep(spark, tables_dir))


def batch_ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file of ``policy_export``: loads or not, rows, bad rows."""
    return ingest_status(_export(spark, tables_dir))


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted export file of ``policy_export``: rows and money totals."""
    return control_totals_of(_export(spark, tables_dir))


def key_collisions(rows: DataFrame) -> DataFrame:
    """Composite keys produced by at least two distinct (customer, instalment) pairs."""
    ids = rows.select(normalize_id("c_no").alias("c"), normalize_id("inst_no").alias("i"))
    keyed = ids.select(F.concat("c", "i").alias("pk"), "c", "i")
    counts = keyed.groupBy("pk").agg(
        F.count_distinct(F.struct("c", "i")).alias("n_pairs"), F.count(F.lit(1)).alias("n_rows")
    )
    return counts.where(F.col("n_pairs") >= 2)


def pk_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colliding composite keys over every file of ``policy_export``."""
    return key_collisions(_export(spark, tables_dir).select("c_no", "inst_no"))


# Columns an export must have for the cleaning to run.
REQUIRED_EXPORT_COLUMNS = (
    "source_file", "c_no", "inst_no", "policy_no", "start_date", "expiry_date", "tp_expiry_date",
    "nop", "gross_premium", "payin_amount", "payout_amount",
)


def read_exports(spark: SparkSession, input_path: str, input_format: str = "parquet") -> DataFrame:
    """Export rows from Parquet, CSV files or a folder of ``.xlsx`` exports, checked for required columns."""
    raw = read_input(spark, input_path, input_format)
    require_columns(raw, REQUIRED_EXPORT_COLUMNS)
    return raw


def load_date_of(raw: DataFrame, as_of: dt.date | None) -> dt.date | None:
    """``as_of`` if given, else the newest export date when exports carry ``exported_at``, else None (today)."""
    if as_of is not None:
        return as_of
    return latest_export_date(raw) if "exported_at" in raw.columns else None


def run_policy_prep(
    spark: SparkSession, input_path: str, output_path: str, as_of: dt.date | None = None, input_format: str = "parquet"
) -> DataFrame:
    """Prepare and clean the export rows at ``input_path`` into per-file outputs.

    Writes ``prepared/`` and ``cleaned/`` (CSV files in which the rows of a
    source file stand together, with its name in ``source_file``),
    ``control_totals/`` and ``status/``.  Files are checked before anything
    is written; a rejected file gets no output.  Returns the status table.
    """
    raw = read_exports(spark, input_path, input_format)
    rows = normalize_missing(raw)
    status = ingest_status(rows)
    out = output_path.rstrip("/")
    status.write.mode("overwrite").parquet(f"{out}/status")
    control_totals_of(rows).write.mode("overwrite").parquet(f"{out}/control_totals")
    prepared = prepare(accepted_rows(rows), load_date_of(raw, as_of))
    order = [c for c in ("row_no",) if c in prepared.columns]
    write_together(prepared, f"{out}/prepared", FILE, order, fmt="csv", **CSV_WRITE_OPTIONS)
    write_together(clean(prepared), f"{out}/cleaned", FILE, order, fmt="csv", **CSV_WRITE_OPTIONS)
    return spark.read.parquet(f"{out}/status")


# DuckDB SQL stating the results of the jobs above, used by the tests.
_TOKENS = "('', 'N/A', 'n/a', 'NA', '#N/A', 'NULL', 'null', 'None', 'nan', 'NaN', '<NA>')"
_TEXT = ("c_no", "inst_no", "policy_no", "start_date", "expiry_date", "tp_expiry_date", "rm_code", "ref_pos_code",
         "d_branch", "segment", "biz_type", "nop", "gross_premium", "payin_amount", "payout_amount", "remarks")
_DEC = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"
_PLAIN = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*'"


def _strip_sql(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _dec_sql(x: str, t: str = "DECIMAL(18,2)") -> str:
    return f"CASE WHEN regexp_full_match({x}, {_DEC}) THEN TRY_CAST({_strip_sql(x)} AS {t}) END"


def _bad_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT regexp_full_match({x}, {_DEC}))"


def _norm_id_sql(x: str) -> str:
    t = _strip_sql(x)
    i = rf"ltrim(regexp_extract({t}, '^[+-]?([0-9]*)', 1), '0')"
    f = rf"rtrim(regexp_extract({t}, '\.([0-9]*)$', 1), '0')"
    plain = (f"(CASE WHEN {i} = '' AND {f} = '' THEN '0' ELSE (CASE WHEN {t} LIKE '-%' THEN '-' ELSE '' END) || "
             f"(CASE WHEN {i} = '' THEN '0' ELSE {i} END) || (CASE WHEN {f} <> '' THEN '.' || {f} ELSE '' END) END)")
    wide = rf"regexp_replace(regexp_replace(CAST(TRY_CAST({t} AS DECIMAL(38,18)) AS VARCHAR), '(\.[0-9]*?)0+$', '\1'), '\.$', '')"
    return (f"(CASE WHEN {x} IS NULL OR lower({x}) = 'nan' THEN '' WHEN regexp_full_match({x}, {_PLAIN}) THEN {plain} "
            f"WHEN regexp_full_match({x}, {_DEC}) AND TRY_CAST({t} AS DECIMAL(38,18)) IS NOT NULL THEN {wide} ELSE {x} END)")


def _marker_sql(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {x} = '' THEN '' ELSE '~' || {x} END)"


def _date_sql(x: str) -> str:
    return (f"strftime(COALESCE(try_strptime({x}, '%Y-%m-%d'), try_strptime({x}, '%Y-%m-%d %H:%M:%S'), "
            f"try_strptime({x}, '%m/%d/%Y')), '%Y-%m-%d')")


_NORMALIZED_SQL = "n AS (SELECT source_file, row_no, exported_at, " + ", ".join(
    f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}" for c in _TEXT) + " FROM policy_export)"

_SUMMARY_SQL = f"""s AS (
  SELECT source_file, CAST(COUNT(*) AS BIGINT) AS n_rows,
         CAST(COUNT(*) FILTER (WHERE {_bad_sql('payin_amount')} OR {_bad_sql('payout_amount')}) AS BIGINT) AS n_bad,
         CAST(COALESCE(SUM({_dec_sql('payin_amount')}), 0) AS DECIMAL(28,2)) AS payin_total,
         CAST(COALESCE(SUM({_dec_sql('payout_amount')}), 0) AS DECIMAL(28,2)) AS payout_total,
         CAST(COALESCE(SUM({_dec_sql('gross_premium')}), 0) AS DECIMAL(28,2)) AS gross_premium_total,
         CAST(COALESCE(SUM({_dec_sql('payin_amount')} - {_dec_sql('payout_amount')}), 0) AS DECIMAL(29,2)) AS retention_total
  FROM n GROUP BY source_file)"""

BATCH_INGEST_STATUS_SQL = f"WITH {_NORMALIZED_SQL}, {_SUMMARY_SQL}\nSELECT source_file, n_bad = 0 AS ok, n_rows, n_bad FROM s"

CONTROL_TOTALS_SQL = (f"WITH {_NORMALIZED_SQL}, {_SUMMARY_SQL}\nSELECT source_file, n_rows, payin_total, payout_total, "
                      "gross_premium_total, retention_total FROM s WHERE n_bad = 0")

_PREP_SQL = f"""p AS (
  SELECT source_file, row_no, exported_at,
         {_marker_sql(_norm_id_sql('c_no'))} AS c_no, {_marker_sql(_norm_id_sql('inst_no'))} AS inst_no,
         {_marker_sql('policy_no')} AS policy_no,
         {", ".join(f"{_marker_sql(_date_sql(d))} AS {d}" for d in DATE_COLUMNS)},
         rm_code, ref_pos_code, d_branch, segment, biz_type,
         CAST(CASE WHEN nop IS NOT NULL THEN 0 END AS INTEGER) AS nop, gross_premium,
         {_dec_sql('payin_amount')} AS payin_amount, {_dec_sql('payout_amount')} AS payout_amount, remarks,
         {_marker_sql(_norm_id_sql('c_no') + ' || ' + _norm_id_sql('inst_no'))} AS pk,
         CAST({_dec_sql('payin_amount')} - {_dec_sql('payout_amount')} AS DECIMAL(19,2)) AS retention,
         (SELECT strftime(CAST(timezone('UTC', max(exported_at)) AS DATE), '%Y-%m-%d') FROM policy_export) AS entry_date_db
  FROM n WHERE source_file IN (SELECT source_file FROM s WHERE n_bad = 0))"""

POLICY_PREP_SQL = f"WITH {_NORMALIZED_SQL}, {_SUMMARY_SQL}, {_PREP_SQL}\nSELECT * FROM p"

_CLEAN_SQL = f"""c AS (
  SELECT source_file, row_no, exported_at,
         replace(c_no, '~', '') AS c_no, replace(inst_no, '~', '') AS inst_no, replace(policy_no, '~', '') AS policy_no,
         replace(start_date, '~', '') AS start_date, replace(expiry_date, '~', '') AS expiry_date,
         CASE WHEN replace(tp_expiry_date, '~', '') IN ('', 'blank', 'empty') THEN NULL ELSE replace(tp_expiry_date, '~', '') END AS tp_expiry_date,
         CASE WHEN rm_code = 'DIRECT' THEN '0' ELSE rm_code END AS rm_code,
         CASE WHEN ref_pos_code = 'DIRECT' THEN '0' ELSE ref_pos_code END AS ref_pos_code,
         d_branch, segment, biz_type, nop, gross_premium, payin_amount, payout_amount, remarks,
         replace(pk, '~', '') AS pk, retention, entry_date_db
  FROM p)"""

POLICY_CLEAN_SQL = f"WITH {_NORMALIZED_SQL}, {_SUMMARY_SQL}, {_PREP_SQL}, {_CLEAN_SQL}\nSELECT * FROM c"

POLICY_LOAD_SQL = f"""WITH {_NORMALIZED_SQL}, {_SUMMARY_SQL}, {_PREP_SQL}, {_CLEAN_SQL}
SELECT source_file, row_no, exported_at, c_no, inst_no, policy_no,
       TRY_CAST(NULLIF(start_date, '') AS DATE) AS start_date, TRY_CAST(NULLIF(expiry_date, '') AS DATE) AS expiry_date,
       TRY_CAST(NULLIF(tp_expiry_date, '') AS DATE) AS tp_expiry_date, rm_code, ref_pos_code, d_branch, segment, biz_type,
       nop, {_dec_sql('gross_premium')} AS gross_premium, payin_amount, payout_amount, remarks, pk, retention,
       CAST(entry_date_db AS DATE) AS entry_date_db
FROM c"""

PK_COLLISIONS_SQL = f"""WITH {_NORMALIZED_SQL},
k AS (SELECT {_norm_id_sql('c_no')} AS c, {_norm_id_sql('inst_no')} AS i FROM n)
SELECT c || i AS pk, CAST(COUNT(DISTINCT (c, i)) AS BIGINT) AS n_pairs, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM k GROUP BY c || i HAVING COUNT(DISTINCT (c, i)) >= 2"""


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``policy_export`` as CSV with a header into a fresh folder and read it back."""
    return round_trip(spark, read_table(spark, tables_dir, "policy_export"), new_work_dir(spark, "csv-round-trip") + "/export")


CSV_ROUND_TRIP_SQL = "SELECT * FROM policy_export"
