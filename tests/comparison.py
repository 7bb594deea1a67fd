"""Compare a DataFrame with the rows that SQL gives over the same tables."""

from __future__ import annotations

import decimal
import os

import duckdb

from agency_metrics.sources.tables import TABLES, table_path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, sql: str, tables_dir: str) -> int:
    """The DataFrame's rows equal the SQL's rows as a multiset (column order as given)."""
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(duck(tables_dir).execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
