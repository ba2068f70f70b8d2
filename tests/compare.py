"""Run reference SQL in DuckDB and compare results with Spark DataFrames as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``data_dir``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalize_rows(rows) -> Counter:
    """Rows as a multiset of tuples with comparable value forms."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def reference_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    """Column names and normalized rows of ``sql`` over the tables in ``data_dir``."""
    con = duckdb_connection(data_dir)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, normalize_rows(cur.fetchall())
    finally:
        con.close()


def spark_rows(df) -> tuple[list[str], Counter]:
    """Column names and normalized rows of a Spark DataFrame."""
    return df.columns, normalize_rows(tuple(r) for r in df.collect())


def diff(expected: Counter, actual: Counter, limit: int = 10) -> str:
    """Readable summary of rows missing from or extra in ``actual``."""
    missing = expected - actual
    extra = actual - expected
    lines = [f"missing {sum(missing.values())} rows, extra {sum(extra.values())} rows"]
    for row in list(missing)[:limit]:
        lines.append(f"  - {row}")
    for row in list(extra)[:limit]:
        lines.append(f"  + {row}")
    return "\n".join(lines)
