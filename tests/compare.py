"""Compare a Spark result with a DuckDB query over the same tables, as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb


def duck(base: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Ten significant digits, then ``digits`` places: sums taken in another order
        # differ in the last bits, which matters for large values and near zero alike.
        return round(float(f"{v:.10g}"), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_equal(spark_rows, duck_rows, digits: int = 6) -> tuple[bool, str]:
    """Order-insensitive equality with floats rounded to ``digits`` places."""
    a = sorted((tuple(_norm(x, digits) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x, digits) for x in r) for r in duck_rows), key=repr)
    if a == b:
        return True, ""
    sb, sa = set(b), set(a)
    diff_a = [r for r in a if r not in sb][:5]
    diff_b = [r for r in b if r not in sa][:5]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {diff_a}; only duckdb: {diff_b}"


def check(df, sql: str, base: str, tables: list[str], digits: int = 6):
    con = duck(base, tables)
    ref = con.execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    ok, msg = rows_equal(got, ref, digits)
    assert ok, msg
