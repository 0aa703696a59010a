"""Comparing a Spark result with a DuckDB query over the same Parquet tables.

Used by the test-suite: each SQL text names tables as views, which are
registered over ``<root>/<table>.parquet``.
"""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalised(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def compare(spark_rows, duck_rows, digits: int = 6) -> list[str]:
    """Differences between two row sets after rounding doubles; empty when equal."""
    a, b = normalised(spark_rows, digits), normalised(duck_rows, digits)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} duckdb {len(b)}"]
    return [f"spark {x!r} != duckdb {y!r}" for x, y in zip(a, b) if x != y][:10]
