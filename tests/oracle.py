"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "readings",
    "smoke_levels",
    "gate_switches",
    "messages",
    "retail_lines",
    "tax_rate_lines",
    "population_lines",
    "int_triples",
    "word_lists",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple]) -> None:
    """The two results hold the same multiset of rows (floats to 1e-6)."""
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)


def _sort_key(row):
    exact = tuple(_part(v) for v in row if not isinstance(v, float))
    loose = tuple(_part(v) for v in row if isinstance(v, float))
    return exact + loose


def _part(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 4))
    if isinstance(v, int) and not isinstance(v, bool):
        return (1, v)
    return (2, str(v))


def assert_matches_sql(df, base_dir: str, sql: str) -> None:
    """The Spark DataFrame equals the DuckDB result of ``sql`` on ``base_dir``."""
    con = duck(base_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql))
    con.close()
