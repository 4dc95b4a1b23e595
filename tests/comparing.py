"""Compare Spark results with DuckDB's over the same tables."""

from __future__ import annotations

import math

import duckdb

from cohortlens.sources.tables import COURSE_TABLES, table_path


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per course table in ``folder``."""
    con = duckdb.connect()
    for name in COURSE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql: str):
    """The Spark frame and the SQL return the same multiset of rows (floats to 9 places)."""
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert got == want
