"""Compare a Spark result with the rows DuckDB returns for reference SQL."""

from __future__ import annotations

import datetime
import math

import duckdb

from touchline.schemas import ALL_SOURCES


def duckdb_views(source_dir: str, names=ALL_SOURCES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value == 0:
            return 0.0
        digits = 9 - int(math.floor(math.log10(abs(value))))
        return round(value, digits)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.date() if value.time() == datetime.time(0) else value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """True when both engines return the same multiset of rows and the same column names."""
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = normalized_rows(expected.fetchall())
    got_cols = spark_df.columns
    got_rows = normalized_rows([tuple(r) for r in spark_df.collect()])
    if exp_cols != got_cols:
        return False, f"columns differ: spark {got_cols} duckdb {exp_cols}"
    if len(exp_rows) != len(got_rows):
        return False, f"row counts differ: spark {len(got_rows)} duckdb {len(exp_rows)}"
    for a, b in zip(got_rows, exp_rows):
        if a != b:
            return False, f"first differing row: spark {a} duckdb {b}"
    return True, f"{len(got_rows)} rows match"
