"""Helpers for comparing DataFrames with rows and with SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

INPUT_TABLES = ("rating_rows", "rating_core", "insurance_lines", "file_notices", "insurance_core", "insurance_files")


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(value.timestamp() * 1_000_000))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, (int, decimal.Decimal)):
        return ("n", decimal.Decimal(value).normalize())
    if isinstance(value, float):
        return ("f", round(value, 6))
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in INPUT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.sql(sql).fetchall()
