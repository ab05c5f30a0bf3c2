"""Helpers shared by the tests: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ("feeds", "slot_files", "file_lines", "stream_records", "publish_log", "batch_requests")


def data_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.10g}"))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(f"{float(value):.10g}")) if abs(value) >= 2**53 else ("num", float(value))
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_bag(actual, expected, label: str = "") -> None:
    left, right = bag(actual), bag(expected)
    if left != right:
        only_left = list((left - right).elements())[:5]
        only_right = list((right - left).elements())[:5]
        raise AssertionError(f"{label}: {sum(left.values())} vs {sum(right.values())} rows; "
                             f"only in actual {only_left}; only in expected {only_right}")
