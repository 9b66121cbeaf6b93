"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

RAW = ["customers", "transactions", "call_transcripts", "call_updates", "customer_updates",
       "call_labels", "staged_files", "products"]


def duck(data_dir: str, extra: dict | None = None) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the raw tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, path in (extra or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same(spark_rows: Counter, sql_rows_: Counter):
    missing = sql_rows_ - spark_rows
    extra = spark_rows - sql_rows_
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}")
