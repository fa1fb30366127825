"""Compare Spark results with DuckDB over the same tables, whatever the order of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("yellow_trips_raw", "green_trips_raw", "fhv_trips_raw", "zone_lookup",
              "bucket_objects")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in RAW_TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            v = float(f"{v:.6g}")
        key.append((v is None, repr(v)))
    return tuple(key)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_row(a, b) -> bool:
    return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_sort_key)


def spark_rows(df) -> list[tuple]:
    return normalized_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return normalized_rows(con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert same_row(a, b), f"first differing row:\n spark  {a}\n duckdb {b}"
