"""Row comparison between a Spark result and a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["trip_records", "station_readings", "forecast_payloads", "weather_loaded"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in row)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(df: DataFrame, data_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9,
                     skip: tuple[str, ...] = ()) -> int:
    """Asserts that df and the DuckDB query give the same columns and rows; returns the row count."""
    expected_cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == expected_cols, (df.columns, expected_cols)
    keep = [i for i, c in enumerate(expected_cols) if c not in skip]
    got = [tuple(_norm(r[i]) for i in keep) for r in df.collect()]
    want = [tuple(_norm(r[i]) for i in keep) for r in expected]
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_same(a, b, rel) for a, b in zip(g, w)), (g, w)
    return len(got)
