"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["service_requests", "arrests", "api_records", "landing_files", "borough_codes"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x, digits)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if isinstance(v, (int, bool, str)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    return v


def rows_of(records: list[tuple], columns: list[str], digits: int, date_cols: set[str]) -> list[tuple]:
    out = []
    for rec in records:
        row = []
        for c, v in zip(columns, rec):
            n = _norm_value(v, digits)
            if c in date_cols and isinstance(n, str):
                n = n[:10]
            row.append(n)
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_norm_value(v, digits) for v in (r.asDict(recursive=True)[c] for c in cols)) for r in df.collect()]
    return cols, sorted(data, key=lambda r: tuple((x is None, str(x)) for x in r))


def _sort_key(row: tuple) -> tuple:
    # floats only break ties, rounded coarsely, so tiny differences keep the order
    return tuple(
        (x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, base_dir: str, sql: str, digits: int = 9) -> None:
    cols, got = spark_rows(df, digits)
    names, records = duck_rows(base_dir, sql)
    assert names == cols, (names, cols)
    date_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "date"}
    want = rows_of(records, cols, digits, date_cols)
    assert len(got) == len(want), (len(got), len(want))
    got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
