"""Helpers for comparing a Spark result with DuckDB SQL or literal rows."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pandas as pd


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalize_rows(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=False) for r in df.collect()]


def duckdb_rows(sql: str, base_dir: str, tables: list[str]) -> tuple[list[dict], list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return [dict(zip(cols, r)) for r in res.fetchall()], cols


def diff_against_sql(df, sql: str, base_dir: str, tables: list[str], columns: list[str] | None = None) -> str | None:
    """None when equal as multisets of rows; otherwise a short description."""
    expected, cols = duckdb_rows(sql, base_dir, tables)
    columns = columns or cols
    got = normalize_rows(spark_rows(df), columns)
    want = normalize_rows(expected, columns)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    return (f"rows got={len(got)} want={len(want)}; only in spark {sorted(gs - ws, key=str)[:3]}; "
            f"only in sql {sorted(ws - gs, key=str)[:3]}")
