"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

from tests.conftest import PROJECT_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex().upper()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in PROJECT_TABLES:
        path = f"{base_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v if not hasattr(v, "asDict") else tuple(v)) for v in r) for r in rows]


def assert_same_rows(df, base_dir: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    if s_sorted != d_sorted:
        s_set, d_set = set(s_sorted), set(d_sorted)
        only_s = [r for r in s_sorted if r not in d_set][:5]
        only_d = [r for r in d_sorted if r not in s_set][:5]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
                             f"only spark: {only_s}; only duckdb: {only_d}")
    return len(s_rows)
