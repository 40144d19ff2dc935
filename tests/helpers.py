"""Comparing Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_tables(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def same_rows(a, b, digits: int = 9):
    """Order-insensitive comparison with floats rounded to ``digits``
    significant digits. Returns (ok, message)."""
    na = sorted((tuple(_norm(v, digits) for v in r) for r in a), key=_key)
    nb = sorted((tuple(_norm(v, digits) for v in r) for r in b), key=_key)
    if len(na) != len(nb):
        return False, f"row counts differ: {len(na)} vs {len(nb)}"
    for x, y in zip(na, nb):
        if x != y:
            for i, (u, v) in enumerate(zip(x, y)):
                if u != v and not (isinstance(u, float) and isinstance(v, (float, int))
                                   and math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9)):
                    return False, f"first difference: {x} vs {y}"
    return True, ""
