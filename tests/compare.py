"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple("" if isinstance(v, float) else repr(v) for v in row)


def same_rows(a: list, b: list, rel: float = 1e-9, abs_tol: float = 1e-9) -> tuple[bool, str]:
    """True when both row lists hold the same rows, floats compared approximately."""
    a = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                if u is None or w is None:
                    if u is not w:
                        return False, f"{x} != {y}"
                elif not math.isclose(u, w, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} != {y}"
            elif u != w:
                return False, f"{x} != {y}"
    return True, ""


def duckdb_rows(root: str, sql: str, *setup: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    for statement in setup:
        con.execute(statement)
    return con.execute(sql).fetchall()
