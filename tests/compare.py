"""Helpers to compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ["invoice_lines", "feed_responses", "landing_files", "stock_catalog"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.8g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_canon(x) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return repr([(c[0], "" if c[0] == "f" else c[1:]) for c in (_canon(v) for v in row)])


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    """Multiset equality with a float tolerance; returns (ok, message)."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    a.sort(key=lambda r: (_key(r), repr([_canon(v) for v in r])))
    b.sort(key=lambda r: (_key(r), repr([_canon(v) for v in r])))
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, ""
