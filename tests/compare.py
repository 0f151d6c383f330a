"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pandas as pd


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float, Decimal)):
        return (2, float(v))
    if isinstance(v, (datetime, date)):
        return (3, v.isoformat())
    return (4, str(v))


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float, Decimal)) and isinstance(b, (int, float, Decimal)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected_cols, expected_rows, rel=1e-9):
    got_cols = spark_df.columns
    assert got_cols == list(expected_cols), (got_cols, expected_cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected_rows), f"{len(got)} rows, expected {len(expected_rows)}"
    key = lambda row: tuple(_norm(v) for v in row)
    got_sorted = sorted(got, key=key)
    exp_sorted = sorted(expected_rows, key=key)
    for g, e in zip(got_sorted, exp_sorted):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"row differs:\n got {g}\n exp {e}"
