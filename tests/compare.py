"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral_value() else format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v)))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return v


def _split(row):
    """(exact part, float part) of a normalised row; floats compare with a tolerance."""
    exact = tuple(("f",) if isinstance(v, tuple) and v and v[0] == "f" else v for v in row)
    floats = tuple(v[1] for v in row if isinstance(v, tuple) and v and v[0] == "f")
    return exact, floats


def multiset(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def _close(a, b) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9) for x, y in zip(a, b))
