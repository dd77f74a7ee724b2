"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalise(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def values_equal(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_equal(x, y, rel) for x, y in zip(a, b))
    return a == b


def _rounded_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row
    )


def same_rows(spark_rows, duck_rows, rel=1e-9):
    """(ok, message): the two results hold the same rows, in any order."""
    a = sorted((tuple(normalise(v) for v in r) for r in spark_rows), key=_rounded_key)
    b = sorted((tuple(normalise(v) for v in r) for r in duck_rows), key=_rounded_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(values_equal(p, q, rel) for p, q in zip(x, y)):
            return False, f"first difference: spark {x} vs duckdb {y}"
    return True, ""
