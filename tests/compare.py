"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def normal(v):
    """Comparable form of a value: numbers to 9 significant digits, dates as text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return str(v)
    if hasattr(v, "item"):
        return normal(v.item())
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(normal(x) for x in r) for r in records)


def differences(spark_rows, duck_rows, limit: int = 3) -> str:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    return f"only in Spark: {list((a - b).elements())[:limit]}; only in DuckDB: {list((b - a).elements())[:limit]}"
