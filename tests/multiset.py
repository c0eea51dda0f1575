"""Order-free comparison of result rows, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(got, expected, limit: int = 5) -> str:
    g, e = as_multiset(got), as_multiset(expected)
    extra = list((g - e).items())[:limit]
    missing = list((e - g).items())[:limit]
    return f"{sum(g.values())} rows vs {sum(e.values())}; extra {extra}; missing {missing}"


def same_rows(got, expected) -> bool:
    return as_multiset(got) == as_multiset(expected)
