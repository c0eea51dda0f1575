"""Column expressions for login records and event-time windows.

Times are epoch milliseconds held in ``long`` columns; windows are tumbling,
``[k*size, k*size + size)`` aligned to the epoch, and identified by their
exclusive end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_type(c: ColumnOrName = "event_type") -> Column:
    """Event type with surrounding white space removed and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+\z", ""))


def is_type(name: str, c: ColumnOrName = "event_type") -> Column:
    """True when the normalised type equals ``name``; false (not null) otherwise."""
    return F.coalesce(normalized_type(c) == F.lit(name), F.lit(False))


def window_start_ms(ms: ColumnOrName, size_ms: int) -> Column:
    """Start of the tumbling window holding ``ms``; correct for negative times."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(size_ms).cast("long"))


def window_end_ms(ms: ColumnOrName, size_ms: int) -> Column:
    """Exclusive end of the tumbling window holding ``ms``."""
    return window_start_ms(ms, size_ms) + F.lit(size_ms).cast("long")


def ms_to_timestamp(ms: ColumnOrName) -> Column:
    """Epoch milliseconds to a ``timestamp`` (an instant, shown in the session zone)."""
    return F.timestamp_millis(_col(ms))


def zero_if_null(c: ColumnOrName) -> Column:
    return F.coalesce(_col(c), F.lit(0))
