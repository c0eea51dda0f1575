"""Batch forms of keyed tumbling event-time windows.

Each aggregate is a built-in Spark aggregate, so it runs as a partial
(map-side) aggregation followed by a final one after the shuffle, which is
what keeps a hot key from landing whole in one task. Order-dependent fields
("the first record to arrive", "the last") are ``min_by`` / ``max_by`` on the
arrival order, which are mergeable too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.functions.events import window_end_ms, window_start_ms

ARRIVAL_ORDER = ("arrival_ts", "event_id")


def distinct_events(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each record once, for tables whose rows with one id are identical copies.

    ``by`` names the columns that a later step groups by. Copies share them, so
    the rows are shuffled by those columns and both steps need no other shuffle.
    """
    return (df.repartition(*by) if by else df).distinct()


def with_window(df: DataFrame, time_col: str = "event_ms",
                size_ms: int = 3000) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (exclusive) in epoch ms."""
    return (df.withColumn("window_start", window_start_ms(time_col, size_ms))
              .withColumn("window_end", window_end_ms(time_col, size_ms)))


def first_by(fields: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> Column:
    """Struct of ``fields`` from the row that comes first in ``order``."""
    return F.min_by(F.struct(*fields), F.struct(*order))


def last_by(fields: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> Column:
    """Struct of ``fields`` from the row that comes last in ``order``."""
    return F.max_by(F.struct(*fields), F.struct(*order))


def truncating_average(total: Column, rows: Column) -> Column:
    """Integer division rounded toward zero, as a double (-7 over 2 is -3.0).

    ``total % rows`` takes the dividend's sign, so ``total - total % rows`` is
    an exact multiple of ``rows`` and the quotient needs no rounding.
    """
    return F.when(rows == 0, F.lit(None).cast("double")).otherwise(
        ((total - total % rows) / rows).cast("long").cast("double"))
