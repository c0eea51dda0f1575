"""Tumbling event-time windows per key on a stream of stamped records (see
``runnel.streaming.stamped``), which are already rid of those that came too
late for their window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.functions.events import window_end_ms
from runnel.streaming.stamped import SHIFT_MS, follow_keys

FIRINGS = "user_id string, window_end long, firing int, total double, late boolean"
OPEN_WINDOW = "total long, firings int, last_arrival long, last_ids array<long>"


def open_until(size_ms: int, lateness_ms: int = 0) -> Column:
    """A record still finds its window while the watermark is below this time."""
    return window_end_ms("event_ms", size_ms) - 1 + F.lit(lateness_ms)


def window_firings(stamped: DataFrame, size_ms: int, lateness_ms: int) -> DataFrame:
    """Every firing of each account's windows, with the running total of ``cnt``.

    A window fires when the watermark reaches its last millisecond, and again
    for each late record until ``lateness_ms`` later. It is due when it fires, and
    once more when it is closed and dropped. A record whose ``event_id`` was seen
    at the same arrival time is a copy and ignored.
    """
    def follow(keys: tuple, fresh: list[tuple], state: tuple | None, final: int
               ) -> tuple[list[tuple], tuple | None, int | None]:
        user, end = keys
        total, firings, last_arrival, last_ids = state or (0, 0, None, [])
        filled, found = state is not None, []
        for arrival, event, count, watermark in sorted(fresh):
            if arrival != last_arrival:
                last_arrival, last_ids = arrival, []
            if event in last_ids:
                continue
            last_ids = [*last_ids, event]
            late = watermark >= end - 1
            if late and filled and not firings:
                found.append((user, end, 0, float(total), False))
                firings = 1
            total, filled = total + count, True
            if late:
                found.append((user, end, firings, float(total), True))
                firings += 1
        if not firings and final >= end - 1:
            found.append((user, end, 0, float(total), False))
            firings = 1
        closed = end - 1 + lateness_ms
        if final >= closed:
            return found, None, None
        return found, (total, firings, last_arrival, last_ids), closed if firings else end - 1

    records = stamped.withColumns({
        "window_end": window_end_ms("event_ms", size_ms), "cnt": F.coalesce(F.col("cnt").cast("long"), F.lit(0)),
        "watermark_ms": F.coalesce("watermark_ms", F.lit(-SHIFT_MS))})
    return follow_keys(records, ["user_id", "window_end"], ["arrival_ts", "event_id", "cnt", "watermark_ms"], follow,
                       FIRINGS, OPEN_WINDOW)
