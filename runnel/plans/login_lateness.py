"""Lateness of login records against a watermark that follows arrival order.

Records arrive in ``(arrival_ts, event_id)`` order. The watermark a record
meets is the greatest event time of all earlier arrivals minus the allowed
out-of-orderness; a record at or below it is late. Windows are three seconds
of event time per account; a window stays open for late records for an
extra allowed lateness after it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.events import window_end_ms, zero_if_null
from runnel.operators.ordered import with_watermark_ms
from runnel.session import scratch_path
from runnel.tables import read_table

ARRIVAL = ["arrival_ts", "event_id"]
DELAY_MS = 1000
ASCENDING_DELAY_MS = 1
WINDOW_MS = 3000
ALLOWED_LATENESS_MS = 1000


def arrival_watermarks(events: DataFrame, delay_ms: int = DELAY_MS,
                       partitions: int | None = None) -> DataFrame:
    """Each distinct record with ``watermark_ms`` (null for the first arrival)
    and ``late``; redeliveries are dropped."""
    marked = with_watermark_ms(events, ARRIVAL, "event_ms", delay_ms,
                               partitions=partitions, id_col="event_id")
    return marked.withColumn(
        "late", F.coalesce(F.col("event_ms") <= F.col("watermark_ms"), F.lit(False)))


def login_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record labelled with the watermark it met under a one-second
    out-of-order bound and whether it is late."""
    ev = read_table(spark, data_dir, "login_events").select(
        "event_id", "user_id", "event_ms", "arrival_ts")
    return arrival_watermarks(ev).select("event_id", "user_id", "event_ms", "watermark_ms",
                                         "late")


def login_late_rows_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records labelled against an ascending-time watermark (one millisecond
    behind the greatest time seen), which flags every step back in time."""
    ev = read_table(spark, data_dir, "login_events").select("event_id", "event_ms",
                                                           "arrival_ts")
    return arrival_watermarks(ev, ASCENDING_DELAY_MS).select(
        "event_id", "event_ms", "watermark_ms", "late")


def window_fate(events: DataFrame, window_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
                lateness_ms: int = ALLOWED_LATENESS_MS) -> DataFrame:
    """Records of known accounts with their window and fate: ``accepted``
    while the watermark is below the window's last millisecond plus the
    allowed lateness, ``late`` once it has reached the last millisecond."""
    known = events.where(F.col("user_id").isNotNull()).select(
        "event_id", "user_id", "event_ms", "cnt", "arrival_ts")
    marked = with_watermark_ms(known, ARRIVAL, "event_ms", delay_ms, id_col="event_id")
    end = window_end_ms("event_ms", window_ms)
    w = F.col("watermark_ms")
    last_ms = F.col("window_end") - 1
    return (marked.withColumn("window_end", end)
            .withColumn("accepted", w.isNull() | (w < last_ms + lateness_ms))
            .withColumn("late", F.coalesce(w >= last_ms, F.lit(False))))


def login_window_lateness_final(spark: SparkSession, data_dir: str,
                                dropped_path: str | None = None) -> DataFrame:
    """Final per-account window totals after a one-second delay and one
    second of allowed lateness, with the late rows each window accepted.
    Records that came too late are written to a side table with their id."""
    fate = window_fate(read_table(spark, data_dir, "login_events"))
    dropped_path = dropped_path or scratch_path(spark, "login-dropped")
    (fate.where(~F.col("accepted"))
     .select("event_id", "user_id", "event_ms", "window_end", "watermark_ms")
     .write.parquet(dropped_path))
    return (fate.where("accepted").groupBy("user_id", "window_end")
            .agg(F.sum(zero_if_null("cnt")).cast("long").alias("total"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if("late").alias("late_rows")))


# DuckDB statements of the same results: a running maximum over the whole
# arrival order.
_MARKED = """
WITH d AS (SELECT DISTINCT event_id, user_id, event_ms, cnt, arrival_ts FROM login_events {where}),
m AS (SELECT *, max(event_ms) OVER (ORDER BY arrival_ts, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm
      FROM d)
"""

LATE_ROWS_SQL = _MARKED.format(where="", delay=1000) + """
SELECT event_id, user_id, event_ms, wm AS watermark_ms, coalesce(event_ms <= wm, false) AS late FROM m
"""

LATE_ROWS_ASCENDING_SQL = _MARKED.format(where="", delay=1) + """
SELECT event_id, event_ms, wm AS watermark_ms, coalesce(event_ms <= wm, false) AS late FROM m
"""

LATENESS_FINAL_SQL = _MARKED.format(where="WHERE user_id IS NOT NULL", delay=1000) + """,
f AS (SELECT *, event_ms - (((event_ms % 3000) + 3000) % 3000) + 3000 AS window_end FROM m)
SELECT user_id, window_end, CAST(sum(coalesce(cnt, 0)) AS BIGINT) AS total, count(*) AS rows,
       count(*) FILTER (WHERE wm >= window_end - 1) AS late_rows
FROM f WHERE wm IS NULL OR wm < window_end + 999
GROUP BY user_id, window_end
"""
