"""Tidying and summarising the raw ``login_events`` table.

Raw login records can be redelivered (same ``event_id``, every field equal),
carry event types in mixed case or with stray spaces, and hold event time as
epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.events import is_type, ms_to_timestamp, normalized_type, zero_if_null
from runnel.operators.windows import distinct_events, with_window
from runnel.tables import read_table

DAY_MS = 86_400_000
BURST_WINDOW_MS = 3000
BURST_MIN_FAILS = 3


def login_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ``event_id`` once, all columns as stored."""
    return distinct_events(read_table(spark, data_dir, "login_events"))


def clean_events(raw: DataFrame) -> DataFrame:
    """One tidy row per attempt: type normalised, time as a UTC instant."""
    return distinct_events(raw.select(
        "event_id", "user_id", "ip", normalized_type().alias("event_type"),
        ms_to_timestamp("event_ms").alias("event_time"), "cnt", "arrival_ts"))


def login_events_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries removed, event type trimmed and lower-cased, event time as a timestamp."""
    return clean_events(read_table(spark, data_dir, "login_events"))


def login_daily_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures, successes and the ``cnt`` total per account and UTC day."""
    ev = (read_table(spark, data_dir, "login_events")
          .where(F.col("user_id").isNotNull())
          .select("event_id", "user_id", "event_type", "event_ms", "cnt"))
    day = F.date_from_unix_date(F.floor(F.col("event_ms") / F.lit(DAY_MS)).cast("int"))
    return (distinct_events(ev)
            .groupBy("user_id", day.alias("day"))
            .agg(F.count("*").alias("attempts"),
                 F.count_if(is_type("fail")).alias("fails"),
                 F.count_if(is_type("success")).alias("successes"),
                 F.sum(zero_if_null("cnt")).cast("long").alias("total_cnt")))


def ip_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client addresses with at least three failures in one 3-second window,
    over any accounts: a sign of password spraying from one host.

    Only failures with an address are kept before the redelivery shuffle, so
    the shuffle carries a small share of the table.
    """
    fails = (read_table(spark, data_dir, "login_events")
             .where(F.col("ip").isNotNull() & is_type("fail"))
             .select("event_id", "ip", "event_ms", "cnt"))
    return (distinct_events(with_window(fails, "event_ms", BURST_WINDOW_MS), by=["ip", "window_end"])
            .groupBy("ip", "window_end")
            .agg(F.count("*").alias("fails"),
                 F.sum(zero_if_null("cnt")).cast("long").alias("total_cnt"))
            .where(F.col("fails") >= BURST_MIN_FAILS))


# DuckDB statements of the same results over the tables as views.
EVENTS_DEDUP_SQL = "SELECT DISTINCT * FROM login_events"

EVENTS_CLEAN_SQL = """
SELECT DISTINCT event_id, user_id, ip, lower(trim(event_type)) AS event_type,
       make_timestamp(event_ms * 1000) AS event_time, cnt, arrival_ts
FROM login_events
"""

DAILY_USER_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_id, event_type, event_ms, cnt
           FROM login_events WHERE user_id IS NOT NULL)
SELECT user_id, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'fail') AS fails,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'success') AS successes,
       CAST(sum(coalesce(cnt, 0)) AS BIGINT) AS total_cnt
FROM d GROUP BY ALL
"""

IP_FAIL_BURSTS_SQL = """
WITH d AS (SELECT DISTINCT event_id, ip, event_ms, cnt FROM login_events
           WHERE ip IS NOT NULL AND lower(trim(event_type)) = 'fail')
SELECT ip, event_ms - (((event_ms % 3000) + 3000) % 3000) + 3000 AS window_end,
       count(*) AS fails, CAST(sum(coalesce(cnt, 0)) AS BIGINT) AS total_cnt
FROM d GROUP BY ALL HAVING count(*) >= 3
"""
