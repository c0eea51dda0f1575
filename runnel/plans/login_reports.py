"""Reports over all login attempts: sessions, security figures per account tier,
and what a choice of watermark delay would lose.

Attempts are first summed up per account and day, minute or window, so an
account with a large share of all rows is a few rows by the time they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.functions.events import is_type, window_end_ms, zero_if_null
from runnel.operators.ordered import with_prior_max
from runnel.operators.windows import distinct_events
from runnel.plans.login_patterns import fail_alerts_by_user
from runnel.tables import read_table

DAY_MS = 86_400_000
SESSION_GAP_MS = 60_000
WINDOW_MS = 3000
DELAYS_MS = (1000, 5000, 60_000, 600_000, 7_200_000)


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts of an account grouped into sessions, which end with over a minute of silence.

    Attempts within one interval as long as the gap always share a session, so
    sessions are found over intervals instead of attempts.
    """
    attempts = distinct_events(
        read_table(spark, data_dir, "login_events").where("user_id is not null")
        .select("event_id", "user_id", "ip", "event_type", "event_ms"))
    parts = attempts.groupBy(
        "user_id", F.floor(F.col("event_ms") / F.lit(SESSION_GAP_MS)).alias("interval"), "ip").agg(
        F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms"),
        F.count("*").alias("attempts"), F.count_if(is_type("fail")).alias("fails"),
        F.min(F.when(is_type("success"), F.col("event_ms"))).alias("success_ms"))
    by_time = Window.partitionBy("user_id").orderBy("interval")
    begins = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(by_time) > SESSION_GAP_MS, F.lit(True))
    sessions = (parts.groupBy("user_id", "interval")
                .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
                .withColumn("begin_ms", F.when(begins, F.col("first_ms")))
                .select("user_id", "interval", F.max("begin_ms").over(by_time).alias("start_ms")))
    return (parts.join(sessions, ["user_id", "interval"]).groupBy("user_id", "start_ms")
            .agg(F.max("last_ms").alias("end_ms"), F.sum("attempts").alias("attempts"),
                 F.sum("fails").alias("fails"), F.min("success_ms").alias("first_success_ms"),
                 F.count_distinct("ip").alias("addresses")))


def login_security_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures and repeated-failure warnings per UTC day and account tier."""
    events = read_table(spark, data_dir, "login_events")
    day = lambda ms: F.date_from_unix_date(F.floor(F.col(ms) / F.lit(DAY_MS)).cast("int")).alias("day")
    attempts = (distinct_events(events.where("user_id is not null")
                                .select("event_id", "user_id", "event_type", "event_ms"))
                .groupBy("user_id", day("event_ms"))
                .agg(F.count("*").alias("attempts"), F.count_if(is_type("fail")).alias("fails")))
    warned = fail_alerts_by_user(events).groupBy("user_id", day("second_ms")).agg(
        F.count("*").alias("alerts"))
    tiers = read_table(spark, data_dir, "user_accounts").select("user_id", "tier")
    return (attempts.join(warned, ["user_id", "day"], "left").join(tiers, "user_id", "left")
            .groupBy("day", "tier")
            .agg(F.sum("attempts").alias("attempts"), F.count("*").alias("accounts"),
                 F.sum("fails").alias("fails"), F.sum(zero_if_null("alerts")).alias("alerts"),
                 F.count("alerts").alias("alerted_accounts")))


def login_watermark_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts that three-second windows would drop as late, for several
    watermark delays: one pass over the arrivals serves all of them."""
    events = read_table(spark, data_dir, "login_events").select(
        "event_id", "user_id", "event_ms", "cnt", "arrival_ts")
    arrivals = with_prior_max(events, ["arrival_ts", "event_id"], "event_ms", "greatest_ms",
                              id_col="event_id").where("user_id is not null")
    lag = F.coalesce(F.col("greatest_ms") - F.col("window_end") + 1, F.lit(-1))
    windows = (arrivals.withColumn("window_end", window_end_ms("event_ms", WINDOW_MS))
               .groupBy("user_id", "window_end").agg(F.count("*").alias("rows"), *[
                   total for d in DELAYS_MS for total in (
                       F.count_if(lag >= d).alias(f"dropped_{d}"),
                       F.sum(F.when(lag >= d, zero_if_null("cnt")).otherwise(0)).alias(f"lost_{d}"))]))
    sums = []
    for d in DELAYS_MS:
        dropped = F.col(f"dropped_{d}")
        sums.append(F.struct(
            F.lit(d).cast("long").alias("delay_ms"),
            F.coalesce(F.sum(dropped), F.lit(0)).alias("dropped_rows"),
            F.coalesce(F.sum(f"lost_{d}"), F.lit(0)).alias("lost_cnt"),
            F.count_if(dropped == F.col("rows")).alias("missing_windows"),
            F.count_if((dropped > 0) & (dropped < F.col("rows"))).alias("short_windows")))
    return windows.agg(F.array(*sums).alias("delays")).select(F.inline("delays"))


# DuckDB statements of the same results over the tables as views.
SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_id, ip, lower(trim(event_type)) AS t, event_ms
           FROM login_events WHERE user_id IS NOT NULL),
g AS (SELECT *, coalesce(event_ms - lag(event_ms) OVER w > 60000, true) AS new FROM d
      WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, event_id)),
s AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY event_ms, event_id) AS n FROM g)
SELECT user_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS attempts,
       count(*) FILTER (WHERE t = 'fail') AS fails,
       min(event_ms) FILTER (WHERE t = 'success') AS first_success_ms, count(DISTINCT ip) AS addresses
FROM s GROUP BY user_id, n
"""

SECURITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_id, coalesce(lower(trim(event_type)) = 'fail', false) AS f,
                  event_ms FROM login_events WHERE user_id IS NOT NULL),
p AS (SELECT *, f AND coalesce(lag(f) OVER w AND event_ms - lag(event_ms) OVER w < 1000, false) AS hit
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, event_id))
SELECT CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, tier, count(*) AS attempts,
       count(DISTINCT p.user_id) AS accounts, count(*) FILTER (WHERE f) AS fails,
       count(*) FILTER (WHERE hit) AS alerts,
       count(DISTINCT p.user_id) FILTER (WHERE hit) AS alerted_accounts
FROM p LEFT JOIN user_accounts a ON a.user_id = p.user_id GROUP BY ALL
"""

WATERMARK_DELAYS_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_id, event_ms, cnt, arrival_ts FROM login_events),
m AS (SELECT *, max(event_ms) OVER (ORDER BY arrival_ts, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top,
             event_ms - (((event_ms % 3000) + 3000) % 3000) + 3000 AS window_end FROM d),
delays(delay_ms) AS (VALUES (1000::BIGINT), (5000), (60000), (600000), (7200000)),
w AS (SELECT delay_ms, user_id, window_end, count(*) AS n,
             count(*) FILTER (WHERE top - delay_ms >= window_end - 1) AS k,
             coalesce(sum(cnt) FILTER (WHERE top - delay_ms >= window_end - 1), 0) AS lost
      FROM m CROSS JOIN delays WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT delay_ms, CAST(sum(k) AS BIGINT) AS dropped_rows, CAST(sum(lost) AS BIGINT) AS lost_cnt,
       count(*) FILTER (WHERE k = n) AS missing_windows,
       count(*) FILTER (WHERE k > 0 AND k < n) AS short_windows
FROM w GROUP BY delay_ms
"""
