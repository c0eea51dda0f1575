"""Login-failure detection jobs over the ``login_events`` table.

The classic rule: two failed logins in a row less than one second apart raise a
warning built from the second attempt. A redelivered record (same
``event_id``) counts once, and event time, not arrival, orders the attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.events import is_type
from runnel.operators.patterns import match_sequence
from runnel.tables import read_table

PAIR_WITHIN_MS = 1000
LOGIN_FIELDS = ["event_id", "user_id", "ip", "event_type", "event_ms"]


def fail_pairs(events: DataFrame, keys: list[str],
               within_ms: int = PAIR_WITHIN_MS) -> DataFrame:
    """Two adjacent failures less than ``within_ms`` apart, per key (or
    across all rows when ``keys`` is empty); columns ``first`` and ``second``
    hold the two login records."""
    fail = is_type("fail")
    return match_sequence(
        events.select(*LOGIN_FIELDS),
        steps=[("first", fail), ("second", fail)],
        within_ms=within_ms, keys=keys,
        fields=[c for c in LOGIN_FIELDS if c not in keys])


def alert_columns(pairs: DataFrame) -> DataFrame:
    """A warning per match, carrying the second attempt's user, address and type."""
    return pairs.select(
        F.col("second.user_id").alias("user_id"),
        F.col("second.ip").alias("ip"),
        F.col("second.event_type").alias("event_type"),
        F.col("first.event_id").alias("first_event_id"),
        F.col("second.event_id").alias("second_event_id"),
        F.col("first.event_ms").alias("first_ms"),
        F.col("second.event_ms").alias("second_ms"))


def fail_alerts_by_user(events: DataFrame,
                        within_ms: int = PAIR_WITHIN_MS) -> DataFrame:
    """Keyed form: the attempts of one account form one sequence."""
    keyed = events.where(F.col("user_id").isNotNull())
    pairs = fail_pairs(keyed, keys=["user_id"], within_ms=within_ms)
    pairs = pairs.withColumn("second", F.col("second").withField(
        "user_id", F.col("user_id")))
    return alert_columns(pairs)


def fail_alerts_global(events: DataFrame,
                       within_ms: int = PAIR_WITHIN_MS) -> DataFrame:
    """Unkeyed form: all attempts form one sequence, so failures of
    different accounts (or of unknown ones) can pair up."""
    return alert_columns(fail_pairs(events, keys=[], within_ms=within_ms))


def login_fail_alerts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings for two consecutive failed logins of one account under a second apart."""
    return fail_alerts_by_user(read_table(spark, data_dir, "login_events"))


def login_fail_alerts_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failure rule over one unkeyed event-time sequence of all attempts."""
    return fail_alerts_global(read_table(spark, data_dir, "login_events"))


def fail_fail_success(events: DataFrame, within_ms: int = PAIR_WITHIN_MS) -> DataFrame:
    """Two failures then a success of one account, strictly adjacent, the
    success less than ``within_ms`` after the first failure: a likely guessed
    password."""
    keyed = events.where(F.col("user_id").isNotNull()).select(*LOGIN_FIELDS)
    m = match_sequence(
        keyed,
        steps=[("a", is_type("fail")), ("b", is_type("fail")),
               ("c", is_type("success"))],
        within_ms=within_ms, keys=["user_id"],
        fields=["event_id", "ip", "event_type", "event_ms"])
    return m.select(
        "user_id",
        F.col("a.event_id").alias("first_event_id"),
        F.col("c.event_id").alias("success_event_id"),
        F.col("a.event_ms").alias("first_ms"),
        F.col("c.event_ms").alias("success_ms"),
        F.col("c.ip").alias("success_ip"))


def login_fail_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail, fail, success of one account within one second."""
    return fail_fail_success(read_table(spark, data_dir, "login_events"))


def login_fail_alerts_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account failure warnings with the account's name, tier and country;
    warnings about unknown accounts are kept with empty account fields.

    The account table is a lookup table: it is broadcast when its row count is
    within the bound (a left join can only build on its right side), so the
    warnings are never shuffled to meet it.
    """
    alerts = fail_alerts_by_user(read_table(spark, data_dir, "login_events"))
    accounts = read_table(spark, data_dir, "user_accounts").select(
        "user_id", "display_name", "tier", "country")
    return (alerts.join(accounts, "user_id", "left")
            .select("second_event_id", "user_id", "ip",
                    F.col("second_ms"), "display_name", "tier", "country"))


# DuckDB statements stating the same results over the tables as views; the
# tests compare the jobs above with them.
FAIL_ALERTS_BY_USER_SQL = """
WITH d AS (SELECT DISTINCT * FROM login_events WHERE user_id IS NOT NULL),
s AS (
  SELECT *, coalesce(lower(trim(event_type)) = 'fail', false) AS f,
         lag(event_id) OVER w AS p_id, lag(event_ms) OVER w AS p_ms,
         lag(coalesce(lower(trim(event_type)) = 'fail', false)) OVER w AS p_f
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, event_id))
SELECT user_id, ip, event_type, p_id AS first_event_id, event_id AS second_event_id,
       p_ms AS first_ms, event_ms AS second_ms
FROM s WHERE f AND p_f AND event_ms - p_ms < 1000
"""

FAIL_ALERTS_GLOBAL_SQL = """
WITH d AS (SELECT DISTINCT * FROM login_events),
s AS (
  SELECT *, coalesce(lower(trim(event_type)) = 'fail', false) AS f,
         lag(event_id) OVER w AS p_id, lag(event_ms) OVER w AS p_ms,
         lag(coalesce(lower(trim(event_type)) = 'fail', false)) OVER w AS p_f
  FROM d WINDOW w AS (ORDER BY event_ms, event_id))
SELECT user_id, ip, event_type, p_id AS first_event_id, event_id AS second_event_id,
       p_ms AS first_ms, event_ms AS second_ms
FROM s WHERE f AND p_f AND event_ms - p_ms < 1000
"""

FAIL_FAIL_SUCCESS_SQL = """
WITH d AS (SELECT DISTINCT * FROM login_events WHERE user_id IS NOT NULL),
s AS (
  SELECT *, lower(trim(event_type)) AS t,
         lag(lower(trim(event_type)), 1) OVER w AS t1, lag(lower(trim(event_type)), 2) OVER w AS t2,
         lag(event_id, 2) OVER w AS a_id, lag(event_ms, 2) OVER w AS a_ms
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, event_id))
SELECT user_id, a_id AS first_event_id, event_id AS success_event_id, a_ms AS first_ms,
       event_ms AS success_ms, ip AS success_ip
FROM s WHERE t = 'success' AND t1 = 'fail' AND t2 = 'fail' AND event_ms - a_ms < 1000
"""

FAIL_ALERTS_ENRICHED_SQL = """
WITH a AS (""" + FAIL_ALERTS_BY_USER_SQL + """)
SELECT a.second_event_id, a.user_id, a.ip, a.second_ms, u.display_name, u.tier, u.country
FROM a LEFT JOIN user_accounts u ON a.user_id = u.user_id
"""
