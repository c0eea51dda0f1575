"""Per-account tumbling-window summaries of login attempts (batch forms).

Windows are three seconds of event time, ``[k*3000, k*3000 + 3000)``, per
``user_id``. Every row counts here (nothing is late); the streaming jobs in
``runnel.streaming`` add watermarks and lateness. A redelivered record counts
once and attempts of unknown accounts (null ``user_id``) are left out.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.events import zero_if_null
from runnel.operators.reduce import Accumulator, mergeable_aggregate
from runnel.operators.windows import (distinct_events, first_by, last_by,
                                      truncating_average, with_window)
from runnel.tables import read_table

WINDOW_MS = 3000
FOLD_SEED_CNT = 0  # the fold starts from the record ('0', '0.0.0.0', 'default', 0, 0)


def keyed_attempts(spark: SparkSession, data_dir: str,
                   require_cnt: bool = False) -> DataFrame:
    """Distinct login records of known accounts with their window bounds."""
    ev = read_table(spark, data_dir, "login_events").where(F.col("user_id").isNotNull())
    if require_cnt:
        ev = ev.where(F.col("cnt").isNotNull())
    ev = ev.select("event_id", "user_id", "ip", "event_type", "event_ms", "cnt",
                   "arrival_ts")
    return distinct_events(with_window(ev, "event_ms", WINDOW_MS), by=["user_id", "window_end"])


def login_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window total of ``cnt`` with the other fields of the first record to arrive."""
    first = first_by(["ip", "event_type", "event_ms"])
    return (keyed_attempts(spark, data_dir)
            .groupBy("user_id", "window_start", "window_end")
            .agg(first.alias("f"), F.sum(zero_if_null("cnt")).alias("total"))
            .select("user_id", "window_start", "window_end", "f.ip", "f.event_type",
                    "f.event_ms", "total"))


def login_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-shape reduction: the first arrival's record with ``cnt`` summed."""
    first = first_by(["ip", "event_type", "event_ms"])
    return (keyed_attempts(spark, data_dir)
            .groupBy("user_id", "window_end")
            .agg(first.alias("f"), F.sum(zero_if_null("cnt")).cast("long").alias("cnt"))
            .select("user_id", "f.ip", "f.event_type", "f.event_ms", "cnt"))


def login_window_fold_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold from a seed record: the last arrival's fields, ``cnt`` added up."""
    last = last_by(["user_id", "ip", "event_type", "event_ms"])
    return (keyed_attempts(spark, data_dir)
            .groupBy("user_id", "window_end")
            .agg(last.alias("l"),
                 (F.lit(FOLD_SEED_CNT) + F.sum(zero_if_null("cnt"))).cast("long")
                 .alias("cnt"))
            .select(F.col("l.user_id").alias("user_id"), "window_end", "l.ip",
                    "l.event_type", "l.event_ms", "cnt"))


def _truncating_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return (keyed_attempts(spark, data_dir, require_cnt=True)
            .groupBy("user_id", "window_end")
            .agg(F.sum("cnt").alias("total"), F.count("*").alias("rows"))
            .select("user_id", "window_end",
                    truncating_average(F.col("total"), F.col("rows")).alias("average")))


def login_window_average_trunc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window average of ``cnt`` by integer division, truncated toward zero."""
    return _truncating_average(spark, data_dir)


def login_window_average_with_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The truncating average labelled with its key and exclusive window end."""
    return _truncating_average(spark, data_dir)


def login_window_average_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean from a mergeable (sum, count) accumulator: Spark's partial
    aggregation merges the per-task pairs before dividing."""
    return (keyed_attempts(spark, data_dir, require_cnt=True)
            .groupBy("user_id", "window_end")
            .agg(F.count("*").alias("rows"), F.sum("cnt").alias("total"))
            .select("user_id", "window_end", "rows", "total",
                    (F.col("total") / F.col("rows")).alias("average")))


# (total, rows) of cnt: the windowed average as a user-defined mergeable aggregate.
SUM_AND_COUNT = Accumulator(
    "total long, rows long",
    create=lambda attempts: pd.DataFrame({"total": attempts["cnt"].astype("int64"), "rows": 1}),
    merge=lambda a, b: a + b,
    result=lambda acc: acc.assign(average=acc["total"] / acc["rows"])[["rows", "total", "average"]])


def login_window_average_two_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact window mean through a user-defined accumulator: each task
    folds its rows per window, and only the partial (total, rows) pairs are
    shuffled and merged."""
    rows = keyed_attempts(spark, data_dir, require_cnt=True)
    return mergeable_aggregate(rows, ["user_id", "window_end"], ["cnt"], SUM_AND_COUNT,
                               "rows long, total long, average double")


def login_window_count_with_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, exclusive window end and the ``cnt`` total as a double."""
    return (keyed_attempts(spark, data_dir)
            .groupBy("user_id", "window_end")
            .agg(F.sum(zero_if_null("cnt")).cast("double").alias("total")))


# DuckDB statements of the same results over the tables as views.
_KEYED = """
WITH d AS (SELECT DISTINCT event_id, user_id, ip, event_type, event_ms, cnt, arrival_ts
           FROM login_events WHERE user_id IS NOT NULL),
w AS (SELECT *, event_ms - (((event_ms % 3000) + 3000) % 3000) AS ws FROM d)
"""

WINDOW_SUM_FIRST_ARRIVAL_SQL = _KEYED + """
SELECT user_id, ws AS window_start, ws + 3000 AS window_end, f.ip, f.event_type, f.event_ms,
       total
FROM (SELECT user_id, ws, arg_min(struct_pack(ip, event_type, event_ms),
                                  (arrival_ts, event_id)) AS f,
             CAST(sum(coalesce(cnt, 0)) AS BIGINT) AS total
      FROM w GROUP BY user_id, ws)
"""

WINDOW_REDUCE_FIRST_ARRIVAL_SQL = _KEYED + """
SELECT user_id, f.ip, f.event_type, f.event_ms, cnt
FROM (SELECT user_id, ws, arg_min(struct_pack(ip, event_type, event_ms),
                                  (arrival_ts, event_id)) AS f,
             CAST(sum(coalesce(cnt, 0)) AS BIGINT) AS cnt
      FROM w GROUP BY user_id, ws)
"""

WINDOW_FOLD_LAST_ARRIVAL_SQL = _KEYED + """
SELECT user_id, ws + 3000 AS window_end, f.ip, f.event_type, f.event_ms, cnt
FROM (SELECT user_id, ws, arg_max(struct_pack(ip, event_type, event_ms),
                                  (arrival_ts, event_id)) AS f,
             CAST(sum(coalesce(cnt, 0)) AS BIGINT) AS cnt
      FROM w GROUP BY user_id, ws)
"""

WINDOW_TRUNCATING_AVERAGE_SQL = _KEYED + """
SELECT user_id, ws + 3000 AS window_end,
       CAST(trunc(sum(cnt)::DOUBLE / count(*)) AS DOUBLE) AS average
FROM w WHERE cnt IS NOT NULL GROUP BY user_id, ws
"""

WINDOW_EXACT_AVERAGE_SQL = _KEYED + """
SELECT user_id, ws + 3000 AS window_end, count(*) AS rows,
       CAST(sum(cnt) AS BIGINT) AS total, sum(cnt)::DOUBLE / count(*) AS average
FROM w WHERE cnt IS NOT NULL GROUP BY user_id, ws
"""

WINDOW_TOTAL_WITH_END_SQL = _KEYED + """
SELECT user_id, ws + 3000 AS window_end, CAST(sum(coalesce(cnt, 0)) AS DOUBLE) AS total
FROM w GROUP BY user_id, ws
"""
