"""Replay of a lockout rule over the login history.

Five failures in a row lock an account until its next reset. Attempts are cut
into equal slices of one order by account and time, so an account with a large
share of all rows is spread over many tasks. Each slice counts by itself, and
an account that goes on from one slice to the next takes its counts along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.functions.events import is_type, zero_if_null
from runnel.operators.ordered import SLICE, order_slices
from runnel.operators.windows import distinct_events
from runnel.tables import read_table

FAILS_TO_LOCK = 5


def lockouts(events: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per lock: its last failure, the reset that ends it, and the
    failures and successes in between, which it would have stopped."""
    attempts = distinct_events(events.where("user_id is not null")
                               .select("event_id", "user_id", "event_type", "event_ms"))
    typed = attempts.select("event_id", "user_id", "event_ms",
                            *(is_type(t).alias(t) for t in ("fail", "success", "reset")))
    so_far = Window.partitionBy(SLICE, "user_id").orderBy("event_ms", "event_id")
    counted = (order_slices(typed, ["user_id", "event_ms", "event_id"], slices)
               .withColumn("place", F.row_number().over(so_far).cast("long"))
               .withColumns({"broken": F.max(F.when(~F.col("fail"), F.col("place"))).over(so_far),
                             "fails": F.count_if("fail").over(so_far),
                             "successes": F.count_if("success").over(so_far),
                             "resets": F.count_if("reset").over(so_far)}))

    # What an account brings along from earlier slices: at most one row per slice.
    counts = ["place", "fails", "successes", "resets"]
    before = Window.partitionBy("user_id").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = (counted.groupBy(SLICE, "user_id").agg(*(F.max(c).alias(c) for c in [*counts, "broken"]))
               .withColumns({f"old_{c}": F.sum(c).over(before) for c in counts})
               .withColumn("broken", F.col("broken") + zero_if_null("old_place"))
               .withColumn("old_broken", F.max("broken").over(before))
               .where("old_place is not null").select(SLICE, "user_id", "old_broken", *(f"old_{c}" for c in counts)))
    rows = (counted.join(F.broadcast(carried), [SLICE, "user_id"], "left")
            .withColumn("broken", F.coalesce(F.col("broken") + zero_if_null("old_place"), "old_broken", F.lit(0)))
            .withColumns({c: F.col(c) + zero_if_null(f"old_{c}") for c in counts}))

    # A reset belongs to the stretch that it ends, and is never inside a row of failures.
    stretch = (F.col("resets") - F.col("reset").cast("int")).alias("stretch")
    locks = F.when(F.col("place") - F.col("broken") == FAILS_TO_LOCK,
                   F.struct("place", "event_id", "event_ms", "fails", "successes"))
    return (rows.groupBy("user_id", stretch)
            .agg(F.min(locks).alias("lock"), F.max(F.when(F.col("reset"), F.col("event_ms"))).alias("released_ms"),
                 F.max("fails").alias("fails"), F.max("successes").alias("successes"))
            .where("lock is not null")
            .select("lock.event_id", "user_id", F.col("lock.event_ms").alias("locked_ms"), "released_ms",
                    (F.col("fails") - F.col("lock.fails")).alias("stopped_fails"),
                    (F.col("successes") - F.col("lock.successes")).alias("stopped_successes")))


def login_lockout_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What locking accounts after five failures in a row would have stopped."""
    return lockouts(read_table(spark, data_dir, "login_events"))


# DuckDB statement of the same result over the tables as views.
LOCKOUT_REPLAY_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_id, event_ms, coalesce(lower(trim(event_type)), '') AS t
           FROM login_events WHERE user_id IS NOT NULL),
s AS (SELECT *, row_number() OVER w AS place,
             sum((t = 'reset')::INT) OVER w - (t = 'reset')::INT AS stretch,
             count(*) FILTER (WHERE t = 'fail') OVER (PARTITION BY user_id ORDER BY event_ms, event_id
                                                      ROWS 4 PRECEDING) = 5 AS five
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, event_id)),
l AS (SELECT user_id, stretch, min(place) AS place FROM s WHERE five GROUP BY ALL)
SELECT arg_min(s.event_id, s.place) AS event_id, s.user_id, arg_min(s.event_ms, s.place) AS locked_ms,
       max(s.event_ms) FILTER (WHERE t = 'reset') AS released_ms,
       count(*) FILTER (WHERE t = 'fail' AND s.place > l.place) AS stopped_fails,
       count(*) FILTER (WHERE t = 'success') AS stopped_successes
FROM s JOIN l ON s.user_id = l.user_id AND s.stretch = l.stretch AND s.place >= l.place
GROUP BY s.user_id, s.stretch
"""
