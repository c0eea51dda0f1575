"""The alert service: login messages in from a broker, repeated failures out.

Two queries run side by side. The first takes messages of all login topics,
sets aside those that can't be read and stamps the others with the watermark
(see ``runnel.streaming.stamped``). The second finds two failures of an account
within a second, looks up the account and appends the alert to a table. Both go
on from their checkpoints after a stop, with no alert lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.functions.events import normalized_type
from runnel.plans.broker import parse_login_messages
from runnel.sources.broker import MESSAGE_ID
from runnel.streaming import stamped
from runnel.streaming import state as st
from runnel.streaming.runner import start_batches, start_parquet_sink
from runnel.streaming.sequences import EventSequence, match_sequences

#: Topics of the service; the whole name has to match.
LOGIN_TOPICS = "login-raw(-[0-9])?"
REPEATED_FAILURE = EventSequence("repeated failure", ("fail", "fail"), 1000)
LOGINS = ("topic string, kafka_partition int, kafka_offset long, user_id string, ip string, kind string, "
          "event_ms long")
QUARANTINE = "topic string, kafka_partition int, kafka_offset long, value string"


def stamp_messages(messages: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the valid login messages of ``messages`` under
    ``<work_dir>/logins`` in the order of their append times; the others go to
    ``<work_dir>/quarantine`` with their position and value."""
    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = parse_login_messages(batch, "msg_ts").select(*MESSAGE_ID, "msg_ts", "value", "p.*")
        st.write_output(parsed.where(~F.col("valid")).select(*MESSAGE_ID, "value"), f"{work_dir}/quarantine", batch_id)
        return parsed.where("valid").select(*MESSAGE_ID, "msg_ts", "user_id", "ip", "event_ms",
                                            normalized_type().alias("kind"))

    process = stamped.stamp_batches(f"{work_dir}/logins", f"{work_dir}/state", LOGINS, "user_id",
                                    ["msg_ts", *MESSAGE_ID], prepare, F.col("event_ms") > F.col("watermark_ms"))
    return start_batches(messages, process, f"{work_dir}/checkpoint-logins", trigger)


def alert_on_failures(spark: SparkSession, accounts: DataFrame, work_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append an alert to ``<work_dir>/alerts`` for every two failures in a row
    of one account less than a second apart, with what ``accounts`` knows of it."""
    logins = stamped.stamped_stream(spark, f"{work_dir}/logins", LOGINS)
    found = match_sequences(logins, [REPEATED_FAILURE], MESSAGE_ID, ["ip"])
    alerts = found.select(*(F.col(f"last_{c}").alias(c) for c in MESSAGE_ID), "user_id", F.col("last_ip").alias("ip"),
                          F.col("last_event_ms").alias("event_ms"), F.col("first_event_ms").alias("first_ms"))
    known = accounts.select("user_id", "tier", "country")
    return start_parquet_sink(alerts.join(known, "user_id", "left").select(*alerts.columns, "tier", "country"),
                              f"{work_dir}/alerts", f"{work_dir}/checkpoint-alerts", trigger)


def end_messages(spark: SparkSession, work_dir: str) -> None:
    """End of a finite input: alerts still waiting for later messages are given
    by the next run of ``alert_on_failures``."""
    stamped.end_of_input(spark, f"{work_dir}/logins", LOGINS)


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).option("recursiveFileLookup", "true").parquet(f"{work_dir}/quarantine")
