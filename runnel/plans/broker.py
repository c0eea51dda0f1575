"""Batch jobs over messages consumed from the message broker (``broker_records``:
topic, partition, offset, key, value and append time, as a consumer sees them)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.parsing import parse_login_json
from runnel.operators.routing import split_by_flag
from runnel.session import scratch_path
from runnel.sources.broker import MESSAGE_ID, topic_matches
from runnel.tables import read_table

LOGIN_TOPIC = "login-raw"
LOGIN_TOPIC_PATTERN = "login-raw-[0-9]"
PARSED_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "user_id", "ip",
                  "event_type", "event_ms", "cnt"]


def broker_offsets_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: the offset range, distinct messages and redeliveries,
    the facts a consumer needs to resume."""
    msgs = read_table(spark, data_dir, "broker_records")
    return (msgs.groupBy("topic", "kafka_partition")
            .agg(F.min("kafka_offset").alias("min_offset"),
                 F.max("kafka_offset").alias("max_offset"),
                 F.count_distinct("kafka_offset").alias("messages"),
                 F.count(F.lit(1)).alias("rows"))
            .select("topic", "kafka_partition", "min_offset", "max_offset", "messages",
                    (F.col("rows") - F.col("messages")).alias("redeliveries")))


def login_topics(messages: DataFrame) -> Column:
    return topic_matches(F.col("topic"), name=LOGIN_TOPIC) | topic_matches(
        F.col("topic"), pattern=LOGIN_TOPIC_PATTERN)


def parse_login_messages(messages: DataFrame, *more: str) -> DataFrame:
    """Distinct login messages with their parse, and the columns ``more``;
    ``valid`` tells good from bad."""
    distinct = messages.where(login_topics(messages)).dropDuplicates(MESSAGE_ID)
    return distinct.select("topic", "kafka_partition", "kafka_offset", "value", *more,
                           parse_login_json("value").alias("p"))


def broker_login_parse(spark: SparkSession, data_dir: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Typed login records from the login topics; messages that do not parse
    are written to a quarantine table (topic, partition, offset, value)."""
    parsed = parse_login_messages(read_table(spark, data_dir, "broker_records")).select(
        "topic", "kafka_partition", "kafka_offset", "value", "p.*")
    return split_by_flag(parsed, "valid", PARSED_COLUMNS,
                         ["topic", "kafka_partition", "kafka_offset", "value"],
                         quarantine_path or scratch_path(spark, "broker-quarantine"))


# DuckDB statement of the offsets report.
OFFSETS_SNAPSHOT_SQL = """
SELECT topic, kafka_partition, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       count(DISTINCT kafka_offset) AS messages, count(*) - count(DISTINCT kafka_offset) AS redeliveries
FROM broker_records GROUP BY topic, kafka_partition
"""
