"""Message-broker input: topic subscription and message decoding.

``kafka_stream`` reads a Kafka topic (or topic pattern) with Spark's Kafka
source; the Kafka connector must be on the classpath. Every job downstream
takes the stream's standard columns renamed to ``topic``,
``kafka_partition``, ``kafka_offset``, ``msg_key``, ``value`` and ``msg_ts``,
so the same job also runs on any other stream of broker messages with those
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_ID = ["topic", "kafka_partition", "kafka_offset"]
MESSAGE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "value", "msg_ts"]


def topic_matches(topic_col: Column, name: str | None = None,
                  pattern: str | None = None) -> Column:
    """Subscription test: an exact topic name, or a regex that must match the whole name."""
    if (name is None) == (pattern is None):
        raise ValueError("give exactly one of name and pattern")
    if name is not None:
        return topic_col == F.lit(name)
    return topic_col.rlike(f"^(?:{pattern})\\z")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str | None = None,
                 pattern: str | None = None, starting_offsets: str = "earliest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic or a topic pattern (new matching topics and
    partitions are picked up as they appear). On first start the stream begins
    at ``starting_offsets``; afterwards the query's checkpoint holds the
    offsets it resumes from. Values and keys are decoded as UTF-8 text."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting_offsets))
    if (topic is None) == (pattern is None):
        raise ValueError("give exactly one of topic and pattern")
    reader = reader.option("subscribe", topic) if topic else reader.option(
        "subscribePattern", pattern)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    try:
        raw = reader.load()
    except Exception as err:
        if "kafka" in str(err).lower():
            raise RuntimeError("Spark's Kafka connector (spark-sql-kafka) is not on the "
                               "classpath; add it to read from a broker") from err
        raise
    return decode_kafka(raw)


def decode_kafka(raw: DataFrame) -> DataFrame:
    """Kafka source columns to the message columns used here."""
    return raw.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"), F.col("timestamp").alias("msg_ts"))
