"""Decoding Kafka-shaped rows and subscribing by topic name or pattern.
The messages are made up for the test."""

import datetime as dt

from multiset import same_rows
from runnel.sources.broker import decode_kafka, topic_matches

KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp")


def test_decode_and_subscribe(spark):
    ts = dt.datetime(2024, 3, 4, 0, 0, 1)
    rows = [(b"7", b'{"userId":"7"}', "login-raw", 0, 0, ts),
            (None, None, "login-raw-1", 2, 5, ts),
            (b"8", "café".encode(), "login-raw-dlq", 0, 1, ts),
            (b"9", b"x", "billing-raw", 0, 3, ts)]
    msgs = decode_kafka(spark.createDataFrame(rows, KAFKA_SCHEMA))
    assert msgs.columns == ["topic", "kafka_partition", "kafka_offset", "msg_key", "value",
                            "msg_ts"]
    one = msgs.where(topic_matches(msgs.topic, "login-raw")).collect()
    assert [(r.msg_key, r.value) for r in one] == [("7", '{"userId":"7"}')]
    pattern = msgs.where(topic_matches(msgs.topic, pattern="login-raw-[0-9]")).collect()
    assert same_rows([(r.topic, r.kafka_offset, r.value) for r in pattern],
                     [("login-raw-1", 5, None)])


def test_late_topics_and_lagging_partitions_land_whole(spark, scratch):
    """Made-up messages: the second batch has a topic and a partition whose
    messages are half an hour older than what has landed."""
    from runnel.streaming.broker_jobs import ingest_messages
    from runnel.streaming.runner import run_until_caught_up
    schema = ("topic string, kafka_partition int, kafka_offset long, msg_key string, value string, "
              "msg_ts timestamp")
    row = lambda topic, part, offset, minute: (topic, part, offset, "k", f"{topic}{part}{offset}",
                                               dt.datetime(2024, 3, 5, 10, minute))
    batches = [[row("a", 0, 1, 40), row("a", 0, 2, 41), row("a", 0, 2, 41), row("a", 1, 5, 2)],
               [row("a", 0, 2, 41), row("b", 0, 0, 10), row("a", 1, 6, 3), row("a", 0, 3, 42)]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        run_until_caught_up(ingest_messages(spark.readStream.schema(schema).parquet(f"{scratch}/in"),
                                            f"{scratch}/out", f"{scratch}/ckpt",
                                            trigger={"availableNow": True}))
    got = sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == ["a01", "a02", "a03", "a15", "a16", "b00"]
