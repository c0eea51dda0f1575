"""The message log source: offsets per topic partition, stops and restarts. The
messages are made up for the test."""

import datetime as dt

from runnel.sources import message_log as log
from runnel.streaming import alert_service, broker_jobs
from runnel.streaming.runner import UNTIL_CAUGHT_UP, run_until_caught_up


def message(topic, partition, offset, minute=0, value=None):
    return (topic, partition, offset, "k", value or f"{topic}{partition}:{offset}", dt.datetime(2024, 3, 5, 10, minute))


def append(spark, path, rows, ordered=True):
    df = spark.createDataFrame(rows, log.SCHEMA)
    log.write_message_log(df, path) if ordered else df.coalesce(1).write.mode("append").parquet(path)


def ingest(spark, scratch, trigger=UNTIL_CAUGHT_UP, work="a", **options):
    stream = log.message_stream(spark, f"{scratch}/log", **options)
    return broker_jobs.ingest_messages(stream, f"{scratch}/{work}", f"{scratch}/{work}-checkpoint", trigger)


def landed(spark, scratch, work="a"):
    return sorted(r.value for r in spark.read.parquet(f"{scratch}/{work}").collect())


def test_new_partitions_topics_and_redeliveries(spark, scratch):
    append(spark, f"{scratch}/log", [message("a", 0, i, i) for i in (0, 1, 2, 2)] + [message("x", 0, 0)], ordered=False)
    run_until_caught_up(ingest(spark, scratch, pattern="[ab]"))
    assert landed(spark, scratch) == ["a0:0", "a0:1", "a0:2"]
    append(spark, f"{scratch}/log", [message("a", 0, i, i) for i in (1, 2, 3)] + [message("a", 1, 7, 1), message("b", 0, 0)])
    run_until_caught_up(ingest(spark, scratch, pattern="[ab]"))
    assert landed(spark, scratch) == ["a0:0", "a0:1", "a0:2", "a0:3", "a1:7", "b0:0"]
    stored = broker_jobs.stored_offsets(spark, f"{scratch}/a-checkpoint")
    assert broker_jobs.as_starting_offsets(stored) == {"a/0": 4, "a/1": 8, "b/0": 1}


def test_another_group_takes_over(spark, scratch):
    append(spark, f"{scratch}/log", [message("a", p, i, i) for p in (0, 1) for i in range(6)])
    run_until_caught_up(ingest(spark, scratch, topic="a", starting_offsets={"a/0": 4}, until="2024-03-05T10:05:00"))
    assert landed(spark, scratch) == ["a0:4", *(f"a1:{i}" for i in range(5))]
    run_until_caught_up(ingest(spark, scratch, topic="a", starting_offsets={"a/0": 0}))  # the checkpoint counts
    assert landed(spark, scratch) == ["a0:4", "a0:5", *(f"a1:{i}" for i in range(6))]


def test_every_five_seconds_with_a_stop(spark, scratch):
    """The default trigger, as a service runs it."""
    append(spark, f"{scratch}/log", [message("a", 0, i) for i in range(3)])
    query = ingest(spark, scratch, None, topic="a")
    query.processAllAvailable()
    append(spark, f"{scratch}/log", [message("a", 1, i) for i in range(2)])
    query.processAllAvailable()
    query.stop()
    assert len(landed(spark, scratch)) == 5
    append(spark, f"{scratch}/log", [message("a", 0, 3)])
    query = ingest(spark, scratch, None, topic="a")
    query.processAllAvailable()
    query.stop()
    assert landed(spark, scratch) == ["a0:0", "a0:1", "a0:2", "a0:3", "a1:0", "a1:1"]


def test_a_task_reads_only_its_offsets(scratch, spark):
    append(spark, f"{scratch}/log", [message("a", p, i) for p in range(3) for i in range(4)])
    reader = log.MessageLogReader({"path": f"{scratch}/log", "subscribe": "a"})
    assert reader.latestOffset() == {"a/0": 4, "a/1": 4, "a/2": 4}
    ranges = reader.partitions({"a/0": 4, "a/1": 2}, {"a/0": 4, "a/1": 3, "a/2": 1})
    assert {w for r in ranges for w in r.end} == {"a/1", "a/2"}
    rows = [(r["kafka_partition"], r["kafka_offset"]) for x in ranges for b in reader.read(x) for r in b.to_pylist()]
    assert sorted(rows) == [(1, 2), (2, 0)]


def test_alert_service_sets_bad_messages_aside(spark, scratch):
    login = lambda ms, kind="fail", user='"7"': f'{{"userId":{user},"ip":"10.0.0.1","type":"{kind}","timestamp":{1_709_000_000_000 + ms}}}'
    parts = [[message("login-raw", 0, 0, 0, login(0)), message("login-raw-1", 0, 0, 1, "7,10.0.0.1,fail")],
             [message("login-raw-1", 0, 1, 2, login(900, " FAIL ")), message("login-raw-1", 0, 1, 2, login(900, " FAIL "))],
             [message("login-raw", 0, 1, 3, login(500, "success", '"8"')), message("login-raw", 1, 0, 4, login(950)),
              message("login-raw", 1, 1, 5, "{")]]
    accounts = spark.createDataFrame([("7", "pro", "NO")], "user_id string, tier string, country string")
    for i, rows in enumerate(parts):
        append(spark, f"{scratch}/log", rows)
        stream = log.message_stream(spark, f"{scratch}/log", pattern=alert_service.LOGIN_TOPICS)
        run_until_caught_up(alert_service.stamp_messages(stream, scratch, UNTIL_CAUGHT_UP))
        if i == 2:
            alert_service.end_messages(spark, scratch)
        run_until_caught_up(alert_service.alert_on_failures(spark, accounts, scratch, UNTIL_CAUGHT_UP))
    got = [(r.topic, r.kafka_partition, r.kafka_offset, r.event_ms - r.first_ms, r.tier, r.country)
           for r in spark.read.parquet(f"{scratch}/alerts").collect()]
    assert sorted(got) == [("login-raw", 1, 0, 50, "pro", "NO"), ("login-raw-1", 0, 1, 900, "pro", "NO")]
    assert sorted(r.value for r in alert_service.read_quarantine(spark, scratch).collect()) == ["7,10.0.0.1,fail", "{"]
