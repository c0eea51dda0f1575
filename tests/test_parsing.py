"""Parsers against plain-Python statements of the same rules, on every row of
the odd table copies plus hand-made edge lines (made up for the test)."""

import datetime as dt
import json
import re

import pytest

from runnel.plans.broker import parse_login_messages
from runnel.plans.feed import parse_feed
from runnel.tables import read_table

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?(Z|[+-]\d{2}:\d{2})$")


def iso_ms(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return int(t.timestamp() * 1000 + 0.5) if t.microsecond else int(t.timestamp()) * 1000


def int32(text):
    if not re.fullmatch(r"-?\d+", text or ""):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def parse_line(value):
    body = value[:-1] if value.endswith("\r") else value
    parts = body.split(",")
    if len(parts) != 3:
        return None
    ms, cnt = iso_ms(parts[0]), int32(parts[2])
    if ms is None or cnt is None:
        return None
    return ms, parts[1], cnt


EDGE_LINES = ["2024-03-05T10:00:01.250Z,dock-07,3", "2024-03-05T12:00:01+02:00, dock-07,-3\r",
              "2024-02-30T00:00:00Z,dock-01,1", "2024-03-05T10:00:01Z,dock-07,2147483648",
              "2024-03-05T10:00:01Z,dock-07,2147483647", "2024-03-05T10:00:01Z,,1",
              "2024-03-05T10:00:01Z,dock-07", "", "#comment", "2024-03-05 10:00:01Z,dock-07,1",
              "2024-03-05T10:00:01.25Z,dock-07,1", "2024-03-05T10:00:01Z,DOCK-07,+1",
              "2024-03-05T10:00:01Z,dock-07,1\r\r"]


def test_feed_lines_match_plain_python(spark, odd_dir):
    lines = read_table(spark, odd_dir, "feed_lines").select("line_id", "value")
    edges = spark.createDataFrame([(-i - 1, v) for i, v in enumerate(EDGE_LINES)], lines.schema)
    parsed = parse_feed(lines.unionByName(edges)).collect()
    for r in parsed:
        want = parse_line(r.value)
        got = (r.p.atime_ms, r.p.key, r.p.cnt) if r.p.valid else None
        assert got == want, r.value


def login_json(value):
    try:
        doc = json.loads(value) if value is not None else None
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    ts = doc.get("timestamp")
    if isinstance(ts, bool) or ts is None:
        return None
    if isinstance(ts, int):
        ms = ts
    elif isinstance(ts, str):
        ms = iso_ms(ts)
    else:
        return None
    if ms is None:
        return None
    for f in ("userId", "ip", "type"):
        if doc.get(f) is not None and not isinstance(doc[f], str):
            return None
    cnt = doc.get("cnt")
    if cnt is not None and (isinstance(cnt, bool) or not isinstance(cnt, int)
                            or not -2**31 <= cnt < 2**31):
        return None
    return doc.get("userId"), doc.get("ip"), doc.get("type"), ms, cnt


EDGE_MESSAGES = ['{"userId":"1","ip":null,"type":"fail","timestamp":1709500000000}',
                 '{"userId":1,"ip":"x","type":"fail","timestamp":1709500000000,"cnt":1}',
                 '{"userId":"1","timestamp":"2024-03-04T00:00:00.5Z","cnt":1}',
                 '{"userId":"1","timestamp":"2024-03-04T02:00:00+02:00","cnt":null}',
                 '{"userId":"1","timestamp":1.5,"cnt":1}', '{"timestamp":1,"cnt":99999999999}',
                 '[1,2]', '1,2,fail,1709500000000,1', '{"userId":"1","ip":', None,
                 '{"userId":"1","timestamp":true}', '{"userId":"1","timestamp":1,"cnt":"2"}']


def test_login_messages_match_plain_python(spark, odd_dir):
    msgs = read_table(spark, odd_dir, "broker_records")
    edges = spark.createDataFrame(
        [("login-raw", 99, i, None, v, None) for i, v in enumerate(EDGE_MESSAGES)], msgs.schema)
    parsed = parse_login_messages(msgs.unionByName(edges)).collect()
    assert parsed
    for r in parsed:
        want = login_json(r.value)
        got = (r.p.user_id, r.p.ip, r.p.event_type, r.p.event_ms, r.p.cnt) if r.p.valid else None
        assert got == want, r.value


@pytest.mark.parametrize("topic,kept", [("login-raw", True), ("login-raw-3", True),
                                        ("login-raw-dlq", False), ("billing-raw", False),
                                        ("login-raw-12", False), ("xlogin-raw-1", False)])
def test_login_topic_subscription(spark, topic, kept):
    from runnel.plans.broker import login_topics
    df = spark.createDataFrame([(topic,)], "topic string")
    assert (df.where(login_topics(df)).count() == 1) == kept
