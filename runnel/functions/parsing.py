"""Parsing raw text into typed records, as JVM column expressions.

Each parser returns a struct with a boolean ``valid`` and the typed fields,
so one pass can route good rows onward and bad rows to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T', time, optional milliseconds, 'Z' or +hh:mm / -hh:mm.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?(Z|[+-]\d{2}:\d{2})\z"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"
# Text rendering of an event time, in UTC.
DISPLAY_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss.SSS"
EPOCH_WALL = "1970-01-01 00:00:00"
INT_PATTERN = r"^-?\d+\z"
INTEGER_JSON_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_to_ms(text: Column | str) -> Column:
    """ISO-8601 text with a zone designator to epoch milliseconds; null when
    the text is malformed or names an impossible date."""
    t = _col(text)
    ts = F.try_to_timestamp(t, F.lit(ISO_INSTANT_FORMAT))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), F.unix_millis(ts))


def ms_to_text(ms: Column | str) -> Column:
    """Epoch milliseconds as ``MM/dd/yyyy HH:mm:ss.SSS`` in UTC, whatever the
    session time zone: the instant is laid out as a zone-less timestamp
    counted from 1970-01-01 00:00 before it is rendered."""
    seconds = (_col(ms) / F.lit(1000)).cast("decimal(20,3)")
    wall = F.lit(EPOCH_WALL).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.date_format(wall, DISPLAY_TIME_FORMAT)


def strict_int(text: Column | str) -> Column:
    """An optional minus sign and digits that fit a 32-bit int; else null."""
    t = _col(text)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_time_key_count(line: Column | str) -> Column:
    """``time,key,count`` text (one trailing CR ignored) to
    ``struct<valid, atime_ms, key, cnt>``; the key is kept exactly as written."""
    body = F.regexp_replace(_col(line), r"\r\z", "")
    parts = F.split(body, ",", -1)
    atime = iso_to_ms(F.get(parts, 0))
    cnt = strict_int(F.get(parts, 2))
    valid = (F.size(parts) == 3) & atime.isNotNull() & cnt.isNotNull()
    return F.struct(F.coalesce(valid, F.lit(False)).alias("valid"),
                    atime.alias("atime_ms"), F.get(parts, 1).alias("key"),
                    cnt.alias("cnt"))


def _json_type(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def parse_login_json(value: Column | str) -> Column:
    """A login message as JSON to ``struct<valid, user_id, ip, event_type,
    event_ms, cnt>``.

    Valid messages are JSON objects whose ``timestamp`` is an integer (epoch
    ms) or ISO-8601 text with a zone, whose ``userId``, ``ip`` and ``type``
    are text or null (or absent) and whose ``cnt`` is a 32-bit integer or
    null (or absent). Text fields are kept exactly as written.
    """
    doc = F.try_parse_json(_col(value))
    is_object = F.schema_of_variant(doc).startswith("OBJECT")

    def text_or_null(path: str) -> Column:
        kind = _json_type(doc, path)
        return kind.isNull() | kind.isin("STRING", "VOID")

    ts_kind = _json_type(doc, "$.timestamp")
    ts_ms = (F.when(ts_kind.isin(*INTEGER_JSON_TYPES),
                    F.try_variant_get(doc, "$.timestamp", "long"))
             .when(ts_kind == "STRING",
                   iso_to_ms(F.try_variant_get(doc, "$.timestamp", "string"))))
    cnt_kind = _json_type(doc, "$.cnt")
    cnt = F.try_variant_get(doc, "$.cnt", "int")
    cnt_ok = (cnt_kind.isNull() | (cnt_kind == "VOID")
              | (cnt_kind.isin(*INTEGER_JSON_TYPES) & cnt.isNotNull()))
    valid = (is_object & ts_ms.isNotNull() & cnt_ok & text_or_null("$.userId")
             & text_or_null("$.ip") & text_or_null("$.type"))
    return F.struct(
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.try_variant_get(doc, "$.userId", "string").alias("user_id"),
        F.try_variant_get(doc, "$.ip", "string").alias("ip"),
        F.try_variant_get(doc, "$.type", "string").alias("event_type"),
        ts_ms.alias("event_ms"), cnt.alias("cnt"))
