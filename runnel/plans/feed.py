"""Batch jobs over the raw ``time,key,count`` line feed (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.parsing import ms_to_text, parse_time_key_count
from runnel.operators.routing import split_by_flag
from runnel.operators.windows import with_window
from runnel.session import scratch_path
from runnel.tables import read_table

WINDOW_MS = 3000


def parse_feed(lines: DataFrame) -> DataFrame:
    """Each line with its parse: ``p`` holds ``valid``, ``atime_ms``, ``key``, ``cnt``."""
    return lines.select("line_id", "value", parse_time_key_count("value").alias("p"))


def valid_feed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("p.valid")).select(
        "line_id", "p.atime_ms", "p.key", "p.cnt")


def feed_lines_parse(spark: SparkSession, data_dir: str,
                     quarantine_path: str | None = None) -> DataFrame:
    """Typed feed records with the time in epoch ms and as text; bad lines
    go to a quarantine table with their ``line_id`` and raw value."""
    parsed = parse_feed(read_table(spark, data_dir, "feed_lines")).select(
        "line_id", "value", "p.*", ms_to_text("p.atime_ms").alias("atime_text"))
    return split_by_flag(parsed, "valid", ["line_id", "atime_ms", "key", "cnt", "atime_text"],
                         ["line_id", "value"],
                         quarantine_path or scratch_path(spark, "feed-quarantine"))


def feed_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 3-second window: the time of the window's first line (least
    ``line_id``), the count total and the number of lines."""
    records = valid_feed(parse_feed(read_table(spark, data_dir, "feed_lines")))
    return (with_window(records, "atime_ms", WINDOW_MS)
            .groupBy("key", "window_end")
            .agg(F.min_by("atime_ms", "line_id").alias("first_ms"),
                 F.sum("cnt").cast("long").alias("total"),
                 F.count(F.lit(1)).alias("lines")))
