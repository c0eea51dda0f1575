"""Stream jobs over a feed of ``time,key,count`` text lines.

``lines`` is a streaming DataFrame of raw lines: ``value`` for landing, plus a
``line_id`` giving arrival order for the running totals (a socket or file
position, a broker offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from runnel.functions.parsing import ms_to_text
from runnel.plans.feed import parse_feed, valid_feed
from runnel.streaming import stamped, state, windows
from runnel.streaming.runner import start_batches, start_parquet_sink
from runnel.streaming.silence import silences

FEED_WINDOW = windows.WindowSpec(key="key", time_col="atime_ms", value_col="cnt",
                                 order=("line_id",), id_col=None, size_ms=3000, delay_ms=1000)
REPORTS = "line_id long, key string, event_ms long"
SILENCE_MS = 600_000
RUNNING_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("window_end", T.LongType()), T.StructField("first_time", T.StringType()),
    T.StructField("running_total", T.LongType())])


def land_lines(lines: DataFrame, output: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Append every line read, unchanged, to a Parquet table (exactly once)."""
    return start_parquet_sink(lines.select("value"), output, checkpoint, trigger)


def running_totals_stream(lines: DataFrame, work_dir: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Parse lines; per key and 3-second window (one-second delay) emit for
    every accepted line the window's running total and the formatted time of
    its first line. Bad lines go to ``<work_dir>/quarantine`` with their id."""
    quarantine = f"{work_dir}/quarantine"

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = parse_feed(batch.select("line_id", "value"))
        state.write_output(parsed.where(~F.col("p.valid")).select("line_id", "value"),
                           quarantine, batch_id)
        return valid_feed(parsed)

    process = windows.running_window_totals(
        FEED_WINDOW, f"{work_dir}/state", f"{work_dir}/out",
        emit_columns=[F.col("line_id"), F.col("key"), F.col("window_end"),
                      ms_to_text("first_ms").alias("first_time"), F.col("running_total")],
        prepare=prepare)
    return start_batches(lines, process, f"{work_dir}/checkpoint", trigger)


def read_running_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    return state.read_output(spark, f"{work_dir}/out", RUNNING_SCHEMA)


def stamp_feed(lines: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the valid lines that are in time (one-second delay) under
    ``<work_dir>/reports``, for ``silence_alerts`` to read."""
    def prepare(batch: DataFrame, _: int) -> DataFrame:
        return valid_feed(parse_feed(batch)).withColumnRenamed("atime_ms", "event_ms")

    process = stamped.stamp_batches(f"{work_dir}/reports", f"{work_dir}/state", REPORTS, "key", ["line_id"], prepare,
                                    F.col("event_ms") > F.col("watermark_ms"))
    return start_batches(lines, process, f"{work_dir}/checkpoint-reports", trigger)


def silence_alerts(spark: SparkSession, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append to ``<work_dir>/out`` when a key has been silent for over ten
    minutes and when it is back."""
    reports = stamped.stamped_stream(spark, f"{work_dir}/reports", REPORTS)
    return start_parquet_sink(silences(reports, SILENCE_MS), f"{work_dir}/out", f"{work_dir}/checkpoint", trigger)


def end_feed(spark: SparkSession, work_dir: str) -> None:
    """End of a finite feed: time stops at its latest line."""
    stamped.end_of_input(spark, f"{work_dir}/reports", REPORTS, f"{work_dir}/state")
