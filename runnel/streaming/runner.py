"""Starting stream queries and shaping their input.

A stream query copies the session's settings when it starts, and its state
stores keep the shuffle partition count they were first started with. The
runners start each query with that count set to ``partitions`` (by default
one per core of the cluster) and give the caller's setting back right after,
so a session tuned for large batch shuffles does not give a stream hundreds
of tiny state stores per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
UNTIL_CAUGHT_UP = {"availableNow": True}


@contextmanager
def _shuffle_partitions(stream: DataFrame, partitions: int | None):
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_batches(stream: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str, trigger: dict | None = None,
                  name: str | None = None, partitions: int | None = None,
                  output_mode: str = "append") -> StreamingQuery:
    """Run ``process(batch_df, batch_id)`` on every micro-batch. The query's
    checkpoint records source offsets and committed batch ids, so a restarted
    query resumes after the last committed batch."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if name:
        writer = writer.queryName(name)
    with _shuffle_partitions(stream, partitions):
        return writer.start()


def start_parquet_sink(stream: DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None, output_mode: str = "append",
                       partition_by: list[str] | None = None,
                       partitions: int | None = None) -> StreamingQuery:
    """Append to a Parquet table with Spark's exactly-once file sink: a file
    counts only once the sink's log lists it, so replayed batches add nothing twice."""
    writer = (stream.writeStream.format("parquet").outputMode(output_mode)
              .option("checkpointLocation", checkpoint).option("path", output)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _shuffle_partitions(stream, partitions):
        return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process all input present at start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
