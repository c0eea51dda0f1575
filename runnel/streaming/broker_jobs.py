"""Landing broker messages: decode, drop redeliveries, append once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.sources.broker import MESSAGE_COLUMNS, MESSAGE_ID
from runnel.sources.message_log import Offsets, partition_name
from runnel.streaming import state
from runnel.streaming.runner import start_batches

PARTITION = ["topic", "kafka_partition"]
STORED = "topic string, kafka_partition int, next_offset long"


def ingest_messages(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each message of the stream once to a Parquet table.

    Source offsets are tracked in ``checkpoint`` (committed with every
    micro-batch, every five seconds by default), so a restart resumes where the
    last run stopped. The next offset of every topic partition is stored there
    too, for others to take over from (``stored_offsets``) and to tell which
    messages were delivered before. Nothing depends on message times: a new
    topic or a lagging partition lands whole.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = state.previous_state(spark, f"{checkpoint}/stored", "offsets", batch_id, state.schema_of(STORED))
        new = (batch.join(F.broadcast(before), PARTITION, "left")
               .where(F.col("next_offset").isNull() | (F.col("kafka_offset") >= F.col("next_offset")))
               .select(*MESSAGE_COLUMNS).dropDuplicates(MESSAGE_ID))
        state.write_output(new, output, batch_id)
        written = spark.read.parquet(state.batch_dir(output, batch_id)).select(
            *PARTITION, (F.col("kafka_offset") + 1).alias("next_offset"))
        state.write_state(written.union(before.select(*PARTITION, "next_offset")).groupBy(*PARTITION)
                          .agg(F.max("next_offset").alias("next_offset")), f"{checkpoint}/stored", "offsets",
                          batch_id)

    return start_batches(messages, land, checkpoint, trigger)


def stored_offsets(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The next offset of every topic partition that ``ingest_messages`` has read."""
    return state.newest_state(spark, f"{checkpoint}/stored", "offsets", state.schema_of(STORED))


def as_starting_offsets(stored: DataFrame) -> Offsets:
    """A group's next offsets as a source takes them; one per topic partition."""
    return {partition_name(r["topic"], r["kafka_partition"]): r["next_offset"] for r in stored.collect()}
