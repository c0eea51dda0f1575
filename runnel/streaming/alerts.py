"""Repeated failures across all accounts of a login stream, late attempts dropped.

A record is late, and dropped, when its event time is at or below the
watermark it meets: the greatest event time of all earlier arrivals minus the
out-of-order bound. The accepted records are matched like in the batch jobs
(``runnel.plans.login_patterns``): neighbouring records in event-time order within
a time bound. ``runnel.streaming.sequences`` has the form per account.

Because records may arrive out of order, a later arrival can still slip
between two buffered records. A record is final once the watermark has
passed its event time (anything accepted later lies after it), so a match is
emitted only when its last record is final. State holds the records that are
not final and those final ones that are recent enough to start a match. End of
input makes every pending record final.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runnel.functions.events import is_type
from runnel.operators.ordered import slices_for, with_watermark_ms
from runnel.operators.patterns import match_sequence
from runnel.streaming import state as st

ARRIVAL = ["arrival_ts", "event_id"]
RECORD = ["event_id", "user_id", "ip", "event_type", "event_ms"]

PENDING_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("ip", T.StringType()), T.StructField("event_type", T.StringType()),
    T.StructField("event_ms", T.LongType()), T.StructField("was_final", T.BooleanType())])

ALERT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("first_event_id", T.LongType()), T.StructField("second_event_id", T.LongType()),
    T.StructField("first_ms", T.LongType()), T.StructField("second_ms", T.LongType())])

#: Finds matches among candidate records, given the time up to which records are
#: final and a list for what it caches until they are written.
Matcher = Callable[[DataFrame, int | None, list | None], DataFrame]


def _newly_final(record: Column, final_upto: int | None) -> Column:
    """The record is final now but was not before; ``None`` makes all final."""
    done = ~record["was_final"]
    return done if final_upto is None else done & (record["event_ms"] <= F.lit(final_upto))


def fail_pairs(within_ms: int = 1000) -> Matcher:
    """Two adjacent failures."""
    def match(candidates: DataFrame, final_upto: int | None, held: list | None) -> DataFrame:
        fail = is_type("fail")
        pairs = match_sequence(candidates, [("first", fail), ("second", fail)], within_ms,
                               fields=PENDING_SCHEMA.names, drop_repeated_ids=False,
                               partitions=slices_for(candidates), held=held)
        first, second = F.col("first"), F.col("second")
        return pairs.where(_newly_final(second, final_upto)).select(
            second["user_id"].alias("user_id"),
            second["ip"].alias("ip"), second["event_type"].alias("event_type"),
            first["event_id"].alias("first_event_id"), second["event_id"].alias("second_event_id"),
            first["event_ms"].alias("first_ms"), second["event_ms"].alias("second_ms"))
    return match


def final_matches(match: Matcher, within_ms: int, state_root: str, output_root: str, delay_ms: int = 1000):
    """``foreachBatch`` function writing each match once, when it is final.
    ``within_ms`` is the longest time that a match may span."""
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = st.previous_max(spark, state_root, batch_id)
        rows = batch.select(*RECORD, "arrival_ts")
        held: list = []
        marked = with_watermark_ms(rows, ARRIVAL, "event_ms", delay_ms, out_col="W",
                                   partitions=slices_for(batch), id_col="event_id",
                                   initial_max=before, held=held).persist()
        after = st.batch_max(marked, "event_ms", before)
        fresh = marked.where(F.col("W").isNull() | (F.col("event_ms") > F.col("W")))
        fresh = fresh.select(*RECORD, F.lit(False).alias("was_final"))
        pending = st.previous_state(spark, state_root, "pending", batch_id, PENDING_SCHEMA)
        candidates = pending.unionByName(fresh)
        if after is not None:
            final_upto = after - delay_ms
            st.write_output(match(candidates, final_upto, held), output_root, batch_id)
            candidates = (candidates.where(F.col("event_ms") > F.lit(final_upto - within_ms))
                          .withColumn("was_final", F.col("event_ms") <= F.lit(final_upto)))
        st.write_state(candidates, state_root, "pending", batch_id)
        st.write_max(spark, state_root, batch_id, after)
        for df in [marked, *held]:
            df.unpersist()
    return process


def flush_matches(spark: SparkSession, match: Matcher, state_root: str, output_root: str) -> None:
    """End of input: every pending record is final."""
    last = st.last_committed_batch(spark, state_root)
    if last is None:
        return
    pending = st.latest_state(spark, state_root, "pending", PENDING_SCHEMA, last)
    st.write_output(match(pending, None, None), output_root, st.FINAL_BATCH)
