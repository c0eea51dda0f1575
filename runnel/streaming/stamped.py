"""Records stamped with the watermark they met, for keyed jobs to read.

Whether a record is late depends on every record that arrived before it, of all
keys. One job settles that: it puts each micro-batch in arrival order, stamps
the records with their watermark (the greatest event time of all earlier
arrivals minus a delay), drops the late ones and publishes the rest. Keyed jobs
stream what it published. They need no order beyond their keys, keep what is
open per key in Spark's state store, and use its event-time timers.

Every published record has a ``clock``: the watermark right after its
micro-batch. It never falls from one micro-batch to the next, so a keyed job that
declares it as its event time never sees a record as late, and its timers fire
when the stream's own watermark has passed. Clocks are shifted into the future, because Spark's
watermark starts at the epoch. The last row of a micro-batch has no key and
only tells the clock, for the keys that had no record.

Keyed jobs see a micro-batch once it is complete, and one that is repeated after a
failure changes nothing (see ``runnel.streaming.state.publish``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from runnel.operators.ordered import slices_for, with_watermark_ms
from runnel.streaming import state as st

SHIFT_MS = 1 << 41                # some 70 years
LAST_CLOCK_MS = 9_000_000_000_000  # in 2255; pandas has no times after 2262
BUCKETS = 1 << 12                 # of keys; a stream keeps the number it began with
STAMPS = "watermark_ms long, clock timestamp"


def published(fields: str) -> T.StructType:
    """The columns of published records with ``fields``, given as a schema string."""
    return T.StructType.fromDDL(f"{fields}, {STAMPS}")


def clock_of(ms: Column) -> Column:
    return F.timestamp_millis(ms + F.lit(SHIFT_MS))


def final_upto_ms(spark_watermark_ms: int) -> int:
    """The stream's watermark in a keyed job: no later record is at or before it."""
    return spark_watermark_ms + 1 - SHIFT_MS


def timer_ms(event_ms: int, now_ms: int) -> int:
    """A timer that fires once ``final_upto_ms`` reaches ``event_ms``; ``now_ms``
    is Spark's present watermark, which a timer may not be behind."""
    return max(event_ms + SHIFT_MS - 2, now_ms, 1)


def _tick(spark: SparkSession, fields: str, clock_ms: int) -> DataFrame:
    """A row that has nothing but a clock."""
    return spark.range(1).select(*(
        (F.timestamp_millis(F.lit(clock_ms)) if f.name == "clock" else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in published(fields)))


def stamp_batches(folder: str, state_root: str, fields: str, key: str, order: Sequence[str],
                  prepare: Callable[[DataFrame, int], DataFrame], accept: Column, delay_ms: int = 1000,
                  id_col: str | None = None):
    """``foreachBatch`` function that publishes stamped records under ``folder``.

    ``prepare(batch, batch_id)`` makes records of a micro-batch, with the
    columns ``fields``, those of ``order`` and a non-null ``event_ms``.
    Records that fail ``accept``, a condition on them and ``watermark_ms``, and
    those without a key are dropped, but still move the watermark. Records that
    a later micro-batch brings count as later arrivals, whatever their order.
    """
    def stamp(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = st.batch_dir(folder, batch_id)
        if st.exists(spark, target):
            return
        before = st.previous_max(spark, state_root, batch_id)
        held: list[DataFrame] = []
        marked = with_watermark_ms(prepare(batch, batch_id), order, "event_ms", delay_ms,
                                   partitions=slices_for(batch), id_col=id_col, initial_max=before, held=held)
        after = st.batch_max(held[0], "event_ms", before)
        clock = clock_of(F.lit(None if after is None else after - delay_ms).cast("long"))
        rows = (marked.where(F.col(key).isNotNull() & (F.col("watermark_ms").isNull() | accept))
                .withColumn("clock", clock).select(*published(fields).names))
        if after is not None:
            rows = rows.union(_tick(spark, fields, after - delay_ms + SHIFT_MS))
        st.write_max(spark, state_root, batch_id, after)
        st.publish(rows, target)
        for df in held:
            df.unpersist()
    return stamp


def end_of_input(spark: SparkSession, folder: str, fields: str, state_root: str | None = None) -> None:
    """Tell the keyed jobs that nothing more will come: every timer fires. Given
    the ``state_root`` of ``stamp_batches``, time ends with the greatest event time
    instead, so that only timers up to it fire."""
    clock = LAST_CLOCK_MS
    if state_root:
        clock = SHIFT_MS + (st.newest_state(spark, state_root, "max", st.MAX_SCHEMA).first()["max_ms"] or 0)
    st.publish(_tick(spark, fields, clock), st.batch_dir(folder, st.FINAL_BATCH))


def stamped_stream(spark: SparkSession, folder: str, fields: str) -> DataFrame:
    """What ``stamp_batches`` published, as the input of a keyed job. A
    micro-batch takes all that is there, so it never splits a published one."""
    st.make_folder(spark, folder)
    return spark.readStream.schema(published(fields)).option("recursiveFileLookup", "true").parquet(folder)


def with_clock(records: DataFrame) -> DataFrame:
    """Published records with their clock as Spark's event time."""
    return records.withWatermark("clock", "1 millisecond")


#: Takes a key, its new records, its state (none at first) and the time that no later
#: record is at or before. Returns rows, the state to keep (``None`` for none) and the
#: event time at which the key is due again without new records, or ``None``.
Step = Callable[[tuple, list[tuple], tuple | None, int], tuple[list[tuple], tuple | None, int | None]]


def follow_keys(stamped: DataFrame, keys: Sequence[str], fields: Sequence[str], step: Step, output: str,
                kept: str) -> DataFrame:
    """Run ``step`` for every key that has new records or is due.

    Records are tuples of ``fields``, with times as whole numbers; ``output``
    and ``kept`` are the types of the rows and of a key's state. Spark calls
    Python once for a bucket of keys, because a call costs far more than the few
    records that most keys have; a bucket's state lists its keys. A bucket's newest
    record tells how far time has come, so that state keeps only what is still
    open after a micro-batch and not all that the micro-batch brought.
    """
    types = {f.name: f.dataType.simpleString() for f in stamped.schema}
    names = T.StructType.fromDDL(output).names
    key_type = ", ".join(f"{k}: {types[k]}" for k in keys)
    kept_type = T.StructType.fromDDL(kept).simpleString()

    def values(column: pd.Series) -> list:
        return (column.astype("int64") if column.dtype.kind == "M" else column.astype(object)).tolist()

    def follow(bucket: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if bucket[0] < 0:  # only tells the time
            return
        held = {tuple(key): (due, tuple(own)) for key, due, own in state.get[0]} if state.exists else {}
        now = state.getCurrentWatermarkMs()
        final = final_upto_ms(now)
        fresh: dict[tuple, list[tuple]] = {}
        for frame in frames:
            if len(frame):  # Spark's watermark follows after the micro-batch, but all of that is here
                final = max(final, int(frame["_clock_ms"].max()) - SHIFT_MS)
            for key, record in zip(zip(*(values(frame[k]) for k in keys)), zip(*(values(frame[f]) for f in fields))):
                fresh.setdefault(key, []).append(record)
        for key, (due, _) in held.items():
            if due is not None and due <= final:
                fresh.setdefault(key, [])
        found = []
        for key, records in fresh.items():
            rows, own, due = step(key, records, held.pop(key, (None, None))[1], final)
            found += rows
            if own is not None:
                held[key] = due, own
        if held:
            state.update(([(key, due, own) for key, (due, own) in held.items()],))
            waiting = [due for due, _ in held.values() if due is not None]
            if waiting:
                state.setTimeoutTimestamp(timer_ms(min(waiting), now))
        elif state.exists:
            state.remove()
        if found:
            yield pd.DataFrame(found, columns=names)

    known = F.col(keys[0]).isNotNull()

    def exact(name: str) -> Column:
        """A null in a column of whole numbers makes pandas round all of them."""
        return F.when(known, F.col(name)).otherwise(F.lit(0)) if types[name] in ("int", "bigint") else F.col(name)

    records = with_clock(stamped).select(
        *(exact(c).alias(c) for c in dict.fromkeys([*keys, *fields])), "clock",
        F.unix_millis("clock").alias("_clock_ms"),
        F.when(known, F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))).otherwise(-1).alias("_bucket"))
    return records.groupBy("_bucket").applyInPandasWithState(
        follow, output, f"keys array<struct<key: struct<{key_type}>, due_ms: long, own: {kept_type}>>", "append",
        GroupStateTimeout.EventTimeTimeout)
