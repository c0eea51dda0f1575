"""Keyed 3-second event-time windows over a stream, with the watermark taken
per record: the greatest event time of all earlier arrivals minus the delay.

Each job is a ``foreachBatch`` function. Within a micro-batch the records are
put in arrival order with ``with_watermark_ms`` (seeded with the greatest
time of earlier micro-batches), so every record sees exactly the watermark it
would have met one record at a time, however the stream is cut into
micro-batches. Open windows live in a small state table (see
``runnel.streaming.state``) and leave it once no later record can reach them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runnel.functions.events import window_end_ms
from runnel.operators.ordered import slices_for, with_watermark_ms
from runnel.streaming import state as st


@dataclass(frozen=True)
class WindowSpec:
    """How a stream of records maps to keyed tumbling windows."""
    key: str = "user_id"
    time_col: str = "event_ms"
    value_col: str = "cnt"
    order: tuple[str, ...] = ("arrival_ts", "event_id")
    id_col: str | None = "event_id"
    size_ms: int = 3000
    delay_ms: int = 1000
    all_move_watermark: bool = False  # also rows that join no window
    skip_null_values: bool = False


def _value(spec: WindowSpec) -> Column:
    return F.coalesce(F.col(spec.value_col), F.lit(0)).cast("long")


def mark_batch(batch: DataFrame, spec: WindowSpec, prior_max: int | None,
               held: list | None = None) -> DataFrame:
    """Records that join a window, each with its watermark ``W`` and ``window_end``."""
    joins = F.col(spec.key).isNotNull()
    if spec.skip_null_values:
        joins = joins & F.col(spec.value_col).isNotNull()
    rows = batch if spec.all_move_watermark else batch.where(joins)
    marked = with_watermark_ms(rows, list(spec.order), spec.time_col, spec.delay_ms,
                               out_col="W", partitions=slices_for(batch), id_col=spec.id_col,
                               initial_max=prior_max, held=held)
    return marked.withColumns({"window_end": window_end_ms(spec.time_col, spec.size_ms), "_joins": joins})


def _closes_before() -> Column:
    """Records are accepted while W is below the window's last millisecond."""
    return F.col("window_end") - 1


def _closed(spec: WindowSpec, max_ms: int | None) -> Column:
    """Windows no later record can enter, given the greatest time seen so far."""
    if max_ms is None:
        return F.lit(False)
    return _closes_before() <= F.lit(max_ms - spec.delay_ms)


def accepted() -> Column:
    return F.col("W").isNull() | (F.col("W") < _closes_before())


def _advance(batch: DataFrame, spec: WindowSpec, root: str, batch_id: int
             ) -> tuple[DataFrame, Callable, int | None]:
    """Marked records of the batch, kept for the batch's several outputs; what
    releases them; and the greatest time seen up to its end."""
    spark = batch.sparkSession
    before = st.previous_max(spark, root, batch_id)
    held: list = []
    marked = mark_batch(batch, spec, before, held).persist()
    after = st.batch_max(marked, spec.time_col, before)
    for df in held:
        df.unpersist()
    return marked.where("_joins"), marked.unpersist, after


# -- totals emitted once per closed window ----------------------------------------------

CLOSED_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("window_end", T.LongType()),
    T.StructField("total", T.LongType()), T.StructField("rows", T.LongType())])

#: The same with the window's first record; its arrival comes first, so the least one is the first.
FIRST_RECORD_SCHEMA = T.StructType(CLOSED_SCHEMA.fields + [T.StructField("first", T.StructType([
    T.StructField("arrival_ts", T.TimestampNTZType()), T.StructField("event_id", T.LongType()),
    T.StructField("ip", T.StringType()), T.StructField("event_type", T.StringType()),
    T.StructField("event_ms", T.LongType())]))])


def closed_window_totals(spec: WindowSpec, state_root: str, output_root: str,
                         schema: T.StructType = CLOSED_SCHEMA):
    """``foreachBatch`` function: window totals of accepted records, written
    once per window when the watermark passes its last millisecond. ``schema``
    may be ``FIRST_RECORD_SCHEMA``."""
    firsts = [f.dataType for f in schema if f.name == "first"]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marked, release, after = _advance(batch, spec, state_root, batch_id)
        fresh = (marked.where(accepted())
                 .groupBy(F.col(spec.key).alias("user_id"), "window_end")
                 .agg(F.sum(_value(spec)).alias("total"), F.count(F.lit(1)).alias("rows"),
                      *[F.min(F.struct(*t.names).cast(t)).alias("first") for t in firsts]))
        opened = st.previous_state(spark, state_root, "open", batch_id, schema)
        merged = (opened.unionByName(fresh).groupBy("user_id", "window_end")
                  .agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"),
                       *[F.min("first").alias("first") for _ in firsts]))
        done = _closed(spec, after)
        st.write_output(merged.where(done), output_root, batch_id)
        st.write_state(merged.where(~done), state_root, "open", batch_id)
        st.write_max(spark, state_root, batch_id, after)
        release()
    return process


def flush_closed_window_totals(spark, state_root: str, output_root: str,
                               schema: T.StructType = CLOSED_SCHEMA) -> None:
    """End of input: the watermark becomes infinite and every open window closes."""
    last = st.last_committed_batch(spark, state_root)
    if last is None:
        return
    opened = st.latest_state(spark, state_root, "open", schema, last)
    st.write_output(opened, output_root, st.FINAL_BATCH)


# -- running total emitted for every accepted record ------------------------------------

RUNNING_STATE = T.StructType([
    T.StructField("wkey", T.StringType()), T.StructField("window_end", T.LongType()),
    T.StructField("total", T.LongType()), T.StructField("first_ms", T.LongType())])


def running_window_totals(spec: WindowSpec, state_root: str, output_root: str,
                          emit_columns: list[Column] | None = None,
                          prepare=None):
    """``foreachBatch`` function: each accepted record emits its window's
    running total in arrival order and the time of the window's first
    accepted record; nothing fires on timers.

    ``prepare(batch, batch_id)`` may turn the raw micro-batch into records
    first (for example parse lines and set bad ones aside). ``emit_columns``
    choose the output, over the record's columns plus ``window_end``,
    ``first_ms`` and ``running_total``.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if prepare is not None:
            batch = prepare(batch, batch_id)
        marked, release, after = _advance(batch, spec, state_root, batch_id)
        w = Window.partitionBy(spec.key, "window_end").orderBy(*spec.order)
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = (marked.where(accepted())
                .withColumn("_v", _value(spec))
                .withColumn("_cum", F.sum("_v").over(upto))
                .withColumn("_first", F.first(spec.time_col).over(upto)))
        before = st.previous_state(spark, state_root, "windows", batch_id, RUNNING_STATE)
        joined = rows.join(before.withColumnRenamed("wkey", spec.key),
                           [spec.key, "window_end"], "left")
        out = (joined.withColumn("running_total",
                                 (F.coalesce("total", F.lit(0)) + F.col("_cum")).cast("long"))
                     .withColumn("first_ms", F.coalesce("first_ms", "_first")))
        cols = emit_columns or [F.col(spec.id_col), F.col(spec.key), F.col("window_end"),
                                F.col("first_ms"), F.col("running_total")]
        st.write_output(out.select(*cols), output_root, batch_id)

        sums = (rows.groupBy(spec.key, "window_end")
                .agg(F.sum("_v").alias("b_sum"),
                     F.min_by(spec.time_col, F.struct(*spec.order)).alias("b_first")))
        closed = _closed(spec, after)
        merged = (before.withColumnRenamed("wkey", spec.key)
                  .join(sums, [spec.key, "window_end"], "full")
                  .select(F.col(spec.key).alias("wkey"), "window_end",
                          (F.coalesce("total", F.lit(0)) + F.coalesce("b_sum", F.lit(0)))
                          .cast("long").alias("total"),
                          F.coalesce("first_ms", "b_first").alias("first_ms"))
                  .where(~closed))
        st.write_state(merged, state_root, "windows", batch_id)
        st.write_max(spark, state_root, batch_id, after)
        release()
    return process
