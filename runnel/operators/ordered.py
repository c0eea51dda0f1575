"""Running values over one global order, such as an event-time watermark
that depends on every earlier arrival.

A single window without ``partitionBy`` would put the whole table in one
task. Instead the table is range-partitioned on the order, so each partition
holds one contiguous, equally sized slice of it (ties included, whatever the
key skew), and is sorted within the partition:

1. The sorted slices are written once with a reliable ``checkpoint()`` into
   the shared checkpoint folder. Both passes below must see the very same
   slices (Spark's range sampler is seeded per plan, so two shuffles could
   cut the order at different places), and a lost executor's slices are read
   back instead of recomputed.
2. A Python pass over each slice computes the running value inside it,
   streaming batch by batch.
3. A JVM aggregate gives one summary per slice (its maximum); a window over
   those few rows gives, for each slice, the value carried in from all
   earlier slices. That carry table, one row per slice, is broadcast and
   combined with each row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runnel.session import checkpoint_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    """Slices: as asked, else as many as the session's shuffles have partitions."""
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slices_for(df: DataFrame) -> int:
    """Slices for one micro-batch: one per core. A micro-batch is bounded by
    its trigger's limits, unlike a whole table."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


SLICE = "_slice"


def order_slices(df: DataFrame, order: Sequence[str], partitions: int | None = None,
                 held: list | None = None) -> DataFrame:
    """Range-partition on ``order`` and sort each partition: slice ``i``
    holds an earlier part of the order than slice ``i + 1``. Each row keeps
    its slice number in ``_slice`` (a task's partition id is not enough once
    the rows are unioned with others).

    The slices are materialised once so every later use sees the same layout:
    with a reliable ``checkpoint()`` by default, or, when ``held`` is given
    (a micro-batch that releases them at its end), persisted and appended to
    ``held`` for the caller to unpersist.
    """
    checkpoint_root(df.sparkSession)
    cols = [F.col(c) for c in order]
    sliced = (df.repartitionByRange(_partitions(df, partitions), *cols)
              .sortWithinPartitions(*cols)
              .withColumn(SLICE, F.spark_partition_id()))
    if held is None:
        return sliced.checkpoint(eager=True)
    sliced = sliced.persist(StorageLevel.MEMORY_AND_DISK)
    sliced.count()
    held.append(sliced)
    return sliced


def _prior_max_scan(value_col: str, id_col: str | None):
    """Per-partition scan: exclusive running maximum of ``value_col``; rows
    whose id equals the previous row's id (identical copies) are dropped.
    The other columns stay in Arrow, so that their cost does not count."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = None
        last_id = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if id_col is not None:
                ids = batch.column(id_col)
                before = pa.concat_arrays([pa.array([last_id], ids.type), ids.slice(0, len(ids) - 1)])
                last_id = ids[-1].as_py()
                batch = batch.filter(pc.fill_null(pc.not_equal(ids, before), True))
                if not batch.num_rows:
                    continue
            upto = np.maximum.accumulate(batch.column(value_col).to_numpy().astype(np.int64))
            if running is not None:
                upto = np.maximum(upto, running)
            first = np.zeros(len(upto), dtype=bool)
            first[0] = running is None
            prior = pa.array(np.concatenate(([running or 0], upto[:-1])), pa.int64(), mask=first)
            running = int(upto[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, prior], names=[*batch.schema.names, "_local"])
    return scan


def with_prior_max(df: DataFrame, order: Sequence[str], value_col: str, out_col: str,
                   partitions: int | None = None, id_col: str | None = None,
                   initial: int | Column | None = None, held: list | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over all rows strictly
    earlier in ``order`` (and ``initial``, if given), null when there is none.

    With ``id_col``, a row repeating the previous row's id is dropped first;
    ``order`` must then end with the id, so that identical copies sit side by
    side. ``value_col`` must not be null.
    """
    slices = order_slices(df, order, partitions, held)
    carry = (slices.groupBy(SLICE).agg(F.max(value_col).alias("_pmax"))
             .select(SLICE, F.max("_pmax").over(
                 Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1))
                 .alias("_carry")))
    schema = T.StructType(slices.schema.fields + [T.StructField("_local", T.LongType())])
    local = slices.mapInArrow(_prior_max_scan(value_col, id_col), schema)
    joined = local.join(F.broadcast(carry), SLICE, "left")
    parts = [F.col("_local"), F.col("_carry")]
    if initial is not None:
        parts.append(initial if isinstance(initial, Column) else F.lit(initial).cast("long"))
    return joined.withColumn(out_col, F.greatest(*parts)).drop(SLICE, "_local", "_carry")


def with_watermark_ms(df: DataFrame, order: Sequence[str], time_col: str, delay_ms: int,
                      out_col: str = "watermark_ms", partitions: int | None = None,
                      id_col: str | None = None,
                      initial_max: int | Column | None = None,
                      held: list | None = None) -> DataFrame:
    """Per-row bounded-out-of-orderness watermark: the greatest event time of
    all earlier arrivals minus ``delay_ms``; null for the first arrival."""
    out = with_prior_max(df, order, time_col, "_prior_max", partitions, id_col, initial_max,
                         held)
    return out.withColumn(out_col, F.col("_prior_max") - F.lit(delay_ms)).drop("_prior_max")
