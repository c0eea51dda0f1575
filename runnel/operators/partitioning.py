"""User-visible partitioning: hash, range and round-robin layouts, sorting
inside partitions, and functions called once per partition.

The facts reported here (which partition holds which rows) describe the
layout itself, so they are read with ``spark_partition_id()`` directly on top
of the exchange that made the layout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def hash_partitioned(df: DataFrame, n: int, *keys: ColumnOrName) -> DataFrame:
    """Equal keys in the same partition (a null key is one key)."""
    return df.repartition(n, *keys)


def range_partitioned(df: DataFrame, n: int, *keys: ColumnOrName) -> DataFrame:
    """Each partition a contiguous key range; equal keys never span two."""
    return df.repartitionByRange(n, *keys)


def rebalanced(df: DataFrame, n: int) -> DataFrame:
    """Rows dealt round robin over ``n`` partitions, whatever their keys."""
    return df.repartition(n)


def sorted_within_partitions(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Each partition sorted by ``order`` without any global sort or shuffle."""
    return df.sortWithinPartitions(*order)


def with_position(df: DataFrame) -> DataFrame:
    """Add ``partition_index`` and the 0-based ``position`` of each row in its partition.

    ``monotonically_increasing_id`` puts the partition index in the upper 31
    bits and the row's index within the partition in the lower 33, so both
    come from it without leaving the JVM.
    """
    mid = F.monotonically_increasing_id()
    return (df.withColumn("_mid", mid)
              .withColumn("partition_index", F.spark_partition_id())
              .withColumn("position", F.col("_mid") - F.shiftleft(
                  F.col("partition_index").cast("long"), 33))
              .drop("_mid"))


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition: ``partition_index``, ``rows``."""
    return (df.groupBy(F.spark_partition_id().alias("partition_index"))
              .agg(F.count(F.lit(1)).alias("rows")))


def map_partitions(df: DataFrame,
                   fn: Callable[[int, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: str) -> DataFrame:
    """Call ``fn(partition_index, batches)`` once per partition.

    The partition arrives as an iterator of Arrow-backed pandas batches, so a
    function that streams through it holds one batch at a time.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        yield from fn(ctx.partitionId() if ctx else 0, batches)

    return df.mapInPandas(run, schema)

