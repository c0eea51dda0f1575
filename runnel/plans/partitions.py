"""Partition layouts of ``login_events`` and the facts that prove them.

Each job returns a small report about the layout (rows per partition, key
ranges, positions), so that the layout can be checked without depending on
how many input files or tasks there were.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.events import zero_if_null
from runnel.operators.partitioning import (hash_partitioned, map_partitions, partition_sizes,
                                           range_partitioned, rebalanced,
                                           sorted_within_partitions, with_position)
from runnel.tables import read_table


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    return partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))


def _tag_rows(partition_index: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per-partition function: each row's user and cnt with the partition it sits in."""
    for batch in batches:
        yield pd.DataFrame({"partition_index": partition_index,
                            "user_id": batch["user_id"], "cnt": batch["cnt"]})


def login_partition_by_user(spark: SparkSession, data_dir: str,
                            partitions: int | None = None) -> DataFrame:
    """Hash-partition by account, run one function per partition, and report
    per account its rows, the partitions holding them (always one) and its
    ``cnt`` total."""
    ev = read_table(spark, data_dir, "login_events").select("user_id", "cnt")
    parted = hash_partitioned(ev, _partitions(spark, partitions), "user_id")
    tagged = map_partitions(parted, _tag_rows, "partition_index int, user_id string, cnt int")
    return (tagged.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("partition_index").alias("partitions"),
                 F.sum(zero_if_null("cnt")).cast("long").alias("total_cnt")))


def login_partition_by_time_range(spark: SparkSession, data_dir: str,
                                  partitions: int | None = None) -> DataFrame:
    """Range-partition by event time; per non-empty partition its least and
    greatest ``event_ms`` and its row count."""
    ev = read_table(spark, data_dir, "login_events").select("event_ms")
    parted = range_partitioned(ev, _partitions(spark, partitions), "event_ms")
    return (parted.groupBy(F.spark_partition_id().alias("partition_index"))
            .agg(F.min("event_ms").alias("min_ms"), F.max("event_ms").alias("max_ms"),
                 F.count(F.lit(1)).alias("rows")))


def login_sort_within_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each partition by account (nulls first), then event time
    descending, with no global sort; report each row's partition and position."""
    ev = read_table(spark, data_dir, "login_events").select("event_id", "user_id", "event_ms")
    ordered = sorted_within_partitions(ev, F.col("user_id").asc_nulls_first(),
                                       F.col("event_ms").desc())
    return with_position(ordered).select("partition_index", "position", "event_id",
                                         "user_id", "event_ms")


def login_rebalance(spark: SparkSession, data_dir: str,
                    partitions: int | None = None) -> DataFrame:
    """Deal the rows round robin over ``partitions`` partitions, undoing the
    hot account's skew; report the rows of every partition, empty ones as 0."""
    n = _partitions(spark, partitions)
    ev = read_table(spark, data_dir, "login_events").select("event_id")
    sizes = partition_sizes(rebalanced(ev, n))
    every = spark.range(n).select(F.col("id").cast("int").alias("partition_index"))
    return (every.join(sizes, "partition_index", "left")
            .select("partition_index", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


# DuckDB statement of the per-account facts, which do not depend on layout.
PARTITION_BY_USER_SQL = """
SELECT user_id, count(*) AS rows, 1 AS partitions, CAST(sum(coalesce(cnt, 0)) AS BIGINT) AS total_cnt
FROM login_events GROUP BY user_id
"""
