"""Grouping, de-duplication and ranking over ``word_records``.

One word is very frequent in this table, so every grouping here is a built-in
aggregate or ``dropDuplicates``: Spark combines rows inside each task before
the shuffle, and the hot word reaches the reducer as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.entries import rank_entries
from runnel.tables import read_table

SMALL_COUNT_BELOW = 10
RENAME_PREFIX = "new_"
RECORD_COLUMNS = ["word", "count", "bucket", "entries"]


def word_count_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the non-null counts per word as stored (null when all are null)."""
    return (read_table(spark, data_dir, "word_records")
            .groupBy("word").agg(F.sum("count").cast("long").alias("total")))


def word_small_totals_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts below 10 totalled per word, the word relabelled ``new_<word>``."""
    return (read_table(spark, data_dir, "word_records")
            .where(F.col("count") < SMALL_COUNT_BELOW)
            .groupBy("word").agg(F.sum("count").cast("long").alias("total"))
            .select(F.concat(F.lit(RENAME_PREFIX), F.col("word")).alias("word"), "total"))


def word_records_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct whole record once (nulls equal, lists compared element-wise)."""
    return read_table(spark, data_dir, "word_records").select(*RECORD_COLUMNS).distinct()


def word_records_drop_adjacent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, order by count and drop each row equal to its predecessor.

    On a sorted group that leaves each distinct ``(word, count)`` once, so it
    is computed as a de-duplication: the hot word is collapsed inside each
    task before any shuffle, instead of being sorted whole in one task.
    """
    return (read_table(spark, data_dir, "word_records")
            .select("word", "count").dropDuplicates(["word", "count"]))


def word_pair_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole record per distinct ``(word, count)``; which one is arbitrary."""
    return (read_table(spark, data_dir, "word_records").select(*RECORD_COLUMNS)
            .dropDuplicates(["word", "count"]))


def word_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole record per distinct word; which one is arbitrary."""
    return (read_table(spark, data_dir, "word_records").select(*RECORD_COLUMNS)
            .dropDuplicates(["word"]))


def bucket_sums(records: DataFrame) -> DataFrame:
    """Counts summed per ``(word, bucket)``, rows without a bucket left out."""
    return (records.where(F.col("bucket").isNotNull())
            .groupBy("word", "bucket").agg(F.sum("count").cast("long").alias("total")))


def bucket_sum_min_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one summed ``(word, bucket)`` row with the least bucket.

    A top-1: each task keeps its own least row and only those are merged.
    """
    return (bucket_sums(read_table(spark, data_dir, "word_records"))
            .orderBy("bucket", "word").limit(1))


def entry_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's scored entries rendered highest score first, repeats removed."""
    return (read_table(spark, data_dir, "word_records")
            .select("word", "count", "bucket", rank_entries("entries").alias("ranked")))


# DuckDB statements of the same results over the tables as views.
WORD_COUNT_SUMS_SQL = "SELECT word, CAST(sum(count) AS BIGINT) AS total FROM word_records GROUP BY word"

WORD_SMALL_TOTALS_RENAMED_SQL = """
SELECT 'new_' || word AS word, CAST(sum(count) AS BIGINT) AS total
FROM word_records WHERE count < 10 GROUP BY word
"""

WORD_RECORDS_DISTINCT_SQL = "SELECT DISTINCT word, count, bucket, entries FROM word_records"

WORD_COUNT_PAIRS_SQL = "SELECT DISTINCT word, count FROM word_records"
