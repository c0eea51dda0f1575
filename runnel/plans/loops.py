"""Bulk iteration jobs over ``loop_values``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.iterate import iterate, iterate_until
from runnel.tables import read_table

STEP_PIVOT = 3
FIXED_ROUNDS = 10
MAX_ROUNDS = 10


def step_toward_pivot(df: DataFrame) -> DataFrame:
    """One round: a value below 3 goes up by one, any other goes down by one; null stays null."""
    v = F.col("value")
    return df.withColumn("value", F.when(v < STEP_PIVOT, v + 1).otherwise(v - 1))


def loop_fixed_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value after exactly ten rounds of the step."""
    values = read_table(spark, data_dir, "loop_values").select("value_id", "value")
    return iterate(values, step_toward_pivot, FIXED_ROUNDS)


def none_equal_one(df: DataFrame) -> bool:
    return df.where(F.col("value") == 1).isEmpty()


def loop_until_none_equal_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds of the step until one leaves no value equal to 1 (at most ten);
    the values after the last round and how many rounds ran."""
    values = read_table(spark, data_dir, "loop_values").select("value_id", "value")
    result, rounds = iterate_until(values, step_toward_pivot, none_equal_one, MAX_ROUNDS)
    return result.withColumn("rounds", F.lit(rounds).cast("int"))


# DuckDB statements of the same results, as recursive queries.
_ROUNDS = """
WITH RECURSIVE r(value_id, value, k) AS (
  SELECT value_id, value, 0 FROM loop_values
  UNION ALL
  SELECT value_id, CASE WHEN value < 3 THEN value + 1 ELSE value - 1 END, k + 1
  FROM r WHERE k < 10)
"""

FIXED_ROUNDS_SQL = _ROUNDS + "SELECT value_id, value FROM r WHERE k = 10"

UNTIL_NONE_EQUAL_ONE_SQL = _ROUNDS + """,
stop AS (SELECT coalesce(min(k), 10) AS k FROM (
  SELECT k FROM r WHERE k >= 1 GROUP BY k
  HAVING count(*) FILTER (WHERE value = 1) = 0))
SELECT value_id, value, CAST(k AS INTEGER) AS rounds FROM r WHERE k = (SELECT k FROM stop)
"""
