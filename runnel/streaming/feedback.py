"""A feedback loop on a stream: rows pass a step, and those that have not yet
reached the exit condition are sent through the step again.

A micro-batch takes each of its rows through up to ``ROUNDS_PER_PASS`` rounds (they
are unrolled into one generated projection, so they run in the JVM) and appends
all of them to a table. Rows that left the loop are the output. The others are
input again: the query reads the table as a second stream beside the new values.
So a row that stays long holds up no other, and a stopped loop goes on from its
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.streaming import state
from runnel.streaming.runner import UNTIL_CAUGHT_UP, run_until_caught_up, start_batches

MAX_ROUNDS = 1000
ROUNDS_PER_PASS = 16


class FeedbackLimitExceeded(RuntimeError):
    """Rows were still in the loop after the round limit."""


def advance(rows: DataFrame, step: Callable[[Column], Column], stays: Callable[[Column], Column],
            rounds: int, max_rounds: int) -> DataFrame:
    """Up to ``rounds`` more rounds for rows with ``looping`` set: each applies
    ``step`` to ``v`` and counts a round; a row stops looping once ``stays(v)`` is
    false. None goes beyond ``max_rounds``."""
    for _ in range(rounds):
        go = F.col("looping") & (F.col("rounds") < max_rounds)
        rows = rows.withColumns({"v": F.when(go, step(F.col("v"))).otherwise(F.col("v")),
                                 "rounds": F.col("rounds") + go.cast("int")})
        rows = rows.withColumn("looping", F.col("looping") & F.coalesce(stays(F.col("v")), F.lit(False)))
    return rows


def feedback_stream(values: DataFrame, step: Callable[[Column], Column], stays: Callable[[Column], Column],
                    work_dir: str, id_col: str = "value_id", value_col: str = "value", trigger: dict | None = None,
                    max_rounds: int = MAX_ROUNDS) -> StreamingQuery:
    """Apply ``step`` to ``value_col`` at least once per row; rows for which
    ``stays(value)`` holds go round again. Null values are left out. The query
    fails with ``FeedbackLimitExceeded`` if a row remains after ``max_rounds``."""
    spark, table = values.sparkSession, f"{work_dir}/passes"
    fresh = values.where(F.col(value_col).isNotNull()).select(
        F.col(id_col), F.col(value_col).alias("v"), F.lit(0).alias("rounds"), F.lit(True).alias("looping"))
    state.make_folder(spark, table)
    again = spark.readStream.schema(fresh.schema).option("recursiveFileLookup", "true").parquet(table)

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        state.write_output(advance(batch, step, stays, ROUNDS_PER_PASS, max_rounds), table, batch_id)
        stuck = spark.read.parquet(state.batch_dir(table, batch_id)).where(
            F.col("looping") & (F.col("rounds") >= max_rounds))
        if not stuck.isEmpty():
            raise FeedbackLimitExceeded(f"rows remain in the loop after {max_rounds} rounds")

    return start_batches(fresh.union(again.where("looping")), process, f"{work_dir}/checkpoint", trigger)


def run_until_loop_is_empty(start: Callable[[dict], StreamingQuery]) -> None:
    """For a finite input: run ``start(trigger)`` until no row is left in the loop."""
    while True:
        query = start(UNTIL_CAUGHT_UP)
        run_until_caught_up(query)
        if not any(progress.numInputRows for progress in query.recentProgress):
            return


def countdown_stream(values: DataFrame, work_dir: str, trigger: dict | None = None,
                     max_rounds: int = MAX_ROUNDS) -> StreamingQuery:
    """Subtract one; values still above zero go round again."""
    return feedback_stream(values, lambda v: v - 1, lambda v: v > 0, work_dir, trigger=trigger,
                           max_rounds=max_rounds)


def read_countdown(spark: SparkSession, work_dir: str) -> DataFrame:
    """``exit_value`` and ``rounds`` of every value that has left the loop."""
    return spark.read.parquet(f"{work_dir}/passes").where("NOT looping").select(
        "value_id", F.col("v").alias("exit_value"), "rounds")
