"""Bulk iteration: a step applied to a whole DataFrame round after round.

Spark plans are acyclic, so the driver starts each round while the rows stay
on the executors. Long loops cut the growing lineage every few rounds with a
reliable ``checkpoint()`` into the shared checkpoint folder, which also lets a
lost executor's work be recovered from the last checkpoint instead of from
round one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from runnel.session import checkpoint_root

Step = Callable[[DataFrame], DataFrame]


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def iterate(df: DataFrame, step: Step, rounds: int,
            checkpoint_every: int = 20) -> DataFrame:
    """Apply ``step`` exactly ``rounds`` times."""
    for r in range(1, rounds + 1):
        df = step(df)
        if checkpoint_every and r % checkpoint_every == 0 and r < rounds:
            df = _cut(df)
    return df


def iterate_until(df: DataFrame, step: Step, stop: Callable[[DataFrame], bool],
                  max_rounds: int, checkpoint_every: int = 5) -> tuple[DataFrame, int]:
    """Apply ``step`` until ``stop(result)`` holds after a round, or
    ``max_rounds`` rounds have run; return the last result and the rounds run.

    ``stop`` runs a Spark action per round (for example an ``isEmpty`` on a
    filter, which ends at the first matching row).
    """
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    rounds = 0
    while rounds < max_rounds:
        df = step(df)
        rounds += 1
        if checkpoint_every and rounds % checkpoint_every == 0:
            df = _cut(df)
        if stop(df):
            break
    return df, rounds
