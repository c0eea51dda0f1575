"""Grouped reductions written as Python functions, for logic that no built-in
aggregate expresses. Prefer built-in aggregates: they stay in the JVM and are
combined before the shuffle.

* ``mergeable_aggregate``: an accumulator with create / merge / result, run in
  two phases. Each task merges its own rows into one accumulator per key; only
  those are shuffled and merged again. Accumulators are columns, so that each
  Python call works on many keys at once. A key holding a third of all rows
  reaches the second phase as a few small rows per task.
* ``reduce_groups``: a function that sees a whole group at once and returns
  any number of rows. The group must fit in one task's memory, so use it only
  where groups are bounded.
* ``drop_repeats_in_order``: within each group ordered by given columns, drop
  every row equal to the one before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Accumulator:
    """A mergeable aggregate over columns. ``columns`` are the accumulator's, as
    a schema string. ``create(rows)`` makes an accumulator of every row,
    ``merge(a, b)`` merges the accumulators of two tables row by row (in any
    order and grouping), and ``result(accumulators)`` gives the output columns."""
    columns: str
    create: Callable[[pd.DataFrame], pd.DataFrame]
    merge: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]
    result: Callable[[pd.DataFrame], pd.DataFrame]


HELD_ROWS = 200_000  # accumulators that a task gathers before it merges them


def merge_by_key(rows: pd.DataFrame, keys: list[str],
                 merge: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> pd.DataFrame:
    """One accumulator per key. Neighbours of one key are merged in pairs, for
    all keys at once, until each key has one left."""
    key = rows.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
    order = np.argsort(key, kind="stable")
    rows, key = rows.iloc[order].reset_index(drop=True), key[order]
    fields = rows.columns.difference(keys, sort=False)
    while True:
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        second = (np.arange(len(key)) - np.repeat(starts, np.diff(np.append(starts, len(key))))) % 2 == 1
        if not second.any():
            return rows
        first = np.append(second[1:], False)
        merged = merge(rows.loc[first, fields].reset_index(drop=True), rows.loc[second, fields].reset_index(drop=True))
        pairs = pd.concat([rows.loc[first, keys].reset_index(drop=True), merged], axis=1)
        alone = ~first & ~second
        place = np.concatenate([np.flatnonzero(first), np.flatnonzero(alone)])
        order = np.argsort(place)
        rows = pd.concat([pairs, rows[alone]], ignore_index=True).iloc[order].reset_index(drop=True)
        key = key[place[order]]


def mergeable_aggregate(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                        agg: Accumulator, result_schema: str) -> DataFrame:
    """One row per key: the keys and the fields of ``result_schema``.

    Null keys form a group like any other. A task passes on its accumulators
    whenever many are left after merging, and the second phase reads its keys
    in order, so neither holds more than ``HELD_ROWS`` and a batch."""
    keys, values = list(keys), list(values)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(pd.concat([batch[keys], agg.create(batch[values])], axis=1))
            if sum(map(len, held)) >= HELD_ROWS:
                held = [merge_by_key(pd.concat(held, ignore_index=True), keys, agg.merge)]
                if len(held[0]) >= HELD_ROWS // 2:
                    yield held.pop()
        if held:
            yield merge_by_key(pd.concat(held, ignore_index=True), keys, agg.merge)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def finished(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.concat([rows[keys], agg.result(rows.drop(columns=keys))], axis=1)

        last = None  # the key that may go on in the next batch
        for batch in batches:
            if len(batch):
                merged = merge_by_key(batch if last is None else pd.concat([last, batch], ignore_index=True),
                                      keys, agg.merge)
                last = merged.tail(1)
                yield finished(merged.iloc[:-1].reset_index(drop=True))
        if last is not None:
            yield finished(last.reset_index(drop=True))

    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    partials = df.select(*keys, *values).mapInPandas(partial, f"{key_fields}, {agg.columns}")
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        final, f"{key_fields}, {result_schema}")


def reduce_groups(df: DataFrame, keys: Sequence[str],
                  fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``fn`` sees each whole group as one pandas DataFrame and returns rows of ``schema``."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def drop_repeats_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                          compare: Sequence[str] | None = None) -> DataFrame:
    """Per group, in ``order`` (nulls first), drop each row whose ``compare``
    columns (default: all) equal the previous row's, null equal to null."""
    compare = list(compare or df.columns)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    prev = F.lag(F.struct(*compare)).over(w)
    return (df.withColumn("_prev", prev)
            .where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*compare)))
            .drop("_prev"))
