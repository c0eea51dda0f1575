"""Detection of strictly adjacent event sequences within a time bound.

A pattern is a list of named steps, each a boolean ``Column``. A match is
``n`` neighbouring rows of one key (or of the whole table when no key is
given), in ``(time, id)`` order, where row ``i`` satisfies step ``i`` and the
last row's time minus the first row's time is below ``within_ms``. Any row in
between breaks a match, matches may overlap, and event time decides the
order, not arrival.

How it runs with keys: a match only involves rows less than ``within_ms`` apart,
so the time axis is cut into buckets (each at least ``within_ms`` wide) and each
row is also copied into the next bucket when it lies within ``within_ms`` of its
own bucket's end. Every match is then complete inside the bucket of its last row,
and is kept only there. The sequence is a window partitioned by ``(keys, bucket)``,
so one shuffle spreads a hot key across many tasks; the lags and filters stay in
generated JVM code. Buckets are ``bucket_ms`` wide for every key and size of
table. A row is copied at most once, about ``within_ms / bucket_ms`` of the rows.

Without keys, all rows are one sequence, and a burst may put many of them into one
bucket. There the order itself is cut into slices of equal size, and each slice
gets the last few rows from before it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runnel.operators.ordered import SLICE, order_slices


def match_sequence(df: DataFrame,
                   steps: Sequence[tuple[str, Column]],
                   within_ms: int,
                   keys: Sequence[str] = (),
                   time_col: str = "event_ms",
                   id_col: str = "event_id",
                   fields: Sequence[str] | None = None,
                   bucket_ms: int = 10_000,
                   drop_repeated_ids: bool = True,
                   partitions: int | None = None, held: list | None = None) -> DataFrame:
    """Find every match of ``steps``; one output row per match.

    The result has the key columns and one struct column per step name,
    holding ``fields`` (by default every input column) of the row that
    satisfied it. When ``drop_repeated_ids`` is set, rows repeating an id are
    taken once; such rows must be identical copies. ``partitions`` and ``held``
    are those of ``order_slices`` and count only without keys.
    """
    if not steps:
        raise ValueError("a sequence needs at least one step")
    if bucket_ms < within_ms:
        raise ValueError("bucket_ms must be at least within_ms")
    keys = list(keys)
    fields = list(fields) if fields is not None else [
        c for c in df.columns if c not in keys]
    for needed in (time_col, id_col):
        if needed not in fields:
            fields.append(needed)
    n = len(steps)

    flags = [f"_step{i}" for i in range(n)]
    t = F.col(time_col)
    staged = df.select(*[F.col(k) for k in keys],
                       *[F.col(c) for c in fields if c not in keys],
                       *[F.coalesce(cond, F.lit(False)).alias(flag)
                         for (_, cond), flag in zip(steps, flags)])
    if not keys:
        slices = order_slices(staged, [time_col, id_col], partitions, held)
        return _match_slices(slices, [name for name, _ in steps], flags, fields, time_col, id_col, within_ms,
                             drop_repeated_ids)
    home = F.floor(t / F.lit(bucket_ms))
    ahead = F.floor((t + F.lit(within_ms - 1)) / F.lit(bucket_ms))
    staged = (staged.withColumn("_home", home)
              .withColumn("_bucket", F.explode(F.array_distinct(F.array(home, ahead)))))

    w = Window.partitionBy(*keys, "_bucket").orderBy(t, F.col(id_col))
    if drop_repeated_ids:
        staged = (staged
                  .withColumn("_prev_id", F.lag(id_col).over(w))
                  .where(F.col("_prev_id").isNull()
                         | (F.col("_prev_id") != F.col(id_col)))
                  .drop("_prev_id"))

    row = F.struct(*[F.col(c) for c in fields if c not in keys], *flags)
    staged = staged.withColumn("_row0", row)
    for back in range(1, n):
        staged = staged.withColumn(f"_row{back}", F.lag(row, back).over(w))

    # _row0 is the last step, _row{n-1} the first.
    conds = [F.col("_home") == F.col("_bucket")]
    for i in range(n):
        r = F.col(f"_row{n - 1 - i}")
        conds.append(F.coalesce(r[flags[i]], F.lit(False)))
    first, last = F.col(f"_row{n - 1}"), F.col("_row0")
    conds.append(last[time_col] - first[time_col] < F.lit(within_ms))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    matches = staged.where(cond)
    out_fields = [c for c in fields if c not in keys]
    return matches.select(
        *[F.col(k) for k in keys],
        *[F.struct(*[F.col(f"_row{n - 1 - i}")[c].alias(c) for c in out_fields]
                   ).alias(name)
          for i, (name, _) in enumerate(steps)])


def _match_slices(slices: DataFrame, steps: list[str], flags: list[str], fields: list[str], time_col: str,
                  id_col: str, within_ms: int, drop_repeated_ids: bool) -> DataFrame:
    """Matches in the one sequence that ``slices`` hold in order. What goes
    through the driver is the last ``len(steps)`` rows of each slice."""
    n = len(steps)

    def joined(earlier: pa.Table, batch: pa.RecordBatch) -> pa.Table:
        """A batch behind the rows before it, copies dropped."""
        rows = pa.concat_tables([earlier, pa.Table.from_batches([batch])]).combine_chunks()
        if not drop_repeated_ids:
            return rows
        ids = rows[id_col].to_numpy()
        return rows.filter(pa.array(np.append(True, ids[1:] != ids[:-1])))

    def last_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = None
        for batch in batches:
            if batch.num_rows:
                rows = joined(batch.schema.empty_table() if rows is None else rows, batch)
                rows = rows.slice(max(0, len(rows) - n))
        if rows is not None:
            yield from rows.to_batches()

    ends = slices.mapInArrow(last_rows, slices.schema).toArrow().sort_by([(SLICE, "ascending"), (time_col, "ascending"),
                                                                          (id_col, "ascending")])
    slice_of_end = ends[SLICE].to_numpy()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if earlier is None:
                until = int(np.searchsorted(slice_of_end, batch.column(SLICE)[0].as_py()))
                earlier = ends.slice(max(0, until - n), min(n, until)).cast(batch.schema)
            rows = joined(earlier, batch)
            times, size = rows[time_col].to_numpy(), len(rows) - n + 1
            if size > 0:
                found = times[n - 1:] - times[:size] < within_ms
                found[:max(0, len(earlier) - n + 1)] = False  # matches that end before this batch
                for i, flag in enumerate(flags):
                    found &= rows[flag].to_numpy()[i:i + size]
                first = np.flatnonzero(found)
                picked = [rows.select(fields).take(pa.array(first + i)).combine_chunks() for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.StructArray.from_arrays([p[c].combine_chunks() for c in fields], names=fields) for p in picked],
                    names=steps)
            earlier = rows.slice(max(0, len(rows) - n))

    record = ", ".join(f"`{c}`: {slices.schema[c].dataType.simpleString()}" for c in fields)
    return slices.mapInArrow(match, ", ".join(f"`{step}` struct<{record}>" for step in steps))
