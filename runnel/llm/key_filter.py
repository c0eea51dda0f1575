"""Leaving out rows that a join would drop, before they are shuffled."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25          # 4 MB, however many keys there are
BUCKET_BYTES = 1 << 12  # of Spark's bitmap functions


def likely_rows(df: DataFrame, keys: DataFrame, change: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
                schema: str | None = None) -> DataFrame:
    """All rows of ``df`` that have one of ``keys`` in the columns of that name,
    and few others: a key is looked up by a hash, as one bit of a bitmap. The more
    keys there are, the more other rows stay, so a join has to follow.

    ``change`` turns batches of the rows that stay into some of ``schema``.
    """
    place = (F.pmod(F.xxhash64(*keys.columns), F.lit(BITS)) + 1).alias("place")
    marked = keys.select(place).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bitmap = np.zeros((BITS // 8 // BUCKET_BYTES, BUCKET_BYTES), dtype=np.uint8)
    for bucket, bits in marked.collect():
        bitmap[bucket - 1] = np.frombuffer(bits, dtype=np.uint8)
    shared = df.sparkSession.sparkContext.broadcast(bitmap.ravel())
    names = df.columns

    def choose(batches):
        for batch in batches:
            at = np.asarray(batch.column(0)) - 1
            chosen = batch.filter(pa.array((shared.value[at >> 3] >> (at & 7) & 1).astype(bool)))
            rows = pa.RecordBatch.from_arrays(chosen.columns[1:], names=names)
            yield change(rows) if change else rows

    return df.select(place, *names).mapInArrow(choose, schema or df.schema)
