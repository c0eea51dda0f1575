"""Sequences over one order of all rows, cut into slices. The events are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from runnel.operators.patterns import match_sequence

SCHEMA = "event_id long, kind string, event_ms long, note string"


def model(rows, kinds, within):
    rows = sorted(set(rows), key=lambda r: (r[2], r[0]))
    found = []
    for i in range(len(rows) - len(kinds) + 1):
        part = rows[i:i + len(kinds)]
        if [r[1] for r in part] == kinds and part[-1][2] - part[0][2] < within:
            found.append(tuple(r[0] for r in part))
    return sorted(found)


@pytest.mark.parametrize("kinds", [["a"], ["a", "a"], ["a", "b", "a", "a"]])
@pytest.mark.parametrize("slices,batch", [(1, 10_000), (40, 3), (7, 10)])
def test_matches_cross_slices_and_batches(spark, kinds, slices, batch):
    rng = random.Random(slices)
    rows = [(i, rng.choice("aaab"), rng.choice([5000, 5000 + i % 3, rng.randrange(20_000)]), None) for i in range(150)]
    rows += rng.sample(rows, 20)  # copies
    steps = [(f"s{i}", F.col("kind") == k) for i, k in enumerate(kinds)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = match_sequence(spark.createDataFrame(rows, SCHEMA), steps, 900, partitions=slices).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(tuple(s.event_id for s in r) for r in got) == model(rows, kinds, 900)


def test_a_burst_is_spread_over_many_slices(spark):
    """A third of all rows share one second."""
    from runnel.operators.ordered import SLICE, order_slices
    rows = spark.range(9000).select(F.col("id").alias("event_id"), F.when(F.col("id") % 3 == 0, 7000 + F.col("id") % 1000)
                                    .otherwise(F.col("id") * 1000).alias("event_ms"))
    burst = order_slices(rows, ["event_ms", "event_id"], 12).where("event_ms BETWEEN 7000 AND 7999")
    sizes = [r["count"] for r in burst.groupBy(SLICE).count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 1500


def test_no_rows(spark):
    assert match_sequence(spark.createDataFrame([], SCHEMA), [("s", F.lit(True))], 10).collect() == []
