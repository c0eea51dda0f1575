"""The running maximum over a global order against a plain-Python loop."""

import random

from runnel.operators.ordered import with_prior_max, with_watermark_ms


def python_prior_max(rows):
    seen, best, out = set(), None, {}
    for key, rid, value in sorted(rows):
        if rid in seen:
            continue
        seen.add(rid)
        out[rid] = best
        best = value if best is None else max(best, value)
    return out


def test_prior_max_matches_loop_with_copies_and_ties(spark):
    rng = random.Random(7)
    rows = []
    for rid in range(3000):
        key = rng.randint(0, 400)
        rows.append((key, rid, rng.randint(-50, 10_000)))
    rows += rows[:200]
    df = spark.createDataFrame(rows, "k long, id long, v long")
    for parts in (1, 3, 16):
        out = with_prior_max(df, ["k", "id"], "v", "m", partitions=parts, id_col="id").collect()
        assert len(out) == 3000
        assert {r.id: r.m for r in out} == python_prior_max(rows)


def test_watermark_with_initial_and_inside_union(spark):
    df = spark.createDataFrame([(1, 1, 500), (2, 2, 100), (3, 3, 900)], "k long, id long, v long")
    marked = with_watermark_ms(df, ["k", "id"], "v", 10, partitions=2, initial_max=700)
    other = spark.createDataFrame([(0, 0, 0, 0)], marked.schema)
    got = {r.id: r.watermark_ms for r in other.unionByName(marked).collect() if r.id}
    assert got == {1: 690, 2: 690, 3: 690}
