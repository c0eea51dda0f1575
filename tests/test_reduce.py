"""User-written group reductions against built-in Spark aggregates."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from multiset import same_rows
from runnel.operators.reduce import (Accumulator, drop_repeats_in_order, mergeable_aggregate,
                                     reduce_groups)

MAX_AND_COUNT = Accumulator(
    "top long, n long", create=lambda rows: pd.DataFrame({"top": rows["v"], "n": 1}),
    merge=lambda a, b: pd.DataFrame({"top": np.maximum(a["top"], b["top"]), "n": a["n"] + b["n"]}),
    result=lambda a: a)


def test_mergeable_aggregate_equals_builtin_with_a_hot_key(spark):
    rows = [("hot", i % 97) for i in range(5000)] + [(f"k{i}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(7)
    got = mergeable_aggregate(df, ["k"], ["v"], MAX_AND_COUNT, "top long, n long").collect()
    want = df.groupBy("k").agg(F.max("v"), F.count("*")).collect()
    assert same_rows(got, want)


def test_reduce_groups_sees_whole_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v long")
    out = reduce_groups(df, ["k"], lambda g: g.assign(v=g["v"].sum()), "k string, v long")
    assert same_rows(out.collect(), [("a", 3), ("a", 3), ("b", 5)])


def test_drop_repeats_in_order_keeps_distinct_pairs(spark):
    df = spark.createDataFrame([("kiln", 6), ("quay", 3), ("kiln", 6), ("kiln", 2),
                                ("Fen", None), ("Fen", None), ("quay", None)], "w string, c int")
    out = drop_repeats_in_order(df, ["w"], ["c"])
    assert same_rows(out.collect(), [("kiln", 2), ("kiln", 6), ("quay", 3), ("quay", None),
                                     ("Fen", None)])


def test_null_keys_small_batches_and_few_calls(spark, monkeypatch):
    from runnel.operators import reduce as r
    monkeypatch.setattr(r, "HELD_ROWS", 2)
    rows = [("x", 1), (None, 2), ("y", 3), (None, 4), ("y", 5), ("y", 6)]
    df = spark.createDataFrame(rows, "k string, v long")
    total = r.Accumulator("total long", create=lambda rows: rows.rename(columns={"v": "total"}),
                          merge=lambda a, b: a + b, result=lambda a: a)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        assert same_rows(r.mergeable_aggregate(df, ["k"], ["v"], total, "total long").collect(),
                         [("x", 1), (None, 6), ("y", 14)])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    calls = []
    table = pd.DataFrame({"k": [i % 1000 for i in range(8000)], "total": 1})
    merged = r.merge_by_key(table, ["k"], lambda a, b: calls.append(1) or a + b)
    assert len(calls) == 3 and merged["total"].tolist() == [8] * 1000
