import pytest

from runnel.operators.joins import broadcast_lookup, hinted_join


def test_broadcasts_are_measured_in_bytes(spark, monkeypatch):
    small = spark.createDataFrame([(1, "x" * 50, [1, 2]), (2, None, None)], "k long, note string, parts array<int>")
    assert broadcast_lookup(small, 200).count() == 2
    with pytest.raises(ValueError, match="too many to broadcast"):
        broadcast_lookup(small, 100)
    assert broadcast_lookup(small.where("false"), 0).count() == 0
    monkeypatch.setattr("runnel.operators.joins.broadcast_lookup", lambda df: broadcast_lookup(df, 10))
    with pytest.raises(ValueError, match="too many to broadcast"):
        hinted_join(small, small, "k", "left", "broadcast_right")
    assert hinted_join(small, small, "k", "left", "hash_right").count() == 2
