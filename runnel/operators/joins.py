"""Equi-joins with an explicit physical strategy.

A strategy names which side is broadcast or hashed, or asks for a sort-merge
join. Outer joins only allow strategies that build on the side whose unmatched
rows are not kept (``hinted_join`` refuses the others instead of letting Spark
silently plan something else).

Broadcasting needs a size bound: ``broadcast_lookup`` measures the side to copy and
refuses one over the bound. Joins without a stated method are plain joins, which
the optimizer plans by size and adaptive execution splits where a key is frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JOIN_TYPES = ("inner", "left", "right", "full")
STRATEGIES = ("broadcast_left", "broadcast_right", "hash_left", "hash_right", "sort_merge")

# Strategy requests each join type accepts: a build side must be one whose
# unmatched rows are dropped; a full outer join can only sort and merge.
ALLOWED_STRATEGIES = {
    "inner": {"broadcast_left", "broadcast_right", "hash_left", "hash_right", "sort_merge"},
    "left": {"broadcast_right", "hash_right", "sort_merge"},
    "right": {"broadcast_left", "hash_left", "sort_merge"},
    "full": {"sort_merge"},
}

MAX_BROADCAST_BYTES = 1 << 30


def strategy_allowed(how: str, strategy: str) -> bool:
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}")
    return strategy in ALLOWED_STRATEGIES[how]


def hinted_join(left: DataFrame, right: DataFrame, on: str | list[str] | Column,
                how: str = "inner", strategy: str | None = None) -> DataFrame:
    """Join with a requested strategy; raise ``ValueError`` for a request the
    join type does not allow, naming both."""
    if strategy is None:
        return left.join(right, on, how)
    if not strategy_allowed(how, strategy):
        raise ValueError(f"join type {how!r} does not allow strategy {strategy!r}")
    if strategy == "sort_merge":
        return left.hint("merge").join(right, on, how)
    kind, side = strategy.split("_")
    built = broadcast_lookup if kind == "broadcast" else lambda df: df.hint("shuffle_hash")
    return built(left).join(right, on, how) if side == "left" else left.join(built(right), on, how)


def row_bytes(df: DataFrame) -> Column:
    """About what a row of ``df`` takes in memory: its texts and binaries by
    their length, nested columns by that of their JSON form, others 8 bytes."""
    def size(column: Column, kind: T.DataType) -> Column:
        if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
            return F.octet_length(F.to_json(F.struct(column)))
        return F.octet_length(column) if isinstance(kind, (T.StringType, T.BinaryType)) else F.lit(0)
    sizes = [F.coalesce(size(df[f"`{f.name}`"], f.dataType), F.lit(0)) for f in df.schema]
    return sum(sizes, F.lit(8 * len(sizes))).cast("long")


def broadcast_lookup(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast. A side over ``max_bytes`` does not fit every
    task; that is an error, not another join method."""
    size = df.agg(F.sum(row_bytes(df))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"{size} bytes are too many to broadcast; at most {max_bytes} are allowed")
    return F.broadcast(df)
