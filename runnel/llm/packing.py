"""Packing documents into token sequences of one length with little waste.

Only the histogram of piece lengths decides how to pack, so its size is bounded
by the sequence length whatever the corpus. The configuration linear program
has a variable per way to fill a sequence (a pattern of lengths) and asks for
the fewest sequences that hold every piece. Multiplicative weights solve it:
lengths not yet covered gain price, and a knapsack dynamic program finds the
pattern worth most at those prices. The fractional solution is rounded down,
and what is left is packed by best fit.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.batches import utf8
from runnel.llm.tokens import grouped, tokenizer_on_executors
from runnel.session import scratch_path
from runnel.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
ROUNDS = 60    # of price changes
STEP = 0.5     # fall of a price, as an exponent, until a length is covered
FULL = 0.995   # least filling of a sequence that the program may use

Plan = list[tuple[tuple[int, ...], int]]  # (lengths in a sequence, number of such sequences)


def best_patterns(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The knapsack table: for every room, the length to put in first so that
    the sum of prices is greatest, or 0 if a smaller room is worth as much."""
    price = np.zeros(capacity + 1)
    price[lengths] = prices
    worth, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for size in range(1, capacity + 1):
        options = worth[size - 1::-1] + price[1:size + 1]
        choice[size] = options.argmax() + 1
        worth[size] = options[choice[size] - 1]
        if worth[size] <= worth[size - 1]:
            worth[size], choice[size] = worth[size - 1], 0
    return choice


def solve_configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int
                         ) -> dict[tuple[int, ...], float]:
    """A fractional solution of the configuration program: use per pattern.

    Prices start in proportion to length, which makes every full sequence worth
    the same; from there each length's price falls with the share of its pieces
    that is already covered. One knapsack table gives the best pattern around
    every length, so each round uses them all for a small step. Lengths that
    no nearly full pattern takes any more are left to the caller.
    """
    covered = np.zeros(capacity + 1)
    demand = np.zeros(capacity + 1)
    demand[lengths] = counts
    uses: dict[tuple[int, ...], float] = {}
    for round_ in range(1, ROUNDS + 1):
        level = round_ / ROUNDS
        open_ = lengths[covered[lengths] < level]
        if not len(open_):
            continue
        choice = best_patterns(open_, open_ * np.exp(-STEP * covered[open_]), capacity)
        for length in open_[::-1].tolist():
            pattern, room = [length], capacity - length
            while room:
                if choice[room]:
                    pattern.append(int(choice[room]))
                room -= max(int(choice[room]), 1)
            if sum(pattern) < FULL * capacity:
                continue
            need = Counter(pattern)
            step = min((level - covered[n]) * demand[n] / k for n, k in need.items())
            if step > 0:
                for n, k in need.items():
                    covered[n] += step * k / demand[n]
                key = tuple(sorted(pattern, reverse=True))
                uses[key] = uses.get(key, 0.0) + step
    return uses


def best_fit(histogram: dict[int, int], capacity: int) -> Plan:
    """Place pieces, longest first, where the least room is left. Sequences of
    equal content are handled together, so the work depends on the number of
    lengths and not on that of pieces."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    plan: Plan = []

    def put(pattern: tuple[int, ...], copies: int) -> None:
        room = capacity - sum(pattern)
        if copies and room:
            by_room.setdefault(room, []).append((pattern, copies))
        elif copies:
            plan.append((pattern, copies))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = min((r for r in by_room if r >= length), default=None)
            pattern, copies = by_room[room].pop() if room else ((), left)
            if room and not by_room[room]:
                del by_room[room]
            each = min((room or capacity) // length, left)
            used = min(copies, left // each)
            put(pattern + (length,) * each, used)
            if room:
                put(pattern, copies - used)
            left -= used * each
    return plan + [group for groups in by_room.values() for group in groups]


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Patterns that hold exactly the pieces of ``histogram`` (length: count)."""
    left = {n: c for n, c in histogram.items() if n < capacity and c}
    plan: Plan = [((capacity,), histogram[capacity])] if histogram.get(capacity) else []
    lengths = np.array(sorted(left), dtype=np.int64)
    uses = solve_configurations(lengths, np.array([left[n] for n in lengths.tolist()], float), capacity)
    for pattern, use in uses.items():
        need = Counter(pattern)
        copies = min([int(use), *(left[n] // k for n, k in need.items())])
        if copies:
            plan.append((pattern, copies))
            for n, k in need.items():
                left[n] -= copies * k
    return plan + best_fit({n: c for n, c in left.items() if c}, capacity)


class Slots:
    """Where each piece goes: the k-th piece of a length takes the k-th slot of
    that length over all sequences of the plan."""

    def __init__(self, plan: Plan, capacity: int):
        rows, sequence = [], 0
        for pattern, copies in plan:
            places: dict[int, list[int]] = {}
            offset = 0
            for length in pattern:
                places.setdefault(length, []).append(offset)
                offset += length
            rows += [(length, copies, sequence, offsets) for length, offsets in places.items()]
            sequence += copies
        rows.sort(key=lambda r: (r[0], r[2]))
        size = np.array([r[1] * len(r[3]) for r in rows], dtype=np.int64)
        self.start = np.cumsum(size) - size
        self.each = np.array([len(r[3]) for r in rows], dtype=np.int64)
        self.sequence = np.array([r[2] for r in rows], dtype=np.int64)
        self.offsets = np.array([o for r in rows for o in r[3]], dtype=np.int64)
        self.first_offset = np.cumsum(self.each) - self.each
        self.of_length = np.zeros(capacity + 2, dtype=np.int64)
        np.add.at(self.of_length, np.array([r[0] + 1 for r in rows], dtype=np.int64), size)
        self.of_length = np.cumsum(self.of_length)

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these ranks within their length."""
        slot = self.of_length[length] + rank
        row = np.searchsorted(self.start, slot, side="right") - 1
        copy, which = np.divmod(slot - self.start[row], self.each[row])
        return self.sequence[row] + copy, self.offsets[self.first_offset[row] + which]


def token_pieces(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of ``capacity``
    tokens of which only the first may be shorter; one row per piece with the
    checksum of its ids."""
    kind = docs.schema[key].dataType.simpleString()
    load = tokenizer_on_executors(docs.sparkSession, tokenizer_path)

    def cut(batches):
        tokenizer = load()
        for batch in batches:
            texts = [t.decode("utf-8", "replace") for t in utf8(batch.column(1))]
            rows, at = [], 0
            for group in grouped(texts):
                for ids in tokenizer.encode(group):
                    ids = np.append(ids, END_ID).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    if cuts[-1] != len(ids):
                        cuts.append(len(ids))
                    rows += [(at, i, a, b - a, zlib.crc32(ids[a:b]))
                             for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                    at += 1
            if rows:
                owner, *columns = (np.array(c) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(columns[0].astype(np.int32)),
                     *(pa.array(c.astype(np.int64)) for c in columns[1:])],
                    names=[key, "piece", "start", "length", "ids_crc32"])

    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece with the sequence it goes to and its offset there.

    A null or empty text is one piece of one token, the end id. Repeated rows
    are packed once each. An empty table gives no pieces. Pieces are numbered
    within their length in parts, so that a frequent length does not meet in
    one task.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    token_pieces(docs, tokenizer_path, key, text, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.sparkContext.broadcast(Slots(plan_sequences(histogram, capacity), capacity))

    parts = max(1, sum(histogram.values()) // 50_000)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64(key, "piece"), F.lit(parts)))
    before = (pieces.groupBy("length", "part").count()
              .withColumn("before", F.sum("count").over(
                  Window.partitionBy("length").orderBy("part")) - F.col("count")).drop("count"))
    ranked = (pieces.withColumn("rank", F.row_number().over(
                  Window.partitionBy("length", "part").orderBy(key, "piece")) - 1)
              .join(before, ["length", "part"])
              .select(key, "piece", "start", "length", "ids_crc32",
                      (F.col("before") + F.col("rank")).alias("rank")))
    kind = docs.schema[key].dataType.simpleString()

    def place(batches):
        for batch in batches:
            sequence, offset = slots.value.place(np.asarray(batch.column(3)),
                                                 np.asarray(batch.column(5)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                names=[key, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, f"`{key}` {kind}, piece int, start long, length long, "
                                    "ids_crc32 long, sequence_id long, offset long")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default that which the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
