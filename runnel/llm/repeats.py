"""Byte strings that repeat across documents.

Every string of ``LENGTH`` bytes has an anchor: the 20-byte string in it with
the least hash. Equal strings have equal anchors, so it is enough to compare
what surrounds equal anchors. Anchors that only one document has are dropped
first; the text around the others is brought together by anchor. There, texts
that differ are indexed by their Burrows-Wheeler transform: starting from
intervals of suffixes with a common prefix, breadth-first backward extension
finds where longer common prefixes end, by increasing length, and stops at
``LENGTH``. Each interval that is left holds the places of one string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.batches import small_batches, utf8
from runnel.llm.word_hashes import BASE, mixed, powers
from runnel.tables import read_table

LENGTH = 50
ANCHOR = 20
REACH = LENGTH - ANCHOR + 1
PIECE_BYTES = 1 << 19
INDEX_BYTES = 1 << 21
ANCHOR_PART_BYTES = 32 << 20  # of text whose anchors one task compares
TEXT_PART_BYTES = 8 << 20     # of text whose repeated parts one task compares
PLACE = np.uint64((1 << 20) - 1)
BYTE_HASH = mixed(np.arange(1, 257, dtype=np.uint64))


class Runs:
    """Runs of neighbouring strings with one anchor, over several texts.

    Per run: the text's number (``owner``), the ``start`` of its first string
    there, how many strings (``count``), the ``anchor`` hash, and ``at``, where
    it begins in ``joined``, the texts one after another.
    """

    def __init__(self, joined: np.ndarray, owner: np.ndarray, shift: np.ndarray, valid: np.ndarray):
        h1 = BYTE_HASH[joined]
        step = lambda h, width, k: h[:-k] * np.uint64(pow(BASE, width, 1 << 64)) + h[k:]
        h4 = step(h2 := step(h1, 1, 1), 2, 2)
        h16 = step(step(h4, 4, 4), 8, 8)
        del h1, h2
        h20 = mixed(h16[:-4] * np.uint64(pow(BASE, 4, 1 << 64)) + h4[16:])
        least = (h20 & ~PLACE) | np.arange(len(h20), dtype=np.uint64)
        for k in (1, 2, 4, 8):
            least = np.minimum(least[:-k], least[k:])
        least = np.minimum(least[:-15], least[15:])  # 16 + 15 = REACH strings
        places = (least[valid] & PLACE).astype(np.int64)
        new = np.concatenate([[True], (places[1:] != places[:-1]) | (owner[1:] != owner[:-1])])
        first = np.flatnonzero(new)
        self.joined, self.at = joined, valid[first]
        self.owner, self.start = owner[first], self.at - shift[first]
        self.count = np.diff(np.append(first, len(valid)))
        self.anchor = mixed(h20[places[first]])

    def texts(self, chosen: np.ndarray) -> bytes:
        """The bytes of the chosen runs, one after another."""
        return self.joined[spread(self.at[chosen], self.count[chosen] + LENGTH - 1)].tobytes()


def spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (count[0] numbers), then those from start[1] on."""
    before = np.cumsum(count) - count
    return np.repeat(start - before, count) + np.arange(count.sum())


def runs_of(texts: list[bytes]):
    """``Runs`` of all texts, about ``PIECE_BYTES`` at a time."""
    pieces, size = [], 0

    def joined():
        ends = np.cumsum([len(p) for _, _, p in pieces])
        begins = ends - [len(p) for _, _, p in pieces]
        count = ends - begins - LENGTH + 1
        numbers = np.array([i for i, _, _ in pieces])
        shift = begins - np.array([at for _, at, _ in pieces])
        return Runs(np.frombuffer(b"".join(p for _, _, p in pieces), dtype=np.uint8),
                    np.repeat(numbers, count), np.repeat(shift, count), spread(begins, count))

    for i, text in enumerate(texts):
        for at in range(0, len(text) - LENGTH + 1, PIECE_BYTES):
            piece = text[at:at + PIECE_BYTES + LENGTH - 1]
            if pieces and size + len(piece) > PIECE_BYTES:
                yield joined()
                pieces, size = [], 0
            pieces.append((i, at, piece))
            size += len(piece)
    if pieces:
        yield joined()


def equal_strings(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """A number per place of the circular ``text``, equal where the strings of
    ``length`` bytes (at least 8) are."""
    n = len(text)
    at = lambda values, k: np.roll(values, -k)
    order_of = lambda keys: np.unique(keys, return_inverse=True)[1].astype(np.uint64)
    rank = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        rank = rank << np.uint64(8) | at(text, k).astype(np.uint64)
    first = rank = order_of(rank)
    width = 8
    while width < length:  # sort by twice as many bytes, the last time overlapping
        more = min(width, length - width)
        rank = order_of(rank << np.uint64(32) | at(rank, more))
        width += more
    suffixes = np.argsort(rank, kind="stable")

    before = text[suffixes - 1]
    by_byte = np.argsort(before, kind="stable")
    extended = np.empty(n, dtype=np.int64)
    extended[by_byte] = np.arange(n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    previous[by_byte[1:][same]] = by_byte[:-1][same]

    ends = np.append(first[suffixes[1:]] != first[suffixes[:-1]], True)  # a prefix ends behind it
    high = np.flatnonzero(ends) + 1
    low = np.concatenate([[0], high[:-1]])
    for _ in range(8, length):
        inside = spread(low, high - low)
        lows, highs = np.repeat(low, high - low), np.repeat(high, high - low)
        low = np.sort(extended[inside[previous[inside] < lows]])
        high = np.sort(extended[inside[following[inside] >= highs]]) + 1
        new = ~ends[high - 1]
        low, high = low[new], high[new]
        if not len(high):
            break
        ends[high - 1] = True
    groups = np.empty(n, dtype=np.int64)
    groups[suffixes] = np.cumsum(ends) - ends
    return groups


def anchor_parts(docs: DataFrame, parts: int) -> DataFrame:
    """Anchors of all texts in short form, one row per batch and part."""
    def find(batches):
        for batch in small_batches(batches):
            keys = np.column_stack([np.asarray(c) for c in batch.columns[:2]])
            found = [(r.owner, r.anchor) for r in runs_of(utf8(batch.column(2)))]
            if found:
                owner, anchor = (np.concatenate(c) for c in zip(*found))
                part = (anchor % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                numbers, first = np.unique(part[order], return_index=True)
                rows = np.split(order, first[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers), pa.array([keys[np.unique(owner[r])].tobytes() for r in rows]),
                     pa.array([np.unique(owner[r], return_inverse=True)[1].astype(np.uint32).tobytes()
                               for r in rows]),
                     pa.array([(anchor[r] >> np.uint64(32)).astype(np.uint32).tobytes() for r in rows])],
                    names=["part", "keys", "owner", "anchor"])

    return docs.mapInArrow(find, "part int, keys binary, owner binary, anchor binary")


def unpack(table: pa.Table, kinds: dict[str, type]) -> list[np.ndarray]:
    """Binary columns of numbers, their rows joined."""
    return [np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
            for name, kind in kinds.items()]


def owners(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(id, digest) rows, and the row of each entry over all batches."""
    keys, owner = unpack(table, {"keys": np.int64, "owner": np.uint32})
    sizes = [len(x) // 4 for x in table.column("owner").to_pylist()]
    before = np.cumsum([0] + [len(x) // 16 for x in table.column("keys").to_pylist()])[:-1]
    return keys.reshape(-1, 2), owner.astype(np.int64) + np.repeat(before, sizes)


def shared_anchors(table: pa.Table) -> pa.Table:
    """(id, digest, anchor) of the anchors that several documents have."""
    keys, owner = owners(table)
    anchor, = unpack(table, {"anchor": np.uint32})
    by_id = np.argsort(keys[:, 0], kind="stable")
    rank = np.empty(len(keys), dtype=np.uint64)
    rank[by_id] = np.arange(len(keys))
    # Anchor and rank of the document in one number, so that sorting needs no other arrays.
    entries = rank[owner]
    del owner
    entries |= anchor.astype(np.uint64) << np.uint64(32)
    entries.sort()
    entries = entries[np.append(True, entries[1:] != entries[:-1])]
    anchor, keys = (entries >> np.uint64(32)).astype(np.uint32), keys[by_id]
    document = (entries & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(first[1:], len(anchor)) - 1
    several = keys[document[first], 0] != keys[document[last], 0]
    chosen = np.repeat(several, last - first + 1)
    document = document[chosen]
    return pa.table({"id": keys[document, 0], "digest": keys[document, 1],
                     "anchor": anchor[chosen].view(np.int32)})


def text_parts(docs: DataFrame, parts: int) -> DataFrame:
    """The runs of every text around its shared anchors, by part."""
    def find(batches):
        for batch in batches:
            batch = batch.filter(batch.column("shared").is_valid())
            if not batch.num_rows:
                continue
            keys = np.column_stack([np.asarray(c) for c in batch.columns[:2]])
            shared = [np.array(x, dtype=np.int32).view(np.uint32) for x in batch.column("shared").to_pylist()]
            known = np.unique(np.concatenate([np.uint64(i) << np.uint64(32) | s.astype(np.uint64)
                                              for i, s in enumerate(shared)]))
            for runs in runs_of(utf8(batch.column(2))):
                own = runs.owner.astype(np.uint64) << np.uint64(32) | runs.anchor >> np.uint64(32)
                place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                chosen = np.flatnonzero(known[place] == own)
                part = (runs.anchor[chosen] % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                numbers, first = np.unique(part[order], return_index=True)
                rows = np.split(chosen[order], first[1:])
                columns = [(keys[runs.owner[r]].tobytes(), np.arange(len(r), dtype=np.uint32).tobytes(),
                            runs.anchor[r].tobytes(), runs.start[r].astype(np.int64).tobytes(),
                            runs.count[r].astype(np.uint8).tobytes(),
                            pa.compress(runs.texts(r), codec="zstd", asbytes=True)) for r in rows]
                if columns and len(numbers):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(numbers), *map(pa.array, zip(*columns))],
                        names=["part", "keys", "owner", "anchor", "start", "count", "text"])

    return docs.mapInArrow(find, "part int, keys binary, owner binary, anchor binary, start binary, "
                                 "count binary, text binary")


def repeated_strings(table: pa.Table) -> pa.Table:
    """(id, digest, start, count): ``count`` neighbouring strings from ``start``
    that each also begin in a document with a smaller id."""
    keys, owner = owners(table)
    anchor, start, count = unpack(table, {"anchor": np.uint64, "start": np.int64, "count": np.uint8})
    text = np.frombuffer(b"".join(
        pa.decompress(packed, sum(counts) + (LENGTH - 1) * len(counts), codec="zstd", asbytes=True)
        for packed, counts in zip(table.column("text").to_pylist(), table.column("count").to_pylist())),
        dtype=np.uint8)
    keys, count = keys[owner], count.astype(np.int64)
    size = count + LENGTH - 1
    begin = np.cumsum(size) - size
    # Equal runs are merged: only their least id matters to others.
    digests = np.empty(len(size), dtype=np.uint64)
    factors = powers(BASE, 256 + LENGTH)
    for rows in np.array_split(np.arange(len(size)), len(text) // INDEX_BYTES + 1):
        if len(rows):
            values = BYTE_HASH[text[begin[rows[0]]:begin[rows[-1]] + size[rows[-1]]]]
            values *= factors[spread(np.zeros(len(rows), dtype=np.int64), size[rows])]
            digests[rows] = np.add.reduceat(values, begin[rows] - begin[rows[0]])
    order = np.lexsort((keys[:, 0], digests, anchor))
    a, g = anchor[order], digests[order]
    new_anchor = np.concatenate([[True], a[1:] != a[:-1]])
    new_run = new_anchor | np.concatenate([[True], g[1:] != g[:-1]])
    run = np.cumsum(new_run) - 1
    example = order[new_run]                      # with the run's least id
    least = keys[example, 0]
    group = np.cumsum(new_anchor)[new_run] - 1    # of each run
    alone = np.bincount(group)[group] == 1

    windows = np.where(alone, 1, count[example])  # numbers to keep per run
    first_window = np.cumsum(windows) - windows
    minima = np.repeat(least, windows)
    mixed_runs = np.flatnonzero(~alone)
    sizes = np.cumsum(size[example[mixed_runs]])
    at = 0
    while at < len(mixed_runs):  # whole anchor groups, about INDEX_BYTES at a time
        to = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + INDEX_BYTES))
        to = max(to, at + 1)
        while to < len(mixed_runs) and group[mixed_runs[to]] == group[mixed_runs[to - 1]]:
            to += 1
        rows = mixed_runs[at:to]
        length = size[example[rows]]
        indexed = text[spread(begin[example[rows]], length)]
        valid = spread(np.cumsum(length) - length, count[example[rows]])
        strings = equal_strings(indexed)[valid]
        place = spread(first_window[rows], count[example[rows]])
        best = np.full(len(indexed), np.iinfo(np.int64).max)
        np.minimum.at(best, strings, minima[place])
        minima[place] = best[strings]
        at = to

    whole = alone[run]
    rows = order[whole & (least[run] < keys[order, 0])]
    parts = order[~whole]
    each = count[parts]
    removed = minima[spread(first_window[run[~whole]], each)] < np.repeat(keys[parts, 0], each)
    starts = spread(start[parts], each)
    place = np.repeat(parts, each)
    begins = removed & ~np.concatenate([[False], removed[:-1] & (place[1:] == place[:-1])])
    stops = removed & ~np.concatenate([removed[1:] & (place[1:] == place[:-1]), [False]])
    rows_all = np.concatenate([rows, place[begins]])
    return pa.table({
        "id": keys[rows_all, 0], "digest": keys[rows_all, 1],
        "start": np.concatenate([start[rows], starts[begins]]),
        "count": np.concatenate([count[rows], starts[stops] - starts[begins] + 1])})


def with_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """(``id``, ``digest``, ``text``, ``carried``, ``repeats``) of every row of
    ``docs``; ``carried`` is a struct of the columns ``carry``.

    ``repeats`` lists (start, count): neighbouring strings of ``LENGTH`` bytes
    that also begin in a row with a smaller key; null if there are none. Keys
    are whole numbers. Rows with one key never count as repeats of each other,
    and rows with a null key take no part. Texts are compared as UTF-8 bytes,
    a null text as none.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("digest"),
                       F.col(text).alias("text"), F.struct(*carry).alias("carried"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keyed = rows.where("id is not null")
    shared = (anchor_parts(keyed, size // ANCHOR_PART_BYTES + 8).groupBy("part")
              .applyInArrow(shared_anchors, "id long, digest long, anchor int")
              .groupBy("id", "digest").agg(F.collect_list("anchor").alias("shared")))
    # A left join here and below reads the texts in the same way, so Spark
    # shuffles them once for both.
    found = (text_parts(rows.join(shared, ["id", "digest"], "left"), size // TEXT_PART_BYTES + 8)
             .groupBy("part")
             .applyInArrow(repeated_strings, "id long, digest long, start long, count long")
             .groupBy("id", "digest").agg(F.collect_list(F.struct("start", "count")).alias("repeats")))
    return rows.join(found, ["id", "digest"], "left")


def removed_spans(repeats: list[dict] | None) -> list[tuple[int, int]]:
    """Bytes covered by repeats, as (start, end) without touching spans."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((r["start"], r["start"] + r["count"] + LENGTH - 1) for r in repeats or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    cuts = [0, *(place for span in spans for place in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Per row: ``key``, the columns ``carry``, the text without repeated bytes (``kept_text``; a
    character of which only a part is left goes too), ``n_bytes``,
    ``n_removed``, ``n_spans`` and the SHA-256 of the bytes kept."""
    def cut(batches):
        for batch in small_batches(batches):
            rows = []
            for body, repeats in zip(utf8(batch.column(1)), batch.column(2).to_pylist()):
                spans = removed_spans(repeats)
                kept = without_spans(body, spans)
                rows.append((kept.decode("utf-8", "ignore"), len(body), len(body) - len(kept),
                             len(spans), hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows)), batch.column(3)],
                                                 names=names)

    names = ["id", "kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256", "carried"]
    rows = with_repeats(docs, key, text, carry).select("id", "text", "repeats", "carried")
    carried = rows.schema["carried"].dataType.simpleString()
    return rows.mapInArrow(cut, "id long, kept_text string, n_bytes long, n_removed long, n_spans long, "
                                f"kept_sha256 string, carried {carried}").select(
        F.col("id").alias(key), *(F.col(f"carried.`{c}`") for c in carry), *names[1:-1])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without bytes repeated from earlier ones."""
    return remove_repeats(read_table(spark, data_dir, "documents")).drop("kept_text")
