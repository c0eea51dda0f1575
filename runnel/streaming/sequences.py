"""Event sequences per key on a stream of stamped records.

A key's records may arrive out of order, so a later one can still slip between
two that are there. A record is final once the watermark has passed it, and a
match is emitted when its last record is final. State holds, per key, the
records that are not final and those final ones that can still begin a match;
a key is due again when its next record becomes final.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from runnel.streaming.stamped import follow_keys


@dataclass(frozen=True)
class EventSequence:
    """Kinds of events that follow one another, the last less than ``within_ms`` after the first."""
    name: str
    kinds: tuple[str, ...]
    within_ms: int


def matches(records: list[tuple], kinds: list[str | None], sequences: Sequence[EventSequence], begin: int,
            end: int) -> Iterator[tuple]:
    """Name, first and last record of every match whose last record is one of
    ``records[begin:end]``. Records are in order, their first field is the time."""
    for last in range(begin, end):
        for sequence in sequences:
            first = last - len(sequence.kinds) + 1
            if (first >= 0 and records[last][0] - records[first][0] < sequence.within_ms
                    and tuple(kinds[first:last + 1]) == sequence.kinds):
                yield sequence.name, records[first], records[last]


def match_sequences(stamped: DataFrame, sequences: Sequence[EventSequence], ids: Sequence[str],
                    carried: Sequence[str] = (), key: str = "user_id", kind: str = "kind") -> DataFrame:
    """Every match of ``sequences`` among the neighbouring records of a key.

    Records are ordered by ``event_ms`` and ``ids``; one that repeats both is a
    copy and dropped. ``kind`` is what sequences compare. Returns ``key``,
    ``sequence`` and, of the first and the last record, ``event_ms``, ``ids``
    and ``carried`` with the prefixes ``first_`` and ``last_``.
    """
    fields = ["event_ms", *ids, *carried]
    types = {f.name: f.dataType.simpleString() for f in stamped.schema}
    given = ", ".join(f"{end}_{c} {types[c]}" for end in ("first", "last") for c in fields)
    record = ", ".join(f"{c}: {types[c]}" for c in [*fields, kind])
    place = len(ids) + 1
    longest = max(s.within_ms for s in sequences)

    def follow(keys: tuple, fresh: list[tuple], state: tuple | None, final: int
               ) -> tuple[list[tuple], tuple | None, int | None]:
        held, done = state or ([], None)
        by_place = {r[:place]: r for r in map(tuple, held)}
        for r in fresh:
            by_place.setdefault(r[:place], r)
        records = [by_place[p] for p in sorted(by_place)]
        begin = 0 if done is None else sum(r[0] <= done for r in records)
        end = sum(r[0] <= final for r in records)
        found = [(*keys, name, *first[:-1], *last[:-1])
                 for name, first, last in matches(records, [r[-1] for r in records], sequences, begin, end)]
        kept = [r for r in records if r[0] > final - longest]
        if not kept:
            return found, None, None
        return found, (kept, final), next((r[0] for r in kept if r[0] > final), kept[-1][0] + longest)

    return follow_keys(stamped, [key], [*fields, kind], follow, f"{key} {types[key]}, sequence string, {given}",
                       f"records array<struct<{record}>>, final_upto long")
