"""Logins from addresses that an account has not used before, on a stream of
stamped records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from runnel.streaming.stamped import follow_keys

WARNINGS = "event_id long, user_id string, ip string, event_ms long, known_addresses long"
KEPT = "waiting array<struct<event_ms: long, event_id: long, ip: string>>, known array<string>"


def new_addresses(stamped: DataFrame) -> DataFrame:
    """A row for every login from an address that none of the account's earlier
    logins has, with the number of addresses known so far; none for its first.

    Logins count in the order of ``event_ms`` and ``event_id``, once no earlier
    one can come; the account is due again then. State is the account's
    addresses and the logins that others may still precede. Repeated logins
    count once.
    """
    def follow(keys: tuple, fresh: list[tuple], state: tuple | None, final: int
               ) -> tuple[list[tuple], tuple | None, int | None]:
        waiting, known = state or ([], [])
        logins = {*map(tuple, waiting), *fresh}
        seen, found = set(known), []
        for ms, event, ip in sorted(r for r in logins if r[0] <= final):
            if seen and ip not in seen:
                found.append((event, *keys, ip, ms, len(seen)))
            seen.add(ip)
        waiting = sorted(r for r in logins if r[0] > final)
        return found, (waiting, sorted(seen)), waiting[0][0] if waiting else None

    return follow_keys(stamped, ["user_id"], ["event_ms", "event_id", "ip"], follow, WARNINGS, KEPT)
