"""Keys that stop reporting on a stream of stamped records."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from runnel.streaming.stamped import final_upto_ms, timer_ms, with_clock

STATES = "key string, at_ms long, state string"
KEPT = "waiting array<long>, last_ms long, silent boolean"


def silences(stamped: DataFrame, longest_ms: int, key: str = "key") -> DataFrame:
    """A row when a key has not reported for over ``longest_ms`` (``silent``, at
    the time that this was reached) and one when it reports again (``back``).

    Records count in the order of ``event_ms``, once no earlier one can come. A
    timer reports a silence while it lasts. State is two times per key and its
    records that later ones may still precede.
    """
    def watch(keys: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if keys[0] is None:  # only tells the time
            return
        waiting, last, silent = state.get if state.exists else ([], None, False)
        times = sorted([*waiting, *(ms for frame in frames for ms in frame["event_ms"].tolist())])
        now = state.getCurrentWatermarkMs()
        final = final_upto_ms(now)
        found = []

        def reach(ms: int) -> None:
            """Nothing was reported after ``last`` and before ``ms``."""
            nonlocal silent
            if last is not None and not silent and ms - last > longest_ms:
                found.append((keys[0], last + longest_ms, "silent"))
                silent = True

        for ms in times:
            if ms > final:
                break
            reach(ms)
            if silent:
                found.append((keys[0], ms, "back"))
            last, silent = ms, False
        reach(final)
        waiting = [ms for ms in times if ms > final]
        state.update((waiting, last, silent))
        wake = waiting[:1] + ([last + longest_ms + 1] if last is not None and not silent else [])
        if wake:
            state.setTimeoutTimestamp(timer_ms(min(wake), now))
        if found:
            yield pd.DataFrame(found, columns=["key", "at_ms", "state"])

    return with_clock(stamped).groupBy(key).applyInPandasWithState(
        watch, STATES, KEPT, "append", GroupStateTimeout.EventTimeTimeout)
