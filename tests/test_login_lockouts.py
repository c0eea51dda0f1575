"""The lockout rule against plain Python, with accounts that span several slices."""

import random

import pytest

from conftest import duck
from multiset import diff, same_rows
from runnel.plans import login_lockouts as k


def replay(rows):
    """Locks of one account's (event_ms, event_id, type) rows."""
    found, run, lock = [], 0, None
    for ms, event, kind in sorted(rows):
        if lock:
            if kind == "reset":
                found.append((*lock[:2], ms, *lock[2:]))
                run, lock = 0, None
            else:
                lock[2] += kind == "fail"
                lock[3] += kind == "success"
        else:
            run = run + 1 if kind == "fail" else 0
            if run == 5:
                lock = [event, ms, 0, 0]
    return found + ([(*lock[:2], None, *lock[2:])] if lock else [])


@pytest.mark.parametrize("slices", [1, 9])
def test_lockouts_equal_plain_python(spark, slices):
    rng = random.Random(4)
    kinds = ["fail"] * 12 + ["success", "reset", "other"]
    rows = [(i, "ann" if rng.random() < 0.8 else rng.choice("bcd"), rng.choice(kinds), rng.randrange(200))
            for i in range(400)]
    rows += [(400 + i, "eve", "fail", i) for i in range(150)]  # no end to its row of failures
    df = spark.createDataFrame(rows + rows[:50] + [(999, None, "fail", 3)],
                               "event_id long, user_id string, event_type string, event_ms long")
    got = sorted(((r.user_id, r.event_id, r.locked_ms, r.released_ms, r.stopped_fails, r.stopped_successes)
                  for r in k.lockouts(df, slices).collect()), key=lambda r: r[:3])
    expected = [(user, *lock) for user in sorted({r[1] for r in rows})
                for lock in replay((ms, event, kind) for event, u, kind, ms in rows if u == user)]
    assert got == sorted(expected, key=lambda r: r[:3]) and len(got) > 5


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_lockouts_equal_sql(spark, tiny_dir, odd_dir, which):
    folder = tiny_dir if which == "tiny" else odd_dir
    got = k.login_lockout_replay(spark, folder).collect()
    expected = duck(folder).execute(k.LOCKOUT_REPLAY_SQL).fetchall()
    assert same_rows(got, expected), diff(got, expected)
