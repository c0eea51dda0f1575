"""Stream jobs over small streams built here, cut into several micro-batches,
stopped and resumed; results are checked against plain-Python models of the
per-record watermark. Accounts, addresses and times are made up for the test."""

import datetime as dt
import os
import random
import shutil

import pytest

from multiset import same_rows
from runnel.streaming import feedback, login_jobs, stamped, state
from runnel.streaming.runner import UNTIL_CAUGHT_UP, run_until_caught_up
from runnel.streaming.sequences import EventSequence

# Stream times start in 2024: Spark's own watermark starts at 0 and is never negative.
EPOCH_2024 = 1_704_067_200_000
LOGIN_SCHEMA = ("event_id long, user_id string, ip string, event_type string, event_ms long, "
                "cnt int, arrival_ts timestamp_ntz, user_agent string")


def login_rows(spec):
    """spec: (user, type, ms offset, cnt) in arrival order."""
    base = dt.datetime(2024, 1, 1)
    return [(i + 1, u, f"10.0.0.{i % 7}", t, EPOCH_2024 + ms, c,
             base + dt.timedelta(milliseconds=10 * i), None) for i, (u, t, ms, c) in enumerate(spec)]


def run_in_batches(spark, scratch, rows, schema, batches, start, stops=(0.5,)):
    """Write ``rows`` (in arrival order) as ``batches`` files that appear one
    by one; run ``start`` until caught up, stopping at each fraction in ``stops``."""
    staged, source = os.path.join(scratch, "staged"), os.path.join(scratch, "source")
    size = -(-len(rows) // batches)
    for b in range(batches):
        chunk = rows[b * size:(b + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{staged}/{b}")
    parts = sorted(os.listdir(staged), key=int)
    cuts = [int(len(parts) * s) for s in stops] + [len(parts)]
    done = 0
    os.makedirs(source)
    for cut in cuts:
        for b in parts[done:cut]:
            f = [x for x in os.listdir(f"{staged}/{b}") if x.endswith(".parquet")][0]
            shutil.copyfile(f"{staged}/{b}/{f}", f"{source}/{int(b):04d}.parquet")
            os.utime(f"{source}/{int(b):04d}.parquet", (1_700_000_000 + int(b),) * 2)
        done = cut
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                  .parquet(source))
        run_until_caught_up(start(stream))


def run_keyed(spark, scratch, rows, batches, job, lateness_ms=None, stops=(0.5,)):
    """Stamp ``rows`` in micro-batches and run a keyed job on them, stopping both
    at each of ``stops``; what it has written at the end of the input."""
    def start(stream):
        run_until_caught_up(login_jobs.stamp_logins(stream, scratch, UNTIL_CAUGHT_UP, lateness_ms))
        return job()

    run_in_batches(spark, scratch, rows, LOGIN_SCHEMA, batches, start, stops)
    login_jobs.end_logins(spark, scratch)
    run_until_caught_up(job())
    return spark.read.parquet(f"{scratch}/out").collect()


def watermarks(rows, keyed_only=False):
    best, out = None, []
    for r in rows:
        if keyed_only and r[1] is None:
            out.append(None)
            continue
        out.append(None if best is None else best - 1000)
        best = r[4] if best is None else max(best, r[4])
    return out


def model_alerts(rows, keyed):
    kept = [r for r, w in zip(rows, watermarks(rows)) if w is None or r[4] > w]
    if keyed:
        kept = [r for r in kept if r[1] is not None]
    groups = {}
    for r in kept:
        groups.setdefault(r[1] if keyed else None, []).append(r)
    out = []
    for seq in groups.values():
        seq.sort(key=lambda r: (r[4], r[0]))
        for a, b in zip(seq, seq[1:]):
            if (a[3] or "").strip().lower() == "fail" == (b[3] or "").strip().lower() \
                    and b[4] - a[4] < 1000:
                out.append((b[1], b[2], b[3], a[0], b[0], a[4], b[4]))
    return out


def random_logins(seed, n=160):
    rng = random.Random(seed)
    t, spec = 0, []
    for _ in range(n):
        t += rng.choice([50, 200, 400, 900, 2500])
        ms = t - rng.choice([0, 0, 0, 300, 1500, 4000])
        spec.append((rng.choice(["1", "2", "3", None]), rng.choice(["fail", "fail", "FAIL ",
                                                                    "success", None]), ms,
                     rng.choice([1, 2, None])))
    return login_rows(spec)


def test_unkeyed_alert_stream_equals_model(spark, scratch):
    rows = random_logins(3)
    run_in_batches(spark, scratch, rows, LOGIN_SCHEMA, 4,
                   lambda s: login_jobs.global_fail_alerts_stream(s, scratch, UNTIL_CAUGHT_UP))
    login_jobs.flush_global_fail_alerts(spark, scratch)
    got = login_jobs.read_global_fail_alerts(spark, scratch).collect()
    assert same_rows(got, model_alerts(rows, False))


@pytest.mark.parametrize("batches,stops", [(1, ()), (7, (0.3, 0.6)), (4, (0.25, 0.5, 0.75))])
def test_keyed_alert_stream_equals_model(spark, scratch, batches, stops):
    """The same alerts for any cut into micro-batches and stops, with repeated records."""
    rows = random_logins(3)
    rows[60:60] = rows[59:60]
    rows[81:81] = rows[80:81]
    got = run_keyed(spark, scratch, rows, batches,
                    lambda: login_jobs.fail_alerts(spark, scratch, UNTIL_CAUGHT_UP), stops=stops)
    assert same_rows(got, model_alerts(rows[:60] + rows[61:81] + rows[82:], True))


# One key, one record per micro-batch: window [0, 3000) fires on time with 1,
# once more late with 5, then drops two records; [3000, 6000) fires at the end with 10.
LATENESS_ROWS = [("k", "fail", 1000, 1), ("k", "fail", 4200, 2), ("k", "fail", 2000, 4),
                 ("k", "fail", 5200, 8), ("k", "fail", 2100, 16), ("k", "fail", 2200, 32)]


def model_firings(rows):
    """One record at a time: windows of 3 s, a delay and an allowed lateness of 1 s each."""
    newest, windows, out = None, {}, []

    def fire(key, late):
        total, firings = windows[key]
        out.append((*key, firings, float(total), late))
        windows[key] = total, firings + 1

    for r in (r for r in rows if r[1] is not None):
        mark, end = None if newest is None else newest - 1000, r[4] - r[4] % 3000 + 3000
        if mark is None or mark < end + 999:
            total, firings = windows.get((r[1], end), (0, 0))
            windows[r[1], end] = total + (r[5] or 0), firings
            if mark is not None and mark >= end - 1:
                fire((r[1], end), True)
        newest = r[4] if newest is None else max(newest, r[4])
        for key in [k for k, (_, firings) in windows.items() if not firings and newest - 1000 >= k[1] - 1]:
            fire(key, False)
    for key in [k for k, (_, firings) in windows.items() if not firings]:
        fire(key, False)
    return out


def test_allowed_lateness_firings(spark, scratch):
    """The stream stops between the two firings of one window."""
    got = run_keyed(spark, scratch, login_rows(LATENESS_ROWS), 6,
                    lambda: login_jobs.window_fold_late(spark, scratch, UNTIL_CAUGHT_UP), login_jobs.LATENESS_MS,
                    stops=(0.34,))
    got = [(r.window_end - EPOCH_2024, r.firing, r.total, r.late) for r in got]
    assert sorted(got) == [(3000, 0, 1.0, False), (3000, 1, 5.0, True), (6000, 0, 10.0, False)]


@pytest.mark.parametrize("batches,stops", [(1, ()), (6, (0.2, 0.7))])
def test_firings_equal_model(spark, scratch, batches, stops):
    rows = random_logins(17)
    want = model_firings(rows)
    rows[54:54] = rows[53:54]  # a repeated record
    got = run_keyed(spark, scratch, rows, batches,
                    lambda: login_jobs.window_fold_late(spark, scratch, UNTIL_CAUGHT_UP), login_jobs.LATENESS_MS, stops)
    assert any(late for *_, late in want) and same_rows(got, want)


def test_closed_window_totals_and_per_record_totals(spark, scratch):
    rows = random_logins(11)
    wms = watermarks(rows, keyed_only=True)
    ends = [r[4] - (r[4] % 3000) + 3000 for r in rows]
    accepted = [(r, e) for r, w, e in zip(rows, wms, ends)
                if r[1] is not None and (w is None or w < e - 1)]
    sums, running, first = {}, [], {}
    for r, e in accepted:
        key = (r[1], e)
        first.setdefault(key, r[4])
        sums[key] = sums.get(key, (0, 0))
        sums[key] = (sums[key][0] + (r[5] or 0), sums[key][1] + 1)
        running.append((r[0], r[1], e, first[key], sums[key][0]))
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    run_in_batches(spark, a, rows, LOGIN_SCHEMA, 4,
                   lambda s: login_jobs.window_sum_stream(s, a, UNTIL_CAUGHT_UP))
    login_jobs.flush_window_sum(spark, a)
    assert same_rows(login_jobs.read_window_sums(spark, a).collect(),
                     [(k[0], k[1], v[0], v[1]) for k, v in sums.items()])
    run_in_batches(spark, b, rows, LOGIN_SCHEMA, 4,
                   lambda s: login_jobs.window_fire_per_row_stream(s, b, UNTIL_CAUGHT_UP))
    assert same_rows(login_jobs.read_running_totals(spark, b).collect(), running)


def test_feedback_loop_and_round_limit(spark, scratch):
    """Quick rows leave while a slow one is still in the loop, also over a restart."""
    schema = "value_id long, value long"
    rows = [(i, v) for i, v in enumerate([0, 1, 5, -2, None, 40])]
    start = lambda trigger, limit=1000: feedback.countdown_stream(
        spark.readStream.schema(schema).parquet(f"{scratch}/source"), scratch, trigger, limit)
    run_in_batches(spark, scratch, rows, schema, 2,
                   lambda s: feedback.countdown_stream(s, scratch, UNTIL_CAUGHT_UP))
    quick = [(0, -1, 1), (1, 0, 1), (2, 0, 5), (3, -3, 1)]
    assert same_rows(feedback.read_countdown(spark, scratch).collect(), quick)
    with pytest.raises(Exception, match="after 20 rounds"):
        feedback.run_until_loop_is_empty(lambda trigger: start(trigger, 20))


def test_feedback_loop_goes_on_after_a_stop(spark, scratch):
    schema = "value_id long, value long"
    run_in_batches(spark, scratch, [(1, 40), (2, 3)], schema, 2,
                   lambda s: feedback.countdown_stream(s, scratch, UNTIL_CAUGHT_UP))
    feedback.run_until_loop_is_empty(lambda trigger: feedback.countdown_stream(
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/source"), scratch, trigger))
    assert same_rows(feedback.read_countdown(spark, scratch).collect(), [(1, 0, 40), (2, 0, 3)])


def test_native_lateness_admits_what_spark_watermark_allows(spark, scratch):
    """Spark's single watermark (delay plus lateness, moved between
    micro-batches) lets the 2100 ms record into the first window, which the
    per-record form drops: the two forms differ exactly there."""
    rows = login_rows(LATENESS_ROWS)
    out = os.path.join(scratch, "out")
    run_in_batches(spark, scratch, rows, LOGIN_SCHEMA, 6,
                   lambda s: login_jobs.window_lateness_native(
                       s, out, os.path.join(scratch, "ckpt"), trigger=UNTIL_CAUGHT_UP),
                   stops=())
    got = {(r.window_end - EPOCH_2024, r.total) for r in spark.read.parquet(out).collect()}
    assert {(3000, 1), (3000, 5), (3000, 21)} <= got
    assert all(end in (3000, 6000) for end, _ in got)


def test_micro_batches_release_what_they_cache(spark, scratch):
    """A window micro-batch persists its slices and marked rows and releases
    both before it ends, so a long stream holds no cached data between batches."""
    from runnel.streaming import windows

    def cached():
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    rows = random_logins(5, n=40)
    df = spark.createDataFrame(rows, LOGIN_SCHEMA)
    process = windows.closed_window_totals(login_jobs.WINDOW, os.path.join(scratch, "state"),
                                           os.path.join(scratch, "out"))
    before = cached()
    process(df.where("event_id <= 20"), 0)
    process(df.where("event_id > 20"), 1)
    assert cached() == before


def test_sequences_of_any_length(spark, scratch):
    """A match may span micro-batches and a restart."""
    rows = login_rows([("1", t, 400 * i, 1) for i, t in enumerate(
        ["fail", "fail", "success", "reset", "fail", "fail", "fail", "success"])])
    sequences = [EventSequence("one", ("reset",), 1000), EventSequence("three", ("fail", "fail", "success"), 1000),
                 EventSequence("five", ("success", "reset", "fail", "fail", "fail"), 2000)]
    got = run_keyed(spark, scratch, rows, 4,
                    lambda: login_jobs.sequence_alerts(spark, sequences, scratch, UNTIL_CAUGHT_UP))
    assert sorted((r.pattern, r.first_event_id, r.last_event_id) for r in got) == [
        ("five", 3, 7), ("one", 4, 4), ("three", 1, 3), ("three", 6, 8)]


def test_new_addresses_equal_model(spark, scratch):
    """Cut into micro-batches and restarted, with copies and late logins."""
    rows = random_logins(6)
    known, expected = {}, []
    accepted = [r for r, wm in zip(rows, watermarks(rows)) if wm is None or r[4] > wm]
    for event, user, ip, kind, ms, *_ in sorted(accepted, key=lambda r: (r[4], r[0])):
        if user is None or kind != "success":
            continue
        seen = known.setdefault(user, set())
        if seen and ip not in seen:
            expected.append((event, user, ip, ms, len(seen)))
        seen.add(ip)
    got = run_keyed(spark, scratch, [r for r in rows for _ in range(1 + (r[0] % 5 == 0))], 4,
                    lambda: login_jobs.new_address_alerts(spark, scratch, UNTIL_CAUGHT_UP))
    assert sorted(map(tuple, got)) == sorted(expected) and len(expected) > 5


@pytest.mark.parametrize("job,lateness_ms", [
    (lambda spark, *where: login_jobs.window_fold_late(spark, *where), login_jobs.LATENESS_MS),
    (lambda spark, *where: login_jobs.fail_alerts(spark, *where), None),
    (lambda spark, *where: login_jobs.new_address_alerts(spark, *where), None),
    (lambda spark, *where: login_jobs.enriched_fail_alerts(spark, spark.createDataFrame(
        [("1", "A", "free", "DE")], "user_id string, display_name string, tier string, country string"), *where), None),
])
def test_accounts_share_calls_and_state(spark, scratch, monkeypatch, job, lateness_ms):
    """A call of Python and a row of state serve many accounts."""
    monkeypatch.setattr(stamped, "BUCKETS", 1)
    queries = []

    def start():
        queries.append(job(spark, scratch, UNTIL_CAUGHT_UP))
        return queries[-1]

    run_keyed(spark, scratch, login_rows([(str(i), "success", 10 * i, 1) for i in range(50)]), 2, start,
              lateness_ms, stops=())
    assert max(p.stateOperators[0].numRowsTotal for q in queries for p in q.recentProgress) == 1


def test_settled_logins_leave_no_state(spark, scratch):
    """Logins that no later one can precede are matched in their own micro-batch;
    only the newest account's can still begin a match."""
    queries = []

    def start():
        queries.append(login_jobs.fail_alerts(spark, scratch, UNTIL_CAUGHT_UP))
        return queries[-1]

    run_keyed(spark, scratch, login_rows([(str(i), "fail", 10_000 * i, 1) for i in range(50)]), 1, start, stops=())
    assert max(p.stateOperators[0].numRowsTotal for q in queries for p in q.recentProgress) == 1


def test_old_state_goes_and_missing_state_is_an_error(spark, scratch):
    rows = random_logins(9, n=40)
    run_in_batches(spark, scratch, rows, LOGIN_SCHEMA, 4,
                   lambda s: login_jobs.window_sum_stream(s, scratch, UNTIL_CAUGHT_UP))
    kept = [state.batch_dir(f"{scratch}/state", i) for i in (2, 3)]
    assert sorted(os.listdir(f"{scratch}/state")) == [os.path.basename(k) for k in kept]
    shutil.rmtree(f"{kept[1]}/open")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        login_jobs.flush_window_sum(spark, scratch)


def test_copies_across_batches_and_order(spark, scratch):
    """A copy in the next micro-batch is dropped; records from before the last
    arrival time count as arriving now, and their copies are dropped too."""
    rows = login_rows([("1", "fail", 0, 1), ("1", "fail", 10, 1), ("2", "fail", 20, 1), ("2", "fail", 30, 1)])
    seen = []
    process = login_jobs.each_record_once(
        lambda batch, i: seen.append(sorted(r.event_id for r in batch.collect())), scratch)
    for i, part in enumerate([rows[1:2], rows[1:2] + rows[3:], rows[:1], rows[:1] + rows[3:], rows[2:3]]):
        process(spark.createDataFrame(part, LOGIN_SCHEMA), i)
    assert seen == [[2], [4], [1], [], [3]]
