"""Small hand-built inputs with known answers, including the odd cases.

Login records here (accounts, addresses, times) are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from multiset import same_rows
from runnel.functions.entries import rank_entries
from runnel.operators.iterate import iterate, iterate_until
from runnel.operators.joins import ALLOWED_STRATEGIES, JOIN_TYPES, STRATEGIES, hinted_join
from runnel.plans import login_patterns, login_windows, loops, words
from runnel.sources.files import word_histogram

LOGIN_SCHEMA = ("event_id long, user_id string, ip string, event_type string, event_ms long, "
                "cnt int, arrival_ts timestamp_ntz, user_agent string")
BASE = dt.datetime(2024, 3, 4)


def logins(spark, rows):
    """rows: (user, ip, type, ms, cnt) in arrival order."""
    data = [(i, u, ip, t, ms, c, BASE + dt.timedelta(seconds=i), None)
            for i, (u, ip, t, ms, c) in enumerate(rows)]
    return spark.createDataFrame(data, LOGIN_SCHEMA)


def table_dir(spark, folder, **tables):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


FAILS = [("1", "192.168.0.1", "fail", 1000, 1), ("1", "192.168.0.2", "fail", 1800, 2),
         ("1", "192.168.0.3", "fail", 2500, 3), ("2", "192.168.10,10", "fail", 200, 4)]


def pairs(df):
    return sorted((r.first_ms, r.second_ms) for r in df.collect())


def test_failures_keyed_by_user(spark):
    out = login_patterns.fail_alerts_by_user(logins(spark, FAILS))
    assert pairs(out) == [(1000, 1800), (1800, 2500)]
    assert {r.ip for r in out.collect()} == {"192.168.0.2", "192.168.0.3"}


def test_failures_unkeyed_pair_different_users(spark):
    assert pairs(login_patterns.fail_alerts_global(logins(spark, FAILS))) == [
        (200, 1000), (1000, 1800), (1800, 2500)]


@pytest.mark.parametrize("events,matches", [
    ([("fail", 0), ("ok", 100), ("fail", 200)], 0),
    ([("fail", 0), ("fail", 999)], 1),
    ([("fail", 0), ("fail", 1000)], 0),
    ([("fail", 0), ("fail", 400), ("fail", 800)], 2),
    ([("fail", 0), ("fail", 600), ("ok", 300)], 0),
    ([("FAIL ", 59_999), ("fail", 60_001)], 1),
    ([("fail", 5), (None, 6), ("fail", 7)], 0),
])
def test_pattern_edges(spark, events, matches):
    rows = [("7", "10.0.0.1", t, ms, 1) for t, ms in events]
    assert login_patterns.fail_alerts_by_user(logins(spark, rows)).count() == matches


def test_redelivered_record_counts_once(spark):
    df = logins(spark, FAILS)
    doubled = df.unionByName(df.where("event_ms = 1800"))
    assert pairs(login_patterns.fail_alerts_by_user(doubled)) == [(1000, 1800), (1800, 2500)]


def test_hot_key_split_over_buckets_keeps_matches(spark):
    rows = [("9", "10.0.0.9", "fail", ms, 1) for ms in range(0, 600_000, 700)]
    out = login_patterns.fail_alerts_by_user(logins(spark, rows))
    assert out.count() == len(rows) - 1


def test_fail_fail_success(spark):
    rows = [("3", "a", "fail", 0, 1), ("3", "b", "fail", 300, 1), ("3", "c", "success", 900, 1),
            ("3", "d", "fail", 5000, 1), ("3", "e", "fail", 5400, 1), ("3", "f", "success", 6000, 1)]
    out = login_patterns.fail_fail_success(logins(spark, rows)).collect()
    assert [(r.first_ms, r.success_ms, r.success_ip) for r in out] == [(0, 900, "c")]


WINDOW_ROWS = FAILS[:3] + [("2", "192.168.10,10", "fail", 3200, 4)]


def test_window_functions(spark, scratch):
    d = table_dir(spark, scratch, login_events=logins(spark, WINDOW_ROWS))
    s = {(r.user_id, r.window_end): (r.ip, r.event_ms, r.total)
         for r in login_windows.login_window_sum(spark, d).collect()}
    assert s == {("1", 3000): ("192.168.0.1", 1000, 6), ("2", 6000): ("192.168.10,10", 3200, 4)}
    avg = {(r.user_id, r.window_end): r.average
           for r in login_windows.login_window_average_with_end(spark, d).collect()}
    assert avg == {("1", 3000): 2.0, ("2", 6000): 4.0}
    fold = {(r.user_id, r.window_end): (r.ip, r.event_ms, r.cnt)
            for r in login_windows.login_window_fold_last(spark, d).collect()}
    assert fold == {("1", 3000): ("192.168.0.3", 2500, 6), ("2", 6000): ("192.168.10,10", 3200, 4)}
    totals = {(r.user_id, r.window_end): r.total
              for r in login_windows.login_window_count_with_end(spark, d).collect()}
    assert totals == {("1", 3000): 6.0, ("2", 6000): 4.0}


def test_truncating_and_exact_average(spark, scratch):
    rows = [("1", "x", "fail", 10, 1), ("1", "x", "fail", 20, 2),
            ("2", "x", "fail", 10, -3), ("2", "x", "fail", 20, -4), ("2", "x", "fail", 30, None)]
    d = table_dir(spark, scratch, login_events=logins(spark, rows))
    trunc = {r.user_id: r.average for r in login_windows.login_window_average_trunc(spark, d).collect()}
    exact = {r.user_id: r.average for r in login_windows.login_window_average_exact(spark, d).collect()}
    assert trunc == {"1": 1.0, "2": -3.0}
    assert exact == {"1": 1.5, "2": -3.5}


def test_loops(spark, scratch):
    values = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4, 5, None])],
                                   "value_id long, value long")
    d = table_dir(spark, scratch, loop_values=values)
    fixed = [r.value for r in loops.loop_fixed_rounds(spark, d).orderBy("value_id").collect()]
    assert fixed == [3, 2, 3, 2, 3, None]
    until = loops.loop_until_none_equal_one(spark, d).orderBy("value_id").collect()
    assert [r.value for r in until] == [2, 3, 2, 3, 4, None] and {r.rounds for r in until} == {1}
    two = spark.createDataFrame([(0, 1), (1, 8)], "value_id long, value long")
    out, rounds = iterate_until(two, loops.step_toward_pivot,
                                lambda df: df.where("value > 3").isEmpty(), 10,
                                checkpoint_every=2)
    assert [r.value for r in out.orderBy("value_id").collect()] == [2, 3] and rounds == 5
    assert [r.value for r in iterate(two, loops.step_toward_pivot, 25, checkpoint_every=4)
            .orderBy("value_id").collect()] == [2, 3]


WORDS_B = [("kiln", 4, 2), ("quay", None, 2), ("quay", 7, 5), ("kiln", 4, 2), ("kiln", 12, 3), ("Fen", 9, 6)]


def test_word_groupings(spark, scratch):
    recs = spark.createDataFrame(
        [(w, c, b, None) for w, c, b in WORDS_B] + [("quay ", None, None, [])],
        "word string, count int, bucket int, entries array<struct<key:string,value:double>>")
    d = table_dir(spark, scratch, word_records=recs)
    assert same_rows(words.word_count_sums(spark, d).collect(),
                     [("kiln", 20), ("quay", 7), ("Fen", 9), ("quay ", None)])
    assert same_rows(words.word_small_totals_renamed(spark, d).collect(),
                     [("new_kiln", 8), ("new_quay", 7), ("new_Fen", 9)])
    assert same_rows(words.word_records_drop_adjacent(spark, d).collect(),
                     [("kiln", 4), ("kiln", 12), ("quay", None), ("quay", 7), ("Fen", 9), ("quay ", None)])
    assert words.word_first_per_key(spark, d).count() == 4
    assert words.word_pair_distinct(spark, d).count() == 6
    assert words.word_records_distinct(spark, d).count() == 6


def test_min_bucket_row_is_a_real_group(spark, scratch):
    recs = spark.createDataFrame(
        [("kiln", 3, 4), ("quay", 8, 6), ("kiln", 5, 4), ("kiln", 1, 9)],
        "word string, count int, bucket int").withColumn(
        "entries", F.lit(None).cast("array<struct<key:string,value:double>>"))
    d = table_dir(spark, scratch, word_records=recs)
    assert same_rows(words.bucket_sum_min_row(spark, d).collect(), [("kiln", 4, 8)])


def test_large_and_small_values_have_no_exponent(spark):
    from runnel.functions.entries import plain_decimal
    values = [12345678.0, 0.0005, -1e7, 1e23, 1.5e-7, 123456789.25, 4.0, 0.0, -2.5e20, 12.3]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(
        "v", plain_decimal(F.col("v")).alias("t")).collect()
    assert all("E" not in r.t and float(r.t) == r.v for r in rows)
    assert [r.t for r in rows][:4] == ["12345678.0", "0.0005", "-10000000.0", "1" + "0" * 23 + ".0"]


def test_event_types_lose_all_white_space_around(spark):
    from runnel.functions.events import normalized_type
    df = spark.createDataFrame([("\tFail\r\n",), (" log out ",), (None,)], "event_type string")
    assert [r[0] for r in df.select(normalized_type()).collect()] == ["fail", "log out", None]


def test_rank_entries(spark):
    df = spark.createDataFrame(
        [([("aa", 1.1), ("bb", 0.1), ("cc", 6.1), ("aa", 4.1)],),
         ([("x", 2.0), ("y", None), ("z", 2.0), ("x", 2.0)],), (None,), ([],)],
        "entries array<struct<key:string,value:double>>")
    out = [r.r for r in df.select(rank_entries("entries").alias("r")).collect()]
    assert out == ["cc6.1,aa4.1,aa1.1,bb0.1", "x2.0,z2.0", "", ""]


def test_word_histogram(spark):
    lines = spark.createDataFrame([("i am chinese ! am",), ("straße café_1",), ("",)], "value string")
    assert same_rows(word_histogram(lines).collect(),
                     [("I", 1), ("AM", 2), ("CHINESE", 1), ("STRASSE", 1), ("CAF", 1), ("_1", 1)])


def test_hint_refusals_and_allowed(spark):
    left = spark.createDataFrame([("aaa", 1), ("bbb", 2), ("ddd", 4), (None, 5)], "k string, a int")
    right = spark.createDataFrame([("aaa", 3), ("bbb", 10), ("ccc", 3)], "k string, b int")
    expected = {"inner": 2, "left": 4, "right": 3, "full": 5}
    for how in JOIN_TYPES:
        for strategy in STRATEGIES:
            if strategy in ALLOWED_STRATEGIES[how]:
                assert hinted_join(left, right, "k", how, strategy).count() == expected[how]
            else:
                with pytest.raises(ValueError, match=f"{how}.*{strategy}"):
                    hinted_join(left, right, "k", how, strategy)


@pytest.mark.parametrize("keys", [["user_id"], []])
def test_hot_buckets_split_finer_with_same_matches(spark, odd_dir, keys):
    from runnel.functions.events import is_type
    from runnel.operators.patterns import match_sequence
    from runnel.tables import read_table
    ev = read_table(spark, odd_dir, "login_events").where(F.col("user_id").isNotNull())
    steps = [("first", is_type("fail")), ("second", is_type("fail"))]

    def ids(**kw):
        m = match_sequence(ev, steps, 1000, keys=keys, **kw)
        return sorted((r.first.event_id, r.second.event_id) for r in m.collect())

    coarse = ids(bucket_ms=600_000)
    assert coarse and ids() == coarse
    assert ids(bucket_ms=1000) == coarse
