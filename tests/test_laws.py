"""Jobs whose result is open in part (which row represents a group, how rows
fall into partitions) checked by the laws they must keep, on the odd tables."""

import math
from collections import Counter, defaultdict


from runnel.plans import feed, partitions, words
from runnel.tables import read_table


def test_time_range_partitions_are_contiguous(spark, odd_dir):
    rows = sorted(partitions.login_partition_by_time_range(spark, odd_dir, 6).collect())
    assert sum(r.rows for r in rows) == read_table(spark, odd_dir, "login_events").count()
    assert all(a.max_ms < b.min_ms for a, b in zip(rows, rows[1:]))


def test_sort_within_partitions_order_and_multiset(spark, odd_dir):
    out = partitions.login_sort_within_partitions(spark, odd_dir).collect()
    src = read_table(spark, odd_dir, "login_events").select("event_id", "user_id", "event_ms")
    assert Counter((r.event_id, r.user_id, r.event_ms) for r in out) == Counter(
        tuple(r) for r in src.collect())
    by_part = defaultdict(list)
    for r in out:
        by_part[r.partition_index].append(r)
    for rows in by_part.values():
        rows.sort(key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(len(rows)))
        keys = [((r.user_id is not None, r.user_id or ""), -r.event_ms) for r in rows]
        assert keys == sorted(keys)


def test_rebalance_is_even(spark, odd_dir):
    out = partitions.login_rebalance(spark, odd_dir, 7).collect()
    n_input = read_table(spark, odd_dir, "login_events").rdd.getNumPartitions()
    sizes = [r.rows for r in out]
    assert sorted(r.partition_index for r in out) == list(range(7))
    assert sum(sizes) == read_table(spark, odd_dir, "login_events").count()
    assert max(sizes) - min(sizes) <= n_input


def test_hash_partitions_hold_each_user_once(spark, odd_dir):
    out = partitions.login_partition_by_user(spark, odd_dir, 5).collect()
    assert {r.partitions for r in out} == {1}


def test_representative_rows_are_real(spark, odd_dir):
    src = read_table(spark, odd_dir, "word_records").select(*words.RECORD_COLUMNS)
    real = Counter(repr(tuple(r)) for r in src.collect())
    for job, key in ((words.word_first_per_key, lambda r: r.word),
                     (words.word_pair_distinct, lambda r: (r.word, r["count"]))):
        out = job(spark, odd_dir).collect()
        assert len({key(r) for r in out}) == len(out)
        assert all(repr(tuple(r)) in real for r in out)
    assert len(words.word_first_per_key(spark, odd_dir).collect()) == \
        src.select("word").distinct().count()


def test_min_bucket_row(spark, odd_dir):
    (row,) = words.bucket_sum_min_row(spark, odd_dir).collect()
    sums = {(r.word, r.bucket): r.total
            for r in words.bucket_sums(read_table(spark, odd_dir, "word_records")).collect()}
    assert sums[(row.word, row.bucket)] == row.total
    assert row.bucket == min(b for _, b in sums)


def render(entries):
    if not entries:
        return ""
    kept = [(i, e["key"], e["value"]) for i, e in enumerate(entries) if e["value"] is not None]
    kept.sort(key=lambda x: (-x[2], x[0]))
    out = []
    for _, k, v in kept:
        text = f"{k}{v!r}" if math.isfinite(v) else f"{k}{v}"
        if text not in out:
            out.append(text)
    return ",".join(out)


def test_entry_ranking_matches_plain_python(spark, odd_dir):
    src = read_table(spark, odd_dir, "word_records").collect()
    out = words.entry_ranking(spark, odd_dir).collect()
    assert Counter(r.ranked for r in out) == Counter(render(r.entries) for r in src)


def test_feed_window_sum_from_parsed_lines(spark, odd_dir):
    parsed = feed.valid_feed(feed.parse_feed(read_table(spark, odd_dir, "feed_lines"))).collect()
    want = {}
    for r in parsed:
        end = r.atime_ms - r.atime_ms % 3000 + 3000
        first, total, lines = want.get((r.key, end), ((math.inf, None), 0, 0))
        want[(r.key, end)] = (min(first, (r.line_id, r.atime_ms)), total + r.cnt, lines + 1)
    got = {(r.key, r.window_end): (r.first_ms, r.total, r.lines)
           for r in feed.feed_window_sum(spark, odd_dir).collect()}
    assert got == {k: (v[0][1], v[1], v[2]) for k, v in want.items()}
