"""Each batch job against a DuckDB statement of the same result, over the
smallest tables and over the copy with nulls, repeats and repeated keys."""

import pytest

from conftest import duck
from multiset import diff, same_rows
from runnel.plans import (broker, joins, login_lateness, login_patterns, login_reports,
                          login_tables, login_windows, loops, partitions, text, words)

CASES = [
    (login_patterns.login_fail_alerts_by_user, login_patterns.FAIL_ALERTS_BY_USER_SQL),
    (login_patterns.login_fail_alerts_global, login_patterns.FAIL_ALERTS_GLOBAL_SQL),
    (login_patterns.login_fail_then_success, login_patterns.FAIL_FAIL_SUCCESS_SQL),
    (login_patterns.login_fail_alerts_enriched, login_patterns.FAIL_ALERTS_ENRICHED_SQL),
    (login_tables.login_events_dedup, login_tables.EVENTS_DEDUP_SQL),
    (login_tables.login_events_clean, login_tables.EVENTS_CLEAN_SQL),
    (login_tables.login_daily_user_summary, login_tables.DAILY_USER_SUMMARY_SQL),
    (login_tables.ip_fail_bursts, login_tables.IP_FAIL_BURSTS_SQL),
    (login_windows.login_window_sum, login_windows.WINDOW_SUM_FIRST_ARRIVAL_SQL),
    (login_windows.login_window_reduce, login_windows.WINDOW_REDUCE_FIRST_ARRIVAL_SQL),
    (login_windows.login_window_fold_last, login_windows.WINDOW_FOLD_LAST_ARRIVAL_SQL),
    (login_windows.login_window_average_trunc, login_windows.WINDOW_TRUNCATING_AVERAGE_SQL),
    (login_windows.login_window_average_exact, login_windows.WINDOW_EXACT_AVERAGE_SQL),
    (login_windows.login_window_count_with_end, login_windows.WINDOW_TOTAL_WITH_END_SQL),
    (login_windows.login_window_average_two_phase, login_windows.WINDOW_EXACT_AVERAGE_SQL),
    (login_lateness.login_late_rows, login_lateness.LATE_ROWS_SQL),
    (login_lateness.login_late_rows_ascending, login_lateness.LATE_ROWS_ASCENDING_SQL),
    (login_lateness.login_window_lateness_final, login_lateness.LATENESS_FINAL_SQL),
    (login_reports.login_sessions, login_reports.SESSIONS_SQL),
    (login_reports.login_security_report, login_reports.SECURITY_REPORT_SQL),
    (login_reports.login_watermark_delays, login_reports.WATERMARK_DELAYS_SQL),
    (words.word_count_sums, words.WORD_COUNT_SUMS_SQL),
    (words.word_small_totals_renamed, words.WORD_SMALL_TOTALS_RENAMED_SQL),
    (words.word_records_distinct, words.WORD_RECORDS_DISTINCT_SQL),
    (words.word_records_drop_adjacent, words.WORD_COUNT_PAIRS_SQL),
    (joins.word_tag_join_pairs, joins.WORD_TAG_INNER_SQL),
    (joins.word_tag_join_project, joins.WORD_TAG_PROJECT_SQL),
    (joins.word_tag_join_big, joins.WORD_TAG_BIG_SQL),
    (joins.word_tag_left_join, joins.WORD_TAG_LEFT_SQL),
    (joins.word_tag_right_join, joins.WORD_TAG_RIGHT_SQL),
    (joins.word_tag_full_join, joins.WORD_TAG_FULL_SQL),
    (joins.login_account_join_tiny, joins.LOGIN_ACCOUNT_INNER_SQL),
    (joins.login_account_join_huge, joins.LOGIN_ACCOUNT_INNER_SQL),
    (joins.login_account_join_shuffle_hash, joins.LOGIN_ACCOUNT_INNER_SQL),
    (joins.login_account_join_sort_merge, joins.LOGIN_ACCOUNT_INNER_SQL),
    (joins.login_account_join_auto, joins.LOGIN_ACCOUNT_INNER_SQL),
    (joins.outer_join_hint_check, joins.OUTER_JOIN_HINT_CHECK_SQL),
    (partitions.login_partition_by_user, partitions.PARTITION_BY_USER_SQL),
    (loops.loop_fixed_rounds, loops.FIXED_ROUNDS_SQL),
    (loops.loop_until_none_equal_one, loops.UNTIL_NONE_EQUAL_ONE_SQL),
    (broker.broker_offsets_snapshot, broker.OFFSETS_SNAPSHOT_SQL),
    (text.text_tokens, text.TEXT_TOKENS_SQL),
    (text.word_tag_category_totals, text.CATEGORY_TOTALS_SQL),
    (text.text_file_keywords, text.FILE_KEYWORDS_SQL),
]


@pytest.mark.parametrize("which", ["tiny", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, tiny_dir, odd_dir, which, job, sql):
    data_dir = tiny_dir if which == "tiny" else odd_dir
    got = job(spark, data_dir).collect()
    expected = duck(data_dir).execute(sql).fetchall()
    assert same_rows(got, expected), diff(got, expected)
