"""Physical plans: the strategy each job asks for, pushdown, and shuffle counts."""

import re

from runnel.plans import joins, login_patterns, login_windows, text


def plan(df) -> str:
    """The final physical plan after running the query (adaptive execution
    re-plans at run time)."""
    df.collect()
    executed = df._jdf.queryExecution().executedPlan()
    if executed.nodeName() == "AdaptiveSparkPlan":
        executed = executed.executedPlan()
    return executed.toString()


def test_tiny_broadcasts_accounts_and_keeps_logins_in_place(spark, tiny_dir):
    p = plan(joins.login_account_join_tiny(spark, tiny_dir))
    assert "BroadcastHashJoin" in p and "BuildRight" in p
    assert "hashpartitioning" not in p


def test_huge_broadcasts_the_left_account_side(spark, tiny_dir):
    p = plan(joins.login_account_join_huge(spark, tiny_dir))
    assert "BroadcastHashJoin" in p and "BuildLeft" in p


def test_shuffle_hash_builds_accounts(spark, tiny_dir):
    p = plan(joins.login_account_join_shuffle_hash(spark, tiny_dir))
    assert "ShuffledHashJoin" in p and "BuildRight" in p


def test_sort_merge(spark, tiny_dir):
    assert "SortMergeJoin" in plan(joins.login_account_join_sort_merge(spark, tiny_dir))


def test_pattern_shuffles_rows_once_with_pushdown(spark, tiny_dir):
    p = plan(login_patterns.login_fail_alerts_by_user(spark, tiny_dir))
    # The rows move once, by (user, bucket); the hot-bucket count moves partial counts.
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+, _bucket", p)) == 1
    assert "PushedFilters: [IsNotNull(user_id)]" in p


def test_dictionary_join_never_shuffles_records_by_word(spark, tiny_dir):
    p = plan(joins.word_tag_right_join(spark, tiny_dir))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    p = plan(text.word_tag_category_totals(spark, tiny_dir))
    assert "BroadcastHashJoin" in p


def test_windows_shuffle_once(spark, tiny_dir):
    for job in (login_windows.login_window_sum, login_windows.login_window_fold_last,
                login_windows.login_window_average_exact):
        assert plan(job(spark, tiny_dir)).count("Exchange") == 1
