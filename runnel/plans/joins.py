"""Joins of records with lookup tables, with and without strategy requests.

``word_records`` has one very frequent word and ``login_events`` one account
holding about a tenth of all attempts. The dictionary and account tables are
lookup tables, which Spark broadcasts while they are small, so that the large
side is never shuffled by its skewed key. Shuffled joins rely on adaptive
execution to split a hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.joins import JOIN_TYPES, STRATEGIES, broadcast_lookup, hinted_join
from runnel.tables import read_table

PAIR_COLUMNS = ["l_word", "l_count", "r_word", "r_count", "r_category"]


def _word_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    records = read_table(spark, data_dir, "word_records").select(
        F.col("word").alias("l_word"), F.col("count").alias("l_count"))
    tags = read_table(spark, data_dir, "word_tags").select(
        F.col("word").alias("r_word"), F.col("count").alias("r_count"),
        F.col("category").alias("r_category"))
    return records, tags


def _on(records: DataFrame, tags: DataFrame):
    return records["l_word"] == tags["r_word"]


def word_tag_join_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matching (record, tag) pair on the exact word; repeats multiply."""
    records, tags = _word_sides(spark, data_dir)
    return records.join(tags, _on(records, tags), "inner").select(*PAIR_COLUMNS)


def word_tag_join_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matching pair projected to the tag's word and category and the record's count."""
    return word_tag_join_pairs(spark, data_dir).select(
        F.col("r_word").alias("word"), F.col("r_category").alias("category"),
        F.col("l_count").alias("count"))


def word_tag_join_big(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose tag category is exactly ``big``; the filter runs on the
    dictionary before the join."""
    records, tags = _word_sides(spark, data_dir)
    tags = tags.where(F.col("r_category") == "big")
    return (records.join(tags, _on(records, tags), "inner")
            .select(F.col("r_word").alias("word"), F.col("l_count").alias("count")))


def word_tag_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record, with its matching tags or null tag columns."""
    records, tags = _word_sides(spark, data_dir)
    return records.join(tags, _on(records, tags), "left").select(*PAIR_COLUMNS)


def _unmatched_tags(records: DataFrame, tags: DataFrame) -> DataFrame:
    """Tags whose word no record has, with null record columns. The record
    words are reduced to distinct values (inside each task first) before
    they meet the dictionary."""
    words = records.select(F.col("l_word").alias("r_word")).distinct()
    return (tags.join(words, "r_word", "left_anti")
            .select(F.lit(None).cast("string").alias("l_word"),
                    F.lit(None).cast("int").alias("l_count"),
                    "r_word", "r_count", "r_category"))


def word_tag_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matching pair plus each tag no record matches.

    Computed as an inner join, in which the frequent word is broadcast to or
    split, and the unmatched tags; a right outer join could do neither.
    """
    records, tags = _word_sides(spark, data_dir)
    matched = records.join(tags, _on(records, tags), "inner").select(*PAIR_COLUMNS)
    return matched.unionByName(_unmatched_tags(records, tags))


def word_tag_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its tags (or nulls) plus each tag no record matches,
    as a left join and the unmatched tags."""
    records, tags = _word_sides(spark, data_dir)
    left = records.join(tags, _on(records, tags), "left").select(*PAIR_COLUMNS)
    return left.unionByName(_unmatched_tags(records, tags))


LOGIN_ACCOUNT_COLUMNS = ["event_id", "user_id", "event_ms", "event_type", "tier",
                         "country", "age"]


def _login_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    logins = read_table(spark, data_dir, "login_events").select(
        "event_id", "user_id", "event_ms", "event_type")
    accounts = read_table(spark, data_dir, "user_accounts").select(
        "user_id", "tier", "country", "age")
    return logins, accounts


def login_account_join_tiny(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins with their account, the account table declared small: it is
    copied to every task and the logins are never shuffled."""
    logins, accounts = _login_sides(spark, data_dir)
    return logins.join(broadcast_lookup(accounts), "user_id").select(*LOGIN_ACCOUNT_COLUMNS)


def login_account_join_huge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts joined with logins, the login side declared huge, so the
    account side (on the left) is the one broadcast."""
    logins, accounts = _login_sides(spark, data_dir)
    return broadcast_lookup(accounts).join(logins, "user_id").select(*LOGIN_ACCOUNT_COLUMNS)


def login_account_join_shuffle_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides shuffled by ``user_id``, the account side hashed. Adaptive
    execution splits the hot account's login partition across tasks."""
    logins, accounts = _login_sides(spark, data_dir)
    return hinted_join(logins, accounts, "user_id", "inner", "hash_right").select(
        *LOGIN_ACCOUNT_COLUMNS)


def login_account_join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides shuffled and sorted by ``user_id``, then merged."""
    logins, accounts = _login_sides(spark, data_dir)
    return hinted_join(logins, accounts, "user_id", "inner", "sort_merge").select(
        *LOGIN_ACCOUNT_COLUMNS)


def login_account_join_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same join with the strategy left to the optimizer."""
    logins, accounts = _login_sides(spark, data_dir)
    return logins.join(accounts, "user_id").select(*LOGIN_ACCOUNT_COLUMNS)


def outer_join_hint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (join type, strategy) request: whether it is allowed and, if so,
    the row count of that join of logins with accounts on ``user_id``.

    Both sides are first reduced to a count per account, so whatever side a
    request broadcasts or hashes has one row per account, and a joined row
    stands for the product of its counts. A refused request raises inside
    ``hinted_join`` and is reported with a null count.
    """
    logins, accounts = (side.groupBy("user_id").agg(F.count("*").alias(n))
                        for side, n in zip(_login_sides(spark, data_dir), ("logins", "accounts")))
    pairs = F.coalesce("logins", F.lit(1)) * F.coalesce("accounts", F.lit(1))
    parts = []
    for how in JOIN_TYPES:
        for strategy in STRATEGIES:
            try:
                joined = hinted_join(logins, accounts, "user_id", how, strategy)
            except ValueError:
                rows = F.lit(None).cast("long")
                part = spark.range(1).select(rows.alias("rows"))
                allowed = False
            else:
                part = joined.agg(F.coalesce(F.sum(pairs), F.lit(0)).alias("rows"))
                allowed = True
            parts.append(part.select(F.lit(how).alias("join_type"),
                                     F.lit(strategy).alias("strategy"),
                                     F.lit(allowed).alias("allowed"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of the same results over the tables as views.
_WORD_SIDES = """
WITH l AS (SELECT word AS l_word, count AS l_count FROM word_records),
r AS (SELECT word AS r_word, count AS r_count, category AS r_category FROM word_tags)
"""
WORD_TAG_INNER_SQL = _WORD_SIDES + "SELECT * FROM l JOIN r ON l_word = r_word"
WORD_TAG_PROJECT_SQL = _WORD_SIDES + (
    "SELECT r_word AS word, r_category AS category, l_count AS count FROM l JOIN r ON l_word = r_word")
WORD_TAG_BIG_SQL = _WORD_SIDES + (
    "SELECT r_word AS word, l_count AS count FROM l JOIN r ON l_word = r_word WHERE r_category = 'big'")
WORD_TAG_LEFT_SQL = _WORD_SIDES + "SELECT * FROM l LEFT JOIN r ON l_word = r_word"
WORD_TAG_RIGHT_SQL = _WORD_SIDES + "SELECT * FROM l RIGHT JOIN r ON l_word = r_word"
WORD_TAG_FULL_SQL = _WORD_SIDES + "SELECT * FROM l FULL JOIN r ON l_word = r_word"

LOGIN_ACCOUNT_INNER_SQL = """
SELECT e.event_id, e.user_id, e.event_ms, e.event_type, a.tier, a.country, a.age
FROM login_events e JOIN user_accounts a ON e.user_id = a.user_id
"""

OUTER_JOIN_HINT_CHECK_SQL = """
WITH counts AS (
  SELECT 'inner' AS join_type, (SELECT count(*) FROM login_events e JOIN user_accounts a
                                ON e.user_id = a.user_id) AS n
  UNION ALL SELECT 'left', (SELECT count(*) FROM login_events e LEFT JOIN user_accounts a
                            ON e.user_id = a.user_id)
  UNION ALL SELECT 'right', (SELECT count(*) FROM login_events e RIGHT JOIN user_accounts a
                             ON e.user_id = a.user_id)
  UNION ALL SELECT 'full', (SELECT count(*) FROM login_events e FULL JOIN user_accounts a
                            ON e.user_id = a.user_id)),
strategies(strategy) AS (VALUES ('broadcast_left'), ('broadcast_right'), ('hash_left'),
                                ('hash_right'), ('sort_merge')),
allowed(join_type, strategy) AS (VALUES
  ('inner', 'broadcast_left'), ('inner', 'broadcast_right'), ('inner', 'hash_left'),
  ('inner', 'hash_right'), ('inner', 'sort_merge'),
  ('left', 'broadcast_right'), ('left', 'hash_right'), ('left', 'sort_merge'),
  ('right', 'broadcast_left'), ('right', 'hash_left'), ('right', 'sort_merge'),
  ('full', 'sort_merge'))
SELECT c.join_type, s.strategy, a.strategy IS NOT NULL AS allowed,
       CASE WHEN a.strategy IS NOT NULL THEN c.n END AS rows
FROM counts c CROSS JOIN strategies s
LEFT JOIN allowed a ON a.join_type = c.join_type AND a.strategy = s.strategy
"""
