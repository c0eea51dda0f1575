"""Word tokens of the log text held in ``file_lines`` and their dictionary categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.functions.text import word_tokens
from runnel.tables import read_table

LOG_PREFIX = "logs/"
KEYWORDS = 10


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "file_lines")
            .where(F.col("path").startswith(LOG_PREFIX)))


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence of each log line, with its 0-based position."""
    return (log_lines(spark, data_dir)
            .select("path", "line_no", F.posexplode(word_tokens("line")).alias("position", "token")))


def token_counts(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Occurrences per distinct token; each task counts its own lines first,
    so a very frequent word reaches the shuffle as one row per task."""
    return (lines.select(F.explode(word_tokens(text_col)).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("n")))


def word_tag_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences in the log text per dictionary category (lower-cased),
    matching tokens to tags by the tag word trimmed and upper-cased; a word
    tagged twice counts for both tags."""
    counts = token_counts(log_lines(spark, data_dir))
    tags = (read_table(spark, data_dir, "word_tags")
            .select(F.upper(F.trim("word")).alias("token"),
                    F.lower("category").alias("category")))
    return (counts.join(tags, "token")
            .groupBy("category")
            .agg(F.sum("n").cast("long").alias("occurrences"),
                 F.count_distinct("token").alias("words")))


def text_file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that mark each log file: frequent in it, found in few other
    files. A word scores its occurrences times the logarithm of how many times
    rarer it is than files are.

    Only one row per file and word is ranked; Spark keeps ten per file and task
    before it brings a file's words together."""
    lines = log_lines(spark, data_dir)
    per_file = (lines.select("path", F.explode(word_tokens("line")).alias("word"))
                .groupBy("path", "word").agg(F.count(F.lit(1)).alias("count")))
    spread = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = lines.agg(F.count_distinct("path").alias("all_files"))
    scored = per_file.join(spread, "word").join(F.broadcast(all_files)).withColumn(
        "score", F.round(F.col("count") * F.log(F.col("all_files") / F.col("files")), 6))
    best_first = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= KEYWORDS)
            .select("path", "rank", "word", "count", "files", "score"))


# DuckDB statements of the same results; DuckDB's upper() keeps ß, so it is
# spelled out first.
_TOKENS = """
WITH l AS (SELECT path, line_no,
                  list_filter(regexp_split_to_array(upper(replace(line, 'ß', 'SS')),
                                                    '[^A-Za-z0-9_]+'), lambda x: x <> '') AS arr
           FROM file_lines WHERE starts_with(path, 'logs/')),
t AS (SELECT path, line_no, unnest(arr) AS token, unnest(range(len(arr))) AS position FROM l)
"""

TEXT_TOKENS_SQL = _TOKENS + "SELECT path, line_no, CAST(position AS INTEGER) AS position, token FROM t"

CATEGORY_TOTALS_SQL = _TOKENS + """
SELECT lower(g.category) AS category, count(*) AS occurrences, count(DISTINCT t.token) AS words
FROM t JOIN word_tags g ON t.token = upper(replace(trim(g.word), 'ß', 'SS'))
GROUP BY lower(g.category)
"""

FILE_KEYWORDS_SQL = _TOKENS + """,
c AS (SELECT path, token AS word, count(*) AS count FROM t GROUP BY path, token),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM c),
r AS (SELECT *, round(count * ln((SELECT count(DISTINCT path) FROM l) / files), 6) AS score FROM s)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, count, files, score
FROM r QUALIFY row_number() OVER (PARTITION BY path ORDER BY score DESC, word) <= 10
"""
