"""Quality rules over document texts as a short-circuit cascade.

A rule is a rejection condition with the expressions it needs. The cascade
measures each rule on the first rows of the table (time over a scan that only
reads the text, and which rows it rejects), orders the rules by rejected rows
per second, and evaluates them as nested conditions: a document that one rule
rejects never reaches the costlier rules behind it. The order changes the
speed only; a document is kept if no rule rejects it, whatever the order.

Everything is built-in Spark SQL, so the main path runs in the JVM.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.columns import free_name
from runnel.tables import read_table

OTHER_SPACES = "\t\n\x0b\f\r"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
SAMPLE_ROWS = 500


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true or null-free false for every row."""
    name: str
    rejects: Column


def words_of(text: Column) -> Column:
    """Words between ASCII white space, as an array (empty for no words).

    Plain replacements and a one-character split take a third less time than a
    split by a character class."""
    for space in OTHER_SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_of(text: Column, pattern: str) -> Column:
    """Number of code points of ``text`` in matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_CHARACTER))
    return F.size(lines) - F.size(F.array_distinct(lines))


def window_hashes(words: Column) -> Column:
    """One 64-bit hash per run of ``WINDOW`` consecutive words."""
    last = F.size(words) - WINDOW
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))).otherwise(
            F.array().cast("array<bigint>"))


def repeated_only(hashes: Column) -> Column:
    """Windows in hash order as (hash, start), or an empty array if no two are
    equal, which a hash set tells without sorting. Windows are told apart by
    their 64-bit hash within one text."""
    windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes),
                  F.array().cast("array<struct<h:bigint,i:int>>")).otherwise(windows)


def repeated_words(windows: Column) -> Column:
    """Words covered by the windows that equal a neighbour in hash order: each
    adds the words that it covers beyond the one that starts before it."""
    def same(h: Column, i: Column) -> Column:
        return F.coalesce(F.get(windows, i)["h"] == h, F.lit(False))

    repeated = F.filter(windows, lambda w, i: same(w["h"], i - 1) | same(w["h"], i + 1))
    starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct(
            (acc["words"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("words"),
            i.alias("last")),
        lambda acc: acc["words"])


def with_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (all long) of the whole text; a null text has no words.
    Columns of those names are replaced."""
    words, hashes = free_name(df, "words"), free_name(df, "window_hashes")
    windows = free_name(df, "windows")
    body = F.coalesce(F.col(text), F.lit(""))
    return (df
            .withColumn(words, words_of(body))
            .withColumn(hashes, window_hashes(F.col(words)))
            .withColumn(windows, repeated_only(F.col(hashes)))
            .withColumns({
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length(F.array_join(words, "")).cast("long"),
                "n_symbols": count_of(body, SYMBOLS).cast("long"),
                "n_dup_lines": duplicate_lines(body).cast("long"),
                "n_repeat_words": repeated_words(F.col(windows)).cast("long")})
            .drop(words, hashes, windows))


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def default_rules(text: str = "text") -> list[Rule]:
    """Junk that the base measures let through: symbol litter and tables,
    shouting, exclamation litter and mostly repeated lines. They read the columns of ``with_measures`` and the text."""
    body = F.coalesce(F.col(text), F.lit(""))
    upper = count_of(body, r"\p{Lu}+")
    return [
        Rule("symbols", 10 * F.col("n_symbols") > 3 * F.col("n_words")),
        Rule("repeated_lines", 10 * F.col("n_dup_lines") > 3 * F.size(F.split(body, "\n"))),
        Rule("exclamations", 10 * (F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit("")))) > 3 * F.col("n_words")),
        Rule("upper_case", 2 * upper > F.col("word_chars")),
    ]


def order_rules(df: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejected rows per second on the first ``sample_rows`` rows.

    ``take`` stops reading once it has that many rows and returns one number
    per row. The next rule is always the one that rejects most of the rows
    still left per second of its own cost.
    """
    def timed(column: Column) -> tuple[float, list]:
        start = time.perf_counter()
        rows = df.select(column.alias("r")).take(sample_rows)
        return time.perf_counter() - start, [r[0] for r in rows]

    timed(F.lit(0))
    floor = timed(F.lit(0))[0]
    cost, rejected = {}, {}
    for rule in rules:
        seconds, flags = timed(rule.rejects)
        cost[rule.name] = max(seconds - floor, 1e-3)
        rejected[rule.name] = {i for i, flag in enumerate(flags) if flag}
    ordered, left, gone = [], list(rules), set()
    while left:
        best = max(left, key=lambda r: (len(rejected[r.name] - gone) / cost[r.name],
                                        -cost[r.name]))
        gone |= rejected[best.name]
        left.remove(best)
        ordered.append(best)
    return ordered


def passes(rules: list[Rule]) -> Column:
    """True if no rule rejects the row; a rule runs only on rows that all
    rules before it let through."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.rejects, F.lit(False)), F.lit(False)).otherwise(verdict)
    return verdict


def judge_quality(df: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``df`` with its measures, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails. Rows are judged one by one:
    repeated rows each get the same verdict, an empty table stays empty, and
    extra columns pass through unless they bear the name of a result.
    """
    measured = with_measures(df, text).withColumn("base_failed", base_failed())
    ordered = order_rules(measured, rules if rules is not None else default_rules(text))
    return measured.withColumn("kept", F.when(F.col("base_failed"), F.lit(False))
                               .otherwise(passes(ordered)))


def keep_passing(df: DataFrame, text: str = "text") -> DataFrame:
    """The rows that ``judge_quality`` keeps, with the columns of ``df``.

    Each kept row comes out of an array of one row. A plain filter would be
    pushed below the measures, with their expressions copied into it again for
    every place that reads them."""
    judged = judge_quality(df.select(F.struct("*").alias("row"), F.col(text).alias("text")))
    return judged.select(F.inline(F.when(F.col("kept"), F.array("row"))))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols",
                                      "n_dup_lines", "n_repeat_words", "base_failed", "kept")
