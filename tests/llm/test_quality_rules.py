import random
import re

from pyspark.sql import functions as F

from runnel.llm import quality_rules as q

# Made-up texts: odd white space, repeats that overlap, symbols, other scripts.
TEXTS = [None, "", " \n\t ", "one two", "a b c d e a b c d e f", "x " * 30,
         "a b c d e f g h i j k a b c d e f z a b c d e f", "é ü ß 漢字 𝔘 #$|<>&%*",
         "line one\nline one\n\n\n \nline two\r\nline one", "w\x0bv\fu\x1ct"]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(hit) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup,
            len(hit), failed)


def test_measures_equal_plain_python(spark):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choice("abcd") for _ in range(rng.randrange(60)))
                     for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in q.judge_quality(df).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == plain(text), text
        assert not (r.base_failed and r.kept)


def test_order_changes_speed_only_and_extra_columns_pass(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    litter = " ".join(f"word{i}###" for i in range(40))
    df = spark.createDataFrame([(1, clean, "w"), (2, litter, "w"), (3, clean.upper(), None)],
                               "doc_id long, text string, words string")
    rules = q.default_rules()
    for order in (rules, rules[::-1]):
        out = q.judge_quality(df, rules=order)
        assert {r.doc_id: r.kept for r in out.collect()} == {1: True, 2: False, 3: False}
        assert "words" in out.columns
        assert [tuple(r) for r in q.keep_passing(df).collect()] == [(1, clean, "w")]
    assert q.judge_quality(df.where("false")).count() == 0


def test_cheap_selective_rule_comes_first(spark):
    df = spark.range(400).withColumn("text", F.lit("some words " * 50))
    slow = q.Rule("slow", F.length(F.regexp_replace(F.repeat("text", 60), "(s|o|m)+e", "")) < 0)
    good = q.Rule("good", F.col("id") % 2 == 0)
    assert [r.name for r in q.order_rules(df, [slow, good])] == ["good", "slow"]
