import hashlib
import random
import re

from runnel.llm.decontamination import compile_patterns, find_benchmark_text, scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        w = words(body)
        m = min(10, len(w))
        for i in range(len(w) - m + 1) if m else ():
            for j in range(len(doc) - m + 1):
                if doc[j:j + m] == w[i:i + m]:
                    hit.update(range(j, j + m))
                    found.add(str(item))
    return len(doc), len(hit), found


def test_search_equals_brute_force():
    rng = random.Random(3)
    make = lambda n: " ".join(rng.choice(["a", "B", "é-", "c9"]) for _ in range(n))
    items = [(i, make(rng.choice([1, 2, 3, 9, 10, 11, 14]))) for i in range(40)]
    items += [(7, None), (8, "..."), (9, items[0][1])]
    searches = compile_patterns(items[12:])
    for _ in range(150):
        text = make(rng.randrange(80))
        assert scan(searches, text.encode()) == brute(text, items[12:])


def test_rows_nulls_and_empty_tables(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"x {item.upper()} y", 5), (2, None, 6), (2, "clean", 7)],
                                 "doc_id long, text string, n_words long")
    items = spark.createDataFrame([(10, item), (9, item), (3, None)], "item_id long, text string")
    got = sorted(map(tuple, find_benchmark_text(docs, items).collect()))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == [(1, 13, 11, 2, digest("10,9"), True), (2, 0, 0, 0, digest(""), False),
                   (2, 1, 0, 0, digest(""), False)]
    assert find_benchmark_text(docs, items.where("false")).where("contaminated").count() == 0
    assert find_benchmark_text(docs.where("false"), items).count() == 0
