import random

import numpy as np

from runnel.llm import near_duplicates as d
from runnel.llm.word_hashes import WordHasher, shingles


def plain_similarity(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    common = table[-1][-1]
    return common / (len(a) + len(b) - common)


def test_banded_alignment_equals_full_table_above_the_threshold():
    rng = random.Random(9)
    for _ in range(400):
        a = [rng.randrange(rng.choice([3, 50])) for _ in range(rng.randint(1, 60))]
        b = a[:]
        for _ in range(rng.randrange(6)):
            b[rng.randrange(len(b))] = rng.randrange(50)
            b.insert(rng.randrange(len(b)), 7)
        want = plain_similarity(a, b)
        got = d.aligned_similarity(np.array(a, np.uint32), np.array(b, np.uint32))
        assert (got >= 0.8) == (want >= 0.8) and (want < 0.8 or abs(got - want) < 1e-9)


def test_hashes_follow_words_not_place():
    a, b, c = WordHasher()([b"One, two three", b"", b"x two ONE three"])
    assert len(b) == 0 and a[0] == c[2] and a[1] == c[1] and a[2] == c[3] and len(set(c)) == 4
    assert len(shingles(a, 5)) == 1 and len(shingles(c, 3)) == 2


def test_classes(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    base = [word() for _ in range(200)]
    passage = [word() for _ in range(30)]

    def edited(words, n):
        out = words[:]
        for _ in range(n):
            out[rng.randrange(len(out))] = word()
        return " ".join(out)

    rows = [(i, edited(base, 1), 0) for i in range(40)]          # near copies
    rows += [(40, " ".join(base).upper() + "!", 0), (41, " ".join(base), 0)]
    rows += [(50 + i, " ".join(passage + [word() for _ in range(12)]), 0) for i in range(60)]
    rows += [(200, None, 0), (201, "", 0), (202, "short text", 0), (203, "Short: text", 0),
             (None, "short text", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    got = {r.doc_id: r.class_id for r in d.near_duplicate_classes(df).collect()}
    assert len(got) == len(rows)
    assert {got[i] for i in range(42)} == {0}
    assert all(got[50 + i] == 50 + i for i in range(60))
    assert (got[200], got[201], got[202], got[203], got[None]) == (200, 201, 202, 202, None)
    assert d.near_duplicate_classes(df.where("false")).count() == 0


def test_copies_among_many_texts_with_one_long_passage(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    passage = [word() for _ in range(150)]
    rows = []
    for pair in range(200):
        words = passage + [word() for _ in range(36)]
        rows.append((pair, " ".join(words)))
        for i in (155, 165, 175):
            words[i] = word()
        rows.append((1000 + pair, " ".join(words)))
    got = d.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in got if r.class_id != r.doc_id % 1000] == []


def test_no_pair_is_lost_where_most_of_the_rare_words_differ(spark):
    """Pairs just above the threshold, among many texts that are just below it."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    passage = [word() for _ in range(150)]
    rows = []
    for pair in range(300):
        words = passage + [word() for _ in range(36)]
        rows.append((pair, " ".join(words)))
        for i in (155, 162, 169, 176):
            words[i] = word()
        rows.append((1000 + pair, " ".join(words)))
    got = d.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in got if r.class_id != r.doc_id % 1000 or r.n_links != 1] == []


def test_similar_texts_share_one_of_their_rarest_runs():
    rng = random.Random(4)
    counts = np.array([rng.randrange(5) for _ in range(1 << d.COUNTERS)])
    similar = 0
    for _ in range(2000):
        a = [rng.randrange(1 << 32) for _ in range(rng.randint(1, 60))]
        a += rng.choices(a, k=3)
        b = a[:]
        for _ in range(rng.randrange(8)):
            b[rng.randrange(len(b))] = rng.randrange(1 << 32)
        a, b = np.array(a, np.uint32), np.array(b, np.uint32)
        if d.aligned_similarity(a, b) >= 0.8:
            similar += 1
            assert set(d.rarest_runs(a, counts).tolist()) & set(d.rarest_runs(b, counts).tolist())
    assert similar > 500


def test_copies_of_copies_share_a_class(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    rows = []
    for family in range(150):
        words = [word() for _ in range(200)]
        for copy in range(3):       # the third is like the second, but not like the first
            rows.append((family * 3 + copy, " ".join(words)))
            for i in range(4):
                words[copy * 80 + i * 10 + 5] = word()
    got = {r.doc_id: r for r in d.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(r.class_id == i // 3 * 3 for i, r in got.items())
    assert all(got[i].n_links == (2 if i % 3 == 1 else 1) for i in got)
