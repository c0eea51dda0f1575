import hashlib
import random

import numpy as np

from runnel.llm import repeats as r


def test_equal_strings():
    rng = random.Random(2)
    for n, letters, length in [(300, 2, 8), (500, 2, 11), (900, 1, 50), (2000, 3, 20), (60, 9, 50)]:
        text = bytes(rng.randrange(letters) for _ in range(n))
        text += text[:n // 2]
        groups = r.equal_strings(np.frombuffer(text, np.uint8), length)
        strings = [(text + text)[i:i + length] for i in range(len(text))]
        assert len(set(zip(groups.tolist(), strings))) == len(set(groups.tolist())) == len(set(strings))


def brute(rows):
    first = {}
    for i, t in rows:
        for s in range(len(t) - 49):
            first[t[s:s + 50]] = min(i, first.get(t[s:s + 50], i))
    for i, t in rows:
        hit = {p for s in range(len(t) - 49) if first[t[s:s + 50]] < i for p in range(s, s + 50)}
        kept = bytes(t[p] for p in range(len(t)) if p not in hit)
        yield i, len(t), len(hit), sum(p - 1 not in hit for p in hit), hashlib.sha256(kept).hexdigest()


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    base = "".join(rng.choices("abcdé ", k=1500))
    texts = [base, None, "", "x" * 300, "x" * 120, "ab" * 90, base[700:749], base[700:750]]
    for _ in range(60):
        t = ""
        for _ in range(rng.randrange(5)):
            a = rng.randrange(1400)
            t += base[a:a + rng.choice([30, 49, 50, 51, 90, 400])] + "".join(
                rng.choices("pqr", k=rng.randrange(4)))
        texts.append(t)
    rng.shuffle(texts)
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)],
                               "doc_id long, text string, digest int").repartition(3)
    want = sorted(brute([(i, (t or "").encode()) for i, t in enumerate(texts)]))
    got = r.remove_repeats(df).drop("kept_text")
    assert sorted(map(tuple, got.collect())) == want
    assert r.remove_repeats(df.where("false")).count() == 0
