import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from runnel.llm import conversations as c

SOUND = re.compile(r"(s?(ua)+)?\Z")
INSERTS = ["", "u", "a", "ua", "au"]
SCHEMA = "text string, turn long, conv_id long, role string, copy int, extra string"


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        said = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen
                      else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(rows):
    """Try every way to edit a short conversation."""
    best = None
    ways = []
    for (_, role, text), fault in zip(rows, faults_of(rows)):
        way = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            left = 5 * (fault == "truncated")
            way += [(left, "K", [(role, text)])] + [(1 + left, "R", [(r, text)]) for r in ("user", "assistant")]
        ways.append(way)
    for picks in itertools.product(*ways):
        for gaps in itertools.product(INSERTS, repeat=len(rows) + 1):
            cost, audit, turns = 0, "", []
            for gap, pick in itertools.zip_longest(gaps, picks, fillvalue=(0, "", [])):
                turns += [({"u": "user", "a": "assistant"}[r], "") for r in gap] + pick[2]
                cost += 5 * len(gap) + pick[0]
                audit += "I" * len(gap) + pick[1]
            if (best is None or (cost, audit) < best[:2]) and SOUND.match("".join(r[:1] or "-" for r, _ in turns)):
                best = cost, audit, "\n".join(f"{r}:{t}" for r, t in turns)
    return best


def conversations(rng, number, longest):
    """Made up for the test."""
    texts = ["Hi.", "Why?", "because", "", " \n", "No!\t", "Ünd", "A  "]
    for i in range(number):
        yield i, sorted(((rng.choice([None, *range(5)]), rng.choice(["system", "user", "assistant", "tool", "", "User"]),
                          rng.choice(texts)) for _ in range(rng.randrange(1, longest))),
                        key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))


@pytest.mark.parametrize("batch", ["10000", "2"])
def test_repairs_equal_trying_everything(spark, batch):
    rng = random.Random(11)
    made = dict(conversations(rng, 60, 4))
    rows = [(text, turn, i, role, 1, "x") for i, turns in made.items() for turn, role, text in turns]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        plan = c.plan_repairs(spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA))
        got = {r.conversation: r for r in c.summarize_repairs(plan).collect()}
        after = defaultdict(list)
        for r in c.repaired_turns(plan).collect():
            after[r.conversation].append(r)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got.keys() == made.keys()
    for i, turns in made.items():
        cost, audit, repaired = cheapest(turns)
        faults, initials = faults_of(turns), [r[:1] for _, r, _ in turns]
        numbers = [t for t, _, _ in turns if t is not None]
        assert (got[i].cost, got[i].audit) == (cost, audit), turns
        assert got[i].repaired_sha256 == hashlib.sha256(repaired.encode()).hexdigest()
        assert (got[i].blank, got[i].duplicate, got[i].truncated) == tuple(
            faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert got[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got[i].gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert sorted(f"{r.role}:{r.text}" for r in after[i]) == sorted(repaired.split("\n") if repaired else [])


def test_one_very_long_conversation_and_null_ids(spark):
    rows = [(f"Text {i}.", i, 7, ("user", "assistant")[i % 2], 0, None) for i in range(30_000)]
    rows += [("Who?", 1, None, "user", 0, None), (None, None, None, None, 0, None), ("Long. " * 100_000, 2, None, "assistant", 0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.conversation: r for r in c.summarize_repairs(c.plan_repairs(df)).collect()}
    assert (got[7].cost, got[7].audit) == (0, "K" * 30_000)
    assert (got[None].blank, got[None].audit) == (1, "DKK")
    assert c.summarize_repairs(c.plan_repairs(df.where("false"))).count() == 0
