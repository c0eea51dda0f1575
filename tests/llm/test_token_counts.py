import random

from pyspark.sql import functions as F

from runnel.llm.packing import tokenizer_file
from runnel.llm.token_counts import CountTree, count_tokens, leaves_of, recount_tokens
from runnel.llm.tokens import BatchTokenizer, read_vocabulary


def test_edits_equal_counting_anew(monkeypatch):
    monkeypatch.setattr("runnel.llm.token_counts.LEAF_CHARS", 12)
    rng = random.Random(6)
    tokenizer = BatchTokenizer(read_vocabulary(tokenizer_file()))
    count = lambda s: len(tokenizer.encode_text(s))
    make = lambda n: "".join(rng.choices(["ab", " ", " the", "\n", "'s", "9", ".", "<|endoftext|>", " Über", "  "], k=n))
    for _ in range(300):
        text = make(rng.randrange(60))
        parts = leaves_of(text)
        assert "".join(parts) == text
        tree = CountTree([len(p) for p in parts], [count(p) for p in parts])
        for _ in range(8):
            start = rng.randint(0, len(text))
            end = rng.randint(start, min(len(text), start + rng.choice([0, 3, 40])))
            new = make(rng.randrange(4))
            want = text[:start] + new + text[end:]
            text, _ = tree.edit(text, start, end, new, count)
            assert text == want and tree.nodes[1] == (len(text), count(text))


def test_documents(spark):
    long = "some words here " * 400
    df = spark.createDataFrame([(1, long), (2, None), (3, "")], "doc_id long, text string")
    edits = "array<struct<start:int,end:int,new:string>>"
    counted = count_tokens(df, tokenizer_file()).join(df, "doc_id").withColumn(
        "edits", F.when(F.col("doc_id") != 3, F.expr(
            f"cast(array(struct(5, 10, 'new text'), struct(999999, 999999, ' end')) as {edits})")))
    encode = BatchTokenizer(read_vocabulary(tokenizer_file())).encode_text
    got = {r.doc_id: r for r in recount_tokens(counted, tokenizer_file()).collect()}
    assert got[1].n_tokens_before == len(encode(long))
    assert got[1].n_tokens == len(encode(long[:5] + "new text" + long[10:] + " end"))
    assert got[1].n_encoded < len(long) / 2
    assert (got[2].n_tokens_before, got[2].n_tokens) == (0, len(encode("new text end")))
    assert (got[3].n_tokens, got[3].n_encoded) == (0, 0)
    assert count_tokens(df.where("false"), tokenizer_file()).count() == 0
