import glob
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from runnel.llm import token_files as t
from runnel.llm.packing import tokenizer_file


def expected(rows):
    """Start, length and checksum of every (id, text), written in this order."""
    library, at, found = Tokenizer.from_file(tokenizer_file()), 0, []
    for key, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        found.append((key, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    return found


def test_files_give_back_every_document(spark, scratch):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices(["one ", "zwei ", "漢", "\n", "7", "<|endoftext|>"], k=rng.randrange(50))))
            for i in range(-40, 400)]
    rows[5], rows[6], rows[7] = (-35, None), (-34, ""), (-33, "very long text, " * 20_000)
    mixed = rng.sample(rows, len(rows))
    docs = spark.createDataFrame([(f, text, key, f) for f, (key, text) in enumerate(mixed)],
                                 "file int, text string, doc_id long, before int")
    t.write_token_files(docs, f"{scratch}/tokens", tokenizer_file(), stripe_bytes=1 << 16)
    tokens = t.read_token_files(spark, f"{scratch}/tokens")
    assert sorted(map(tuple, t.corpus_positions(tokens).collect())) == expected(rows)
    library = Tokenizer.from_file(tokenizer_file())
    some = {r.doc_id: r.ids for r in t.read_token_files(spark, f"{scratch}/tokens", only=[3, 77, 9999]).collect()}
    assert some == {i: [*library.encode(dict(rows)[i], add_special_tokens=False).ids, 0] for i in (3, 77)}


def test_repeated_and_missing_ids_and_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (2, "same"), (2, "same"), (2, "same")],
                                 "doc_id long, text string")
    t.write_token_files(docs, f"{scratch}/tokens", tokenizer_file())
    got = t.corpus_positions(t.read_token_files(spark, f"{scratch}/tokens")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, None, 2, 2, 2]
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(5)]
    t.write_token_files(docs.where("false"), f"{scratch}/none", tokenizer_file())
    assert t.corpus_positions(t.read_token_files(spark, f"{scratch}/none")).count() == 0


def test_files_can_be_pruned_by_document(spark, scratch):
    docs = spark.range(12_000).selectExpr("id as doc_id", "concat('word ', id) as text").coalesce(1)
    t.write_token_files(docs, f"{scratch}/tokens", tokenizer_file(), stripe_bytes=1 << 15)
    plan = t.read_token_files(spark, f"{scratch}/tokens", only=[5, 7])._jdf.queryExecution().toString()
    assert "PushedFilters: [In(doc_id, [5,7])]" in plan
    orc = spark._jvm.org.apache.orc
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    stripes, streams = 0, set()
    for path in glob.glob(f"{scratch}/tokens/part-*"):
        reader = orc.OrcFile.createReader(spark._jvm.org.apache.hadoop.fs.Path(path),
                                          orc.OrcFile.readerOptions(conf))
        rows = reader.rows()
        for stripe in reader.getStripes():
            stripes += 1
            streams |= {(s.getColumn(), s.getKind().toString()) for s in rows.readStripeFooter(stripe).getStreamsList()}
    assert stripes > 1
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
