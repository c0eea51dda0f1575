import random
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    item, shared, copied = text(20), text(30), text(150)
    rows = {1: text(90), 2: "too short", 3: copied, 4: copied + " end", 5: text(60) + " " + item,
            6: text(50) + shared, 7: text(50) + shared, 8: None}
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows.items()],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert set(kept[0]) == {1, 3, 4, 5, 6, 7}
    assert set(kept[1]) == {1, 3, 5, 6, 7}
    assert kept[2][6] == rows[6] and kept[2][7] == rows[7][:-len(shared)]
    assert set(kept[3]) == {1, 3, 6, 7}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {1, 3, 6, 7}


def test_repeated_rows_null_ids_and_empty_tables(spark, tmp_path):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n)) + "."
    item, same, one, other, none = text(12), text(80), text(80), text(80), text(80)
    rows = [(7, same)] * 3 + [(8, one), (8, other), (None, none), (None, text(40) + " " + item)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], schema)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
        out = stage(spark, docs, str(tmp_path))
        if i < 4:
            assert out.columns == docs.columns
            out.write.parquet(str(tmp_path / str(i)))
            docs = spark.read.parquet(str(tmp_path / str(i)))
            want = rows if i < 3 else rows[:-1]
            key = lambda r: (r[0] is None, r[0] or 0, r[1])
            assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=key) == sorted(want, key=key)
    assert out.where("piece = 0").count() == 6
