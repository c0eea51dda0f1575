import os

import numpy as np
from pyspark.sql import functions as F

from runnel.llm import quality_model as m


def test_learns_single_features_and_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)  # only the pair tells
    model = m.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    y = (x[:, 2] > 0.3).astype(float)
    assert ((m.fit(x[:3000], y[:3000]).score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert m.fit(np.empty((0, 3)), np.empty(0)).score(x[:2]).tolist() == [0.5, 0.5]


def test_held_out_accuracy(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = m.document_quality_scores(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    right = lambda label: np.mean([r.predicted == label for r in rows if r.quality == label])
    assert len(rows) > 50 and right(1) > 0.95 and right(0) > 0.8


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", None), (None, "some words", 2.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int")
    out = m.score_quality(docs, labels).collect()
    assert len(out) == 3 and all(0 <= r.score <= 1 for r in out)
    assert m.score_quality(docs.where("false"), labels).count() == 0
