"""Document quality by a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature over its bins, and one per
chosen pair of features over a grid of coarser bins. Boosting visits features
in a cycle; each visit fits a shallow tree to the gradient and adds a small
step of its leaf values to that feature's table. Scoring a document adds one
table entry per feature and pair, for whole batches at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.batches import map_texts
from runnel.session import scratch_path
from runnel.tables import read_table

FEATURES = ["log_words", "word_length", "distinct_words", "top_word", "symbols", "exclamations",
            "upper_case", "digits", "line_words", "repeated_lines", "long_words", "sentence_ends"]
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
TRAINING_ROWS = 50_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, STEP, LEAF_ROWS = 150, 60, 0.1, 8
THRESHOLD = 0.3


def text_features(text: bytes) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one whole text; zeros for no words."""
    words = text.split()
    n = len(words)
    if not n:
        return (0.0,) * len(FEATURES)
    size = len(text)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = text.split(b"\n")
    without = lambda drop: size - len(text.translate(None, drop))
    return (float(np.log1p(n)), size / n, len(counts) / n ** 0.8, max(counts.values()) / n,
            without(SYMBOLS) / n, without(b"!") / n, without(UPPER) / size, without(DIGITS) / size,
            float(np.log1p(n / len(lines))), 1 - len(set(lines)) / len(lines),
            sum(len(w) > 20 for w in counts) / len(counts), without(b".?") / n)


def with_features(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and one double per feature of every row."""
    return map_texts(docs, key, text,
                     lambda: lambda texts: np.array([text_features(t) for t in texts]).T,
                     ", ".join(f"{name} double" for name in FEATURES))


@dataclass
class AdditiveModel:
    """``edges[i]`` cuts feature i into bins, ``tables[i]`` has a score per bin;
    ``pairs`` holds (i, j, table) over the coarser ``pair_edges``."""
    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of feature values."""
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[i], x[:, i], side="right")]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.pair_edges[i], x[:, i], side="right"),
                           np.searchsorted(self.pair_edges[j], x[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int = 2
                 ) -> np.ndarray:
    """Leaf value per bin of a tree that cuts the bins at most ``depth`` deep."""
    g, h, n = gradient.sum(), weight.sum(), rows.sum()
    if depth and n >= 2 * LEAF_ROWS:
        left_g, left_h, left_n = (a.cumsum()[:-1] for a in (gradient, weight, rows))
        gain = left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1)
        gain[(left_n < LEAF_ROWS) | (n - left_n < LEAF_ROWS)] = -np.inf
        if gain.size and gain.max() > g ** 2 / (h + 1) + 1e-9:
            cut = int(gain.argmax()) + 1
            return np.concatenate([shallow_tree(gradient[s], weight[s], rows[s], depth - 1)
                                   for s in (slice(cut), slice(cut, None))])
    return np.full(len(gradient), g / (h + 1))


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values over a grid for the best cut of each axis, and their gain."""
    g = np.pad(gradient.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    h = np.pad(weight.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    n, m = gradient.shape
    best, found = -np.inf, None
    for a in range(1, n):
        for b in range(1, m):
            quarters = [(t[a, b], t[a, m] - t[a, b], t[n, b] - t[a, b],
                         t[n, m] - t[a, m] - t[n, b] + t[a, b]) for t in (g, h)]
            gain = sum(x * x / (y + 1) for x, y in zip(*quarters))
            if gain > best:
                best, found = gain, (a, b, [x / (y + 1) for x, y in zip(*quarters)])
    if found is None:
        return np.zeros_like(gradient), 0.0
    a, b, (q1, q2, q3, q4) = found
    values = np.empty_like(gradient)
    values[:a, :b], values[:a, b:], values[a:, :b], values[a:, b:] = q1, q2, q3, q4
    return values, best - g[n, m] ** 2 / (h[n, m] + 1)


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the tables by cyclic boosting of the log loss.

    Without rows, every score is one half; with one label only, scores lean to
    that label.
    """
    quantiles = lambda bins: [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1]))
                              if len(c) else np.empty(0) for c in x.T]
    edges, pair_edges = quantiles(BINS), quantiles(PAIR_BINS)
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(pair_edges, x.T)]
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(y), base)
    sums = lambda b, size, w=None: np.bincount(b, w, size)
    for _ in range(ROUNDS if len(y) else 0):
        for i, b in enumerate(bins):
            p = 1 / (1 + np.exp(-total))
            size = len(tables[i])
            step = STEP * shallow_tree(sums(b, size, y - p), sums(b, size, p * (1 - p)),
                                       sums(b, size))
            tables[i] += step
            total += step[b]

    def grid(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p, shape = 1 / (1 + np.exp(-total)), (len(pair_edges[i]) + 1, len(pair_edges[j]) + 1)
        cell = coarse[i] * shape[1] + coarse[j]
        return (cell, *(sums(cell, shape[0] * shape[1], w).reshape(shape)
                        for w in (y - p, p * (1 - p))))

    gains = {pair: pair_tree(*grid(*pair)[1:])[1]
             for pair in combinations(range(x.shape[1]), 2)} if len(y) else {}
    pairs = [(i, j, np.zeros((len(pair_edges[i]) + 1, len(pair_edges[j]) + 1)))
             for i, j in sorted(gains, key=gains.get, reverse=True)[:PAIRS]]
    for _ in range(PAIR_ROUNDS):
        for i, j, table in pairs:
            cell, g, h = grid(i, j)
            step = STEP * pair_tree(g, h)[0]
            table += step
            total += step.ravel()[cell]
    return AdditiveModel(edges, pair_edges, base, tables, pairs)


def held_out(key: Column) -> Column:
    """A fifth of all ids, chosen by checksum, that no model learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """Per document: whether it is held out, its score and the prediction.

    The model learns from labelled rows that are not held out: at most
    ``TRAINING_ROWS`` of them, drawn by a hash of the id. Rows without a label
    are ignored there. Features are computed once and written to the shared
    scratch folder. Null and empty texts have all features zero and get the
    score that belongs to those.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "features")
    with_features(docs, key, text).write.parquet(path)
    features = spark.read.parquet(path)
    marked = (labels.where(F.col(label).isNotNull() & ~held_out(F.col(key)))
              .groupBy(key).agg(F.max(label).cast("double").alias("label_value")))
    rows = (features.join(marked, key).orderBy(F.xxhash64(key)).limit(TRAINING_ROWS)
            .select(*FEATURES, "label_value").toPandas().to_numpy(dtype=float))
    model = spark.sparkContext.broadcast(fit(rows[:, :-1], rows[:, -1]))

    def score(batches):
        for batch in batches:
            x = np.column_stack([batch.column(name) for name in FEATURES])
            p = model.value.score(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(p), pa.array((p >= THRESHOLD).astype(np.int32))],
                names=[key, "score", "predicted"])

    kind = docs.schema[key].dataType.simpleString()
    scored = features.mapInArrow(score, f"`{key}` {kind}, score double, predicted int")
    return scored.select(key, F.coalesce(held_out(F.col(key)), F.lit(False)).alias("held_out"),
                         "score", "predicted")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels table."""
    return score_quality(read_table(spark, data_dir, "documents"),
                         read_table(spark, data_dir, "labels"))
