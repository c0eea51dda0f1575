"""Whitening of embeddings: centred vectors turned onto their principal axes
and scaled to unit variance.

The covariance matrix is never formed. A Jacobi-Davidson iteration finds its
leading eigenvectors from products with a few vectors at a time, each product
one pass over the table: tasks centre their vectors, multiply, and Spark adds
the results up. What reaches the driver is one row per dimension and column,
whatever the number of vectors.

Entries are rounded to integers first, so that sums over the table, and with
them the mean, are exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.tables import read_table

COMPONENTS = 32
STEPS_PER_UNIT = 64  # an entry c becomes floor(64 * c) + OFFSET
OFFSET = 1_000_000
INNER_STEPS = 4      # of MINRES to a correction
OUTER_STEPS = 200    # a guard; each adds a block of corrections to the search space
LIMIT = 2.0 ** 24    # of an entry, so that sums over billions of vectors are exact
BATCH = 4096         # vectors that a task works on at once

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """``components`` has a unit eigenvector per column, ``values`` its variance
    by falling size, ``total`` the sum of all variances. The mean is
    ``sums / n``."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    total: float

    @property
    def base(self) -> np.ndarray:
        """The mean, rounded: subtracting it from an integer entry is exact."""
        return self.sums // max(self.n, 1)

    @property
    def rest(self) -> np.ndarray:
        """What the mean has beyond ``base``."""
        return (self.sums - self.n * self.base) / max(self.n, 1)

    @property
    def scaled(self) -> np.ndarray:
        """The components over their standard deviations; zeros for those without variance."""
        least = len(self.sums) * np.finfo(float).eps * self.values.max(initial=0)
        varies = self.values > least
        return self.components * np.where(varies, 1 / np.sqrt(np.where(varies, self.values, 1)), 0)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.base) - self.rest

    def deviation(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``n`` squared times the squared distance from the mean, exactly, and
        whether a 64-bit integer can hold it."""
        scaled = self.n * x - self.sums
        return (scaled * scaled).sum(axis=1), (scaled.astype(float) ** 2).sum(axis=1) >= 2.0 ** 62


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``A t = right``, one system per column, with all
    products of a step taken together. ``product`` applies each column's own
    symmetric matrix."""
    tiny = np.finfo(float).tiny
    norm = lambda v: np.sqrt((v * v).sum(axis=0))
    old, beta = np.zeros_like(right), norm(right)
    now, eta = right / np.maximum(beta, tiny), beta.copy()
    cos0, cos1 = np.ones_like(beta), np.ones_like(beta)
    sin0, sin1 = np.zeros_like(beta), np.zeros_like(beta)
    before, last, found = (np.zeros_like(right) for _ in range(3))
    link = np.zeros_like(beta)
    for _ in range(steps):
        image = product(now)
        alpha = (now * image).sum(axis=0)
        image = image - alpha * now - link * old
        following = norm(image)
        diagonal = cos1 * alpha - cos0 * sin1 * link
        rotated = np.maximum(np.hypot(diagonal, following), tiny)
        upper, far = sin1 * alpha + cos0 * cos1 * link, sin0 * link
        direction = (now - upper * last - far * before) / rotated
        cos0, sin0, cos1, sin1 = cos1, sin1, diagonal / rotated, following / rotated
        found = found + cos1 * eta * direction
        eta, before, last = -sin1 * eta, last, direction
        old, now, link = now, image / np.maximum(following, tiny), following
    return found


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal ``against``."""
    for _ in range(2):  # once more for what rounding left
        vectors = vectors - against @ (against.T @ vectors)
        size = np.linalg.norm(vectors, axis=0)
        vectors = vectors[:, size > 0] / size[size > 0]
        if vectors.shape[1]:
            left, weight, _ = np.linalg.svd(vectors, full_matrices=False)
            vectors = left[:, weight > 1e-10 * weight[0]]
    return vectors[:, :against.shape[0] - against.shape[1]]


def leading_eigenvectors(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a symmetric positive matrix of
    ``size`` rows, and their unit vectors, by a block Jacobi-Davidson iteration.

    A Rayleigh-Ritz step in the search space gives approximate pairs. Pairs
    whose residual is down to rounding are locked; each of the others gives a
    correction equation, solved roughly by a few steps of MINRES, and the
    solutions extend the space. It starts again from its best vectors once it
    is four times as large as what is wanted.
    """
    start = np.random.default_rng(0).standard_normal((size, min(size, wanted + 4)))
    space = orthonormal(start, np.zeros((size, 0)))
    images = product(space)
    for _ in range(OUTER_STEPS):
        values, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        order = np.argsort(-values)
        values, turn = values[order], turn[:, order]
        pairs, mapped = space @ turn, images @ turn
        residual = mapped[:, :wanted] - pairs[:, :wanted] * values[:wanted]
        exact = size * np.finfo(float).eps * max(values[0], np.finfo(float).tiny)
        open_ = np.flatnonzero(np.linalg.norm(residual, axis=0) > exact)
        if not len(open_) or space.shape[1] == size:
            return values[:wanted], pairs[:, :wanted]
        if space.shape[1] + len(open_) > max(4 * wanted, 2 * wanted + 8):
            keep = min(2 * wanted, space.shape[1])
            pairs, mapped = pairs[:, :keep], mapped[:, :keep]
        space, images = pairs, mapped
        known, shift = pairs[:, :wanted], values[open_]
        outside = lambda v: v - known @ (known.T @ v)
        corrections = minres(lambda v: outside(product(outside(v)) - shift * outside(v)),
                             -outside(residual[:, open_]), INNER_STEPS)
        fresh = orthonormal(corrections, space)
        if not fresh.shape[1]:  # nothing left to add but rounding
            return values[:wanted], known
        space, images = np.hstack([space, fresh]), np.hstack([images, product(fresh)])
    raise ArithmeticError("eigenvectors did not settle")


def whole_numbers(column: pa.Array) -> np.ndarray:
    """Entries of equally long vectors as integers, one vector per row."""
    entries = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.floor(STEPS_PER_UNIT * entries).astype(np.int64) + OFFSET


def complete_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``vector`` of the rows that can be whitened.

    Rows go if their vector is null or empty, holds null or non-finite entries
    or entries of ``LIMIT`` and more, or differs in length from most others.
    Null and repeated keys stay.
    """
    entries = F.col(f"`{vector}`").cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LIMIT, F.lit(False))) & (F.size(entries) > 0)
    rows = df.where(usable).select(F.col(f"`{key}`"), entries.alias("vector"))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (common["size"] if common else 0))


def total_over_tasks(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, float]:
    """Sum over all vectors of what ``part`` makes of blocks of them, by place
    in its flattened result."""
    def run(batches):
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                made = part(whole_numbers(batch.column(0).slice(at, BATCH))).ravel()
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                             names=["place", "value"])

    parts = vectors.select("vector").mapInArrow(run, f"place long, value {kind}")
    return dict(map(tuple, parts.groupBy("place").agg(F.sum("value")).collect()))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Mean and leading principal axes of ``vectors`` (from ``complete_vectors``)."""
    sums = total_over_tasks(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    size, n = len(sums) - 1, sums[len(sums) - 1]
    mean = Whitening(n, np.array([sums[i] for i in range(size)]), np.zeros((size, 0)), np.zeros(0), 0.0)
    total = total_over_tasks(vectors, lambda x: (mean.centred(x) ** 2).sum(keepdims=True), "double")[0] / n

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = mean.centred(x)
            return centred.T @ (centred @ block)
        added = total_over_tasks(vectors, part, "double")
        return np.array([added[i] for i in range(block.size)]).reshape(block.shape) / n

    values, axes = leading_eigenvectors(product, size, min(components, size))
    return Whitening(n, mean.sums, axes, values, total)


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, an array with an entry per component, and
    ``deviation``, ``n`` squared times the squared distance from the mean (null
    if a long can't hold it). Components without variance give zeros."""
    key = vectors.columns[0]
    kind = vectors.schema[0].dataType.simpleString()
    scaled = fitted.scaled

    def turn(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                keys, column = (c.slice(at, BATCH) for c in batch.columns)
                x = whole_numbers(column)
                white = fitted.centred(x) @ scaled
                deviation, too_large = fitted.deviation(x)
                ends = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(deviation, mask=too_large), pa.ListArray.from_arrays(ends, white.ravel())],
                    names=[key, "deviation", "whitened"])

    return vectors.mapInArrow(turn, f"`{key}` {kind}, deviation long, whitened array<double>")


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors
    and the identity, over the components that have variance."""
    scaled = fitted.scaled[:, fitted.scaled.any(axis=0)]
    k = scaled.shape[1]
    if not k:
        return 0.0

    def part(x: np.ndarray) -> np.ndarray:
        white = fitted.centred(x) @ scaled
        return np.vstack([white.T @ white, white.sum(axis=0)])

    added = total_over_tasks(vectors, part, "double")
    moments = np.array([added[i] for i in range(k * (k + 1))]).reshape(k + 1, k) / fitted.n
    return float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components, a row per component."""
    vectors = complete_vectors(read_table(spark, data_dir, "embeddings"))
    fitted = fit_whitening(vectors)
    explained = F.array(*(F.lit(float(v / fitted.total) if fitted.total else 0.0) for v in fitted.values))
    return whiten(vectors, fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).cast("double").alias("explained"),
        F.lit(identity_error(vectors, fitted)).alias("identity_error"))
