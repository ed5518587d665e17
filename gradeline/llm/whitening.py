"""Whiten embedding vectors by their principal components.

Spark forms the covariance of all distinct vectors from partial sums; only that square
matrix (one row and column for each dimension) reaches the driver. There it is split into
its components by spectral divide and conquer: the polar factor of the covariance, shifted
by a value within its spectrum, is the matrix sign function, which gives the projectors on
the subspaces above and below the shift. Both are split in the same way until each holds
one component. The polar factor comes from the QR-based dynamically weighted Halley (QDWH)
iteration. The whitening matrix then goes to all tasks.

Entries are taken as whole numbers ``floor(scale * entry) + shift``, so sums and deviations
are exact.

Defined results: vectors that are null, or hold null or non-finite entries or entries of
2**40 or more in size, take no part, nor do those whose length is not the most frequent one
(of equally frequent ones, the longest); a vector counts once for the fit however often it
occurs, and every row of it is whitened; directions in which the vectors do not vary have
no component, so there may be fewer than asked for, or no rows at all; a deviation of
9e18 or more is null, as it no longer fits into its column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.llm.frames import stored

#: Tasks that sum products, at most; each hands on one matrix. Rows that are multiplied at a time.
SUMMING_TASKS = 256
ROWS = 1 << 12
EPSILON = np.finfo(float).eps


# Spectral divide and conquer


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: the same eigenvectors, with eigenvalues of 1 and -1."""
    x = a / np.abs(a).sum(0).max()
    eye = np.eye(len(a))
    low = EPSILON
    for _ in range(30):
        squared = low * low
        d = np.cbrt(4 * (1 - squared) / squared**2)
        root = np.sqrt(1 + d)
        u = root + np.sqrt(8 - 4 * d + 8 * (2 - squared) / (squared * root)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q = np.linalg.qr(np.vstack([np.sqrt(w) * x, eye]))[0]
        before = x
        x = v / w * x + (u - v / w) / np.sqrt(w) * (q[: len(a)] @ q[len(a) :].T)
        x = (x + x.T) / 2
        low = min(1.0, low * (u + v * squared) / (1 + w * squared))
        if np.abs(x - before).max() < 10 * EPSILON:
            break
        if 1 - low < EPSILON:
            low = 1 - EPSILON
    return x


def _halves(a: np.ndarray, shift: float, chance: np.random.Generator) -> list[np.ndarray]:
    """Bases of the invariant subspaces of ``a`` above and below ``shift``."""
    sign = polar_factor(a - shift * np.eye(len(a)))
    n_above = int(round((np.trace(sign) + len(a)) / 2))
    bases = []
    for side, n in ((1, n_above), (-1, len(a) - n_above)):
        basis = chance.standard_normal((len(a), n))
        for _ in range(2):
            basis = np.linalg.qr((basis + side * (sign @ basis)) / 2)[0]
        bases.append(basis)
    return bases


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of a symmetric matrix."""
    size = np.abs(a).max(initial=0.0)
    chance = np.random.default_rng(7)
    found: list[tuple[float, np.ndarray]] = []
    open_blocks = [(a, np.eye(len(a)))]
    while open_blocks:
        block, basis = open_blocks.pop()
        diagonal = np.diag(block)
        if np.abs(block - np.diag(diagonal)).max(initial=0.0) <= len(a) * EPSILON * size:
            found += [(float(value), basis[:, k]) for k, value in enumerate(diagonal)]
            continue
        # A shift that meets an eigenvalue, or lies outside the spectrum, does not split: try others.
        reach = np.abs(block).sum(0) - np.abs(diagonal)
        others = chance.uniform((diagonal - reach).min(), (diagonal + reach).max(), 20)
        best = None
        for shift in [np.median(diagonal), diagonal.mean(), *others]:
            above, below = _halves(block, shift, chance)
            if not above.shape[1] or not below.shape[1]:
                continue
            left_over = max(np.abs(above.T @ block @ below).max(), np.abs(above.T @ below).max() * size)
            if best is None or left_over < best[0]:
                best = (left_over, above, below)
            if left_over <= 10 * len(a) * EPSILON * size:
                break
        if best is None:
            raise ArithmeticError("no shift splits the matrix")
        for half in best[1:]:
            inner = half.T @ block @ half
            open_blocks.append(((inner + inner.T) / 2, basis @ half))
    found.sort(key=lambda pair: -pair[0])
    return np.array([value for value, _ in found]), np.array([vector for _, vector in found]).reshape(-1, len(a)).T


# Sums over all vectors


def whole_vectors(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``, the vector as whole numbers, of those that take part."""
    entries = F.col("embedding").cast("array<double>")
    fits = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**40)
    whole = F.transform(entries, lambda c: F.floor(c * scale) + shift)
    usable = vectors.where("size(embedding) > 0").where(F.forall(entries, fits))
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with their vectors as a matrix of whole numbers."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            yield part, part["x"].flatten().to_numpy().reshape(-1, size)


@dataclass(frozen=True)
class Centre:
    """The mean of ``n`` whole vectors, kept as their exact sums."""

    n: int
    sums: tuple[int, ...]

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums))
        return (x - np.array(whole)) - np.array([r / self.n for r in rest])

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The squared length of ``n * x - sums``. Products may wrap around, as the differences that stay are small."""
        wrapped = np.array([(s + 2**63) % 2**64 - 2**63 for s in self.sums])
        about = (self.centred(x) ** 2).sum(1) * float(self.n) ** 2
        exact = ((np.int64(self.n) * x - wrapped) ** 2).sum(1)
        return pa.array(exact, mask=about >= 9e18)


def centre(fit: DataFrame, size: int) -> Centre:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, size):
            yield pa.record_batch({"place": np.arange(size), "total": x.sum(0), "n": np.full(size, len(x))})

    summed = fit.mapInArrow(add, "place long, total long, n long").groupBy("place")
    rows = summed.agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n")).orderBy("place").collect()
    return Centre(rows[0]["n"], tuple(int(r["total"]) for r in rows))


def covariance(fit: DataFrame, mean: Centre, weights: np.ndarray | None = None) -> np.ndarray:
    """The covariance of the vectors of ``fit``, or of their products with ``weights``."""
    size = len(mean.sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = None
        for _, x in _matrices(batches, size):
            x = mean.centred(x) if weights is None else mean.centred(x) @ weights
            products = x.T @ x if products is None else products + x.T @ x
        if products is not None:
            yield pa.record_batch({"place": np.arange(len(products)), "row": pa.array(list(products))})

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([r.values.to_numpy() for r in rows["row"]], 0)
        return pa.table({"place": rows["place"][:1], "row": pa.array([total])})

    kinds = "place long, row array<double>"
    summed = fit.coalesce(SUMMING_TASKS).mapInArrow(multiply, kinds).groupBy("place").applyInArrow(add, kinds)
    return np.array([r["row"] for r in sorted(summed.collect(), key=lambda r: r["place"])]) / mean.n


@dataclass(frozen=True)
class Whitening:
    """The fitted components: a column of ``weights`` for each, its eigenvector over the root of its eigenvalue."""

    centre: Centre
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(spark: SparkSession, vectors: DataFrame, n_components: int = 16) -> Whitening | None:
    """Fit on each distinct vector ``x`` once; None if the vectors do not vary."""
    common = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    fit = stored(spark, vectors.where(F.size("x") == common["size"]).select("x").distinct(), "whitening")
    mean = centre(fit, common["size"])
    spread = covariance(fit, mean)
    values, axes = components(spread)
    kept = np.flatnonzero(values > len(values) * EPSILON * values[0])[:n_components]
    if not len(kept):
        return None
    weights = axes[:, kept] / np.sqrt(values[kept])
    error = np.abs(covariance(fit, mean, weights) - np.eye(len(kept))).max()
    return Whitening(mean, weights, values[kept] / np.trace(spread), float(error))


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """A row for each vector and component, with the vector's deviation from the mean and its whitened coordinate."""
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    size, n_components = fitted.weights.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, size):
            each = np.repeat(np.arange(len(x)), n_components)
            yield pa.record_batch(
                {
                    "vec_id": part["vec_id"].take(pa.array(each)),
                    "component": np.tile(np.arange(1, n_components + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(each), fitted.centre.n),
                    "deviation": fitted.centre.deviation(x).take(pa.array(each)),
                    "whitened": (fitted.centre.centred(x) @ fitted.weights).ravel(),
                    "explained": np.tile(fitted.explained, len(x)),
                    "identity_error": np.full(len(each), fitted.identity_error),
                }
            )

    return vectors.where(F.size("x") == size).select("vec_id", "x").mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened coordinates of every vector of the ``embeddings`` table."""
    vectors = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return whiten(vectors, fit_whitening(spark, vectors))
