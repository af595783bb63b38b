"""Whiten embedding vectors: rotate them onto their principal components and scale these to variance 1.

Spark sums the covariance over the distinct vectors.  Its eigenvectors are first
worked out in single precision and then corrected in double precision by
matrix multiplications (Ogita and Aishima's refinement).  Where eigenvalues lie
too close together for that, their vectors are settled by a small problem of
their own.  Only the covariance, whose size is the vectors' dimension squared,
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedline.llm.common import stored

COMPONENTS = 16
_ROWS = 4096


@dataclass
class Moments:
    """What is known of a list of vectors: how many there are, their exact sums and their covariance (divisor n)."""

    n: int
    sums: list[Fraction]
    covariance: np.ndarray

    @property
    def mean(self) -> list[Fraction]:
        return [total / max(self.n, 1) for total in self.sums]


@dataclass
class Whitening:
    """The components (columns, by falling variance), their variances and the moments that they come from."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / np.trace(self.moments.covariance) if len(self.variances) else self.variances


def usable(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    bad = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return vector.isNotNull() & ~F.coalesce(F.exists(vector, bad), F.lit(True))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, _ROWS) for batch in batches for at in range(0, len(batch), _ROWS))


def _summed(vectors: DataFrame, width: int, pivot: np.ndarray, squares: bool) -> dict[tuple[int, int], float]:
    """Sums over all vectors less ``pivot``: (i, -1) of entry i and, with ``squares``, (i, j) of products."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, products = np.zeros(width), np.zeros((width, width))
        for batch in _slices(batches):
            centred = _matrix(batch.column(0), width) - pivot
            total += centred.sum(axis=0)
            if squares:
                products += centred.T @ centred
        i, j = np.triu_indices(width) if squares else (np.empty(0, int), np.empty(0, int))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.arange(width), i]), pa.int32()),
             pa.array(np.concatenate([np.full(width, -1), j]), pa.int32()),
             pa.array(np.concatenate([total, products[i, j]]))], ["i", "j", "total"])

    sums = vectors.mapInArrow(add, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total")).collect()
    return {(i, j): total for i, j, total in sums}  # at most width * (width + 3) / 2 of them


def moments(vectors: DataFrame, width: int) -> Moments:
    """The moments of a one-column table of vectors with ``width`` entries each.

    Vectors are centred before they're multiplied, about a mean rounded to
    single precision, which keeps sums of whole numbers exact.
    """
    n = vectors.count()
    if not n:
        return Moments(0, [Fraction(0)] * width, np.zeros((width, width)))
    rough = _summed(vectors, width, np.zeros(width), squares=False)
    pivot = np.array([rough[i, -1] / n for i in range(width)], np.float32).astype(np.float64)
    sums = _summed(vectors, width, pivot, squares=True)
    left = np.array([sums[i, -1] for i in range(width)])
    covariance = np.zeros((width, width))
    for i, j in zip(*np.triu_indices(width)):
        covariance[i, j] = covariance[j, i] = (sums[i, j] - left[i] * left[j] / n) / n
    return Moments(n, [Fraction(float(p)) * n + Fraction(float(rest)) for p, rest in zip(pivot, left)], covariance)


def eigenvectors(matrix: np.ndarray, most_steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    scale = np.abs(matrix).max(initial=0.0)
    if scale == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    one, smallest = np.eye(len(a)), np.inf
    for _ in range(most_steps):
        residual = one - x.T @ x
        projected = x.T @ a @ x
        projected = (projected + projected.T) / 2  # or rounding, divided by small gaps, would tilt the vectors
        values = np.diag(projected) / (1 - np.diag(residual))
        spread = 2 * (np.linalg.norm(projected - np.diag(values), 2) + np.linalg.norm(a, 2) * np.linalg.norm(residual, 2))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= spread
        change = np.where(close, residual / 2, (projected + values[None, :] * residual) / np.where(close, 1, gaps))
        x = x + x @ change
        for cluster in _clusters(values, spread):
            x[:, cluster] = _settled(a, x[:, cluster])
        size = np.abs(change).max()
        if size < 1e-15 or size >= smallest / 2:  # nothing left to gain
            break
        smallest = size
    x += x @ (one - x.T @ x) / 2  # right angles, to the last bits
    values = np.einsum("ij,ik,kj->j", x, a, x, optimize=True)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _clusters(values: np.ndarray, spread: float) -> Iterator[np.ndarray]:
    """The groups of two or more eigenvalues that follow each other within ``spread``."""
    order = np.argsort(values)
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > spread) + 1):
        if len(group) > 1:
            yield group


def _settled(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The eigenvectors within the space that ``x`` spans; shifted, so that small differences of eigenvalues count."""
    basis = np.linalg.qr(x)[0]
    inner = basis.T @ a @ basis
    inner = (inner + inner.T) / 2 - np.eye(x.shape[1]) * np.trace(inner) / x.shape[1]
    return basis @ np.linalg.eigh(inner)[1]


def vector_width(vectors: DataFrame, vector: str) -> int:
    """How many entries most usable vectors have; the larger number of equally common ones, 0 without any vector."""
    size = F.size(vector).alias("size")
    common = (vectors.where(usable(F.col(vector))).select(size).groupBy("size").count()
              .orderBy(F.desc("count"), F.desc("size")).first())
    return common[0] if common else 0


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit on each distinct usable vector once, whatever number of rows repeats it.

    Vectors with an uncommon number of entries are left out.  Components without
    variance are, too, so there may be fewer than ``components``, and none if all
    vectors are equal or there are none.
    """
    width = vector_width(vectors, vector)
    right = usable(F.col(vector)) & (F.size(vector) == width)
    distinct = stored(vectors.where(right).select(F.col(vector).alias("vector")).distinct())
    found = moments(distinct, width)
    values, columns = eigenvectors(found.covariance)
    some = min(components, int((values > width * 1e-14 * values.max(initial=0)).sum()))
    model = Whitening(found, columns[:, :some], values[:some])
    if some:
        again = moments(whitened(distinct, model, "vector", "whitened").select("whitened"), some)
        model.identity_error = float(np.abs(again.covariance - np.eye(some)).max())
    return model


def whitened(vectors: DataFrame, model: Whitening, vector: str = "embedding", name: str = "whitened") -> DataFrame:
    """The rows with a usable vector, and in a new column ``name`` its whitened form, one entry for each component.

    A column of that name is replaced.
    """
    width, mean = len(model.moments.sums), model.moments.mean
    whole = np.array([float(round(m)) for m in mean])  # whole numbers first: nothing is lost of large ones
    rest = np.array([float(m - round(m)) for m in mean])
    turned = model.components / np.sqrt(model.variances)
    kept = vectors.drop(name).where(usable(F.col(vector)) & (F.size(vector) == width))
    place = kept.columns.index(vector)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = (_matrix(batch.column(place), width) - whole - rest) @ turned
            edges = np.arange(len(batch) + 1, dtype=np.int32) * turned.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(found.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, name])

    return kept.mapInArrow(turn, kept.withColumn(name, F.array().cast("array<double>")).schema)
