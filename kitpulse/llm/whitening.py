"""Embeddings turned to uncorrelated components of unit variance, the strongest first.

The covariance is summed over all distinct vectors by Spark; its strongest eigenvectors
are then found interval by interval with contour integration. Counts of positive
pivots say how many eigenvalues lie above a point, which bounds the intervals and
proves that none was missed. For one interval, a quadrature of shifted solves along a
circle through its ends filters random vectors down to the wanted eigenvectors' space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitpulse.llm.vectors import matrix, on_grid, total
from kitpulse.session import stored

# Grid steps per unit, and components kept.
SCALE, COMPONENTS = 64, 16
# Eigenvalues of an interval at most, unless they lie closer together than CLOSE of the largest.
WIDEST, CLOSE = 8, 1e-9
# Points of the half circle, filter steps at most, and the residual that ends them, as a share of the largest eigenvalue.
NODES, STEPS, RESIDUAL = 8, 12, 1e-13
# Eigenvalues below this share of the largest are rounding errors of zero.
RANK = 1e-11


def count_above(symmetric: np.ndarray, shift: float) -> int | None:
    """How many eigenvalues of a symmetric matrix exceed ``shift``; None if one is too near to tell.

    Elimination keeps the signs (Sylvester's law of inertia), so positive pivots are counted.
    """
    rest = symmetric - shift * np.eye(len(symmetric))
    least, above = 1e-13 * np.abs(rest).max(initial=0), 0
    while len(rest):
        at = np.abs(np.diagonal(rest)).argmax()
        pivot, row = rest[at, at], np.delete(rest[at], at)
        if abs(pivot) <= least:
            return None
        above += pivot > 0
        rest = np.delete(np.delete(rest, at, 0), at, 1) - np.outer(row, row / pivot)
    return int(above)


def vectors_within(covariance: np.ndarray, low: float, high: float, held: int) -> np.ndarray | None:
    """The ``held`` eigenvectors whose eigenvalues lie between ``low`` and ``high``, as columns.

    None where others lie so close to the ends that STEPS filter steps do not part them.
    """
    size = len(covariance)
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turn = (high - low) / 2 * np.exp(0.5j * np.pi * (nodes + 1))
    solved = [np.linalg.inv(((low + high) / 2 + t) * np.eye(size) - covariance) * (t * w / 2) for t, w in zip(turn, weights, strict=True)]
    contour = np.sum(solved, axis=0).real
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * held + 4)))
    largest = np.abs(covariance).sum(axis=1).max()
    for _ in range(STEPS):
        basis = np.linalg.qr(contour @ basis)[0]
        values, mix = np.linalg.eigh(basis.T @ covariance @ basis)
        basis = basis @ mix
        misses = np.linalg.norm(covariance @ basis - basis * values, axis=0)
        found = (values > low) & (values < high) & (misses <= RESIDUAL * largest)
        if found.sum() == held:
            return basis[:, found]
    return None


def strongest(covariance: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their eigenvectors as columns; fewer if the rank is lower.

    Intervals are halved from the top down until each holds few eigenvalues that the
    contour parts from their neighbours.
    """
    top = np.abs(covariance).sum(axis=1).max(initial=0)
    found = [np.zeros((len(covariance), 0))]

    def split(low: float, high: float) -> tuple[float, int]:
        """The middle, or a point beside it where an eigenvalue lies on it, and the eigenvalues above."""
        points = (low + (high - low) * share for share in (0.5, 0.47, 0.53, 0.41, 0.59, 0.37))
        return next((p, above) for p in points if (above := count_above(covariance, p)) is not None)

    left = []
    if top > 0:
        low, above = split(RANK * top, 3 * RANK * top)
        left = [(low, 1.01 * top, above, 0)]
    while left and sum(f.shape[1] for f in found) < count:
        low, high, above_low, above_high = left.pop()
        held = above_low - above_high
        close = high - low <= CLOSE * top
        vectors = vectors_within(covariance, low, high, held) if 0 < held <= WIDEST or close else None
        if vectors is not None:
            found.append(vectors)
        elif held and close:
            raise ArithmeticError(f"the {held} eigenvalues between {low} and {high} cannot be told from their neighbours")
        elif held:
            middle, above = split(low, high)
            left += [(low, middle, above_low, above), (middle, high, above, above_high)]
    basis = np.linalg.qr(np.hstack(found))[0]
    values, mix = np.linalg.eigh(basis.T @ covariance @ basis)
    return values[::-1][:count], (basis @ mix)[:, ::-1][:, :count]


@dataclass
class Whitening:
    """Grid sums over the ``n`` distinct vectors, and the map from centred vectors to components."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """``grid`` less its mean; whole steps are taken off first, so nothing cancels."""
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        return (grid - whole) - rest / max(self.n, 1)

    def components(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ (self.axes / np.sqrt(self.variances))

    def deviations(self, grid: np.ndarray) -> pa.Array:
        """Squared distance of ``n`` times a vector from the sums, exact; null where 64 bits do not hold it."""
        gap = self.n * grid - self.sums
        return pa.array((gap**2).sum(axis=1), mask=(gap.astype(float) ** 2).sum(axis=1) >= 2.0**63)


def fit(rows: DataFrame, width: int) -> Whitening:
    """The whitening of the distinct ``grid`` vectors in ``rows``, however often each occurs."""
    distinct = stored(rows.select("grid").distinct(), "distinct-vectors")

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(matrix(batch["grid"], width).sum(axis=0), batch.num_rows)

    *parts, n = total(distinct, sums, (width + 1,), "bigint")
    found = Whitening(int(n), np.array(parts, np.int64), np.zeros(0), np.zeros((width, 0)), 0.0)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = found.centred(matrix(batch["grid"], width))
        return centred.T @ centred

    covariance = total(distinct, products, (width, width), "double") / max(found.n, 1)
    covariance = (covariance + covariance.T) / 2
    variances, axes = strongest(covariance)
    found = Whitening(found.n, found.sums, variances, axes, float(np.trace(covariance)))

    def whitened_products(batch: pa.RecordBatch) -> np.ndarray:
        white = found.components(matrix(batch["grid"], width))
        return white.T @ white

    if len(variances):
        white = total(distinct, whitened_products, (len(variances),) * 2, "double") / found.n
        found.identity_error = float(np.abs(white - np.eye(len(variances))).max())
    return found


def whiten(vectors: DataFrame, vector: str = "embedding") -> tuple[DataFrame, Whitening]:
    """``vec_id``, ``deviation`` and the array ``whitened`` of every vector, and the fitted whitening.

    The fit counts equal vectors once. Vectors that are null or have a null or non-finite
    component get no row; shorter ones are filled with zeros. Components beyond two million either
    way count as that much, and a deviation that 64 bits do not hold is null. Where vectors vary in fewer
    directions than COMPONENTS, there are fewer components, none if all are equal. Repeated rows and
    null ids are kept; other columns are ignored.
    """
    rows, width = on_grid(vectors, vector, SCALE, ["vec_id"])
    found = fit(rows, width)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = matrix(batch["grid"], width)
            white = pa.array(list(found.components(grid)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], found.deviations(grid), white], names=["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(apply, "vec_id bigint, deviation bigint, whitened array<double>"), found


def component_rows(whitened: DataFrame, found: Whitening) -> DataFrame:
    """One row per vector and component, with the component's share of all variance."""
    shares = F.array(*[F.lit(float(v / found.trace)) for v in found.variances]) if len(found.variances) else F.array().cast("array<double>")
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )
