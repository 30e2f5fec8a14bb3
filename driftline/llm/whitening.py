"""Whitening of embeddings: uncorrelated coordinates of equal spread.

The principal directions come from Golub-Kahan-Lanczos bidiagonalisation of the centred
vectors. A step multiplies all rows X by a direction and the result by the transpose of X.
Both products happen in one pass, as each row adds its own share of them. The left vectors
are never stored: each is X times a short vector, which is enough to keep every new one
orthogonal to all others. The singular values and vectors of the small bidiagonal matrix
then give the deviations and directions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Components kept.
COMPONENTS = 16
#: Entries are compared and added as whole numbers: this many steps for 1, from an offset.
STEPS, OFFSET = 64, 1_000_000
#: Directions along which the vectors spread less than this part of the largest deviation have none.
FLAT = 1e-12
_LARGEST = float(1 << 62)


def on_grid(vector: str | Column = "embedding") -> Column:
    """A vector's entries as whole numbers, floor(STEPS * entry) + OFFSET, in 64 bits each.

    Null for a null or empty vector, and for one with an entry that is null, not finite
    or too large for such a number.
    """

    def grid(vectors: pa.Array) -> pa.Array:
        found = []
        for vector in (v.values if v.is_valid else None for v in vectors):
            if not vector or vector.null_count:
                found.append(None)
                continue
            values = np.floor(STEPS * vector.to_numpy(zero_copy_only=False).astype("<f8"))
            found.append((values.astype("<i8") + OFFSET).tobytes() if (np.abs(values) < _LARGEST).all() else None)
        return pa.array(found, pa.binary())

    return F.arrow_udf(grid, "binary")(vector)


def _rows(points: pa.Array, dimensions: int) -> np.ndarray:
    """The whole numbers of a column of ``on_grid``, a row each."""
    return np.frombuffer(b"".join(points.to_pylist()), "<i8").reshape(-1, dimensions)


def _total(points: DataFrame, function: Callable[[np.ndarray], np.ndarray], dimensions: int, width: int, kind: str) -> np.ndarray:
    """The sum over all rows of what ``function`` gives for a block of them. Tasks add up their own rows first."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(function(_rows(batch.column(0), dimensions)) for batch in batches if batch.num_rows)
        if isinstance(found, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([found])], ["part"])

    parted = points.mapInArrow(parts, f"part array<{kind}>")
    return np.array(parted.agg(*[F.sum(F.col("part")[i]) for i in range(width)]).first())


@dataclass(frozen=True)
class Whitening:
    """The fitted transformation.

    ``n`` and ``sums`` describe the distinct vectors: their number and the sum of each
    entry. ``directions`` holds a unit column for each component, ``deviations`` the
    spread along it, ``explained`` its share of all variance. ``identity_error`` is how far
    the covariance of the whitened distinct vectors is from the identity at most.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float


def bidiagonalise(product: Callable[[np.ndarray], tuple[np.ndarray, float]], dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Deviations, largest first, and directions (columns) of a matrix X.

    ``product(w)`` gives the transpose of X times Xw, and the squared length of Xw. All
    ``dimensions`` steps are taken: fewer can miss a deviation that several directions share.
    """
    random = np.random.default_rng(0)
    right = np.zeros((0, dimensions))
    makers, images = np.zeros((0, dimensions)), np.zeros((0, dimensions))
    matrix, scale = np.zeros((dimensions, dimensions)), 0.0

    def beside(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - right.T @ (right @ vector)
        return vector

    v = random.standard_normal(dimensions)
    for k in range(dimensions):
        right = np.vstack([right, v / np.linalg.norm(v)])
        # X * maker is the left vector. Its products with earlier ones are those of their images with maker.
        maker = right[k]
        for _ in range(2):
            maker = maker - makers.T @ (images @ maker)
        image, squared = product(maker)
        length = math.sqrt(squared)
        scale = max(scale, length)
        known = length > FLAT * scale
        makers = np.vstack([makers, maker / length if known else 0 * maker])
        images = np.vstack([images, image / length if known else 0 * maker])
        matrix[k, k] = length if known else 0.0
        v = beside(images[k])
        if k + 1 < dimensions:
            if np.linalg.norm(v) > FLAT * scale:
                matrix[k, k + 1] = np.linalg.norm(v)
            else:
                v = beside(random.standard_normal(dimensions))
            v = beside(v / np.linalg.norm(v))
    _, deviations, turned = np.linalg.svd(matrix)
    return deviations, (turned @ right).T


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct values of the one column of ``points``, made by ``on_grid``.

    Vectors must have one length. None without a row, or if all vectors are equal.
    Directions without spread are left out, so there can be fewer than ``components``.
    """
    points = points.distinct().checkpoint()
    first = points.first()
    if first is None:
        return None
    d = len(first[0]) // 8
    n, *sums = _total(points, lambda x: np.array([len(x), *x.sum(0)]), d, d + 1, "long").tolist()
    sums = np.array(sums, np.int64)
    centred = lambda x: (n * x - sums) / n

    def product(w: np.ndarray) -> tuple[np.ndarray, float]:
        def both(x: np.ndarray) -> np.ndarray:
            rows = centred(x)
            left = rows @ w
            return np.append(left @ rows, left @ left)

        *image, squared = _total(points, both, d, d + 1, "double") / n
        return np.array(image), squared

    deviations, directions = bidiagonalise(product, d)
    total = (deviations ** 2).sum()
    kept = min(components, int((deviations > FLAT * deviations[0]).sum())) if total else 0
    if not kept:
        return None
    deviations, directions = deviations[:kept], directions[:, :kept]
    turn = directions / deviations

    def moments(x: np.ndarray) -> np.ndarray:
        rows = centred(x) @ turn
        return (rows.T @ rows).ravel()

    covariance = _total(points, moments, d, kept * kept, "double").reshape(kept, kept) / n
    return Whitening(n, sums, directions, deviations, deviations ** 2 / total, float(np.abs(covariance - np.eye(kept)).max()))


def whitened(fit: Whitening, point: str | Column = "point") -> Column:
    """A struct for a value of ``on_grid``: ``whitened``, a number per component, and ``spread``.

    ``spread`` is the squared distance from the mean times n squared, as a whole number;
    null if it takes more than 63 bits.
    """
    turn = fit.directions / fit.deviations

    def whiten(points: pa.Array) -> pa.Array:
        apart = fit.n * _rows(points, len(fit.sums)) - fit.sums
        values = apart / fit.n @ turn
        fits = (apart.astype(float) ** 2).sum(1) < 2 * _LARGEST * (1 - 1e-9)
        spread = pa.array((apart ** 2).sum(1), mask=~fits)
        ends = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(values.ravel())), spread], ["whitened", "spread"])

    return F.arrow_udf(whiten, "struct<whitened:array<double>,spread:long>").asNondeterministic()(point)
