"""Whitened embeddings: projections on the leading principal components, each scaled to variance 1.

The components are eigenvectors of the covariance, found by a Jacobi-Davidson
iteration that never forms the covariance. All it needs are products of the covariance with
a few directions at a time; each is one pass of Spark tasks over the centred
vectors, summed by dimension. What reaches the driver is as long as a vector has dimensions and as wide
as there are directions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
INNER_STEPS = 6
"""Steps of MINRES on each correction equation."""
RESIDUAL = 64 * np.finfo(float).eps
"""Largest residual of a finished component, relative to the largest eigenvalue."""
BLOCK_ROWS = 4096
SCALE, SHIFT = 1024, 100_000
"""An entry c becomes the whole number floor(SCALE * c) + SHIFT, so sums of entries are exact."""

Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """What whitens a vector: the number and sums of the fitted ones, components as columns, their variances, and the total variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def minres(apply: Product, right: np.ndarray, steps: int, aim: float) -> np.ndarray:
    """Solve one symmetric system for each column of ``right``, side by side, until residuals shrink to ``aim``."""
    norm = np.linalg.norm(right, axis=0)
    some = np.where(norm > 0, norm, 1)
    before, now = np.zeros_like(right), right / some
    direction, older = np.zeros_like(right), np.zeros_like(right)
    answer, left, off = np.zeros_like(right), norm.copy(), np.zeros_like(norm)
    cosine, cosine_before = np.ones_like(norm), np.ones_like(norm)
    sine, sine_before = np.zeros_like(norm), np.zeros_like(norm)
    for _ in range(steps):
        image = apply(now)
        diagonal = (now * image).sum(0)
        image = image - diagonal * now - off * before
        next_off = np.linalg.norm(image, axis=0)
        rotated = cosine * diagonal - cosine_before * sine * off
        second = sine * diagonal + cosine_before * cosine * off
        third = sine_before * off
        length = np.hypot(rotated, next_off)
        length = np.where(length > 0, length, 1)
        cosine_before, sine_before, cosine, sine = cosine, sine, rotated / length, next_off / length
        older, direction = direction, (now - second * direction - third * older) / length
        answer = answer + cosine * left * direction
        left = -sine * left
        if (np.abs(left) <= aim * norm).all():
            break
        before, now, off = now, image / np.where(next_off > 0, next_off, 1), next_off
    return answer


def _new_directions(found: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to the orthonormal ``basis``."""
    room = len(basis) - basis.shape[1]
    found = found / np.maximum(np.linalg.norm(found, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        found = found - basis @ (basis.T @ found)
    left, size, _ = np.linalg.svd(found, full_matrices=False)
    added = left[:, (size > 1e-12)][:, :room]
    added = added - basis @ (basis.T @ added)
    return np.linalg.qr(added)[0]


def leading_eigenvectors(product: Product, dimensions: int, count: int, inner_steps: int = INNER_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their unit eigenvectors of a symmetric operator without negative ones.

    Every round takes the best vectors of the subspace (Rayleigh-Ritz) and leaves out,
    as locked, those whose residual has reached :data:`RESIDUAL`. For the others it solves the
    projected correction equation, all at once, and widens the subspace by the answers.
    A subspace ten times as wide as ``count`` shrinks to its best third.
    """
    count = min(count, dimensions)
    start = np.random.default_rng(0).standard_normal((dimensions, count))
    basis = np.linalg.qr(start)[0]
    images = product(basis)
    aim = 0.5
    while True:
        values, mix = np.linalg.eigh(basis.T @ images)
        values, mix = values[::-1], mix[:, ::-1]
        best, theta = basis @ mix[:, :count], values[:count]
        residual = images @ mix[:, :count] - best * theta
        opened = np.linalg.norm(residual, axis=0) > RESIDUAL * max(theta[0], 0)
        if not opened.any() or basis.shape[1] == dimensions:
            return theta, best
        if basis.shape[1] >= 10 * count:
            kept = mix[:, : 3 * count]
            basis, images = basis @ kept, images @ kept

        def corrected(t: np.ndarray) -> np.ndarray:
            inside = t - best @ (best.T @ t)
            image = product(inside) - theta[opened] * inside
            return image - best @ (best.T @ image)

        right = residual[:, opened]
        aim = max(aim / 2, 1e-3)
        answer = minres(corrected, best @ (best.T @ right) - right, inner_steps, aim)
        added = _new_directions(answer, basis)
        if not added.shape[1]:
            added = _new_directions(np.random.default_rng(basis.shape[1]).standard_normal((dimensions, 1)), basis)
        basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, x)`` of all usable rows, with entries as whole numbers."""
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(SCALE * c.cast("double")).cast("long") + SHIFT)
    return embeddings.filter(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("x"))


def _rows(column: pa.Array) -> np.ndarray:
    """A column of lists as the rows of a matrix."""
    lengths = np.unique(column.value_lengths().to_numpy())
    if len(lengths) > 1:
        raise ValueError(f"embeddings have different lengths: {lengths[:5].tolist()}")
    return column.flatten().to_numpy().reshape(len(column), -1)


def _packed(vectors: DataFrame) -> DataFrame:
    """The vectors as ``(width, block)``, thousands of them in each block of bytes, to be read again and again."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK_ROWS):
                rows = _rows(batch.column(0).slice(low, BLOCK_ROWS))
                yield pa.RecordBatch.from_arrays([pa.array([rows.shape[1]], pa.int32()), pa.array([rows.tobytes()])], ["width", "block"])

    return vectors.select("x").mapInArrow(pack, "width int, block binary")


def _total(blocks: DataFrame, read: Callable[[np.ndarray], np.ndarray], columns: int, kind: str) -> np.ndarray:
    """The sum of the matrices ``read(rows)`` of all blocks; they have so many ``columns``, whose entries are of type ``kind``."""
    names = [f"c{i}" for i in range(columns)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for width, block in zip(*(x.to_pylist() for x in batch.columns)):
                part = read(np.frombuffer(block, np.int64).reshape(-1, width))
                if total is not None and len(part) != len(total):
                    raise ValueError(f"embeddings have different lengths: {len(part)}, {len(total)}")
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), *map(pa.array, total.T)], ["place", *names])

    schema = ", ".join(["place int", *(f"{c} {kind}" for c in names)])
    sums = blocks.mapInArrow(partial, schema).groupBy("place").agg(*(F.sum(c).alias(c) for c in names))
    return np.array([row[1:] for row in sorted(sums.collect())])


def fit_whitening(embeddings: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Fit the leading ``count`` components on all usable rows; None if there are none."""
    blocks = _packed(whole_vectors(embeddings)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = _total(blocks, lambda x: np.stack([x.sum(0), np.full(x.shape[1], len(x))], 1), 2, "long")
        if not len(sums):
            return None
        sums, rows = sums[:, 0], int(sums[0, 1])
        mean = sums / rows

        def product(directions: np.ndarray) -> np.ndarray:
            def read(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ directions)

            return _total(blocks, read, directions.shape[1], "double") / rows

        total = _total(blocks, lambda x: np.square(x - mean).sum(0)[:, None], 1, "double").sum() / rows
        variances, components = leading_eigenvectors(product, len(sums), count)
        return Whitening(rows, sums, components, np.where(variances > RESIDUAL * total, variances, 0), total)
    finally:
        blocks.unpersist()


def _projected(x: np.ndarray, fitted: Whitening) -> np.ndarray:
    spread = np.sqrt(np.where(fitted.variances > 0, fitted.variances, np.nan))
    return (x - fitted.sums / fitted.count) @ fitted.components / spread


def identity_error(embeddings: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened rows and the identity."""
    count = len(fitted.variances)

    def read(x: np.ndarray) -> np.ndarray:
        white = np.nan_to_num(_projected(x, fitted))
        return np.hstack([white.T @ white, white.sum(0)[:, None]])

    moments = _total(_packed(whole_vectors(embeddings)), read, count + 1, "double") / fitted.count
    covariance = moments[:, :count] - np.outer(moments[:, count], moments[:, count])
    return float(np.abs(covariance - np.diag(fitted.variances > 0)).max())


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every usable row on the leading ``count`` components.

    Returns ``(vec_id, component, n, deviation, whitened, explained, identity_error)``, one
    row per usable row of ``embeddings`` and component. ``n`` is the number of usable rows;
    ``deviation`` the squared distance of the row's whole-number entries from their mean, times ``n`` squared, exact; ``explained``
    the component's share of the total variance; ``identity_error`` is as in :func:`identity_error`.
    Components are numbered from 1 by falling variance; one without variance has null in ``whitened``.
    There are never more components than dimensions.

    Embeddings that are null or empty, or hold null or non-finite entries, are left out.
    Repeated rows and null ids count like others, and further columns are ignored. Without a usable row
    the result is empty. Embeddings of different lengths raise a ValueError, and a
    ``deviation`` beyond 64 bits an OverflowError.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double"
    fitted = fit_whitening(embeddings, count)
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], f"{schema}, identity_error double")
    count = len(fitted.variances)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = fitted.variances / (fitted.total_variance or 1)
        for batch in batches:
            for part in (batch.slice(low, BLOCK_ROWS) for low in range(0, len(batch), BLOCK_ROWS)):
                x = _rows(part.column(1))
                apart = fitted.count * x - fitted.sums
                if (np.square(apart.astype(float)).sum(1) > 9e18).any():
                    raise OverflowError("deviation does not fit into 64 bits")
                white = _projected(x, fitted).ravel()
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(np.repeat(np.arange(len(x)), count))),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(white), fitted.count)),
                        pa.array(np.repeat(np.square(apart).sum(1), count)),
                        pa.array(white, mask=np.isnan(white)),
                        pa.array(np.tile(share, len(x))),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained"],
                )

    return whole_vectors(embeddings).mapInArrow(read, schema).withColumn("identity_error", F.lit(identity_error(embeddings, fitted)))
