"""Whitening of embeddings: projection on the strongest directions, each scaled to variance 1.

The directions are eigenvectors of the covariance V, which is never built.  A block of
vectors Q is multiplied by it in one pass over the data, as the sum of x(xQ) over all centred
rows x.  A Chebyshev polynomial of V, applied by its recurrence, damps the part of the
spectrum that isn't wanted and blows up the rest (Zhou and Saad, 2007); the block is then
made orthonormal again and rotated to the eigenvectors inside it (Rayleigh-Ritz).  This
repeats until the residuals Vq - eq show that every wanted pair is accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.vectors import as_lists, as_matrix, finite_rows, whole_multiples
from ratingworks.plans.store import TableStore

LIMIT = 1 << 40  # of a component, so that sums over a batch of rows fit 64 bits
LONGEST = (1 << 63) - 1
ACCURATE, ACCEPTABLE = 1e-13, 1e-9  # residuals, as a share of the largest eigenvalue


def _prepare(size: int, scale: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, matrix = finite_rows(batch.column("embedding"), size)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(usable)), as_lists(whole_multiples(matrix, scale, LIMIT))], ["vec_id", "x"])

    return run


def _component_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            sums = as_matrix(batch.column("x")).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums), pa.array(np.full(len(sums), batch.num_rows))], ["i", "total", "n"])


def summed_products(fit: DataFrame, left: Callable[[np.ndarray], np.ndarray], right: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of ``left(X).T @ right(X)`` over all rows X of ``fit``, added up on the cluster."""
    names = [f"c{j}" for j in range(shape[1])]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                x = as_matrix(batch.column("x"))
                found += left(x).T @ right(x)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0], dtype=np.int32)), *(pa.array(c) for c in found.T.copy())], ["i", *names])

    parts = fit.mapInArrow(run, "i int, " + ", ".join(f"{c} double" for c in names))
    rows = parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in names]).orderBy("i").collect()
    return np.array([r[1:] for r in rows], float).reshape(-1, shape[1]) if rows else np.zeros(shape)


def filtered(multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, degree: int, damped: float, largest: float) -> np.ndarray:
    """A polynomial of ``degree`` in the multiplied matrix, times ``block``; it is small between 0 and ``damped`` and 1 at ``largest``."""
    middle = half = damped / 2
    sigma = first = half / (middle - largest)
    before, now = block, (multiply(block) - middle * block) * (first / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, 2 * following / half * (multiply(now) - middle * now) - sigma * following * before
        sigma = following
    return now


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, degree: int = 12, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their unit eigenvectors (columns) of a symmetric matrix that has no negative ones.

    ``multiply`` gives the product of the matrix and a block.  Raises if the pairs can't be certified.
    """
    width = min(size, wanted + 28)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    best, stalled = np.inf, 0
    for _ in range(rounds):
        product = multiply(block)
        small = block.T @ product
        values, rotation = np.linalg.eigh((small + small.T) / 2)
        values, rotation = values[::-1], rotation[:, ::-1]
        block, product = block @ rotation, product @ rotation
        if values[0] <= 0:
            return np.zeros(wanted), block[:, :wanted]
        residual = np.linalg.norm(product - block * values, axis=0)[:wanted].max() / values[0]
        stalled = stalled + 1 if residual > best / 2 else 0
        best = min(best, residual)
        if residual <= ACCURATE or (stalled == 2 and residual <= ACCEPTABLE):
            return values[:wanted], block[:, :wanted]
        damped = max(values[-1], 1e-12 * values[0])
        if damped < 0.999 * values[0]:
            block = filtered(multiply, block, degree, damped, values[0])
        else:
            block = product
        block = np.linalg.qr(block)[0]
    raise ArithmeticError(f"eigenvectors are not accurate after {rounds} rounds: residual {best:.1e}")


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """``sum((n * x - sums)**2)`` of each row, exactly; None beyond 64 bits."""
    furthest = np.abs(x).max(initial=0) * n + np.abs(sums).max(initial=0)
    if x.shape[1] * int(furthest) ** 2 <= LONGEST:
        return ((n * x - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums) ** 2).sum(axis=1).tolist()
    return [d if d <= LONGEST else None for d in exact]


def whiten_vectors(vectors: DataFrame, components: int = 4, scale: int = 256, store: TableStore | None = None) -> DataFrame:
    """Every usable vector of ``vectors`` (``vec_id, embedding``) on up to ``components`` whitened directions, a row for each.

    An entry c counts as x = ``floor(scale * c)``.  Mean and covariance are those of the ``n`` different x-vectors, so
    copies don't pull the directions towards themselves.  Returns ``vec_id, component`` (from 1, the strongest first), ``n``,
    ``deviation`` (squared distance from the mean, times ``n`` squared), ``whitened``, ``explained`` (the direction's share
    of the variance) and ``identity_error``: how far the covariance of the whitened vectors is from the identity.

    Vectors that are missing or have an entry that is missing or not finite are left out, and so are those of another length
    than most have (the longer, if two lengths are equally common).  Directions without variance are left out; if there is
    none, as in an empty table or one with a single vector, no row is returned.  Repeated rows are returned as often as they
    occur.  Entries beyond ``2**40`` count as that, and a deviation beyond 64 bits is null.  Other columns are ignored.
    """
    store = store or TableStore(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    sizes = vectors.filter("embedding IS NOT NULL").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = common.size if common else 0
    points = store.save(vectors.mapInArrow(_prepare(size, scale), "vec_id bigint, x array<bigint>"), "whole_vectors")
    fit = store.save(points.select("x").distinct(), "fit_vectors")

    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    rows = fit.mapInArrow(_component_sums, "i int, total bigint, n bigint").groupBy("i").agg(*exact).orderBy("i").collect()
    n, sums = int(rows[0].n) if rows else 0, np.array([int(r.total) for r in rows], object)
    mean = (sums / max(n, 1)).astype(float)

    def centred(x: np.ndarray) -> np.ndarray:
        return x - mean

    def multiply(block: np.ndarray) -> np.ndarray:
        return summed_products(fit, centred, lambda x: centred(x) @ block, block.shape) / n

    values, directions, variance, error = np.zeros(0), np.zeros((size, 0)), 1.0, 0.0
    if n > 1:
        variance = summed_products(fit, lambda x: (centred(x) ** 2).sum(axis=1, keepdims=True), lambda x: np.ones((len(x), 1)), (1, 1))[0, 0] / n
        values, directions = leading_eigenvectors(multiply, size, min(components, size))
        directions, values = directions[:, values > 1e-12 * variance], values[values > 1e-12 * variance]
    kept = len(values)

    def whitened(x: np.ndarray) -> np.ndarray:
        return centred(x) @ directions / np.sqrt(values)

    if kept:
        both = summed_products(fit, lambda x: np.column_stack([whitened(x), np.ones(len(x))]), whitened, (kept + 1, kept)) / n
        error = float(np.abs(both[:-1] - np.outer(both[-1], both[-1]) - np.eye(kept)).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if kept else ():
            if batch.num_rows:
                x, each = as_matrix(batch.column("x")), np.repeat(np.arange(batch.num_rows), kept)
                columns = [
                    batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                    pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(each)), pa.array(whitened(x).ravel()),
                    pa.array(np.tile(values / variance, len(x))), pa.array(np.full(len(each), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.mapInArrow(project, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
