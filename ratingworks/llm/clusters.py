"""Clusters of embeddings around centroids, with distance bounds from pivots.

The distances from every vector to a few fixed pivots are computed once and stored with it.
For a pair of pivots p and q, Ptolemy's inequality gives the distance from a vector x to a
centroid c a lower bound,

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q),

so a centroid whose bound lies above the distance to another one needn't be looked at
(Hetland et al., 2013).  Bounds are lowered by more than their rounding error, and every
centroid that is left is compared exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.vectors import as_lists, as_matrix, finite_rows, whole_multiples
from ratingworks.plans.store import TableStore

LIMIT = 1 << 27  # of a component, so that squared distances of 64 components fit 64 bits
MARGIN = 1e-12  # of the products in a bound; far more than their rounding error
LONGEST = (1 << 63) - 1


def squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return ((points - centre) ** 2).sum(axis=1)


def pivot_pairs(candidates: np.ndarray, pairs: int) -> np.ndarray:
    """Up to ``pairs`` pairs of different vectors, the furthest apart first; none occurs twice.  Shape (n, 2, size)."""
    far = np.stack([squared_distances(candidates, c) for c in candidates]) if len(candidates) else np.zeros((0, 0))
    chosen, free = [], np.ones(len(candidates), bool)
    while len(chosen) < pairs:
        open_pairs = np.where(free[:, None] & free, far, 0)
        if not open_pairs.any():
            break
        p, q = np.unravel_index(open_pairs.argmax(), far.shape)
        free[[p, q]] = False
        chosen.append((candidates[p], candidates[q]))
    return np.array(chosen, np.int64).reshape(len(chosen), 2, candidates.shape[1])


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each point to both pivots of each pair, one column per pivot."""
    flat = pivots.reshape(-1, points.shape[1])
    return np.sqrt(np.stack([squared_distances(points, p) for p in flat], axis=1)) if len(flat) else np.zeros((len(points), 0))


def lower_bounds(to_pivots: np.ndarray, centre_to_pivots: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """A bound on the distance of each point (rows) to each centroid (columns), never above the true distance."""
    best = np.zeros((len(to_pivots), len(centre_to_pivots)))
    for pair, between in enumerate(apart):
        p, q = 2 * pair, 2 * pair + 1
        one = np.outer(to_pivots[:, p], centre_to_pivots[:, q])
        other = np.outer(to_pivots[:, q], centre_to_pivots[:, p])
        np.maximum(best, (np.abs(one - other) - MARGIN * (one + other)) / (between * (1 + MARGIN)), out=best)
    return best


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each point (the first of several), its squared distance, and how many distances were computed."""
    apart = np.sqrt([squared_distances(p[:1], p[1])[0] for p in pivots])
    bounds = lower_bounds(to_pivots, pivot_distances(centroids, pivots), apart)
    first = bounds.argmin(axis=1)
    distance = ((points - centroids[first]) ** 2).sum(axis=1)
    cluster, computed = first.copy(), len(points)
    bounds *= bounds * (1 - MARGIN)
    for c, centre in enumerate(centroids):
        left = np.flatnonzero((bounds[:, c] <= distance) & (first != c))
        found = squared_distances(points[left], centre)
        computed += len(left)
        closer = (found < distance[left]) | ((found == distance[left]) & (c < cluster[left]))
        distance[left[closer]], cluster[left[closer]] = found[closer], c
    return cluster, distance, computed


def _prepare(size: int, scale: int, pivots: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, matrix = finite_rows(batch.column("embedding"), size)
            points = whole_multiples(matrix, scale, LIMIT)
            columns = [batch.column("vec_id").filter(pa.array(usable)), as_lists(points.astype(np.int32)), as_lists(pivot_distances(points, pivots))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "point", "to_pivots"])

    return run


def _assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray):
    for batch in batches:
        if batch.num_rows:
            points = as_matrix(batch.column("point")).astype(np.int64)
            cluster, distance, _ = nearest(points, as_matrix(batch.column("to_pivots")), centroids, pivots)
            yield batch, points, cluster, distance


def _sums(centroids: np.ndarray, pivots: np.ndarray):
    """Count and componentwise sum of each cluster, a row per batch and cluster."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, points, cluster, _ in _assigned(batches, centroids, pivots):
            found = np.unique(cluster)
            sums = np.stack([points[cluster == c].sum(axis=0) for c in found])
            columns = [pa.array(found.astype(np.int32)), pa.array(np.bincount(cluster)[found]), *(pa.array(s) for s in sums.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", *(f"s{i}" for i in range(points.shape[1]))])

    return run


def _assign(centroids: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, centroids, pivots):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def starting_vectors(vectors: DataFrame, size: int, scale: int, k: int, seed: int) -> np.ndarray:
    """The ``k`` usable vectors whose ids come first in the order of ``sha256(seed:vec_id)``; rows without an id come last."""
    usable = (F.size("embedding") == size) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.filter(usable).select("embedding", place.alias("place")).orderBy(F.col("place").asc_nulls_last(), "embedding").limit(k).collect()
    return whole_multiples(np.array([r.embedding for r in rows], float).reshape(-1, size), scale, LIMIT)


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, pairs: int = 4, seed: int = 1, store: TableStore | None = None
) -> DataFrame:
    """The cluster of every vector of ``vectors`` (``vec_id, embedding``) with ``size`` finite components.

    A component x counts as ``floor(scale * x)``, so all distances and centroids are exact and
    don't depend on how the rows are spread.  Each of ``rounds`` rounds assigns every vector to
    the nearest centroid, of several the one with the smaller number, and moves each centroid
    to the rounded-down mean of its vectors; one without vectors stays.  Vectors are then
    assigned once more.  Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia``
    and ``inertia`` (sums of these distances), and ``centroid_sha256`` of the cluster's centroid.

    Vectors that are missing, of another length or with a component that is missing or not
    finite are left out.  Repeated rows are separate vectors.  With fewer than ``k`` vectors each
    starts a cluster; a table without any gives no rows.  Components beyond ``2**27`` count as
    that, and sums beyond 64 bits as the largest value.  Other columns are ignored.
    """
    store = store or TableStore(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    centroids = starting_vectors(vectors, size, scale, k, seed)
    pivots = pivot_pairs(centroids, pairs)
    schema = "vec_id bigint, point array<int>, to_pivots array<double>"
    points = store.save(vectors.mapInArrow(_prepare(size, scale, pivots), schema), "points")
    sums_schema = "cluster int, n bigint, " + ", ".join(f"s{i} bigint" for i in range(size))
    for _ in range(rounds if len(centroids) else 0):
        totals = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ["n", *(f"s{i}" for i in range(size))]]
        for row in points.mapInArrow(_sums(centroids, pivots), sums_schema).groupBy("cluster").agg(*totals).collect():
            centroids[row.cluster] = [int(row[f"s{i}"]) // int(row.n) for i in range(size)]

    assigned = store.save(points.mapInArrow(_assign(centroids, pivots), "vec_id bigint, cluster int, distance bigint"), "assigned")
    inertia = {r.cluster: int(r.inertia) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    total = min(sum(inertia.values()), LONGEST)
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = [(c, min(of, LONGEST), total, digest[c]) for c, of in inertia.items()]
    facts = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
