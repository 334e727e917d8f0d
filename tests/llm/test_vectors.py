import hashlib

import numpy as np
import pytest

from ratingworks.llm.clusters import cluster_vectors, nearest, pivot_distances, pivot_pairs, squared_distances
from ratingworks.llm.whitening import leading_eigenvectors, whiten_vectors

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, x int, label int"


def vectors(spark, rows):
    """Further columns have names that the operators use inside."""
    return spark.createDataFrame([(i, None if v is None else [None if e is None else float(e) for e in v], "c", 1, 2) for i, v in rows], SCHEMA)


def cloud(n, size, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    return (centres[rng.integers(0, 6, n)] + 0.4 * rng.normal(size=(n, size)) * np.linspace(1, 3, size)).astype(np.float32)


def odd_vectors(size):
    good = [(i, v) for i, v in enumerate(cloud(150, size))]
    copies = [(200 + i, good[0][1]) for i in range(60)] + [(5, good[5][1]), (None, good[6][1])]
    bad = [(300, None), (301, []), (302, [1.0] * (size - 1)), (303, [None] * size), (304, [float("nan")] * size), (305, [float("inf")] + [0.0] * (size - 1))]
    return good + copies, bad


def test_clusters_equal_plain_search(spark):
    size, k, rounds = 8, 7, 3
    good, bad = odd_vectors(size)
    got = sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance) for r in cluster_vectors(vectors(spark, good + bad), k=k, rounds=rounds, size=size).collect())

    points = np.floor(64 * np.array([v for _, v in good], float)).astype(int)
    place = [hashlib.sha256(f"1:{i}".encode()).hexdigest() if i is not None else "x" for i, _ in good]
    centroids = points[sorted(range(len(good)), key=place.__getitem__)[:k]]
    for step in range(rounds + 1):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if step < rounds:
            centroids = np.array([points[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c] for c in range(k)])
    assert got == sorted((-1 if i is None else i, int(c), int(distance[row, c])) for row, ((i, _), c) in enumerate(zip(good, cluster)))


def test_cluster_sums_and_small_tables(spark):
    rows = cluster_vectors(vectors(spark, [(1, [1, 0]), (2, [1, 0]), (3, [-1, 2.01])]), k=2, size=2, rounds=2).collect()
    assert {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    for r in rows:
        assert r.cluster_inertia == sum(o.distance for o in rows if o.cluster == r.cluster)
    assert hashlib.sha256(b"64,0").hexdigest() in {r.centroid_sha256 for r in rows}
    assert cluster_vectors(vectors(spark, []), size=2).count() == 0
    assert cluster_vectors(vectors(spark, [(1, None)]), size=2).count() == 0
    extreme = cluster_vectors(vectors(spark, [(1, [3e38, -3e38]), (2, [0, 0])]), k=1, size=2, rounds=0).collect()
    assert sorted(r.distance for r in extreme) == [0, 2**55]


def test_pivots_leave_out_centroids_without_changing_the_result():
    points = np.floor(64 * cloud(3000, 6, seed=3)).astype(np.int64)
    centroids = points[:40]
    pivots = pivot_pairs(centroids, 4)
    cluster, distance, computed = nearest(points, pivot_distances(points, pivots), centroids, pivots)
    plain = np.stack([squared_distances(points, c) for c in centroids], axis=1)
    assert (cluster == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()
    assert computed < 0.5 * plain.size
    assert len(pivot_pairs(np.ones((3, 2), np.int64), 2)) == 0


def test_whitened_vectors_equal_dense_eigenvectors(spark):
    size = 10
    good, bad = odd_vectors(size)
    table = whiten_vectors(vectors(spark, good + bad)).toPandas()
    points = np.floor(256 * np.array([v for _, v in good], float))
    fit = np.unique(points, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = {i: row for (i, _), row in zip(good, (points - fit.mean(axis=0)) @ directions / np.sqrt(values))}
    assert len(table) == 4 * len(good) and (table["n"] == len(fit)).all() and table["identity_error"].max() < 1e-9
    for component in range(4):
        rows = table[(table["component"] == component + 1) & table["vec_id"].notna()]
        wanted = np.array([expected[i][component] for i in rows["vec_id"].astype(int)])
        assert np.allclose(rows["whitened"], wanted * np.sign((wanted * rows["whitened"]).sum()), atol=1e-8)
        assert np.allclose(rows["explained"], values[component] / np.cov(fit.T, bias=True).trace())
    exact = {i: int(((len(fit) * p.astype(int) - fit.sum(axis=0).astype(int)) ** 2).sum()) for (i, _), p in zip(good, points)}
    assert all(r.deviation == exact[int(r.vec_id)] for r in table.dropna().itertuples())


def test_whitening_without_variance(spark):
    assert whiten_vectors(vectors(spark, [])).count() == 0
    assert whiten_vectors(vectors(spark, [(1, [1, 2]), (2, [1, 2]), (3, None)])).count() == 0
    flat = whiten_vectors(vectors(spark, [(i, [i, 2 * i, 5]) for i in range(5)])).collect()
    assert {r.component for r in flat} == {1} and len(flat) == 5
    assert whiten_vectors(vectors(spark, [(1, [3e38, 0]), (2, [0, 1])])).filter("deviation IS NULL").count() == 2


def test_large_matrix_needs_few_products():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    matrix = (basis * np.linspace(1, 100, 200)) @ basis.T
    products = []
    values, found = leading_eigenvectors(lambda block: products.append(1) or matrix @ block, 200, 3)
    assert np.allclose(values, np.linspace(1, 100, 200)[:-4:-1]) and np.allclose(np.abs(found.T @ basis[:, :-4:-1]), np.eye(3), atol=1e-8)
    with pytest.raises(ArithmeticError):
        leading_eigenvectors(lambda block: matrix @ block, 200, 3, rounds=2)
