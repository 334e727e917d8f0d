"""Recommendations against brute force, and the joint solver against a dense solve."""

import numpy as np
import pytest

from ratingworks.operators import model as bias
from ratingworks.operators.joint import joint_fit
from ratingworks.operators.recommend import first_unrated, recommend
from ratingworks.sources.catalogue import parse_movie_lines
from tests import fixture

# A wider made-up training set: 6 users over the 4 fixture movies and one more.
ROWS = [
    (u, m, float(1 + (u * 7 + m * 3) % 9) / 2, u * 100 + m)
    for u in range(1, 7)
    for m in (1, 2, 3, 4)
    if (u + m) % 3 != 0
]


@pytest.fixture(scope="module")
def train(spark):
    return fixture.enriched(spark, ROWS).cache()


def test_recommendations_equal_brute_force(spark, train):
    model = bias.fit(train, 1.0)
    got = sorted((r["userId"], r["rank"], r["movieId"]) for r in recommend(train, model, parse_movie_lines(fixture.movie_lines(spark)), n=2).collect())
    b = {k: {r[0]: r[1] for r in model.tables[k].collect()} for k in ("b_m", "b_u", "b_g", "b_y")}
    rows = train.collect()
    keys = {r["movieId"]: (r["genres"], r["year"]) for r in rows}
    rated = {(r["userId"], r["movieId"]) for r in rows}
    want = []
    for u in sorted({r["userId"] for r in rows}):
        cands = []
        for m, (g, y) in keys.items():
            if (u, m) not in rated:
                cands.append((-(model.mu + b["b_m"][m] + b["b_u"][u] + b["b_g"][g] + b["b_y"][y]), m))
        for rank, (_, m) in enumerate(sorted(cands)[:2], start=1):
            want.append((u, rank, m))
    assert got == sorted(want)


def test_only_ranks_that_a_user_can_need_meet_the_ratings(spark):
    """Of 1,000 movies, users with three ratings at most need the first five ranks for two movies."""
    ranks = spark.createDataFrame([(m, 1001 - m) for m in range(1, 1001)], "movieId bigint, g int")
    users = spark.createDataFrame([(1,), (2,), (3,)], "userId bigint")
    rated = spark.createDataFrame([(1, 1000), (1, 999), (1, 997), (2, 5), (2, 999)], "userId bigint, movieId bigint")
    found = first_unrated(users, rated, ranks, 2)
    assert sorted(map(tuple, found.select("userId", "rank", "movieId").collect())) == [
        (1, 1, 998), (1, 2, 996), (2, 1, 1000), (2, 2, 998), (3, 1, 1000), (3, 2, 999)]


@pytest.mark.parametrize("lam", [1.5, 0.25, 0.0])
def test_joint_solution_matches_dense_solve(spark, train, lam):
    mu = 3.0
    rows = train.select("userId", "movieId", "rating", "genres", "year").collect()
    rows = [tuple(r) for r in rows] + [(1, 90, 4.5, None, None), (2, 90, 1.0, None, None), (3, 91, 2.0, None, 1999), (9, 91, 5.0, None, 1999)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, genres string, year int")
    model, steps = joint_fit(df, lam, mu)
    columns = {"b_u": 0, "b_m": 1, "b_g": 3, "b_y": 4}
    index = {}
    for r in rows:
        for name, c in columns.items():
            index.setdefault((name, r[c]), len(index))
    a = np.zeros((len(rows), len(index)))
    for i, r in enumerate(rows):
        a[i, [index[name, r[c]] for name, c in columns.items()]] = 1.0
    y = np.array([r[2] - mu for r in rows])
    solution = np.linalg.solve(a.T @ a + lam * np.eye(len(index)), a.T @ y) if lam else np.linalg.pinv(a) @ y
    got = {(name, r[0]): r[1] for name in columns for r in model.tables[name].collect()}
    assert set(got) == set(index) and steps > 0
    assert all(value == pytest.approx(solution[index[key]], abs=1e-5) for key, value in got.items())
    assert model.transform(df).filter("pred IS NULL").count() == 0


def test_joint_model_takes_genres_and_years_from_a_catalogue(spark, train):
    movies = parse_movie_lines(fixture.movie_lines(spark))
    narrow, wide = joint_fit(train.select("userId", "movieId", "rating"), 1.0, 3.0, movies=movies)[0], joint_fit(train, 1.0, 3.0)[0]
    for name, key in (("b_m", "movieId"), ("b_u", "userId"), ("b_g", "genres"), ("b_y", "year")):
        got, want = ({r[key]: r[name] for r in m.tables[name].collect()} for m in (narrow, wide))
        assert got == pytest.approx(want, abs=1e-5)


def test_joint_model_raises_if_it_does_not_converge(train):
    with pytest.raises(RuntimeError, match="not converged"):
        joint_fit(train, 1.0, 3.0, max_iter=1)
