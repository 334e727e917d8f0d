"""Similar movies, ratings in context and sessions against plain loops over made-up ratings."""

import random
from math import sqrt
from ratingworks.operators.history import rating_sessions, ratings_in_context
from tests import fixture


def made_up(users=40, movies=15, seed=1):
    """One user has rated every movie, and one movie has a rating of every user."""
    rng = random.Random(seed)
    pairs = [(u, m) for u in range(users) for m in range(movies) if m == 3 or u == 5 or rng.random() < 0.3]
    return [(u, m, rng.randint(1, 10) / 2, rng.choice([0, 86_399, 86_400, 200_000]) + rng.randint(0, 3)) for u, m in pairs]


def test_context_holds_earlier_ratings_only(spark):
    rows = made_up()
    for r in ratings_in_context(fixture.ratings(spark, rows)).collect():
        for name, key in (("movie", 1), ("user", 0)):
            before = [x[2] for x in rows if x[key] == r[f"{name}Id"] and x[3] < r.timestamp]
            assert r[f"{name}_n"] == len(before)
            assert r[f"{name}_mean"] == (sum(before) / len(before) if before else None)


def test_sessions_end_after_half_an_hour_without_ratings(spark):
    times = [86_000, 86_399, 86_400, 88_199, 89_999, 200_000, 201_799, 201_799, 203_599]
    rows = [(1, i, 4.0, t) for i, t in enumerate(times)] + [(1, 0, 4.0, 86_000), (1, 0, 2.0, 86_000), (2, 1, 1.0, 5)]
    random.Random(0).shuffle(rows)
    got = sorted(tuple(r) for r in rating_sessions(fixture.ratings(spark, rows)).collect())
    assert got == [(1, 86_000, 88_199, 5, 3.6), (1, 89_999, 89_999, 1, 4.0), (1, 200_000, 201_799, 3, 4.0), (1, 203_599, 203_599, 1, 4.0), (2, 5, 5, 1, 1.0)]
