"""Smooth movie effects against a dense solve, and bursts against all labellings of short series."""

import datetime as dt
import itertools
import math

import numpy as np

from ratingworks.operators.trends import burst_weeks, movie_drift, rating_bursts, smooth_effects
from tests import fixture

DAY = 86_400


def test_effects_equal_dense_solve():
    rng = np.random.default_rng(0)
    for k in (1, 2, 9):
        months, n = np.cumsum(rng.integers(1, 5, k)), rng.integers(1, 400, k)
        total = rng.normal(size=k) * n
        matrix = np.diag(n.astype(float))
        matrix[0, 0] += 2.5
        for i, gap in enumerate(np.diff(months)):
            matrix[i : i + 2, i : i + 2] += 1000 / gap * np.array([[1, -1], [-1, 1]])
        assert np.allclose(smooth_effects(months, n, total, 2.5), np.linalg.solve(matrix, total))


def test_many_movies_are_solved_at_once():
    rng = np.random.default_rng(4)
    size = np.array([3, 1, 12, 1, 7])
    months = np.concatenate([np.cumsum(rng.integers(1, 9, k)) for k in size])
    n, total = rng.integers(1, 50, len(months)), rng.normal(size=len(months))
    ends = np.cumsum(size)
    alone = [smooth_effects(months[e - k : e], n[e - k : e], total[e - k : e], 1.5) for k, e in zip(size, ends)]
    assert np.allclose(smooth_effects(months, n, total, 1.5, size=size), np.concatenate(alone), rtol=1e-12)


def test_drift_by_month(spark):
    january, march = (int(dt.datetime(2020, m, 1, tzinfo=dt.timezone.utc).timestamp()) for m in (1, 3))
    rows = [(1, 1, 5.0, january), (2, 1, 4.0, march - 1), (3, 1, 2.0, march), (1, 2, 4.5, march), (2, 2, 3.5, march + 30 * DAY)]
    got = {(r.movieId, r.month): (r.n, r.effect) for r in movie_drift(fixture.ratings(spark, rows), 3.0, 1.0).collect()}
    assert set(got) == {(1, dt.date(2020, m, 1)) for m in (1, 2, 3)} | {(2, dt.date(2020, 3, 1))}
    assert got[2, dt.date(2020, 3, 1)] == (2, 2.0 / 3)
    assert movie_drift(fixture.ratings(spark, []), 3.0, 1.0).count() == 0


def test_bursts_equal_exhaustive_search():
    rng = np.random.default_rng(1)
    totals = rng.integers(20, 200, 8)
    counts = np.minimum(totals, rng.poisson(totals * rng.choice([0.03, 0.05, 0.2], (30, 8))))
    share = np.full(30, 0.05)
    found = burst_weeks(counts, totals, share)

    def cost(r, labels):
        s = np.where(labels, 0.1, 0.05)
        begins = sum(b and not a for a, b in zip((False, *labels), labels))
        return (-r * np.log(s) - (totals - r) * np.log(1 - s)).sum() + begins * math.log(8)

    for r, labels in zip(counts, found):
        assert np.isclose(cost(r, labels), min(cost(r, x) for x in itertools.product((False, True), repeat=8)))
    assert found.any() and not found.all(axis=1).any()


def test_planted_burst_is_found(spark):
    monday = 2600 * 7 * DAY + 4 * DAY
    rows = [(w * 100 + i, i % 10 if w not in (20, 21) or i < 30 else 3, 4.0, monday + w * 7 * DAY + i) for w in range(40) for i in range(60)]
    got = rating_bursts(fixture.ratings(spark, rows)).collect()
    first = dt.date(1970, 1, 5) + dt.timedelta(weeks=2620)
    assert [(r.movieId, r.first_week, r.last_week, r.n) for r in got] == [(3, first, first + dt.timedelta(weeks=1), 66)]
    assert first.weekday() == 0 and math.isclose(got[0].usual_n, 120 * (38 * 6 + 66) / 2400)
    assert rating_bursts(fixture.ratings(spark, [])).count() == 0
