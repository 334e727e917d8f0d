"""Sketch-based profiles stay within their stated error of the exact values."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ratingworks.operators import approx, explore
from ratingworks.plans.jobs import open_study


@pytest.fixture(scope="module")
def fit(spark, data_root):
    return open_study(spark, os.path.join(data_root, "sf0.01")).fit_set


def test_distinct_estimates_within_five_percent(fit):
    est = approx.approx_distinct(fit).first()
    exact = explore.distinct_counts(fit).first()
    for c in ("users", "movies", "genres"):
        assert abs(est[c] - exact[c]) <= 0.05 * exact[c]


def test_heavy_movies_are_listed_with_close_counts(fit):
    n = fit.count()
    exact = {r["movieId"]: r["n"] for r in explore.counts_by(fit, "movieId").collect()}
    got = {r["movieId"]: r["n"] for r in approx.heavy_movies(fit).collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.001 * n


def test_quartiles_hold_a_rank_near_the_target(fit):
    rows = {r["column"]: r for r in approx.approx_quartiles(fit).collect()}
    per_movie = explore.counts_by(fit, "movieId").select(F.col("n").alias("movie_count"))
    frames = {"rating": fit.select("rating"), "timestamp": fit.select("timestamp"), "movie_count": per_movie}
    for col, frame in frames.items():
        values = sorted(float(r[0]) for r in frame.collect() if r[0] is not None)
        count = len(values)
        assert rows[col]["min"] == values[0] and rows[col]["max"] == values[-1]
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = rows[col][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(p * count)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * count
