"""Interpolated tuning curves, the yearly test on later ratings, and refreshed user effects."""

import os

import pytest
from pyspark.sql import functions as F

from ratingworks.operators import model as bias
from ratingworks.operators.backtest import yearly_backtest
from ratingworks.operators.merge import refreshed_user_effects
from ratingworks.plans import jobs
from ratingworks.plans.store import TableStore

YEAR = 31_557_600


def test_interpolated_curves_are_close_to_the_exact_ones(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = {(r["model"], r["lambda"]): r["rmse"] for r in jobs.lambda_sweep(spark, data_dir).collect()}
    close = {(r["model"], r["lambda"]): r["rmse"] for r in jobs.approx_lambda_sweep_fixed(spark, data_dir).collect()}
    assert close.keys() == exact.keys()
    assert max(abs(close[k] / exact[k] - 1) for k in exact) < 1e-4


def test_each_year_is_scored_by_a_model_of_earlier_years(spark):
    rows = [(u, m, 0.5 + (u * 3 + m * 5 + y) % 10 / 2, "Drama" if m % 2 else None, 1990 + m % 3 if m % 4 else None, int((45.5 + y) * YEAR))
            for y in range(3) for u in range(y, 6 + y) for m in range(y * 5, 5 + y * 5 + 2)]
    rows.append((99, 98, 3.0, None, None, int(49.5 * YEAR)))  # a year in which every key is new
    ratings = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, genres string, year int, timestamp bigint")
    found = {(r["rating_year"], r["lambda"]): r for r in yearly_backtest(ratings, TableStore(spark)).collect()}
    assert {y for y, _ in found} == {2016, 2017} and len(found) == 42
    when = F.year(F.timestamp_seconds("timestamp"))
    for y in (2016, 2017):
        train = ratings.filter(when < y)
        test = ratings.filter(when == y).join(train.select("userId").distinct(), "userId").join(train.select("movieId").distinct(), "movieId")
        for lam in (0.0, 2.5):
            row = found[y, lam]
            scored = bias.fit(train, lam).transform(test)
            expected = scored.agg(bias.rmse(scored)).first()[0]
            assert (row["train_rows"], row["test_rows"]) == (train.count(), test.count())
            assert row["rmse"] == (None if expected is None else pytest.approx(expected, rel=1e-9))


def test_user_effects_after_a_delivery(spark):
    merged = spark.createDataFrame(
        [(1, 1, 5.0, False), (1, 2, 4.0, True), (2, 1, 1.0, False), (3, 9, 2.0, True), (4, 1, 2.0, True), (4, 9, 5.0, False)],
        "userId bigint, movieId bigint, rating double, from_delivery boolean")
    movies = spark.createDataFrame([(1, 0.5), (2, -0.5)], "movieId bigint, b_m double")
    found = {r["userId"]: (r["n"], r["b_u"]) for r in refreshed_user_effects(merged, movies, 3.0, 1.0).collect()}
    assert found == {1: (2, 1.0), 3: (0, 0.0), 4: (1, -0.75)}
