"""The staged bias model, sweep and refit on the hand-sized fixture, with exact values."""

from fractions import Fraction as Fr

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingworks.operators import model as bias
from ratingworks.operators import tuning
from ratingworks.sources.catalogue import parse_movie_lines
from tests import fixture

EXPECTED = {
    0.0: {
        "b_m": {1: Fr(3, 2), 2: Fr(1, 4), 3: Fr(-7, 4), 4: Fr(-3, 2)},
        "b_u": {1: Fr(1, 12), 2: Fr(1, 8), 3: Fr(-1, 6)},
        "b_g": {"Comedy|Drama": Fr(0), "Drama": Fr(1, 24), "(no genres listed)": Fr(-1, 12)},
        "b_y": {1958: Fr(1, 48), 1995: Fr(-1, 120), 2001: Fr(0)},
    },
    1.0: {
        "b_m": {1: Fr(9, 8), 2: Fr(1, 6), 3: Fr(-7, 6), 4: Fr(-3, 4)},
        "b_u": {1: Fr(-1, 96), 2: Fr(1, 72), 3: Fr(-5, 32)},
        "b_g": {"Comedy|Drama": Fr(73, 1728), "Drama": Fr(1, 9), "(no genres listed)": Fr(-71, 192)},
        "b_y": {1958: Fr(-479, 1296), 1995: Fr(727, 3456), 2001: Fr(-71, 384)},
    },
}

# RMSE on the two held-out rows whose keys are all seen, after adding each effect.
LOSSES = {
    0.0: [0.901388, 0.866526, 0.875992, 0.860137],
    1.0: [0.485913, 0.495501, 0.494008, 0.794016],
}
KEYS = {"b_m": "movieId", "b_u": "userId", "b_g": "genres", "b_y": "year"}


@pytest.fixture(scope="module")
def train(spark):
    return fixture.enriched(spark, fixture.TRAIN).cache()


@pytest.fixture(scope="module")
def test_rows(spark):
    return fixture.enriched(spark, fixture.HELD_OUT[:2]).cache()


def test_global_mean_is_three(train):
    assert bias.global_mean(train) == 3.0


@pytest.mark.parametrize("lam", [0.0, 1.0])
def test_effects_match_exact_fractions(train, lam):
    model = bias.fit(train, lam)
    for name, expected in EXPECTED[lam].items():
        got = {r[KEYS[name]]: r[name] for r in model.tables[name].collect()}
        assert set(got) == set(expected)
        for k, v in expected.items():
            assert got[k] == pytest.approx(float(v), abs=1e-12)


def test_genres_and_years_are_fitted_on_sums(train):
    """The rows are read with their user effects once, not for each further effect."""
    stored = {}

    def save(df, name):
        stored[name] = df.cache()
        return stored[name]

    bias.fit(train, 1.0, save=save)
    assert stored["left_by_group"].count() == train.select("genres", "year").distinct().count()


def test_fit_with_a_catalogue_equals_the_staged_fit(spark):
    """Also for a movie without a catalogue line; ratings are stored per user once and never again."""
    rows, movies = [*fixture.TRAIN, (2, 5, 1.0, 900000012)], parse_movie_lines(fixture.movie_lines(spark))
    stored = {}

    def save(df, name):
        stored[name] = df.cache()
        return stored[name]

    model, staged = bias.fit_rated(fixture.ratings(spark, rows), movies, 1.0, 3.0, save=save), bias.fit(fixture.enriched(spark, rows), 1.0, mu=3.0)
    for name, key in KEYS.items():
        got, want = ({r[key]: r[name] for r in m.tables[name].collect()} for m in (model, staged))
        assert got == pytest.approx(want, abs=1e-12)
    assert max(df.count() for df in stored.values()) < len(rows)


def test_sweep_takes_genres_and_years_from_a_catalogue(spark, train, test_rows):
    movies, narrow = parse_movie_lines(fixture.movie_lines(spark)), ("userId", "movieId", "rating")
    found = tuning.sweep(train.select(*narrow), test_rows.select(*narrow), 3.0, lambdas=[0.0, 1.0], movies=movies)
    losses = {(r["model"], r["lambda"]): r["rmse"] for r in found.collect()}
    assert losses == pytest.approx({(m, lam): v for lam, row in LOSSES.items() for m, v in zip(range(2, 6), row)}, abs=1e-6)


def test_sweep_matches_separate_fits(train, test_rows):
    losses = {(r["model"], r["lambda"]): r["rmse"] for r in tuning.sweep(train, test_rows, 3.0, lambdas=[0.0, 1.0]).collect()}
    for lam, expected in LOSSES.items():
        for m, value in zip(range(2, 6), expected):
            assert losses[(m, lam)] == pytest.approx(value, abs=1e-6)


def test_sweep_holds_effects_of_genres_and_years_only(train, test_rows):
    """What is kept as arrays has a row per genres string or year, not per movie."""
    stored = {}

    def save(df, name):
        stored[name] = df.cache()
        return stored[name]

    tuning.sweep(train, test_rows, 3.0, lambdas=[0.0, 1.0], save=save)
    genres = tuning.fit_group(stored["sweep_users"], "genres", np.array([0.0, 1.0]), {})
    years, effects = tuning.fit_group(stored["sweep_users"], "year", np.array([0.0, 1.0]), {"genres": genres})
    assert len(genres[0]) == 3 and years.tolist() == [1958, 1995, 2001]
    for i, lam in enumerate([0.0, 1.0]):
        assert sorted(genres[1][:-1, i]) == pytest.approx(sorted(float(v) for v in EXPECTED[lam]["b_g"].values()), abs=1e-12)
        assert effects[:-1, i].tolist() == pytest.approx([float(v) for v in EXPECTED[lam]["b_y"].values()], abs=1e-12)


def test_mean_only_loss(spark, test_rows):
    scored = test_rows.withColumn("pred", F.lit(3.0))
    assert scored.agg(bias.rmse(scored)).first()[0] == pytest.approx(0.353553, abs=1e-6)


def test_unseen_key_gives_null_prediction_and_loss(spark, train):
    model = bias.fit(train, 1.0)
    cold = model.transform(fixture.enriched(spark, fixture.HELD_OUT[2:3]))
    assert cold.first()["pred"] is None
    assert cold.agg(bias.rmse(cold)).first()[0] is None


def test_uncatalogued_movie_is_kept_with_null_keys(spark):
    rows = fixture.enriched(spark, [(1, 5, 4.0, 1)]).first()
    assert rows["title"] is None and rows["genres"] is None and rows["year"] is None


def test_refit_keeps_given_mean(train):
    model = bias.fit(train, 1.0, mu=2.5)
    assert model.mu == 2.5
    b_m = {r["movieId"]: r["b_m"] for r in model.tables["b_m"].collect()}
    assert b_m[4] == pytest.approx((1.5 - 2.5) / 2)


def test_predictions_are_not_clamped(spark):
    tables = {
        "b_m": spark.createDataFrame([(1, 0.3)], "movieId bigint, b_m double"),
        "b_u": spark.createDataFrame([(1, 0.2)], "userId bigint, b_u double"),
        "b_g": spark.createDataFrame([("Comedy|Drama", 0.25)], "genres string, b_g double"),
        "b_y": spark.createDataFrame([(1995, 0.25)], "year int, b_y double"),
    }
    model = bias.BiasModel(4.5, 0.0, tables)
    scored = model.transform(fixture.enriched(spark, [(1, 1, 5.0, 5)])).first()
    assert scored["pred"] == pytest.approx(5.5)


def test_best_lambda_prefers_smaller_on_tie(spark):
    curve = spark.createDataFrame([(0.5, 0.9), (0.25, 0.9), (1.0, None), (2.0, 0.95)], "lambda double, rmse double")
    assert tuning.best_lambda(curve).first()["lambda"] == 0.25


def test_best_lambda_ignores_null_losses(spark):
    curve = spark.createDataFrame([(0.0, None), (0.25, 0.7)], "lambda double, rmse double")
    assert tuning.best_lambda(curve).first()["lambda"] == 0.25
