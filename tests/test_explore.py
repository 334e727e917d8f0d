"""Exploration tables on the hand-sized fixture, and the exact quantile operator."""

import random

import numpy as np
import pytest

from ratingworks.operators import explore
from ratingworks.operators.quantiles import exact_quantiles
from ratingworks.sources.catalogue import parse_movie_lines
from tests import fixture


@pytest.fixture(scope="module")
def train(spark):
    return fixture.enriched(spark, fixture.TRAIN).cache()


@pytest.fixture(scope="module")
def movies(spark):
    return parse_movie_lines(fixture.movie_lines(spark)).cache()


def test_summary_of_rating(train):
    rows = {r["column"]: r for r in explore.column_summary(train).collect()}
    r = rows["rating"]
    assert (r["min"], r["q1"], r["median"], r["q3"], r["max"], r["mean"]) == (0.5, 1.875, 3.25, 4.125, 5.0, 3.0)
    assert rows["title"]["min"] is None and rows["title"]["rows"] == 8


def test_distinct_and_per_key_counts(train):
    d = explore.distinct_counts(train).first()
    assert (d["users"], d["movies"], d["genres"]) == (3, 4, 3)
    assert {r["movieId"]: r["n"] for r in explore.counts_by(train, "movieId").collect()} == {1: 3, 2: 2, 3: 2, 4: 1}
    assert {r["userId"]: r["n"] for r in explore.counts_by(train, "userId").collect()} == {1: 3, 2: 2, 3: 3}


def test_null_genres_is_one_distinct_value(spark):
    df = spark.createDataFrame([(1, 1, None), (2, 2, None), (3, 3, "A")], "userId bigint, movieId bigint, genres string")
    assert explore.distinct_counts(df).first()["genres"] == 2


def test_release_filter_and_boxplot(train, movies):
    after = explore.released_after(train)
    assert 3 not in {r["movieId"] for r in after.collect()}
    box = {r["release"]: r for r in explore.box_stats(explore.counts_with_release(train, movies)).collect()}
    b = box["1995"]
    assert (b["q1"], b["median"], b["q3"], b["lower"], b["upper"], b["outliers"]) == (2.25, 2.5, 2.75, 2, 3, [])


def test_boxplot_outliers(spark):
    counts = spark.createDataFrame([(i, "2000", n) for i, n in enumerate([1, 10, 11, 12, 13, 14, 100, 100])], "movieId bigint, release string, n bigint")
    b = explore.box_stats(counts).first()
    # q1 = 10.75 and q3 = 35.5, so the fences are -26.375 and 72.625.
    assert (b["q1"], b["q3"]) == (10.75, 35.5)
    assert b["outliers"] == [100, 100]
    assert (b["lower"], b["upper"]) == (1, 14)


def test_movie_and_genre_means(train, movies):
    means = {r["movieId"]: r["r"] for r in explore.movie_means(train, movies).collect()}
    assert means == {1: 4.5, 2: 3.25, 3: 1.25, 4: 1.5}
    tags = {r["tag"]: r["r"] for r in explore.tag_means(explore.genre_tags(explore.movie_means(train, movies))).collect()}
    assert tags == {"Comedy": 2.875, "Drama": 3.0}


def test_tags_keep_empty_pieces_and_null(spark):
    movies = spark.createDataFrame([(1, 1.0, "A||A"), (2, 2.0, ""), (3, 3.0, None)], "movieId bigint, r double, genres string")
    got = sorted((r["movieId"], r["pos"], r["tag"]) for r in explore.genre_tags(movies).collect())
    assert got == [(1, 1, "A"), (1, 2, ""), (1, 3, "A"), (2, 1, ""), (3, 1, None)]


def test_histogram_with_equal_counts_has_one_bin(spark):
    counts = spark.createDataFrame([(k, 7) for k in range(5)], "k bigint, n bigint")
    rows = explore.log_histogram(counts).collect()
    assert [(r["bin"], r["n_keys"]) for r in rows] == [(round(np.log10(7) / 0.1), 5)]


def test_histogram_covers_every_key(spark):
    counts = spark.createDataFrame([(k, 1 + k * k) for k in range(200)], "k bigint, n bigint")
    rows = explore.log_histogram(counts).collect()
    assert sum(r["n_keys"] for r in rows) == 200
    assert [r["bin"] for r in rows] == list(range(rows[0]["bin"], rows[-1]["bin"] + 1))


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_numpy(spark, seed):
    rng = random.Random(seed)
    values = [rng.randint(-10**12, 10**12) for _ in range(3000)] + [5] * 500
    doubles = [rng.random() * 1e-3 for _ in range(3500)]
    df = spark.createDataFrame([(v, d) for v, d in zip(values, doubles)], "a bigint, b double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs)
    for col, data in (("a", values), ("b", doubles)):
        want = np.quantile(np.array(data, dtype=float), probs)
        assert got[col] == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_chart_tables_by_hand(train, movies):
    assert [(r["pos"], r["userId"], r["movieId"]) for r in explore.preview(train, 3).collect()] == [(1, 1, 1), (2, 1, 2), (3, 1, 4)]
    counts = {r["rating"]: r["n"] for r in explore.frequencies(train).collect()}
    assert counts == {0.5: 1, 1.5: 1, 2.0: 1, 3.0: 1, 3.5: 1, 4.0: 1, 4.5: 1, 5.0: 1}
    assert {r["share"] for r in explore.shares(train).collect()} == {0.125}
    ranking = explore.tag_ranking(explore.tag_means(explore.genre_tags(explore.movie_means(train, movies))), 3.0).collect()
    assert sorted((r["pos"], r["tag"], r["r"], r["mean_rating"]) for r in ranking) == [(1, "Comedy", 2.875, 3.0), (2, "Drama", 3.0, 3.0)]


def test_ratings_are_counted_by_movie_before_titles_are_attached(train, movies):
    for table in (explore.movie_means(train, movies), explore.counts_with_release(train, movies)):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Join") < plan.index("Aggregate")
