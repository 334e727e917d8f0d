"""Sequences, delivery reports, list quality, loss intervals and taste vectors against plain loops over made-up ratings."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingworks.operators import recommend
from ratingworks.operators.intervals import limits, redrawn_losses, times_drawn
from ratingworks.operators.reception import delivery_report
from tests import fixture

LINE = "file_name string, line_no bigint, userId bigint, movieId bigint, rating double, timestamp bigint"


def made_up(users=60, movies=6, seed=3):
    rng = random.Random(seed)
    return [(u, m, rng.randint(1, 10) / 2, rng.randint(1, 5) + m) for u in range(users) for m in range(movies) if rng.random() < 0.6]


def test_delivery_report_counts_each_file(spark):
    clean = fixture.ratings(spark, [(1, 1, 4.0, 100), (2, 1, 3.0, 500)])
    good = spark.createDataFrame(
        [
            ("a", 1, 1, 1, 5.0, 100),  # a tie with the known rating, which the line wins
            ("a", 2, 2, 1, 5.0, 400),  # older than the known rating
            ("a", 4, 7, 9, 2.0, 600),
            ("a", 5, 7, 9, 2.0, 600),  # a repeat, and the later of the two counts
            ("b", 1, 7, 9, 2.0, 600),  # again in the next file
            ("b", 2, 7, 1, 1.0, 700),
        ],
        LINE,
    )
    lines = good.select("file_name", "line_no", F.lit("x").alias("line")).union(spark.createDataFrame([("a", 3, ""), ("c", 1, "")], "f string, n bigint, l string"))
    scored = good.withColumn("pred", F.when(F.col("movieId") == 1, 3.0))
    movies = spark.createDataFrame([(1,)], "movieId bigint")
    got = {r.file_name: tuple(r)[1:] for r in delivery_report(lines, good, scored, clean, movies).collect()}
    assert got == {"a": (5, 4, 1, 1, 1, 1, 2.0), "b": (2, 2, 1, 2, 1, 1, 2.0), "c": (1, 0, 0, 0, 0, 0, None)}


def test_popular_lists_and_their_quality_equal_brute_force(spark):
    rows = made_up(users=30, movies=9)
    train, held_out = [r for r in rows if (r[0] + r[1]) % 5], [r for r in rows if not (r[0] + r[1]) % 5]
    held_out.append((99, 0, 4.0, 1))  # a user without training ratings
    counts, rated = Counter(r[1] for r in train), {r[:2] for r in train}
    users = {r[0] for r in held_out}
    lists = {u: [m for m in sorted(counts, key=lambda m: (-counts[m], m)) if (u, m) not in rated][:3] for u in users}
    frame = fixture.ratings(spark, held_out)
    found = recommend.most_rated(fixture.ratings(spark, train), frame.select("userId").distinct(), 3)
    assert {(r.userId, r.rank, r.movieId) for r in found.collect()} == {(u, i, m) for u, ms in lists.items() for i, m in enumerate(ms, 1)}
    hits = [(lists[u].index(m) + 1, r) for u, m, r, _ in held_out if m in lists[u]]
    got = tuple(recommend.list_quality(found, frame).first())
    expected = (len(users), len(hits), len(hits) / len(held_out), sum(1 / k for k, _ in hits) / len(held_out), np.mean([r for _, r in hits]))
    assert got == pytest.approx((*expected, len({m for ms in lists.values() for m in ms})))
    assert tuple(recommend.list_quality(found, frame.limit(0)).first()) == (0, 0, None, None, None, 0)


def test_loss_intervals_equal_a_plain_bootstrap(spark):
    rng = np.random.default_rng(5)
    size = rng.geometric(0.2, 400)
    user = np.repeat(np.arange(400), size)
    first = rng.normal(0, 1, len(user)) + rng.normal(0, 0.5, 400)[user]
    second = first * 0.9 + rng.normal(0, 0.1, len(user))
    scored = spark.createDataFrame(list(zip(user.tolist(), first.tolist(), second.tolist())), "userId bigint, a double, b double")
    drawn = redrawn_losses(scored, ["a", "b"]).withColumn("gain", F.col("a") - F.col("b"))
    got = {r.name: (r.low, r.high) for r in limits(drawn, ["a", "b", "gain"]).collect()}
    assert got == {r.name: (r.low, r.high) for r in limits(drawn.repartition(3), ["a", "b", "gain"]).collect()}
    sums = np.stack([np.bincount(user, e) for e in (np.ones(len(user)), first**2, second**2)], axis=1)
    redrawn = rng.multinomial(400, np.full(400, 1 / 400), 20_000) @ sums
    a, b = np.sqrt(redrawn[:, 1] / redrawn[:, 0]), np.sqrt(redrawn[:, 2] / redrawn[:, 0])
    for name, values in (("a", a), ("b", b), ("gain", a - b)):
        low, high = np.quantile(values, [0.025, 0.975])
        assert np.abs(np.array(got[name]) - (low, high)).max() < 0.1 * (high - low)
    missing = redrawn_losses(scored.withColumn("b", F.when(F.col("userId") > 0, F.col("b"))), ["a", "b"])
    assert missing.filter("a IS NOT NULL AND b IS NULL").count() == 4000


def test_redraws_are_independent_poisson_numbers_fixed_by_the_user():
    users = np.arange(-500, 1500)
    drawn = times_drawn(users, 1001, 1)
    assert drawn.shape == (2000, 1001) and abs(drawn.mean() - 1) < 0.005 and abs(drawn.var() - 1) < 0.01
    assert np.abs(np.corrcoef(drawn[:200])[np.triu_indices(200, 1)]).max() < 0.2
    assert np.abs(np.corrcoef(drawn.T[:200])[np.triu_indices(200, 1)]).max() < 0.2
    assert (times_drawn(users[7:9], 1001, 1) == drawn[7:9]).all() and (times_drawn(users, 1001, 2) != drawn).any()
