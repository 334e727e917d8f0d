"""The penalty sweep: every nested model at every lambda from one grouping of the ratings by user.

Models 2 to 5 add the movie, user, genres and year effects in turn, so at a given
lambda each model's effects are a prefix of model 5's, and each effect is fitted once for
the whole grid.  A movie's effects follow from its number of ratings and their sum, which each
rating carries along.  The ratings are grouped by user once, and then read three times: to fit the genres, to fit the
years and to score the test rows.  Only the effects of genres strings and years are held as arrays, as these are few
however many movies, users and ratings there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.polynomial import Polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.operators.model import Saver
from ratingworks.plans.store import TableStore

# The penalty grid 0, 0.25, ..., 5.
LAMBDAS = tuple(i * 0.25 for i in range(21))

# Model number of the first effect: model k uses the first k - 1 effects.
FIRST_MODEL = 2


NO_YEAR = -(2**31)

Effects = tuple[np.ndarray, np.ndarray]  # sorted keys, and a row of effects over the grid for each; the last row is for unseen keys


class UserRows:
    """The ratings of a batch of users, end to end."""

    def __init__(self, batch: pa.RecordBatch, groups: dict[str, Effects]):
        size = batch.column("rest").value_lengths().to_numpy()
        self.user = np.repeat(np.arange(batch.num_rows), size)
        self.rest, self.movie_n, self.movie_total, self.genres, self.year, self.test = (
            batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("rest", "movie_n", "movie_total", "genres", "year", "test")
        )
        self.train = ~self.test
        self.count = np.bincount(self.user[self.train], minlength=batch.num_rows)
        self.groups = []
        for name, (keys, effects) in groups.items():
            at = np.searchsorted(keys, getattr(self, name))
            self.groups.append((np.where(np.append(keys, 0)[at] == getattr(self, name), at, len(keys)), effects))

    def left(self, i: int, lam: float) -> list[np.ndarray]:
        """What is left of each rating after the movie, the user and each known group effect; nan from the first unseen key on."""
        steps = [self.rest - shrunken(self.movie_total, self.movie_n, lam)]
        sums = np.bincount(self.user[self.train], steps[0][self.train], len(self.count))
        steps.append(steps[0] - shrunken(sums, self.count, lam)[self.user])
        for at, effects in self.groups:
            steps.append(steps[-1] - effects[at, i])
        return steps


def shrunken(total: np.ndarray, n: np.ndarray, lam) -> np.ndarray:
    """Shrunken means; nan where there are no rows."""
    return np.divide(total, n + lam, out=np.full(total.shape, np.nan), where=n > 0)


def fit_group(users: DataFrame, name: str, grid: np.ndarray, groups: dict[str, Effects]) -> Effects:
    """The effects of the column ``name`` over the grid, fitted on what the ``groups`` before it leave."""
    names = [f"s{i}" for i in range(len(grid))]

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            own = UserRows(batch, groups)
            keys, code = np.unique(getattr(own, name)[own.train], return_inverse=True)
            parts = [np.bincount(code, minlength=len(keys))]
            parts += [np.bincount(code, own.left(i, lam)[-1][own.train], len(keys)) for i, lam in enumerate(grid)]
            for key, row in zip(keys.tolist(), np.stack(parts, axis=1)):
                total[key] = total[key] + row if key in total else row
        if total:
            columns = np.stack(list(total.values()), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), *(pa.array(c.astype(float)) for c in columns)], ["key", "n", *names])

    found = users.mapInArrow(sums, f"key bigint, n double, {', '.join(f'{c} double' for c in names)}").groupBy("key")
    found = found.agg(*[F.sum(c).alias(c) for c in ("n", *names)]).toPandas().sort_values("key")  # a row per genres string or year
    effects = shrunken(found[names].to_numpy(float), found[["n"]].to_numpy(float), grid)
    return found["key"].to_numpy(np.int64), np.vstack([effects, np.full(len(grid), np.nan)])


def sweep(
    train: DataFrame, test: DataFrame, mu: float, lambdas: Iterable[float] = LAMBDAS, rating: str = "rating", save: Saver | None = None,
    movies: DataFrame | None = None,
) -> DataFrame:
    """Tuning losses ``(model, lambda, rmse)`` of models 2 to 5.

    The rows carry the genres and year of their movie, unless the catalogue ``movies`` is given to take them from.
    A model's loss is null when any of its test predictions is null, or without test rows.
    """
    spark, save = train.sparkSession, save or TableStore(train.sparkSession)
    grid = np.array(list(lambdas), float)
    facts = train.groupBy("movieId").agg(F.count("*").alias("movie_n"), F.sum(rating).alias("movie_sum"))
    if movies is not None:
        facts = facts.join(movies.select("movieId", "genres", "year"), "movieId", "left")
    facts = save(facts, "sweep_movies")
    genres, year = F.xxhash64("genres").alias("genres"), F.coalesce(F.col("year").cast("int"), F.lit(NO_YEAR)).alias("year")
    rows = [
        df.join(facts, "movieId", "left").select("userId", F.col(rating).alias("rating"), "movie_n", "movie_sum", genres, year, F.lit(tested).alias("test"))
        for df, tested in ((train, False), (test, True))
    ]
    rows = rows[0].union(rows[1]).repartition("userId")  # sums of ratings take less room on the way than what mu leaves of them
    n, mean = F.coalesce("movie_n", F.lit(0)).cast("int"), F.lit(mu)
    total = F.coalesce(F.col("movie_sum") - n * mean, F.lit(0.0))
    rated = F.struct((F.col("rating") - mean).alias("rest"), n.alias("movie_n"), total.alias("movie_total"), "genres", "year", "test")
    users = rows.groupBy("userId").agg(F.collect_list(rated).alias("rows"))
    users = save(users.select(*[F.col(f"rows.{c}").alias(c) for c in ("rest", "movie_n", "movie_total", "genres", "year", "test")]), "sweep_users")
    groups: dict[str, Effects] = {}
    for name in ("genres", "year"):
        groups[name] = fit_group(users, name, grid, dict(groups))

    def errors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares, tests = np.zeros((4, len(grid))), 0
        for batch in batches:
            own = UserRows(batch, groups)
            tests += int(own.test.sum())
            for i, lam in enumerate(grid):
                squares[:, i] += [(step[own.test] ** 2).sum() for step in own.left(i, lam)]
        model, at = np.indices(squares.shape)
        columns = [model.ravel(), at.ravel(), squares.ravel(), np.full(squares.size, tests)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["model", "at", "squares", "tests"])

    scored = users.mapInArrow(errors, "model bigint, at bigint, squares double, tests bigint").groupBy("model", "at")
    losses = {(r.model, r.at): r.loss for r in scored.agg(F.sqrt(F.sum("squares") / F.nullif(F.sum("tests"), F.lit(0))).alias("loss")).collect()}
    table = []
    for model in range(4):
        for i, lam in enumerate(grid.tolist()):
            loss = losses.get((model, i))
            table.append((model + FIRST_MODEL, lam, None if loss is None or np.isnan(loss) else loss))
    return spark.createDataFrame(table, "model int, lambda double, rmse double")


def model_curve(losses: DataFrame, model: int) -> DataFrame:
    """The ``(lambda, rmse)`` series of one model."""
    return losses.filter(F.col("model") == model).select("lambda", "rmse")


def best_per_model(losses: DataFrame) -> DataFrame:
    """Least non-null loss of each model (null if all are null)."""
    return losses.groupBy("model").agg(F.min("rmse").alias("rmse"))


def best_lambda(curve: DataFrame, digits: int = 12) -> DataFrame:
    """The lambda with the least loss rounded to ``digits`` places; the smaller wins a tie."""
    least = F.min(F.struct(F.round("rmse", digits).alias("r"), "lambda", "rmse")).alias("b")
    return (
        curve.filter(F.col("rmse").isNotNull())
        .agg(least)
        .filter(F.col("b").isNotNull())
        .select("b.lambda", "b.rmse")
    )


def hashed_share(col: str, salt: str) -> F.Column:
    """A uniform value in [0, 1) fixed by ``md5(salt:value)``; the same key always gets the same value."""
    prefix = F.substring(F.md5(F.concat_ws(":", F.lit(salt), F.col(col).cast("string"))), 1, 8)
    return F.conv(prefix, 16, 10).cast("double") / F.lit(float(16**8))


def user_sample_sweep(
    train: DataFrame,
    test: DataFrame,
    fraction: float = 0.2,
    salt: str = "1:users",
    lambdas=LAMBDAS,
    save: Saver | None = None,
) -> DataFrame:
    """Tuning curves from the rows of a hashed ``fraction`` of the users.

    Whole users are kept or dropped, so each kept user's history is complete;
    test rows whose movie no longer occurs among the kept training rows are set
    aside, since their prediction would be undefined.  ``mu`` is the kept
    training mean.  Cheaper than :func:`sweep` by about ``1 / fraction``.
    """
    keep_user = hashed_share("userId", salt) < F.lit(float(fraction))
    save = save or TableStore(train.sparkSession)
    part_train = save(train.filter(keep_user), "user_sample_train")
    movies = part_train.select("movieId").distinct()
    part_test = test.filter(keep_user).join(movies, "movieId", "left_semi")
    mu = part_train.agg(F.avg("rating")).first()[0]
    return sweep(part_train, part_test, mu, lambdas=lambdas, save=save)


def interpolated_sweep(
    train: DataFrame, test: DataFrame, mu: float, lambdas: Iterable[float] = LAMBDAS, nodes: int = 7, save: Saver | None = None
) -> DataFrame:
    """:func:`sweep` fitted at ``nodes`` penalties only and interpolated to the rest of the grid.

    Every effect is a sum of terms ``1 / (n + lambda)``, so the squared loss is smooth in
    ``1 / (1 + lambda)``: the polynomial through its values at Chebyshev points of that range
    comes within a relative 0.0001 of each loss.  All rows of all users take part.
    """
    grid = np.array(list(lambdas), float)
    ends = 1 / (1 + np.array([grid.max(), grid.min()]))
    at = ends.mean() + np.diff(ends)[0] / 2 * np.cos(np.pi * (np.arange(nodes) + 0.5) / nodes)
    curves: dict[int, list] = {}
    for row in sorted(sweep(train, test, mu, lambdas=1 / at - 1, save=save).collect(), key=lambda r: r["lambda"]):
        curves.setdefault(row["model"], []).append(np.nan if row["rmse"] is None else row["rmse"] ** 2)
    table = []
    for model, squares in curves.items():
        losses = np.full(len(grid), np.nan)
        if np.isfinite(squares).all():
            losses = np.sqrt(Polynomial.fit(np.sort(at)[::-1], squares, nodes - 1)(1 / (1 + grid)))
        table += [(model, lam, None if np.isnan(r) else r) for lam, r in zip(grid.tolist(), losses.tolist())]
    return train.sparkSession.createDataFrame(table, "model int, lambda double, rmse double")
