"""The four bias effects solved jointly as one penalized least-squares problem.

Minimizes ``sum (rating - mu - b_m - b_u - b_g - b_y)^2 + lambda * sum b^2``.

Given the other effects, every user effect is a shrunken mean, so the users drop out of
the system exactly and only the catalogue's side is left: movies, genres and years.
Its vectors fit on the driver, as the catalogue doesn't grow with the ratings.  The
system is solved by conjugate gradients; a step sends the catalogue's effects to the
stored ratings of each user and adds up what returns per movie.  The preconditioner
solves movies, genres and years among themselves, which is what would converge slowly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.operators.items import ITEM_KEYS, group_codes, number_items
from ratingworks.operators.model import BiasModel, Saver
from ratingworks.plans.store import TableStore

JOINT_EFFECT_NAMES = {"b_m": "movie", "b_u": "user", "b_g": "genres", "b_y": "year"}
LEAST_PENALTY = 1e-6  # as the penalty falls to 0, the solution tends to the one of least norm


class Catalogue:
    """The sides of the system that belong to movies; ``items`` has a row per movie, genres and year that occur together."""

    def __init__(self, items: pd.DataFrame, lam: float):
        self.count, self.lam = items["n"].to_numpy(float), lam
        self.codes, self.keys = [], []
        for key in ITEM_KEYS.values():
            codes, keys = group_codes(items, key)
            self.codes.append(codes + sum(map(len, self.keys)))
            self.keys.append(keys)
        self.movies, self.size = len(self.keys[0]), sum(map(len, self.keys))
        self._prepare()

    def gather(self, effects: np.ndarray) -> np.ndarray:
        """The sum of each item's effects."""
        return sum(effects[c] for c in self.codes)

    def scatter(self, values: np.ndarray) -> np.ndarray:
        """The sum of its items' values for each effect."""
        return sum(np.bincount(c, values, self.size) for c in self.codes)

    def _prepare(self) -> None:
        movie, *rest = self.codes
        rest = [c - self.movies for c in rest]
        small = np.zeros((self.size - self.movies,) * 2)
        self.own = np.bincount(movie, self.count, self.movies) + self.lam
        for a in rest:
            for b in rest:
                np.add.at(small, (a, b), self.count)
        rows = pd.DataFrame({"movie": movie, "item": np.arange(len(movie))})
        pairs = rows.merge(rows, on="movie")
        i, j = pairs["item_x"].to_numpy(), pairs["item_y"].to_numpy()
        weight = self.count[i] * self.count[j] / self.own[pairs["movie"]]
        for a in rest:
            for b in rest:
                np.subtract.at(small, (a[i], b[j]), weight)
        self.inverse = np.linalg.inv(small + self.lam * np.eye(len(small)))

    def precondition(self, r: np.ndarray) -> np.ndarray:
        """Solve the system without users."""
        movie, *rest = self.codes
        first = r[: self.movies] / self.own
        carried = sum(np.bincount(c, self.count * first[movie], self.size) for c in rest)[self.movies :]
        effects = np.concatenate([np.zeros(self.movies), self.inverse @ (r[self.movies :] - carried)])
        back = np.bincount(movie, self.count * sum(effects[c] for c in rest), self.movies)
        effects[: self.movies] = first - back / self.own
        return effects


def conjugate_gradients(
    apply: Callable[[np.ndarray], np.ndarray], target: np.ndarray, precondition: Callable, lam: float, max_iter: int
) -> tuple[np.ndarray, int]:
    """Solve a system whose eigenvalues are ``lam`` at least, until no value can be off by more than 1e-5.

    With a very small ``lam`` that can't be shown in double precision; then the residual
    has to fall by 13 digits.  Raises if ``max_iter`` steps don't suffice.
    """
    x, r = np.zeros_like(target), target.copy()
    enough = max(1e-5 * lam, 1e-13 * np.linalg.norm(target))
    p = z = precondition(r)
    for step in range(max_iter):
        if np.linalg.norm(r) <= enough:
            return x, step
        q = apply(p)
        alpha = (r @ z) / (p @ q)
        x, before = x + alpha * p, r @ z
        r = r - alpha * q
        z = precondition(r)
        p = z + (r @ z) / before * p
    raise RuntimeError(f"the joint model has not converged after {max_iter} steps")


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items of all users end to end, each user's first place there, and their number."""
    column = batch.column("items")
    size = column.value_lengths().to_numpy()
    return column.flatten().to_numpy(), np.cumsum(size) - size, size


def joint_fit(
    df: DataFrame, lam: float, mu: float, max_iter: int = 300, save: Saver | None = None, movies: DataFrame | None = None
) -> tuple[BiasModel, int]:
    """The jointly fitted model of ``df`` (``userId, movieId, genres, year, rating``), and the number of steps.

    With the catalogue ``movies``, genres and years are taken from there, and ratings are only exchanged by movie and by user.
    Null keys are one group each.  For ``lam`` 0, the solution is the one with the least sum of
    squared effects.
    """
    spark, save = df.sparkSession, save or TableStore(df.sparkSession)
    penalty = max(float(lam), LEAST_PENALTY)
    all_keys = list(ITEM_KEYS.values())
    keys = all_keys if movies is None else ["movieId"]
    rest = (F.col("rating") - F.lit(mu)).alias("rest")
    items = df.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(rest).alias("total"))
    if movies is not None:
        items = items.join(movies.select(*all_keys), "movieId", "left")
    items = save(items, "joint_items")
    table = items.orderBy(*all_keys).toPandas()  # a row per rated movie
    catalogue = Catalogue(table, penalty)
    rated = number_items(df.select("userId", *keys, rest), table, keys).select("userId", "item", "rest")
    users = save(rated.repartition("userId").groupBy("userId").agg(F.collect_list("item").alias("items"), F.sum("rest").alias("total")), "joint_users")

    def through_users(effects: np.ndarray | None) -> np.ndarray:
        """Per item, the sum over its users of their shrunken mean of ``effects``, or of their ratings if it is None."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(len(table))
            for batch in batches:
                if batch.num_rows:
                    rows, first, size = _lists(batch)
                    sums = batch.column("total").to_numpy() if effects is None else np.add.reduceat(effects[rows], first)
                    out += np.bincount(rows, np.repeat(sums / (size + penalty), size), len(out))
            hit = np.flatnonzero(out)
            yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(out[hit])], ["item", "value"])

        found = users.mapInArrow(run, "item bigint, value double").groupBy("item").agg(F.sum("value").alias("value")).toPandas()
        out = np.zeros(len(table))
        out[found["item"]] = found["value"]
        return out

    def apply(effects: np.ndarray) -> np.ndarray:
        summed = catalogue.gather(effects)
        return catalogue.scatter(catalogue.count * summed - through_users(summed)) + penalty * effects

    target = catalogue.scatter(table["total"].to_numpy(float) - through_users(None))
    effects, steps = conjugate_gradients(apply, target, catalogue.precondition, penalty, max_iter)
    summed = catalogue.gather(effects)

    def user_effects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, first, size = _lists(batch)
                value = (batch.column("total").to_numpy() - np.add.reduceat(summed[rows], first)) / (size + penalty)
                yield pa.RecordBatch.from_arrays([batch.column("userId"), pa.array(value)], ["userId", "b_u"])

    tables, at = {}, 0
    for (name, key), found in zip(ITEM_KEYS.items(), catalogue.keys):
        values = pa.table({key: pa.Array.from_pandas(found), name: effects[at : at + len(found)]})
        tables[name] = spark.createDataFrame(values).select(F.col(key).cast(items.schema[key].dataType).alias(key), name)
        at += len(found)
    tables["b_u"] = save(users.mapInArrow(user_effects, "userId bigint, b_u double"), "joint_user_effects")
    return BiasModel(mu, float(lam), tables), steps


def effect_rows(model: BiasModel) -> DataFrame:
    """All effects as ``(effect, key, value)`` with the key as text (null for the null group)."""
    parts = [
        model.tables[name].select(
            F.lit(JOINT_EFFECT_NAMES[name]).alias("effect"), F.col(key).cast("string").alias("key"), F.col(name).alias("value")
        )
        for key, name in model.effects
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
