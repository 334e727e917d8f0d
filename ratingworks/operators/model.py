"""The additive regularized bias model.

    prediction = mu + b_m[movieId] + b_u[userId] + b_g[genres] + b_y[year]
    b_key      = sum(residual left by the earlier effects) / (rows of the key + lambda)

Effects are fitted once, in order, each as one grouped aggregation of the
residual the earlier effects leave; nothing is solved jointly or iterated, and
predictions are not clamped.  Keys are matched null-safely, so a null genres or
year is a group of its own, and an unseen key gives a null prediction.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Effect order of the model: (key column, effect column).
EFFECTS = (("movieId", "b_m"), ("userId", "b_u"), ("genres", "b_g"), ("year", "b_y"))
FEW_VALUES = {"genres", "year"}

Saver = Callable[[DataFrame, str], DataFrame]


def keep(df: DataFrame, name: str) -> DataFrame:
    return df


def lookup(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join ``table`` on ``key`` with null-safe equality; the key column is kept once."""
    right = table.withColumnRenamed(key, "_key")
    return df.join(right, df[key].eqNullSafe(right["_key"]), "left").drop("_key")


def global_mean(df: DataFrame, rating: str = "rating") -> float | None:
    """Mean of all ratings, each weighted equally."""
    return df.agg(F.avg(rating)).first()[0]


def shrunken_mean(df: DataFrame, key: str, residual: Column, lam: float, name: str, n: Column | None = None) -> DataFrame:
    """Per key: ``sum(residual) / (row count + lambda)``; a row counts as ``n`` rows if that is given."""
    rows = F.count(F.lit(1)) if n is None else F.sum(n)
    return df.groupBy(key).agg((F.sum(residual) / (rows + F.lit(float(lam)))).alias(name))


def rmse(df: DataFrame, rating: str = "rating", pred: str = "pred") -> Column:
    """Root mean squared error; null when any prediction is null."""
    err = F.avg(F.pow(F.col(rating) - F.col(pred), 2))
    return F.when(F.count(F.col(pred)) == F.count(F.lit(1)), F.sqrt(err))


@dataclass
class BiasModel:
    """A fitted model: ``mu``, ``lambda`` and one effect table per key."""

    mu: float
    lam: float
    tables: dict[str, DataFrame]
    effects: tuple = EFFECTS

    def transform(self, df: DataFrame, pred: str = "pred") -> DataFrame:
        """Attach every effect and ``pred = mu + b_m + b_u + b_g + b_y``."""
        out = df
        total = F.lit(self.mu)
        for key, name in self.effects:
            out = lookup(out, self.tables[name], key)
            total = total + F.col(name)
        return out.withColumn(pred, total)


def fit(
    df: DataFrame,
    lam: float,
    mu: float | None = None,
    effects=EFFECTS,
    rating: str = "rating",
    save: Saver = keep,
) -> BiasModel:
    """Fit the effects in order on ``df``.

    ``mu`` defaults to the mean rating of ``df``; pass another set's mean to
    refit on more data while keeping the tuning baseline.  Each effect table is
    passed through ``save`` (for example, written to storage) before the next
    stage reads it, so no stage re-derives the earlier ones.  Once only genres and
    years are left to fit, the rows are replaced by their sums per genres and year.
    """
    if mu is None:
        mu = global_mean(df, rating)
    tables: dict[str, DataFrame] = {}
    cur, n = df, F.lit(1)
    residual = F.col(rating) - F.lit(mu)
    for at, (key, name) in enumerate(effects):
        keys = [k for k, _ in effects[at:]]
        if cur is not df and "_n" not in cur.columns and FEW_VALUES.issuperset(keys):
            cur = save(cur.groupBy(*keys).agg(F.sum(residual).alias("_left"), F.count(F.lit(1)).alias("_n")), "left_by_group")
            residual, n = F.col("_left"), F.col("_n")
        table = save(shrunken_mean(cur, key, residual, lam, name, n), name)
        tables[name] = table
        cur = lookup(cur, table, key)
        residual = residual - n * F.col(name)
    return BiasModel(mu, lam, tables, tuple(effects))


def fit_rated(ratings: DataFrame, movies: DataFrame, lam: float, mu: float, save: Saver = keep) -> BiasModel:
    """:func:`fit` of all four effects on ``ratings`` (``userId, movieId, rating``) with genres and years from ``movies``.

    What a movie's ratings leave follows from their number and sum, so genres and years are fitted on sums per movie and on
    the user effects of each group's ratings.  The ratings are exchanged twice only, by movie and by user, and the catalogue's
    texts don't travel with them.
    """
    lam, rest = float(lam), F.col("rating") - F.lit(mu)
    sums = ratings.groupBy("movieId").agg(F.sum(rest).alias("_total"), F.count(F.lit(1)).alias("_n"))
    b_m = (F.col("_total") / (F.col("_n") + F.lit(lam))).alias("b_m")
    items = save(sums.join(movies.select("movieId", "genres", "year"), "movieId", "left").select("*", b_m), "b_m")
    left = F.sum(F.col("_total") - F.col("_n") * F.col("b_m")).alias("_left")
    groups = items.groupBy("genres", "year").agg(left, F.sum("_n").alias("_n")).select("*", F.monotonically_increasing_id().alias("_group"))
    groups = save(groups, "movie_groups")
    same = items["genres"].eqNullSafe(groups["genres"]) & items["year"].eqNullSafe(groups["year"])
    effects = items.join(groups, same).select("movieId", "b_m", "_group")

    rated = lookup(ratings, effects, "movieId").select("userId", (rest - F.col("b_m")).alias("_rest"), "_group")
    b_u = (F.sum("_rest") / (F.count(F.lit(1)) + F.lit(lam))).alias("b_u")
    users = save(rated.repartition("userId").groupBy("userId").agg(b_u, F.collect_list("_group").alias("_groups")), "b_u")
    taken = users.select("b_u", F.explode("_groups").alias("_group")).groupBy("_group").agg(F.sum("b_u").alias("_taken"))
    cur = save(groups.join(taken, "_group").select("genres", "year", "_n", (F.col("_left") - F.col("_taken")).alias("_left")), "left_by_group")

    b_g = save(shrunken_mean(cur, "genres", F.col("_left"), lam, "b_g", F.col("_n")), "b_g")
    b_y = shrunken_mean(lookup(cur, b_g, "genres"), "year", F.col("_left") - F.col("_n") * F.col("b_g"), lam, "b_y", F.col("_n"))
    tables = {"b_m": items.select("movieId", "b_m"), "b_u": users.select("userId", "b_u"), "b_g": b_g, "b_y": save(b_y, "b_y")}
    return BiasModel(mu, lam, tables)
