"""Top-N recommendations and the movie leaderboard under a fitted bias model.

Under the additive model a user's predicted rating of a movie is
``mu + b_u + s(m)`` with ``s(m) = b_m + b_g(genres of m) + b_y(year of m)``, so
every user ranks unrated movies in the same global order of ``s``.  A user's
top ``N`` unrated movies are therefore the first ``N`` global ranks that are
not among the user's rated movies, found without pairing users with movies:

* give each candidate movie its global rank ``g`` (1 = best);
* for a user with rated ranks ``r_1 < r_2 < ...`` (position ``i``), the number
  of unrated ranks before ``r_i`` is ``r_i - i``; only rated movies with
  ``r_i - i < N`` shift the answer;
* the ``t``-th unrated rank is ``t`` plus the number of those with
  ``r_i - i < t``.

The per-user ordering runs over the user's rated rows, at most one per movie,
so a group is bounded by the catalogue size however the data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingworks.operators.model import BiasModel, Saver, keep, lookup


def movie_scores(model: BiasModel, movie_keys: DataFrame) -> DataFrame:
    """``s(m) = b_m + b_g + b_y`` for each movie with its genres and year."""
    t = model.tables
    scored = lookup(lookup(lookup(movie_keys, t["b_m"], "movieId"), t["b_g"], "genres"), t["b_y"], "year")
    return scored.select(
        "movieId", "b_m", "b_g", "b_y", (F.col("b_m") + F.col("b_g") + F.col("b_y")).alias("s")
    )


def leaderboard(effects: DataFrame, mu: float, movies: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` movies with the highest ``mu + b_m``, ties to the smaller id."""
    scored = effects.filter(F.col("movieId").isNotNull()).select(
        "movieId", (F.lit(mu) + F.col("b_m")).alias("score")
    )
    top = scored.orderBy(F.desc("score"), "movieId").limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), "movieId")))
    return ranked.join(movies.select("movieId", "title"), "movieId", "left").select(
        F.col("rank").cast("int").alias("rank"), "movieId", "title", "score"
    )


def first_unrated(users: DataFrame, rated: DataFrame, ranks: DataFrame, n: int) -> DataFrame:
    """For each of the ``users``, the first ``n`` movies of ``ranks`` that the user hasn't rated, with their ``rank`` from 1 to ``n``.

    ``users`` has a row per user, ``rated`` the ``userId, movieId`` of their ratings and ``ranks`` the movies with their global
    ranks ``g``.  A user with ``k`` ratings needs the first ``k + n`` ranks at most, so later ones than the most active user
    needs are left out before ratings and ranks meet.
    """
    most = rated.groupBy("userId").count().agg(F.max("count")).first()[0] or 0
    ranks = F.broadcast(ranks.filter(F.col("g") <= most + n))  # no more movies than one user has rated, and n
    per_user = Window.partitionBy("userId").orderBy("g")
    gaps = (
        rated.join(F.broadcast(ranks.select("movieId", "g")), "movieId")
        .withColumn("_gap", F.col("g") - F.row_number().over(per_user))
        .filter(F.col("_gap") < n)
        .groupBy("userId")
        .agg(*[F.count_if(F.col("_gap") == j).alias(f"_c{j}") for j in range(n)])
    )
    # t-th unrated global rank = t + number of rated ranks with gap below t.
    slots = [F.lit(t) + sum((F.coalesce(f"_c{j}", F.lit(0)) for j in range(t)), F.lit(0)) for t in range(1, n + 1)]
    wanted = users.join(gaps, "userId", "left").select(*users.columns, F.posexplode(F.array(*slots)).alias("_i", "g"))
    return wanted.join(ranks, "g").withColumn("rank", (F.col("_i") + 1).cast("int")).drop("_i", "g")


def recommend(fit_set: DataFrame, model: BiasModel, movies: DataFrame, n: int = 10, save: Saver = keep) -> DataFrame:
    """Per user of ``fit_set``, the ``n`` unrated movies with the highest prediction.

    Candidates are the movies of the movie effect table; genres and year come
    from the catalogue ``movies``; candidates without a prediction are
    skipped.  Returns ``userId, rank, movieId, pred``.
    """
    keys = movies.select("movieId", "genres", "year")
    candidates = model.tables["b_m"].select("movieId").filter(F.col("movieId").isNotNull())
    scores = movie_scores(model, candidates.join(keys, "movieId", "left")).filter(F.col("s").isNotNull())
    # The global order of candidates; one row per catalogued movie.
    ranks = save(scores.withColumn("g", F.row_number().over(Window.orderBy(F.desc("s"), "movieId"))), "movie_ranks")
    users = fit_set.select("userId").distinct().join(model.tables["b_u"], "userId")
    picked = first_unrated(users, fit_set.select("userId", "movieId"), ranks, n)
    pred = F.lit(model.mu) + F.col("b_m") + F.col("b_u") + F.col("b_g") + F.col("b_y")
    return picked.select("userId", "rank", "movieId", pred.alias("pred"))


def most_rated(fit_set: DataFrame, users: DataFrame, n: int = 10, save: Saver = keep) -> DataFrame:
    """Per user of ``users``, the ``n`` movies with the most ratings that the user hasn't rated, as ``userId, rank, movieId``."""
    counts = fit_set.groupBy("movieId").count()
    ranks = save(counts.select("movieId", F.row_number().over(Window.orderBy(F.desc("count"), "movieId")).alias("g")), "popular_ranks")
    rated = fit_set.select("userId", "movieId").join(users, "userId", "left_semi")
    return first_unrated(users, rated, ranks, n).select("userId", "rank", "movieId")


def list_quality(lists: DataFrame, held_out: DataFrame) -> DataFrame:
    """One row that judges the ``lists`` (``userId, rank, movieId``) of all users with ``held_out`` ratings.

    A hit is a held-out rating of a movie in its user's list.  Means and shares of nothing are null.
    """
    users = held_out.select("userId").distinct()
    found = held_out.select("userId", "movieId", "rating").join(lists.select("userId", "movieId", "rank"), ["userId", "movieId"], "left")
    hits, rows = F.count("rank"), F.nullif(F.count("*"), F.lit(0))
    judged = found.agg(
        F.count_distinct("userId").alias("users"),
        hits.alias("hits"),
        (hits / rows).alias("recall"),
        (F.coalesce(F.sum(1 / F.col("rank")), F.lit(0.0)) / rows).alias("mean_reciprocal_rank"),
        F.avg(F.when(F.col("rank").isNotNull(), F.col("rating"))).alias("mean_hit_rating"),
    )
    shown = lists.join(users, "userId", "left_semi").agg(F.count_distinct("movieId").alias("movies"))
    return judged.crossJoin(shown)  # one row each
