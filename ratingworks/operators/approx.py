"""Sketch-based profiles for very large rating sets.

Each is one pass with mergeable sketches: HyperLogLog++ for distinct counts, a
quantile summary for quartiles and a frequent-items sketch for heavy movies.
Sketch sizes are fixed by their accuracy, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingworks.operators.explore import counts_by

QUANTILE_SCHEMA = T.StructType(
    [T.StructField("column", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("min", "q1", "median", "q3", "max")]
)


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users, movies and genres strings (a null genres counts once)."""
    null_genres = F.max(F.when(F.col("genres").isNull(), 1).otherwise(0))
    return df.agg(
        F.approx_count_distinct("userId", rsd).alias("users"),
        F.approx_count_distinct("movieId", rsd).alias("movies"),
        (F.approx_count_distinct("genres", rsd) + F.coalesce(null_genres, F.lit(0))).alias("genres"),
    )


def approx_quartiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of rating, timestamp and per-movie counts within ``1/accuracy`` in rank.

    Minimum and maximum are exact.
    """
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))

    def profile(frame: DataFrame, col: str, name: str) -> DataFrame:
        v = F.col(col).cast("double")
        q = F.percentile_approx(v, probs, accuracy)
        return frame.agg(F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max")).select(
            F.lit(name).alias("column"),
            "min",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
            "max",
        )

    per_movie = counts_by(df, "movieId")
    return (
        profile(df, "rating", "rating")
        .unionByName(profile(df, "timestamp", "timestamp"))
        .unionByName(profile(per_movie, "n", "movie_count"))
    )


def heavy_movies(df: DataFrame, share: float = 0.01, slack: float = 0.0005, tracked: int = 20_000) -> DataFrame:
    """Movies holding at least ``share`` of all rows, with estimated counts.

    A frequent-items sketch tracking ``tracked`` items estimates each count to
    within a few ``N / tracked``; movies whose estimate reaches
    ``(share - slack) * N`` are listed, so every movie at ``share`` is kept and
    none far below it.
    """
    k = int(1 / (share - slack)) + 1
    top = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(movieId, {k}, {tracked})").alias("_top"),
    )
    return (
        top.select("_n", F.explode("_top").alias("t"))
        .filter(F.col("t.count") >= (F.lit(share - slack) * F.col("_n")))
        .select(F.col("t.item").cast("bigint").alias("movieId"), F.col("t.count").cast("bigint").alias("n"))
    )
