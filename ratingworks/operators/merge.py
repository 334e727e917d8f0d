"""Upserting delivered ratings into the clean ratings table.

Candidates per ``(userId, movieId)`` are the clean row and every good delivered
line of the pair.  The winner has the largest ``timestamp``; on a tie a
delivered line beats the clean row, and among lines the larger
``(file_name, line_no)`` wins.  The rule is a maximum over a total order, so
the merge is one hash aggregation, re-applying a delivery changes nothing and
the order in which files are applied does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGED_COLUMNS = ["userId", "movieId", "rating", "timestamp", "from_delivery"]


def _candidates(clean: DataFrame, lines: DataFrame) -> DataFrame:
    base = clean.select(
        "userId",
        "movieId",
        "rating",
        "timestamp",
        F.lit(False).alias("from_delivery"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
    )
    new = lines.select(
        "userId", "movieId", "rating", "timestamp", F.lit(True).alias("from_delivery"), "file_name", "line_no"
    )
    return base.unionByName(new)


def winning_candidates(clean: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per pair of either input, with the winning candidate ``w`` and where it was delivered."""
    best = F.max(
        F.struct("timestamp", "from_delivery", "file_name", "line_no", "rating")
    ).alias("w")
    return _candidates(clean, lines).groupBy("userId", "movieId").agg(best)


def merge_deliveries(clean: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per pair of either input: the winning candidate and whether it was delivered."""
    return winning_candidates(clean, lines).select("userId", "movieId", "w.rating", "w.timestamp", "w.from_delivery")


def refreshed_user_effects(merged: DataFrame, movie_effects: DataFrame, mu: float, lam: float) -> DataFrame:
    """The user effect ``(userId, n, b_u)`` of every user with a delivered rating among the ``merged`` ones.

    Movie effects stay as they are; ratings of movies without one don't count, and a user
    left with none gets 0.
    """
    users = merged.filter("from_delivery").select("userId").distinct()
    rest = F.col("rating") - F.lit(mu) - F.col("b_m")
    rated = merged.join(users, "userId", "left_semi").join(movie_effects, "movieId", "left")
    return rated.groupBy("userId").agg(
        F.count("b_m").alias("n"),
        F.when(F.count("b_m") > 0, F.sum(rest) / (F.count("b_m") + F.lit(lam))).otherwise(0.0).alias("b_u"),
    )
