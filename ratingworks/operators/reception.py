"""What a delivered rating file holds, and how it fits the ratings and the model at hand."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.operators.merge import winning_candidates


def delivery_report(lines: DataFrame, good: DataFrame, scored: DataFrame, clean: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per ``file_name`` of ``lines``.

    ``good`` are the parsed lines, ``scored`` the same lines with ``pred``.  ``repeats`` counts lines that an earlier
    line, of this or an earlier file, equals in all four fields; ``applied`` those that become their pair's rating when
    all files are merged into ``clean``; ``new_users`` and ``unknown_movies`` distinct ids that ``clean`` and ``movies``
    lack; ``rmse`` is the model's error over the lines that it can predict.
    """

    def per_file(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("file_name").agg(F.count("*").alias(name))

    def unseen(key: str, known: DataFrame, name: str) -> DataFrame:
        return per_file(good.select("file_name", key).distinct().join(known.select(key).distinct(), key, "left_anti"), name)

    # Only the first of equal lines is no repeat, and it lies in the first of their files.
    firsts = good.groupBy("userId", "movieId", "rating", "timestamp").agg(F.min("file_name").alias("file_name"))
    applied = winning_candidates(clean, good).filter("w.from_delivery").select("w.file_name")
    errors = F.sqrt(F.avg(F.pow(F.col("rating") - F.col("pred"), 2)))
    parts = [
        per_file(lines, "lines"),
        scored.groupBy("file_name").agg(F.count("*").alias("good"), errors.alias("rmse")),
        per_file(firsts, "firsts"),
        per_file(applied, "applied"),
        unseen("userId", clean, "new_users"),
        unseen("movieId", movies, "unknown_movies"),
    ]
    joined = reduce(lambda a, b: a.join(b, "file_name", "left"), parts)
    joined = joined.na.fill(0, ["good", "firsts", "applied", "new_users", "unknown_movies"])
    return joined.select(
        "file_name", "lines", "good", (F.col("good") - F.col("firsts")).alias("repeats"), "applied", "new_users", "unknown_movies", "rmse"
    )
