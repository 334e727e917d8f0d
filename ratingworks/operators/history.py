"""Ratings in the order in which they were made: what was known before each, and sittings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
SESSION_GAP = 1800  # seconds without a rating after which a new session begins


def known_before(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """``ratings`` with ``<name>_n`` and ``<name>_mean``: number and mean of the key's ratings with a smaller ``timestamp``.

    Totals run on two levels, over the days of a key and over the ratings of one of its days, so a
    movie with a tenth of all ratings is spread over as many tasks as it has days.
    """
    dated = ratings.withColumn("_day", F.floor(F.col("timestamp") / DAY))
    days = dated.groupBy(key, "_day").agg(F.count("*").alias("_n"), F.sum("rating").alias("_sum"))
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in ("_n", "_sum")])
    same_day = Window.partitionBy(key, "_day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    within = dated.withColumn("_n", F.count("*").over(same_day)).withColumn("_sum", F.coalesce(F.sum("rating").over(same_day), F.lit(0.0)))
    n, total = F.col("_n") + F.col("_n_before"), F.col("_sum") + F.col("_sum_before")
    joined = within.join(days, [key, "_day"])
    return joined.select(*ratings.columns, n.alias(f"{name}_n"), F.when(n > 0, total / n).alias(f"{name}_mean"))


def ratings_in_context(clean: DataFrame) -> DataFrame:
    """Each rating beside the number and mean of the earlier ratings of its movie and of its user.

    Ratings of the same second don't count for each other, and a mean of none is null.
    """
    rows = clean.select("userId", "movieId", "rating", "timestamp")
    return known_before(known_before(rows, "movieId", "movie"), "userId", "user")


def _sessions(parts: DataFrame, *keys: str) -> DataFrame:
    """Join parts (``session_start, session_end, n, total``) of the same ``keys`` that lie less than the gap apart."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    begins = F.coalesce(F.col("session_start") - F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1)) >= SESSION_GAP, F.lit(True))
    numbered = parts.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n").alias("n"), F.sum("total").alias("total")
    ).drop("_session")


def rating_sessions(valid: DataFrame) -> DataFrame:
    """The sittings of each user: ``userId, session_start, session_end, n, mean_rating``.

    Records of ``valid`` that repeat user, movie, rating and time count once.  Ratings are added up by
    second, then joined to sessions within each day of a user and last across days, so even a user who
    rates without end never has more than a day's seconds or the sessions of its days in one task.
    """
    distinct = valid.select("userId", "movieId", "rating", "timestamp").distinct()
    seconds = distinct.groupBy("userId", "timestamp").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    seconds = seconds.select("userId", F.floor(F.col("timestamp") / DAY).alias("_day"), F.col("timestamp").alias("session_start"), F.col("timestamp").alias("session_end"), "n", "total")
    whole = _sessions(_sessions(seconds, "userId", "_day").drop("_day"), "userId")
    return whole.select("userId", "session_start", "session_end", "n", (F.col("total") / F.col("n")).alias("mean_rating"))
