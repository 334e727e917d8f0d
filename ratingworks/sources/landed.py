"""Landed rating records: validation, one current rating per pair, and the quarantine.

A record is valid when ``movieId`` and ``timestamp`` are present and ``rating``
is one of the ten star values.  For each ``(userId, movieId)`` the current
rating is the valid record with the largest ``timestamp``, then ``received_at``,
then ``rating``.  Results don't depend on file layout or arrival order, and a hot
movie only means many small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingworks.functions.columns import is_valid_rating
from ratingworks.sources.schemas import RATINGS

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp", "received_at"]
PAIR = ["userId", "movieId"]


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read landed ratings stored as Parquet with a declared schema."""
    return spark.read.schema(RATINGS).parquet(path)


def is_valid_record() -> Column:
    return F.col("movieId").isNotNull() & F.col("timestamp").isNotNull() & is_valid_rating("rating")


def reject_reason() -> Column:
    """The first failed rule of a record, or null for a valid one."""
    return (
        F.when(F.col("movieId").isNull(), "null_movie")
        .when(F.col("timestamp").isNull(), "null_timestamp")
        .when(~is_valid_rating("rating"), "bad_rating")
    )


def current_per_pair(valid: DataFrame) -> DataFrame:
    """Keep the newest valid record per pair; exact repeats collapse to one row.

    Few records share a pair, so they are dealt out before they are sorted and compared, not after as well.
    """
    newest = F.max(F.struct("timestamp", "received_at", "rating")).alias("m")
    return (
        valid.repartition(*PAIR)
        .groupBy(*PAIR)
        .agg(newest)
        .select(*PAIR, "m.rating", "m.timestamp", "m.received_at")
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """One row per pair with a valid record, copied from its current record."""
    return current_per_pair(ratings.filter(is_valid_record()))


def assess_ratings(ratings: DataFrame) -> DataFrame:
    """Every distinct record with its ``copies`` and the ``reason`` for which it is rejected, null for the current one of its pair.

    Invalid records carry the first failed rule; valid ones that aren't current are ``superseded``, and so are all copies but
    one of a current record.  The records are dealt out once, by ranges of users, and sorted once: copies are neighbours then.  The
    result keeps that order, so that later sums by user have few rows to exchange; a very active user may span several tasks.
    """
    judged = ratings.select(*RATING_COLUMNS).repartitionByRange(*PAIR).withColumn("_invalid", reject_reason())
    newest = Window.partitionBy(*PAIR, F.col("_invalid").isNull()).orderBy(F.desc("timestamp"), F.desc("received_at"), F.desc("rating"))
    copies = F.count(F.lit(1)).over(newest.rangeBetween(Window.currentRow, Window.currentRow))
    placed = judged.select("*", copies.alias("copies"), F.row_number().over(newest).alias("_place"), F.rank().over(newest).alias("_rank"))
    superseded = F.when(F.col("_place") > 1, "superseded")
    return placed.filter("_place = _rank").select(*RATING_COLUMNS, "copies", F.coalesce("_invalid", superseded).alias("reason"))


def current_ratings(assessed: DataFrame) -> DataFrame:
    """The current rating of each pair, from the result of :func:`assess_ratings`."""
    return assessed.filter("reason IS NULL").select(*RATING_COLUMNS)


def rejected_ratings(assessed: DataFrame) -> DataFrame:
    """Every landed row that isn't a row of :func:`current_ratings`, so the two hold each row exactly once."""
    extra = F.when(F.col("reason").isNull(), F.col("copies") - 1).otherwise(F.col("copies"))
    repeated = assessed.withColumn("_extra", extra).filter("_extra > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_extra"))))
    return repeated.select(*RATING_COLUMNS, F.coalesce("reason", F.lit("superseded")).alias("reason"))
