"""Joining ratings with the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame

ENRICHED_COLUMNS = ["userId", "movieId", "rating", "timestamp", "title", "genres", "year"]


def attach_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """All columns of ``ratings`` with ``title``, ``genres`` and ``year``; ratings of uncatalogued movies get nulls.

    The catalogue grows with the number of movies, not with rating volume, so
    Catalyst can broadcast it once its file size is known.
    """
    return ratings.join(movies.select("movieId", "title", "genres", "year"), "movieId", "left")


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return attach_movies(ratings.select("userId", "movieId", "rating", "timestamp"), movies).select(*ENRICHED_COLUMNS)
