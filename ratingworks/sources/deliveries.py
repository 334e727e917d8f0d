"""Delivered rating files: ``userId::movieId::rating::timestamp`` lines to typed rows.

Rules for one line, applied in order: remove one trailing carriage return; a
line that is empty after trimming spaces is ``blank``; fields are separated by
``::`` or a tab and there must be exactly four (``field_count``); each field is
trimmed of spaces; ids and the timestamp must be unsigned decimal integers with
the timestamp in seconds, below 10^10 (``bad_number``); the rating must be a
plain decimal number equal to a star value (``bad_rating``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingworks.functions.columns import is_valid_rating, strip_one_cr
from ratingworks.sources.schemas import RATING_LINES

# Seconds since the epoch stay below this bound; larger values are milliseconds.
MAX_TIMESTAMP = 10_000_000_000

GOOD_COLUMNS = ["file_name", "line_no", "userId", "movieId", "rating", "timestamp"]


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered lines ``(file_name, line_no, line)`` stored as Parquet."""
    return spark.read.schema(RATING_LINES).parquet(path)


def _unsigned(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def assess_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and attach ``reason`` (null for a good line)."""
    body = strip_one_cr(F.col("line"))
    fields = F.split(body, "::|\t", -1)
    user, movie, stamp = (_unsigned(F.trim(F.get(fields, i))) for i in (0, 1, 3))
    rating_text = F.trim(F.get(fields, 2))
    rating = F.when(rating_text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), rating_text.try_cast("double"))
    reason = (
        F.when(F.trim(body) == "", "blank")
        .when(F.size(fields) != 4, "field_count")
        .when(
            user.isNull() | movie.isNull() | stamp.isNull() | (stamp >= MAX_TIMESTAMP),
            "bad_number",
        )
        .when(~is_valid_rating(rating), "bad_rating")
    )
    return lines.select(
        "file_name",
        "line_no",
        "line",
        user.alias("userId"),
        movie.alias("movieId"),
        rating.alias("rating"),
        stamp.alias("timestamp"),
        reason.alias("reason"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """One typed row per good line, repeated lines included."""
    return assess_rating_lines(lines).filter(F.col("reason").isNull()).select(*GOOD_COLUMNS)


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """One row per line that is not good, with the first rule it fails."""
    return (
        assess_rating_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "line", "reason")
    )
