"""The movie catalogue: ``movieId::title::genres`` lines to one typed row per movie.

A line is split on ``::`` into at most three fields; the third keeps any further
``::`` and missing fields are empty strings.  The id must be a decimal integer
after trimming.  When an id occurs on several lines the one with the largest
line number is the current one (later lines are corrections).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingworks.functions.columns import release_year, strip_one_cr
from ratingworks.sources.schemas import MOVIE_LINES


def read_movie_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read catalogue lines ``(line_no, line)`` stored as Parquet with a declared schema."""
    return spark.read.schema(MOVIE_LINES).parquet(path)


def split_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; ``movieId`` is null where the id field is not an integer."""
    fields = F.split(strip_one_cr(F.col("line")), "::", 3)
    id_text = F.trim(F.get(fields, 0))
    return lines.select(
        "line_no",
        "line",
        F.when(id_text.rlike(r"^[+-]?[0-9]+\z"), id_text.try_cast("bigint")).alias("movieId"),
        F.coalesce(F.get(fields, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(fields, 2), F.lit("")).alias("genres"),
    )


def _current_lines(parsed: DataFrame) -> DataFrame:
    """The newest accepted line per movie id, found with one hash aggregation."""
    newest = F.max(F.struct("line_no", "title", "genres")).alias("m")
    return (
        parsed.filter(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(newest)
        .select("movieId", "m.line_no", "m.title", "m.genres")
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """One row per movie id: ``movieId, title, genres, year``.

    ``year`` is the four characters before the title's closing character, read
    as an integer, or null.
    """
    current = _current_lines(split_movie_lines(lines))
    return current.select("movieId", "title", "genres", release_year("title").alias("year"))


def movie_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that supply no movie row: ``bad_id`` or ``superseded`` by a later line."""
    parsed = split_movie_lines(lines)
    kept = _current_lines(parsed).select("line_no", F.lit(True).alias("_kept"))
    return (
        parsed.join(kept, "line_no", "left")
        .filter(F.col("_kept").isNull())
        .select(
            "line_no",
            "line",
            F.when(F.col("movieId").isNull(), "bad_id").otherwise("superseded").alias("reason"),
        )
    )
