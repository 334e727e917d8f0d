"""Readers for catalogue and rating files in plain ``::``-delimited text.

Lines end at LF, CR or CRLF.  They are judged by the same rules as lines from tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` of headerless rating files; a text file doesn't number its lines, so ``line_no`` is null."""
    lines = spark.read.text(path)
    return lines.select(F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))


def read_movie_text(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of catalogue files.

    ``line_no`` orders lines by file name and then by place in the file, as it decides which of
    two lines for a movie is newer.  For that a task reads a whole file; catalogues are small.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file"), "value")
    body = F.regexp_replace("value", r"(\r\n|\r|\n)\z", "")
    lines = files.select("file", F.posexplode(F.split(body, r"\r\n|\r|\n", -1)).alias("place", "line"))
    return lines.select(F.struct("file", "place").alias("line_no"), "line")
