"""Declared schemas of the raw inputs; readers never infer types."""

from pyspark.sql import types as T

MOVIE_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("userId", T.LongType(), True),
        T.StructField("movieId", T.LongType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

RATING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movieId", T.LongType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("genres", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
    ]
)
