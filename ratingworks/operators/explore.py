"""Profiles of a rating table and the tables behind the report's charts.

Every table is an aggregation over the rating rows followed by work on per-key
rows; nothing is collected except scalars (a count, a minimum and maximum).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingworks.functions.columns import NO_GENRES, release_text
from ratingworks.operators.prepare import attach_movies
from ratingworks.operators.quantiles import exact_quantiles

NUMERIC_PROFILE = ["userId", "movieId", "rating", "timestamp", "year"]
TEXT_PROFILE = ["title", "genres"]
PROFILE_ORDER = ["userId", "movieId", "rating", "timestamp", "title", "genres", "year"]

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("column", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("min", "q1", "median", "mean", "q3", "max")]
    + [T.StructField("nulls", T.LongType()), T.StructField("rows", T.LongType())]
)

# Release years above this one form the population of the release-year chart.
RELEASE_CUTOFF = 1958


def preview(df: DataFrame, n: int = 6, order=("userId", "movieId")) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``pos`` 1..n (a distributed top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order))).select("pos", *df.columns)


def column_summary(df: DataFrame, numeric=NUMERIC_PROFILE, text=TEXT_PROFILE, order=PROFILE_ORDER) -> DataFrame:
    """One row per column: range, exact quartiles, mean and null count.

    Text columns get null statistics; ``rows`` is the table's row count.
    """
    spark = df.sparkSession
    moments = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in numeric],
        *[F.count(F.col(c)).alias(f"n_{c}") for c in numeric],
    ).first()
    rows = moments["_rows"]
    qs = exact_quantiles(df, list(numeric), [0.0, 0.25, 0.5, 0.75, 1.0])
    out = []
    for c in order:
        if c in numeric:
            lo, q1, med, q3, hi = qs[c]
            out.append((c, lo, q1, med, moments[f"mean_{c}"], q3, hi, rows - moments[f"n_{c}"], rows))
        elif c in text:
            out.append((c, None, None, None, None, None, None, None, rows))
    return spark.createDataFrame(out, SUMMARY_SCHEMA)


def frequencies(df: DataFrame, col: str = "rating") -> DataFrame:
    """Row count per distinct value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def shares(df: DataFrame, col: str = "rating") -> DataFrame:
    """Each value's share of all rows."""
    total = df.count()
    return frequencies(df, col).select(col, (F.col("n") / F.lit(float(total))).alias("share"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct users, movies and whole genres strings; a null genres is one value."""
    return df.agg(
        F.count_distinct("userId").alias("users"),
        F.count_distinct("movieId").alias("movies"),
        F.count_distinct(F.struct("genres")).alias("genres"),
    )


def counts_by(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def log_histogram(counts: DataFrame, value: str = "n", bins: int = 10) -> DataFrame:
    """Bins of equal width on ``x = log10(value)``, centred on multiples of the width.

    ``w = (max x - min x) / (bins - 1)`` (0.1 when all are equal); a key goes to
    bin ``k = ceil(x / w - 0.5)``, which holds ``(k - 0.5) w < x <= (k + 0.5) w``.
    Every bin from the lowest to the highest occupied one is returned, empty
    ones with ``n_keys`` 0.
    """
    spark = counts.sparkSession
    x = F.log10(F.col(value).cast("double"))
    lo, hi = counts.agg(F.min(x), F.max(x)).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, low double, high double, n_keys bigint")
    w = 0.1 if hi == lo else (hi - lo) / (bins - 1)
    k = F.ceil(x / F.lit(w) - F.lit(0.5)).cast("int")
    occupied = counts.groupBy(k.alias("bin")).agg(F.count(F.lit(1)).alias("n_keys"))
    first_bin, last_bin = occupied.agg(F.min("bin"), F.max("bin")).first()
    every = spark.range(first_bin, last_bin + 1).select(F.col("id").cast("int").alias("bin"))
    half = F.lit(0.5)
    return (
        every.join(F.broadcast(occupied), "bin", "left")
        .select(
            "bin",
            F.pow(F.lit(10.0), (F.col("bin") - half) * F.lit(w)).alias("low"),
            F.pow(F.lit(10.0), (F.col("bin") + half) * F.lit(w)).alias("high"),
            F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys"),
        )
    )


def released_after(df: DataFrame, cutoff: int = RELEASE_CUTOFF) -> DataFrame:
    """Rows whose title's release year, read as an integer, is above ``cutoff``."""
    release = release_text("title")
    return (
        df.withColumn("release", release)
        .filter(F.col("release").try_cast("int") > cutoff)
        .select("userId", "movieId", "rating", "release")
    )


def counts_with_release(ratings: DataFrame, movies: DataFrame, cutoff: int = RELEASE_CUTOFF) -> DataFrame:
    """Ratings per movie released after ``cutoff``, with its release text.

    Ratings are counted by movie before they meet the catalogue ``movies``.
    """
    counted = attach_movies(counts_by(ratings, "movieId"), movies).withColumn("release", release_text("title"))
    return counted.filter(F.col("release").try_cast("int") > cutoff).select("movieId", "release", "n")


def box_stats(df: DataFrame, group: str = "release", value: str = "n") -> DataFrame:
    """Box-plot statistics of ``value`` per group.

    Quartiles interpolate linearly; whiskers are the furthest values within 1.5
    IQR of the box; outliers are the values outside the whiskers, ascending.
    Groups are release years, and each holds one value per movie, so the exact
    ``percentile`` buffers stay as small as the catalogue.
    """
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = df.groupBy(group).agg(q.alias("_q"), F.count(F.lit(1)).alias("movies"))
    stats = stats.select(
        group,
        "movies",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("_iqr", F.col("q3") - F.col("q1"))
    v = F.col(value)
    low_fence = F.col("q1") - F.lit(1.5) * F.col("_iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("_iqr")
    joined = df.select(group, value).join(stats, group)
    lower = F.min(F.when(v >= low_fence, v))
    upper = F.max(F.when(v <= high_fence, v))
    whiskers = joined.groupBy(group).agg(lower.alias("lower"), upper.alias("upper"))
    with_whiskers = joined.join(whiskers, group)
    outside = (v < F.col("lower")) | (v > F.col("upper"))
    outliers = with_whiskers.groupBy(group).agg(
        F.sort_array(F.collect_list(F.when(outside, v))).alias("outliers"),
        F.first("lower").alias("lower"),
        F.first("upper").alias("upper"),
    )
    return stats.join(outliers, group).select(
        group,
        F.col("movies").cast("long").alias("movies"),
        "q1",
        "median",
        "q3",
        F.col("lower").cast("long").alias("lower"),
        F.col("upper").cast("long").alias("upper"),
        F.col("outliers").cast("array<bigint>").alias("outliers"),
    )


def movie_means(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per movie, with its title and genres from the catalogue ``movies``."""
    means = ratings.groupBy("movieId").agg(F.avg("rating").alias("r"))
    return attach_movies(means, movies).select("movieId", "r", "title", "genres")


def genre_tags(movies: DataFrame) -> DataFrame:
    """One row per pipe-separated tag of each movie, ``pos`` from 1; null genres give one null tag."""
    parts = F.split(F.col("genres"), r"\|", -1)
    return movies.select("movieId", "r", F.posexplode_outer(parts).alias("_p", "tag")).select(
        "movieId", F.coalesce(F.col("_p") + 1, F.lit(1)).cast("int").alias("pos"), "tag", "r"
    )


def tag_means(tags: DataFrame, placeholder: str = NO_GENRES) -> DataFrame:
    """Unweighted mean of movie means per tag, without the placeholder tag."""
    kept = tags.filter(F.col("tag").isNotNull() & (F.col("tag") != placeholder))
    return kept.groupBy("tag").agg(F.avg("r").alias("r"), F.count(F.lit(1)).alias("movies"))


def tag_ranking(means: DataFrame, mean_rating: float | None) -> DataFrame:
    """Tags ordered by mean (ties by tag), ``pos`` 1 for the lowest, beside the overall mean."""
    order = Window.orderBy("r", "tag")
    return means.select(
        F.row_number().over(order).alias("pos"),
        "tag",
        "r",
        F.lit(mean_rating).cast("double").alias("mean_rating"),
    )
