"""The hand-sized catalogue and ratings used by the unit tests (made up for the tests)."""

MOVIE_LINES = [
    "1::Alpha (1995)::Comedy|Drama",
    "2::Beta: The Return (1995)::Drama",
    "3::Gamma (Le Gamma) (1958)::Comedy|Drama",
    "4::Delta (2001)::(no genres listed)",
]

TRAIN = [
    (1, 1, 5.0, 900000001),
    (1, 2, 3.0, 900000002),
    (1, 4, 1.5, 900000003),
    (2, 1, 4.0, 900000004),
    (2, 3, 2.0, 900000005),
    (3, 1, 4.5, 900000006),
    (3, 2, 3.5, 900000007),
    (3, 3, 0.5, 900000008),
]

HELD_OUT = [
    (1, 3, 2.5, 900000009),
    (2, 2, 3.0, 900000010),
    (9, 1, 4.0, 900000011),
    (2, 5, 1.0, 900000012),
]


def movie_lines(spark):
    return spark.createDataFrame(list(enumerate(MOVIE_LINES, start=1)), "line_no bigint, line string")


def ratings(spark, rows):
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")


def enriched(spark, rows):
    from ratingworks.operators.prepare import enrich
    from ratingworks.sources.catalogue import parse_movie_lines

    return enrich(ratings(spark, rows), parse_movie_lines(movie_lines(spark)))
