"""Parsing and validating the raw inputs, including malformed rows (made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from ratingworks.sources import catalogue, deliveries, landed


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, start=1)), "line_no bigint, line string")


def test_catalogue_fields_and_years(spark):
    got = {
        r["movieId"]: r
        for r in catalogue.parse_movie_lines(
            lines(
                spark,
                [
                    "5::Short",
                    "6::a::b::c",
                    "7::Untitled::Drama",
                    "8::A (1995) ::Drama",
                    "9::Run (2004-2006)::Drama\r",
                    " 10 ::Ünïcödé Title (1999)::Drama|Drama|",
                ],
            )
        ).collect()
    }
    assert (got[5]["title"], got[5]["genres"], got[5]["year"]) == ("Short", "", None)
    assert (got[6]["title"], got[6]["genres"]) == ("a", "b::c")
    assert got[7]["year"] is None
    assert got[8]["year"] is None
    assert (got[9]["year"], got[9]["genres"]) == (2006, "Drama")
    assert (got[10]["title"], got[10]["genres"], got[10]["year"]) == ("Ünïcödé Title (1999)", "Drama|Drama|", 1999)


def test_catalogue_newest_line_wins_and_rejects_cover_the_rest(spark):
    texts = ["movieId::title::genres", "", "1::Old (1990)::Drama", "x1::Bad (1990)::Drama", "1::New (1990)::Comedy"]
    src = lines(spark, texts)
    movies = catalogue.parse_movie_lines(src).collect()
    assert [(m["movieId"], m["title"]) for m in movies] == [(1, "New (1990)")]
    rejects = {r["line_no"]: r["reason"] for r in catalogue.movie_line_rejects(src).collect()}
    assert rejects == {1: "bad_id", 2: "bad_id", 3: "superseded", 4: "bad_id"}


def test_landed_ratings_keep_current_and_quarantine_the_rest(spark):
    at = dt.datetime(2020, 1, 1)
    later = dt.datetime(2020, 1, 2)
    rows = [
        (1, 1, 4.0, 10, at),
        (1, 1, 4.0, 10, at),  # exact repeat of the kept row
        (1, 1, 3.0, 9, later),  # older rating time
        (1, 1, 5.0, 10, at),  # same time and arrival, larger rating wins
        (1, 2, None, 10, at),
        (1, 3, 3.3, 10, at),
        (1, None, 4.0, 10, at),
        (1, 4, 4.0, None, at),
        (2, 9, 0.5, 1, at),
    ]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint, received_at timestamp")
    clean = {(r["userId"], r["movieId"]): r["rating"] for r in landed.clean_ratings(df).collect()}
    assert clean == {(1, 1): 5.0, (2, 9): 0.5}
    reasons = sorted(r["reason"] for r in landed.rejected_ratings(landed.assess_ratings(df)).collect())
    assert reasons == sorted(["superseded"] * 3 + ["bad_rating", "bad_rating", "null_movie", "null_timestamp"])
    assert len(reasons) + len(clean) == len(rows)


def test_delivery_line_rules(spark):
    texts = {
        "1::2::4::1700000000": None,
        "1::2::3.5::1700000000\r": None,
        "1\t2\t4.0\t1700000000": None,
        " 1 :: 2 :: 5 :: 1700000000 ": None,
        "": "blank",
        "  \r": "blank",
        "1::2::4": "field_count",
        "1::2::4::1700000000::x": "field_count",
        "1::2::4::1700000000000": "bad_number",
        "1::2::4::1700000000 # resent": "bad_number",
        "-1::2::4::1700000000": "bad_number",
        "1::2::4,5::1700000000": "bad_rating",
        "1::2::four::1700000000": "bad_rating",
        "1::2::NA::1700000000": "bad_rating",
        "1::2::::1700000000": "bad_rating",
        "1::2::5.5::1700000000": "bad_rating",
        "1::2::3.5.1::1700000000": "bad_rating",
        "1::2::0::1700000000": "bad_rating",
    }
    df = spark.createDataFrame([("f1", i, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")
    assessed = {r["line"]: r["reason"] for r in deliveries.assess_rating_lines(df).collect()}
    assert assessed == texts
    good = deliveries.parse_rating_lines(df).collect()
    bad = deliveries.rating_line_rejects(df).collect()
    assert len(good) + len(bad) == len(texts)
    assert {(g["userId"], g["movieId"], g["rating"], g["timestamp"]) for g in good} == {
        (1, 2, 4.0, 1700000000), (1, 2, 3.5, 1700000000), (1, 2, 5.0, 1700000000)
    }


def test_numbers_end_where_the_line_ends(spark):
    """One trailing carriage return is removed; a second one, or a line feed, is part of the last field."""
    texts = ["1::2::4::1700000000\r", "1::2::4::1700000000\r\r", "1::2::4::1700000000\n", "1::2::4\n::1700000000"]
    lines = spark.createDataFrame([("a", i, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")
    reasons = {r["line_no"]: r["reason"] for r in deliveries.assess_rating_lines(lines).collect()}
    assert reasons == {0: None, 1: "bad_number", 2: "bad_number", 3: "bad_rating"}


def test_copies_of_a_record_are_accounted_for(spark):
    rows = [(1, 1, 4.0, 10, 1)] * 5 + [(1, 1, 3.0, 9, 1)] * 2 + [(1, None, 3.0, 9, 1)] * 3 + [(2, 1, 7.0, 9, 1)]
    df = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint, at bigint")
    assessed = landed.assess_ratings(df.withColumn("received_at", F.timestamp_seconds("at")))
    assert [r["rating"] for r in landed.current_ratings(assessed).collect()] == [4.0]
    assert sorted(r["reason"] for r in landed.rejected_ratings(assessed).collect()) == ["bad_rating"] + ["null_movie"] * 3 + ["superseded"] * 6


def test_landed_records_are_exchanged_once(spark):
    df = spark.createDataFrame([], "userId bigint, movieId bigint, rating double, timestamp bigint, received_at timestamp")
    plan = landed.assess_ratings(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
