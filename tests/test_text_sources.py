"""Plain text files are read in the order of their names, whatever their line ends."""

import os

from ratingworks.operators import model as bias
from ratingworks.operators.prepare import enrich
from ratingworks.plans import jobs
from ratingworks.sources import catalogue, deliveries, text
from tests import fixture


def write(folder: str, name: str, content: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(content)


def test_text_round_trip_fits_the_same_model(spark, scratch):
    write(f"{scratch}/movies", "movies.dat", "\n".join(fixture.MOVIE_LINES) + "\n")
    write(f"{scratch}/ratings", "ratings.dat", "\n".join("::".join(str(v) for v in row) for row in fixture.TRAIN) + "\n")
    movies = catalogue.parse_movie_lines(text.read_movie_text(spark, f"{scratch}/movies"))
    ratings = deliveries.parse_rating_lines(text.read_rating_text(spark, f"{scratch}/ratings"))
    model = bias.fit(enrich(ratings, movies), 0.0)
    b_m = {r["movieId"]: r["b_m"] for r in model.tables["b_m"].collect()}
    assert b_m == {1: 1.5, 2: 0.25, 3: -1.75, 4: -1.5}


def test_later_files_correct_earlier_ones_and_bad_lines_are_left_out(spark, scratch):
    movies, ratings = f"{scratch}/m", f"{scratch}/r"
    write(movies, "b.dat", "1::New (2000)::Drama\r\n")
    write(movies, "a.dat", "2::First (1999)::War\r1::Old (2000)::Comedy\r2::Second (1999)::War::x\n\n")
    write(ratings, "1.dat", "7::1::4::1700000000\r\n7::1::4::1700000000\n7::2::4::1700000000::junk\n\n")
    write(ratings, "2.dat", "8::2::3.5::1700000001\r9::3::5::1700000002")
    rows = sorted(tuple(r) for r in jobs.load_text_files(spark, ratings, movies).collect())
    assert rows == [
        (7, 1, 4.0, 1700000000, "New (2000)", "Drama"),
        (7, 1, 4.0, 1700000000, "New (2000)", "Drama"),
        (8, 2, 3.5, 1700000001, "Second (1999)", "War::x"),
        (9, 3, 5.0, 1700000002, None, None),
    ]
