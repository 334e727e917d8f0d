"""Column expressions: rating domain, text clean-up and the release year of a title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star values a rating may take: 0.5 to 5 in half steps.
RATING_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# The genres value of a movie that carries no genre tag.
NO_GENRES = "(no genres listed)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_rating(c: str | Column) -> Column:
    """True when the value is one of the ten star values; null input gives false."""
    return F.coalesce(col_of(c).isin(*RATING_VALUES), F.lit(False))


def strip_one_cr(c: str | Column) -> Column:
    """Remove a single trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(col_of(c), r"\r\z", "")


def release_text(title: str | Column) -> Column:
    """The four characters that end one before the title's last one, '(1995)' -> '1995'.

    Titles shorter than five characters have no such span and give null.
    """
    t = col_of(title)
    return F.when(F.length(t) >= 5, F.substring(t, -5, 4))


def release_year(title: str | Column) -> Column:
    """The release year of a title ending in '(YYYY)', read as an integer, else null.

    A trailing space, a missing year or text such as '1e03' gives null; a year
    range such as '(2004-2006)' gives its last year.
    """
    return release_text(title).try_cast("int")
