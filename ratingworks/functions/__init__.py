"""Column expressions shared by the sources, operators and jobs."""

from ratingworks.functions.columns import (
    RATING_VALUES,
    is_valid_rating,
    release_text,
    release_year,
    strip_one_cr,
)

__all__ = ["RATING_VALUES", "is_valid_rating", "release_text", "release_year", "strip_one_cr"]
