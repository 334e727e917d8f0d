"""ratingworks: ratings analytics and a regularized bias model on Spark DataFrames.

The package turns a text movie catalogue and landed rating records into clean,
typed tables, draws a reproducible stratified hold-out split, profiles the data,
and fits, tunes and evaluates an additive model of movie, user, genres and
release-year effects.  Every step is a function from DataFrames to DataFrames
built from Spark's built-in expressions, so Catalyst plans and distributes it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
