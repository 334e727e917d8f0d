"""Testing the bias model on the future: fit on all earlier years, score the ratings of the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.operators import tuning
from ratingworks.operators.model import global_mean
from ratingworks.plans.store import TableStore

BACKTEST = "rating_year int, lambda double, train_rows bigint, test_rows bigint, rmse double"


def yearly_backtest(ratings: DataFrame, store: TableStore) -> DataFrame:
    """Losses of the four-effect model ``(rating_year, lambda, train_rows, test_rows, rmse)``.

    ``ratings`` are enriched ratings; a rating's year is the UTC year of its
    ``timestamp``.  Each year but the first is scored by a model of all earlier years,
    on the rows whose movie and user both occur there; years without such rows are
    left out.  There is one fit per calendar
    year, so the work is the data times half the number of years.
    """
    year = F.year(F.timestamp_seconds("timestamp")).alias("rating_year")
    rows = store.save(ratings.select("userId", "movieId", "rating", "genres", "year", year), "backtest_ratings", ["rating_year"])
    first = {key: rows.groupBy(key).agg(F.min("rating_year").alias(f"_{key}")) for key in ("userId", "movieId")}
    known = rows.join(first["userId"], "userId").join(first["movieId"], "movieId")
    known = known.filter(F.col("rating_year") > F.greatest("_userId", "_movieId")).select(*rows.columns)
    known = store.save(known, "backtest_tests", ["rating_year"])
    sizes = {r["rating_year"]: r["count"] for r in rows.groupBy("rating_year").count().collect()}
    tests = {r["rating_year"]: r["count"] for r in known.groupBy("rating_year").count().collect()}
    results = [ratings.sparkSession.createDataFrame([], BACKTEST)]
    for when in sorted(tests):
        train, test = rows.filter(F.col("rating_year") < when), known.filter(F.col("rating_year") == when)
        losses = tuning.sweep(train, test, global_mean(train), save=store)
        before = sum(n for y, n in sizes.items() if y < when)
        results.append(tuning.model_curve(losses, 5).select(
            F.lit(when).alias("rating_year"), "lambda", F.lit(before).cast("long").alias("train_rows"),
            F.lit(tests[when]).cast("long").alias("test_rows"), "rmse"))
    return reduce(DataFrame.unionByName, results)
