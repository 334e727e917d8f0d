"""How movies fare over time: a smooth effect by month, and weeks with unusually many ratings.

Ratings are counted per movie and month or week first.  What is left of a movie has at most one value per
month or week, so each movie is solved by itself inside a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = 86_400
STIFFNESS = 1000.0  # cost of a squared change of the effect by 1 within a month


def smooth_effects(
    months: np.ndarray, n: np.ndarray, total: np.ndarray, lam: float, stiffness: float = STIFFNESS, size: np.ndarray | None = None
) -> np.ndarray:
    """The effects f that minimise the squared error of all ratings, plus ``lam`` times the first one squared, plus
    ``stiffness`` times each squared change divided by the months between.

    ``total`` holds the sums of the ratings' differences from the mean.  The arrays may hold many movies end to end, with
    ``size`` months each.  The equations are tridiagonal, so the work grows with the number of months; each step solves one month
    of all movies.
    """
    size = np.array([len(months)]) if size is None else size
    first = np.cumsum(size) - size
    longest = np.argsort(-size, kind="stable")
    places = [first[longest[: np.count_nonzero(size > i)]] + i for i in range(size.max())]
    gap = np.diff(months.astype(float), append=np.inf)
    gap[first + size - 1] = np.inf
    bond = stiffness / gap
    diagonal = n.astype(float)
    diagonal[first] += lam
    diagonal += bond
    diagonal[1:] += bond[:-1]
    effect = total.astype(float)
    for at in places[1:]:
        share = bond[at - 1] / diagonal[at - 1]
        diagonal[at] -= share * bond[at - 1]
        effect[at] += share * effect[at - 1]
    effect = np.append(effect, 0.0)
    for at in reversed(places):
        effect[at] = (effect[at] + bond[at] * effect[at + 1]) / diagonal[at]
    return effect[:-1]


def movie_drift(ratings: DataFrame, mu: float, lam: float) -> DataFrame:
    """``movieId, month, n, effect`` for each month (its first day, UTC) in which a movie has ratings."""
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("timestamp") / DAY).cast("int")), "month")
    counted = ratings.groupBy("movieId", month.alias("month")).agg(F.count("*").alias("n"), F.sum(F.col("rating") - F.lit(mu)).alias("total"))
    placed = F.struct((12 * F.year("month") + F.month("month")).alias("place"), "month", "n", "total")
    movies = counted.groupBy("movieId").agg(F.sort_array(F.collect_list(placed)).alias("months"))
    lists = movies.select("movieId", *[F.col(f"months.{c}").alias(c) for c in ("place", "month", "n", "total")])

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                size = batch.column("n").value_lengths().to_numpy()
                place, month, n, total = (batch.column(c).flatten() for c in ("place", "month", "n", "total"))
                effect = smooth_effects(*(c.to_numpy(zero_copy_only=False) for c in (place, n, total)), lam, size=size)
                movie = batch.column("movieId").take(pa.array(np.repeat(np.arange(len(size)), size)))
                yield pa.RecordBatch.from_arrays([movie, month, n, pa.array(effect)], ["movieId", "month", "n", "effect"])

    return lists.mapInArrow(solve, "movieId bigint, month date, n bigint, effect double")


def burst_weeks(counts: np.ndarray, totals: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Which weeks (columns) are bursts of each movie (rows).

    In a burst a movie is expected to have twice its usual ``share`` of the week's ``totals``, and each burst that begins costs
    ``ln(weeks)``.  The labels with the least total cost are found by dynamic programming over the weeks, for all movies at once; of
    equal costs the one with fewer burst weeks wins.
    """
    movies, weeks = counts.shape
    more = -counts * np.log(2) - (totals - counts) * (np.log1p(-2 * share) - np.log1p(-share))[:, None]
    begin, tie = np.log(weeks), 1e-9
    usual, burst = np.zeros(movies), np.full(movies, np.inf)
    usual_size, burst_size = np.zeros(movies), np.zeros(movies)  # burst weeks so far
    from_burst = np.zeros((2, weeks, movies), bool)  # whether the week before is a burst, if this one is usual or a burst
    for week in range(weeks):
        for state, extra in ((0, 0.0), (1, begin)):
            other = usual + extra
            closer = (burst < other - tie) | (np.abs(burst - other) <= tie) & (burst_size < usual_size)
            from_burst[state, week] = closer
        ended, going = from_burst[:, week]
        usual, burst, usual_size, burst_size = (
            np.where(ended, burst, usual), np.where(going, burst, usual + begin) + more[:, week],
            np.where(ended, burst_size, usual_size), np.where(going, burst_size, usual_size) + 1,
        )
    now = (burst < usual - tie) | (np.abs(burst - usual) <= tie) & (burst_size < usual_size)
    found = np.zeros((movies, weeks), bool)
    for week in range(weeks - 1, -1, -1):
        found[:, week] = now
        now = from_burst[now.astype(int), week, np.arange(movies)]
    return found


def week_of(timestamp: str) -> Column:
    """Weeks since Monday, 5 January 1970 (UTC)."""
    return F.floor((F.floor(F.col(timestamp) / DAY) - 4) / 7)


def rating_bursts(clean: DataFrame) -> DataFrame:
    """``movieId, first_week, last_week, n, usual_n`` for each run of weeks in which a movie is rated unusually often.

    Weeks are given by their Monday; weeks without any rating don't exist.  ``usual_n`` is what the movie's share of all ratings would
    give.  Movies with half of all ratings or more have no bursts.
    """
    counted = clean.groupBy("movieId", week_of("timestamp").alias("week")).agg(F.count("*").alias("n"))
    weekly = {r.week: r.total for r in counted.groupBy("week").agg(F.sum("n").alias("total")).collect()}  # one number per week
    weeks = np.array(sorted(weekly), np.int64)
    totals = np.array([weekly[w] for w in weeks.tolist()], np.int64)
    movies = counted.groupBy("movieId").agg(F.collect_list("week").alias("week"), F.collect_list("n").alias("n"), F.sum("n").alias("rated"))
    movies = movies.filter(F.col("rated") < F.lit(int(totals.sum()) / 2))

    def find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[i : i + 1000] for whole in batches for i in range(0, len(whole), 1000)):
            counts = np.zeros((len(batch), len(weeks)), np.int64)
            for row, (week, n) in enumerate(zip(batch["week"], batch["n"])):
                counts[row, np.searchsorted(weeks, week)] = n
            share = batch["rated"].to_numpy() / totals.sum()
            edges = np.diff(np.pad(burst_weeks(counts, totals, share), ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, first), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            n, all_n = (np.pad(np.cumsum(c, axis=1), ((0, 0), (1, 0))) for c in (counts, totals[None]))
            yield pd.DataFrame({
                "movieId": batch["movieId"].to_numpy()[row], "first": weeks[first], "last": weeks[end - 1],
                "n": n[row, end] - n[row, first], "usual_n": share[row] * (all_n[0, end] - all_n[0, first]),
            })

    found = movies.mapInPandas(find, "movieId bigint, first bigint, last bigint, n bigint, usual_n double")
    monday = {c: F.date_from_unix_date((F.col(c) * 7 + 4).cast("int")).alias(f"{c}_week") for c in ("first", "last")}
    return found.select("movieId", monday["first"], monday["last"], "n", "usual_n")
