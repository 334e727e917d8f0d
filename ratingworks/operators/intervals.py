"""Confidence intervals of model losses, by redrawing users.

A redraw takes as many users as there are, with replacement, each with all its scored
rows, so the ratings of one user stay together.  How often a user is drawn is a Poisson
number that follows from the user's id: every task redraws its own users, all models
share the redraws, and the same input gives the same intervals.  Losses are ratios of
sums, so only one row of sums per redraw leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USERS_AT_ONCE = 1000

# Poisson numbers of mean 1 for each value of 16 random bits.
POISSON = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


def mixed(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 hash of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def times_drawn(users: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """How often each user (row) is in each redraw (column)."""
    step = np.uint64(0x9E3779B97F4A7C15)
    own = mixed(mixed(users.astype(np.uint64) + step) + np.array([seed], np.uint64) * step)
    bits = mixed(own[:, None] + np.arange(1, -(-draws // 4) + 1, dtype=np.uint64) * step)  # four numbers each
    return POISSON[bits.view(np.uint16)[:, :draws]]


def redrawn_losses(scored: DataFrame, errors: list[str], draws: int = 4000, seed: int = 1) -> DataFrame:
    """``draw`` and, under the names ``errors``, the root mean squared error of each model over every redraw.

    ``scored`` has ``userId`` and a column of errors per model.  A loss is null if one of the model's errors is, or
    if the redraw holds no user.
    """
    squares = [F.when(F.count(e) == F.count("*"), F.sum(F.col(e) * F.col(e))).alias(e) for e in errors]
    users = scored.groupBy("userId").agg(F.count("*").cast("double").alias("n"), *squares)
    names = ["n", *errors]

    def redraw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((draws, len(names)))
        for whole in batches:
            for start in range(0, whole.num_rows, USERS_AT_ONCE):
                batch = whole.slice(start, USERS_AT_ONCE)
                drawn = times_drawn(batch.column("userId").to_numpy(), draws, seed)
                sums += drawn.T @ np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in names])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws)), *(pa.array(c) for c in sums.T.copy())], ["draw", *names])

    drawn = users.mapInArrow(redraw, "draw bigint, " + ", ".join(f"{c} double" for c in names))
    drawn = drawn.groupBy("draw").agg(*[F.sum(c).alias(c) for c in names]).filter("n > 0")
    return drawn.select("draw", *[F.sqrt(F.nanvl(F.col(e), F.lit(None)) / F.col("n")).alias(e) for e in errors])


def limits(drawn: DataFrame, columns: list[str], level: float = 0.95) -> DataFrame:
    """``name, low, high``: the range that holds the middle ``level`` of each column's values, to nine places."""
    ends = F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2))
    found = [F.struct(F.lit(c).alias("name"), F.percentile(c, ends).alias("ends")) for c in columns]
    rows = drawn.agg(F.array(*found).alias("rows")).select(F.inline("rows"))
    return rows.select("name", *[F.round(F.col("ends")[i], 9).alias(name) for i, name in enumerate(("low", "high"))])
