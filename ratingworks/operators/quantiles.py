"""Exact quantiles by linear interpolation between order statistics, without holding all values.

For ``n`` non-null values and probability ``p`` the quantile is
``v[lo] + (h - lo) * (v[hi] - v[lo])`` with ``h = (n - 1) p``, ``lo = floor(h)``
and ``hi = ceil(h)`` (0-based order statistics).  This is R's default type,
DuckDB's ``quantile_cont`` and Spark's ``percentile``.

Spark's exact ``percentile`` keeps a map of every distinct value in one buffer,
which does not scale to a high-cardinality column such as a timestamp.  Here an
order statistic is found by refinement instead: each pass counts the values of
the range that holds the wanted rank in a fixed number of equal-width buckets
(one aggregation, a few thousand result rows at most), and the next pass narrows
the range to that bucket's own minimum and maximum.  A bucket whose minimum
equals its maximum yields the value.  Integer columns resolve in two or three
passes whatever their size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


@dataclass
class _Window:
    column: str
    lo: float
    hi: float
    below: int
    ranks: list[int] = field(default_factory=list)


def column_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[int, float | None, float | None]]:
    """Non-null count, minimum and maximum of each column, as doubles, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def order_statistics(
    df: DataFrame,
    wanted: dict[str, list[int]],
    stats: dict[str, tuple[int, float | None, float | None]],
    buckets: int = BUCKETS,
) -> dict[str, dict[int, float]]:
    """The values at the given 0-based ranks of each column, exactly."""
    found: dict[str, dict[int, float]] = {c: {} for c in wanted}
    windows: list[_Window] = []
    for c, ranks in wanted.items():
        n, lo, hi = stats[c]
        ranks = sorted({r for r in ranks if 0 <= r < n})
        if not ranks:
            continue
        if lo == hi:
            found[c].update({r: lo for r in ranks})
        else:
            windows.append(_Window(c, lo, hi, 0, ranks))
    while windows:
        tagged = []
        for wid, w in enumerate(windows):
            v = F.col(w.column).cast("double")
            width = (w.hi - w.lo) / buckets
            b = F.least(F.floor((v - F.lit(w.lo)) / F.lit(width)), F.lit(buckets - 1)).cast("int")
            tagged.append(
                F.when(v.between(w.lo, w.hi), F.struct(F.lit(wid).alias("w"), b.alias("b"), v.alias("v")))
            )
        counted = (
            df.select(F.explode(F.filter(F.array(*tagged), lambda x: x.isNotNull())).alias("t"))
            .groupBy("t.w", "t.b")
            .agg(F.count("*").alias("n"), F.min("t.v").alias("lo"), F.max("t.v").alias("hi"))
            .collect()
        )
        per_window: dict[int, list] = {}
        for r in counted:
            per_window.setdefault(r["w"], []).append(r)
        following: list[_Window] = []
        for wid, w in enumerate(windows):
            rows = sorted(per_window.get(wid, []), key=lambda r: r["b"])
            start = w.below
            pending = list(w.ranks)
            for r in rows:
                end = start + r["n"]
                inside = [k for k in pending if start <= k < end]
                if inside:
                    if r["lo"] == r["hi"]:
                        found[w.column].update({k: r["lo"] for k in inside})
                    else:
                        following.append(_Window(w.column, r["lo"], r["hi"], start, inside))
                    pending = [k for k in pending if k not in inside]
                start = end
        windows = following
    return found


def interpolation_ranks(n: int, p: float) -> tuple[int, int, float]:
    h = (n - 1) * p
    lo = math.floor(h)
    return lo, math.ceil(h), h - lo


def exact_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], buckets: int = BUCKETS, stats: dict | None = None
) -> dict[str, list[float | None]]:
    """Linear-interpolated quantiles of each column over its non-null values.

    Returns ``{column: [q(p) for p in probs]}``; a column without values gives
    nulls.  ``stats``, when given, receives each column's count, minimum and
    maximum.
    """
    found = column_stats(df, columns)
    if stats is not None:
        stats.update(found)
    stats = found
    wanted: dict[str, list[int]] = {}
    for c in columns:
        n = stats[c][0]
        if n:
            wanted[c] = [k for p in probs for k in interpolation_ranks(n, p)[:2]]
    values = order_statistics(df, wanted, stats, buckets)
    out: dict[str, list[float | None]] = {}
    for c in columns:
        n = stats[c][0]
        if not n:
            out[c] = [None] * len(probs)
            continue
        qs = []
        for p in probs:
            lo, hi, frac = interpolation_ranks(n, p)
            a, b = values[c][lo], values[c][hi]
            qs.append(a + frac * (b - a) if frac else a)
        out[c] = qs
    return out
