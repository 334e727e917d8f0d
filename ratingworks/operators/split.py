"""Seeded stratified sampling and the hold-out splits built on it.

Strata are the rating intervals between the distinct 0, 25, 50, 75 and 100%
quantiles: ``(b[i-1], b[i]]``, the first also holding the minimum.  Within a
stratum of ``n`` rows the sample is the first ``ceil(n * pct / 100)`` rows in
the order of ``md5(salt:userId:movieId)``, then ``userId`` and ``movieId``.  The
sample is therefore exact in size and independent of partitioning and of row
order, and a different salt gives an independent sample.

A global ``row_number`` over each stratum would sort all the data in as many
tasks as there are strata (at most four).  But MD5 values are spread evenly, so the
last sampled row of a stratum lies very near the wanted share of all MD5 values.  One
pass counts the rows below a narrow range around that point and ranks only the rows in
it (a few times the square root of all rows); the range is widened if the row isn't
there.  A second pass compares each row with the last sampled one.
"""

from __future__ import annotations

from bisect import bisect_right
from fractions import Fraction
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ratingworks.operators.model import Saver, keep
from ratingworks.operators.quantiles import exact_quantiles, interpolation_ranks

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
ID_COLUMNS = ("userId", "movieId")

FEW_VALUES = 1000  # up to so many distinct values are counted one by one


def rating_breaks(df: DataFrame, value_col: str = "rating") -> list[float]:
    """The distinct values among the 0, 25, 50, 75 and 100% quantiles, ascending."""
    value = F.col(value_col).cast("double").alias("value")
    counts = df.select(value).filter("value IS NOT NULL").groupBy("value").count().limit(FEW_VALUES + 1).collect()
    if len(counts) > FEW_VALUES:
        return sorted({q for q in exact_quantiles(df, [value_col], QUARTILES)[value_col] if q is not None})
    counts.sort(key=lambda r: r["value"])
    ends = list(accumulate(r["count"] for r in counts))
    breaks = set()
    for p in QUARTILES if counts else ():
        low, high, share = interpolation_ranks(ends[-1], p)
        a, b = (counts[bisect_right(ends, rank)]["value"] for rank in (low, high))
        breaks.add(a + share * (b - a) if share else a)
    return sorted(breaks)


def stratum_of(value: Column, breaks: list[float]) -> Column:
    """1-based index of the interval ``(b[i-1], b[i]]`` holding the value; the minimum is in 1."""
    idx = F.lit(1)
    for b in breaks[1:-1]:
        idx = idx + F.when(value > F.lit(b), 1).otherwise(0)
    return idx.cast("int")


def sample_order_key(salt: str, id_cols=ID_COLUMNS) -> Column:
    """Lower-case hex MD5 of ``salt:id1:id2``."""
    return F.md5(F.concat_ws(":", F.lit(salt), *[F.col(c).cast("string") for c in id_cols]))


def _case(key: Column, mapping: dict, default=None) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def last_sampled(keyed: DataFrame, take: dict[int, int], sizes: dict[int, int], id_cols=ID_COLUMNS) -> dict[int, Row]:
    """For each stratum the key of its ``take``-th row in the order of ``_h`` and the ids.

    ``copies`` rows have that key, and ``need`` of them are sampled.
    """
    cuts: dict[int, Row] = {}
    margin = 10.0  # standard deviations of the point up to which MD5 values hold ``take`` rows
    while missing := [s for s in take if s not in cuts]:
        ends = {}
        for s in missing:
            share = take[s] / sizes[s]
            around = margin * (share * (1 - share) / sizes[s]) ** 0.5 + 10 / sizes[s]
            ends[s] = [f"{int(x * 16**8):08x}" if 0 < x < 1 else edge for x, edge in ((share - around, ""), (share + around, "g"))]
        low, high = (_case(F.col("stratum"), {s: e[i] for s, e in ends.items()}, "") for i in (0, 1))
        near = [F.when(F.col("_h") >= low, F.col(c)).alias(c) for c in ("_h", *id_cols)]
        counted = keyed.filter(F.col("_h") < high).select("stratum", *near).groupBy("stratum", "_h", *id_cols).agg(F.count("*").alias("copies"))
        upto = F.sum("copies").over(Window.partitionBy("stratum").orderBy("_h", *id_cols).rowsBetween(Window.unboundedPreceding, 0))
        need = (_case(F.col("stratum"), take, 0) - (F.col("_upto") - F.col("copies"))).alias("need")
        found = counted.withColumn("_upto", upto).select("*", need).filter(F.col("_h").isNotNull() & F.col("need").between(1, F.col("copies")))
        cuts.update({r["stratum"]: r for r in found.collect()})
        margin *= 100
    return cuts


def stratified_sample(
    df: DataFrame,
    pct,
    salt: str,
    value_col: str = "rating",
    id_cols=ID_COLUMNS,
    breaks: list[float] | None = None,
) -> DataFrame:
    """Add ``stratum`` and ``sampled`` to every row of ``df``.

    ``df`` is read several times (quantiles, counts, the flagging pass), so it
    should be a stored table rather than a long lineage.
    """
    if breaks is None:
        breaks = rating_breaks(df, value_col)
    stratum = stratum_of(F.col(value_col), breaks).alias("stratum")
    counts = df.select(stratum, value_col).groupBy("stratum").agg(F.count("*").alias("n"), F.count(value_col).alias("values")).collect()
    if not sum(r["values"] for r in counts):
        return df.withColumn("stratum", F.lit(None).cast("int")).withColumn("sampled", F.lit(False))
    sizes = {r["stratum"]: r["n"] for r in counts}
    share = Fraction(str(pct)) / 100
    take = {s: ceil(n * share) for s, n in sizes.items() if share > 0}
    keyed = df.select("*", stratum, sample_order_key(salt, id_cols).alias("_h"))
    cuts = last_sampled(keyed, take, sizes, id_cols)

    last = {c: _case(F.col("stratum"), {s: r[c] for s, r in cuts.items()}, "" if c == "_h" else None) for c in ("_h", *id_cols)}
    same = F.col("_h") == last["_h"]
    ids, last_ids = F.struct(*id_cols), F.struct(*[last[c].cast(df.schema[c].dataType).alias(c) for c in id_cols])
    sampled = F.when(same, ids <= last_ids).otherwise(F.col("_h") < last["_h"]).alias("sampled")
    if all(r["need"] == r["copies"] for r in cuts.values()):
        return keyed.select("*", sampled).drop("_h")
    at_cut = same & (ids == last_ids)  # copies of one row, of which some are sampled
    place = F.row_number().over(Window.partitionBy("stratum").orderBy("_h"))
    need = _case(F.col("stratum"), {s: r["need"] for s, r in cuts.items()}, 0)
    copies = keyed.filter(at_cut).select("*", (place <= need).alias("sampled"))
    return keyed.filter(~at_cut).select("*", sampled).unionByName(copies).drop("_h")


def repair_cold_keys(flagged: DataFrame, keys=("movieId", "userId"), save: Saver = keep) -> DataFrame:
    """Mark sampled rows whose keys would be unseen among the unsampled rows.

    Adds ``unseen_movie``, ``unseen_user`` (false on unsampled rows) and
    ``is_holdout`` = sampled and every key seen.  Each key is tested on its own,
    not as a pair.  Only the sampled rows are joined with the distinct keys of
    the unsampled rows, so the bulk of the table is never shuffled for the test.
    They alone pass through ``save``; the unsampled rows are read from ``flagged``.
    """
    movie_key, user_key = keys
    unsampled = flagged.filter(~F.col("sampled"))
    seen_movies = unsampled.select(movie_key).distinct().withColumn("_seen_m", F.lit(True))
    seen_users = unsampled.select(user_key).distinct().withColumn("_seen_u", F.lit(True))
    sampled = (
        flagged.filter(F.col("sampled"))
        .join(seen_movies, movie_key, "left")
        .join(seen_users, user_key, "left")
        .withColumn("unseen_movie", F.col("_seen_m").isNull())
        .withColumn("unseen_user", F.col("_seen_u").isNull())
        .drop("_seen_m", "_seen_u")
    )
    kept = unsampled.withColumn("unseen_movie", F.lit(False)).withColumn("unseen_user", F.lit(False))
    out = kept.unionByName(save(sampled, "repaired_sample"))
    return out.withColumn(
        "is_holdout", F.col("sampled") & ~F.col("unseen_movie") & ~F.col("unseen_user")
    )
