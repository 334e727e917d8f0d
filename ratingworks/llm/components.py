"""Connected components of an edge table, in a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.plans.store import TableStore


def _attach_smallest(edges: DataFrame) -> DataFrame:
    """Edges ``u, v`` with ``m``, the smallest of ``u`` and its neighbours ``v``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u").withColumn("m", F.least("u", "m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    linked = _attach_smallest(both).filter(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """For edges whose ``u`` is the larger end."""
    linked = _attach_smallest(edges)
    moved = linked.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(linked.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, store: TableStore) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``u, v``) but the roots themselves.

    The root is the smallest node of a component.  Alternates the large-star and
    small-star steps of Kiveris et al. (2014) until the edges stay the same; each
    step is stored, so its lineage ends there.  Loops and repeated edges are ignored.
    """
    edges = edges.filter(F.col("u") != F.col("v"))
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before, step = None, 0
    while True:
        edges = store.save(_small_star(_large_star(edges)), f"star_{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before, step = now, step + 1
