"""Collapsing logged snapshots of growing conversations, and rendering what remains.

A chat service often logs the whole conversation after every turn, so most logs are
beginnings of longer ones.  Every beginning of every conversation gets a rolling
hash; a conversation whose own hash is the beginning of a longer one is dropped, and of
equal ones the smallest id stays.

Hashes of turns are combined by exclusive or, which can be done in any order, so a very
long conversation is hashed in stretches by several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingworks.plans.store import TableStore

STRETCH = 1000  # turns that one window holds


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text, prefix``: turns counted from 0, with the hash of all turns so far."""
    turns = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct()
    turns = turns.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1)))
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = turns.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
    stretches = stretches.select("conv_id", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    placed = turns.join(stretches, ["conv_id", "stretch"]).withColumn("position", F.col("offset") + F.row_number().over(inside) - 1)
    placed = placed.withColumn("hash", F.xxhash64("position", "role", "text"))

    piece = F.floor(F.col("position") / STRETCH)
    placed = placed.withColumn("piece", piece)
    pieces = placed.groupBy("conv_id", "piece").agg(F.bit_xor("hash").alias("whole"))
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("conv_id", "piece", F.coalesce(F.bit_xor("whole").over(earlier), F.lit(0)).alias("earlier"))
    rolling = F.bit_xor("hash").over(Window.partitionBy("conv_id", "piece").orderBy("position"))
    joined = placed.withColumn("rolling", rolling).join(pieces, ["conv_id", "piece"])
    return joined.select("conv_id", "position", "role", "text", F.col("rolling").bitwiseXOR(F.col("earlier")).alias("prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations in numbered ``turns`` that don't begin a longer one, one of each."""
    lengths = turns.groupBy("conv_id").agg(F.max("position").alias("last"))
    ends = turns.join(lengths, "conv_id").select("conv_id", "position", "prefix", (F.col("position") == F.col("last")).alias("whole"))
    whole = ends.filter("whole").groupBy("position", "prefix").agg(F.min("conv_id").alias("conv_id"))
    begun = ends.filter("NOT whole").select("position", "prefix").distinct()  # a first turn can be very common
    return whole.join(begun, ["position", "prefix"], "left_anti").select("conv_id")


def render_conversations(turns: DataFrame, part_turns: int | None = None, store: TableStore | None = None) -> DataFrame:
    """``conv_id, part, n_turns, text`` of every maximal conversation in ``turns`` (``conv_id, turn, role, text``).

    A turn reads ``<|role|>``, its text and ``<|end|>``, each on a line.  A conversation is one row,
    however long; with ``part_turns``, longer ones continue in further parts, counted from 0.

    Turns are ordered by ``turn``, then ``role`` and ``text``; those without a number come first.  Repeated
    rows count once.  A missing role is ``unknown`` and a missing text is empty; rows without
    a conversation id belong nowhere and are left out.  An empty table gives no rows.
    """
    store = store or TableStore(turns.sparkSession)
    numbered = store.save(number_turns(turns), "numbered_turns")
    kept = numbered.join(maximal_conversations(numbered), "conv_id", "left_semi")
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n<|end|>\n"))
    part = F.floor(F.col("position") / part_turns) if part_turns else F.lit(0).cast("bigint")
    parts = kept.groupBy("conv_id", part.alias("part"))
    lines = F.array_sort(F.collect_list(F.struct("position", line.alias("line"))))
    rendered = parts.agg(F.count("*").alias("n_turns"), lines.alias("lines"))
    return rendered.select("conv_id", "part", "n_turns", F.array_join(F.col("lines.line"), "").alias("text"))
