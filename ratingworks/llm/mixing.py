"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: how often one of its documents has to occur, on
average, for the source to make up its share of the mixture.  A document's number
of copies is drawn from the Poisson distribution with that mean, by inverting it at a
place that the document's own hash decides.  So every document is treated alone, the
draw can be repeated, and no source is sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.samples import free_name, text_position
from ratingworks.plans.store import TableStore

STEP_RATE = 32.0  # a higher rate is drawn as the sum of equal parts, so that tables stay short


def poisson_table(rate: Column) -> Column:
    """The chances of at most 0, 1, 2, ... copies at a mean of ``rate``, as far as a double can tell them from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    chance = F.exp(-rate)
    start = F.struct(chance.alias("chance"), F.array(chance).alias("table"))

    def extend(state: Column, k: Column) -> Column:
        chance = state["chance"] * rate / k
        return F.struct(chance.alias("chance"), F.concat(state["table"], F.array(F.element_at(state["table"], -1) + chance)).alias("table"))

    return F.aggregate(F.sequence(F.lit(1), last), start, extend, lambda state: state["table"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, store: TableStore | None = None) -> DataFrame:
    """``source, chars, rate`` for each source of ``docs`` that has text.

    ``weights`` are the wanted shares of all characters, in any unit, and sources without one get
    a rate of 0; if it is None, all sources get the same share, and rows without a source count
    as one source.  The mixture is ``epochs`` times as long as ``docs``.
    """
    store = store or TableStore(docs.sparkSession)
    sizes = store.save(docs.groupBy("source").agg(F.sum(F.length("text")).alias("chars")).filter("chars > 0"), "source_sizes")
    weight = F.lit(1.0)
    if weights is not None:
        weight = F.lit(0.0)
        for source, share in weights.items():
            weight = F.when(F.col("source") == source, F.lit(float(share))).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    chars, total = sizes.agg(F.sum("chars"), F.sum("weight")).first()
    wanted = F.col("weight") * F.lit(epochs * (chars or 0) / (total or 1.0))
    return sizes.select("source", "chars", (wanted / F.col("chars")).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = 0, store: TableStore | None = None
) -> DataFrame:
    """Copies of the rows of ``docs`` in random order, with all columns and ``copy``, counted from 1
    (a column of that name is replaced).

    See :func:`repetition_rates` for ``weights`` and ``epochs``.  Rows that repeat both id and
    text are copied alike.  A missing text adds no length but is copied like the others of
    its source; a source without any text is left out.
    """
    rates = repetition_rates(docs, weights, epochs, store).filter("rate > 0")
    source, steps, table, key, copies, place = (free_name(docs, f"mix_{name}") for name in ("source", "steps", "table", "key", "copies", "place"))
    parts = F.ceil(F.col("rate") / STEP_RATE).cast("int")
    tables = rates.select(F.col("source").alias(source), parts.alias(steps), poisson_table(F.col("rate") / parts).alias(table))
    keyed = docs.withColumn(key, F.xxhash64(F.lit(seed), "doc_id", "text"))
    joined = keyed.join(tables, F.col("source").eqNullSafe(F.col(source)))

    def draw(total: Column, step: Column) -> Column:
        drawn = F.shiftrightunsigned(F.xxhash64(key, step), 11) / F.lit(float(1 << 53))
        return total + F.size(F.filter(table, lambda chance: chance <= drawn))

    drawn = joined.withColumn(copies, F.aggregate(F.sequence(F.lit(1), F.col(steps)), F.lit(0), draw)).filter(F.col(copies) > 0)
    copied = drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    placed = copied.withColumn(place, text_position(key, "copy"))
    return placed.repartition(place).sortWithinPartitions(place).select(*[c for c in docs.columns if c != "copy"], "copy")
