"""Bounded samples of documents to fit classifiers on, and names for columns that are added to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(table: DataFrame, name: str) -> str:
    """``name``, or one that begins with it and that no column of ``table`` has in any case."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_position(*columns: str) -> Column:
    """A place between 0 and 1 that depends only on the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def sample_rows(rows: DataFrame, size: int, by: str, key: str) -> DataFrame:
    """About ``size`` rows for each value of ``by``, or all if there are fewer, chosen by the hash of ``key``.

    ``by`` takes few values, such as languages or labels; rows in which it is null are left out.
    """
    totals = rows.filter(F.col(by).isNotNull()).groupBy(by).agg((F.lit(float(size)) / F.count("*")).alias("share_of_group"))
    chosen = rows.join(F.broadcast(totals), by).filter(text_position(key) < F.col("share_of_group"))
    return chosen.drop("share_of_group")


def sample_texts(docs: DataFrame, size: int, by: str | None = None) -> DataFrame:
    """Different non-null texts of ``docs``, about ``size`` at most, or as many for each value of ``by``.

    A text is chosen by its own hash, so its copies are chosen or left together and
    then count once.
    """
    docs = docs.filter("text IS NOT NULL")
    if by is not None:
        return sample_rows(docs, size, by, "text").dropDuplicates(["text", by])
    return docs.filter(text_position("text") < F.lit(size / max(size, docs.count()))).dropDuplicates(["text"])
