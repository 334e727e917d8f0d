"""Numbers for the movies of a rating table, so that their effects can be held as plain arrays.

An item is a movie with its genres and year.  There is one per rated movie, so the
arrays grow with the catalogue and not with the ratings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_KEYS = {"b_m": "movieId", "b_g": "genres", "b_y": "year"}


def number_items(df: DataFrame, items: pd.DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with the row number ``item`` that each row's ``keys`` have in ``items``."""
    table = pa.Table.from_pandas(items[keys].assign(item=np.arange(len(items), dtype=np.int32)), preserve_index=False)
    numbered = df.sparkSession.createDataFrame(table)
    numbered = numbered.select(*[F.col(k).cast(df.schema[k].dataType).alias(f"_{k}") for k in keys], "item")
    return df.join(numbered, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]).drop(*[f"_{k}" for k in keys])


def group_codes(items: pd.DataFrame, key: str) -> tuple[np.ndarray, np.ndarray]:
    """The group of each item by one of its keys, and the keys; null is a group."""
    return pd.factorize(items[key], use_na_sentinel=False)
