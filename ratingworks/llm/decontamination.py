"""Finding benchmark items inside training documents.

A MinHash of a long document says little about a short item in it, so both are
compared at the item's own size (after LSH Ensemble, Zhu et al., 2016): items are
partitioned by their number of shingles, and for each size class every document is
cut into blocks of half that size.  The item's smallest shingle is then also the
smallest of its block with a chance of 0.4 or more for each of the hash functions
(0.2 for items of a few shingles).  Each pair found this way is verified by the exact
share of the item's shingles in the document.

Items with too few words for a shingle, as in scripts that don't separate words, are
searched in the same way by their characters.

Items are held by every task, so they are searched in blocks of a bounded size, one
pass over the documents each.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.words import SEPARATORS, Words, find_words, mix, slices, split_words, text_bytes

APART = (*SEPARATORS, *string.punctuation.encode())
SMALLEST = 8  # shingles in the lowest size class
HASHES = 32
SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))
CHARACTERS = 10  # in a shingle of an item with few words
ITEM_CHARS = 4_000_000  # text of benchmark items held at once


def folded_words(texts: pa.Array) -> Words:
    """Words without case and ASCII punctuation."""
    return split_words(pc.utf8_lower(pc.fill_null(texts, "")), APART)


def folded_characters(texts: pa.Array) -> Words:
    """Each character as a word of its own, without case, spaces and ASCII punctuation."""
    data, bounds = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    return find_words(data, bounds, ~np.isin(data, APART), (data & 0xC0) != 0x80)


def minima(shingles: np.ndarray, starts: np.ndarray, seed: int) -> np.ndarray:
    return np.minimum.reduceat((shingles ^ SEEDS[seed]) * (SEEDS[HASHES + seed] | np.uint64(1)), starts)


def block_starts(first: np.ndarray, size: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of ``step`` entries in runs of ``size`` entries, and the number of blocks of each run."""
    n = -(-size // step)
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(first, n) + within * step, n


class ShingleIndex:
    """Shingles and per-size minima of benchmark items; ``split`` says what the shingles are made of."""

    def __init__(self, texts: pa.Array, split: Callable[[pa.Array], Words], width: int, threshold: float):
        self.split, self.width, self.threshold = split, width, threshold
        words = split(texts)
        hashes, at = words.windows(width)
        owner = words.doc[at]
        self.shingles = [np.unique(x) for x in np.split(hashes, np.searchsorted(owner, np.arange(1, len(texts))))]
        sizes = np.array([len(x) for x in self.shingles])
        self.classes = []
        for size in sorted({max(SMALLEST, 1 << int(n - 1).bit_length()) for n in sizes if n}):
            low = 0 if size == SMALLEST else size // 2
            items = np.flatnonzero((sizes > low) & (sizes <= size))
            first = np.cumsum(sizes[items]) - sizes[items]
            together = np.concatenate([self.shingles[i] for i in items])
            found = [minima(together, first, seed) for seed in range(HASHES)]
            orders = [np.argsort(m, kind="stable") for m in found]
            self.classes.append((size, [(m[o], items[o]) for m, o in zip(found, orders)]))

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the text, index of the item, and the share of the item's shingles in the text."""
        if not self.classes:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        words = self.split(texts)
        hashes, at = words.windows(self.width)
        pairs = set()
        if len(hashes):
            doc = words.doc[at]
            first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
            size = np.diff(np.append(first, len(doc)))
            step = SMALLEST // 2
            starts, n = block_starts(first, size, step)
            layers = [(block_starts(np.cumsum(n) - n, n, c // 2 // step), keys) for c, keys in self.classes]
            owners = [np.repeat(doc[first], blocks) for (_, blocks), _ in layers]
            for seed in range(HASHES):
                fine = minima(hashes, starts, seed)
                for ((begin, _), keys), owner in zip(layers, owners):
                    low = np.minimum.reduceat(fine, begin)
                    known, items = keys[seed]
                    place = np.minimum(np.searchsorted(known, low), len(known) - 1)
                    for b in np.flatnonzero(known[place] == low):
                        same = slice(np.searchsorted(known, low[b]), np.searchsorted(known, low[b], "right"))
                        pairs.update((int(owner[b]), int(i)) for i in items[same])
        out = []
        for d, i in sorted(pairs):
            text = hashes[np.searchsorted(at, words.first[d]) : np.searchsorted(at, words.first[d] + words.counts[d])]
            share = np.isin(self.shingles[i], text).mean()
            if share >= self.threshold - 1e-9:
                out.append((d, i, share))
        d, i, share = zip(*out) if out else ((), (), ())
        return np.array(d, np.int64), np.array(i, np.int64), np.array(share, float)


class ItemIndex:
    """A block of benchmark items, those with ``width`` words or more by their words and all others by their characters."""

    def __init__(self, texts: list[str | None], width: int, threshold: float):
        texts = pa.array(texts, pa.string())
        wordy, none = pa.array(folded_words(texts).counts >= width), pa.scalar(None, pa.string())
        self.parts = [
            ShingleIndex(pc.if_else(wordy, texts, none), folded_words, width, threshold),
            ShingleIndex(pc.if_else(wordy, none, texts), folded_characters, CHARACTERS, threshold),
        ]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`ShingleIndex.search`, for all items."""
        return tuple(np.concatenate(found) for found in zip(*[part.search(texts) for part in self.parts]))


def item_blocks(benchmark: DataFrame, width: int, threshold: float) -> Iterator[tuple[list, ItemIndex]]:
    """The ids and the index of every block of items."""
    items = benchmark.select("item_id", "text").distinct()
    n = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / ITEM_CHARS)
    for block in range(n):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        if rows:
            yield [r.item_id for r in rows], ItemIndex([r.text for r in rows], width, threshold)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, item_id, containment`` for every item of which a document holds at least
    ``threshold`` of the distinct ``width``-word shingles.

    Case and ASCII punctuation don't count.  An item of fewer than ``width`` words is compared by
    its shingles of 10 characters, without spaces; one of fewer than 10 characters, such as
    "yes", says nothing about a document and is never matched.  A missing text has no shingle.
    Whole documents are searched, however long.  Documents without an id are reported with a null id, and rows that are
    reported alike are reported once; columns other than those named are ignored.  Without documents or items there are no rows.
    """

    def finder(ids: list, index: ItemIndex):
        ids = pa.array(ids, pa.int64())

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 2 << 20):
                doc, item, share = index.search(batch.column("text"))
                columns = [batch.column("doc_id").take(pa.array(doc)), ids.take(pa.array(item)), pa.array(share)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "containment"])

        return run

    texts, schema = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), "doc_id bigint, item_id bigint, containment double"
    benchmark = benchmark.withColumn("item_id", F.col("item_id").cast("bigint"))
    found = [texts.mapInArrow(finder(*block), schema) for block in item_blocks(benchmark, width, threshold)]
    return reduce(DataFrame.union, found).distinct() if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with all its columns, without the documents that :func:`find_benchmark_items` would report."""

    def keeper(index: ItemIndex):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 2 << 20):
                clean = np.ones(batch.num_rows, bool)
                clean[index.search(batch.column("text"))[0]] = False
                yield batch.filter(pa.array(clean))

        return run

    for _, index in item_blocks(benchmark, width, threshold):
        docs = docs.mapInArrow(keeper(index), docs.schema)
    return docs
