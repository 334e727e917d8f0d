"""Removing passages that an earlier document already holds.

Every window of ``width`` consecutive words is hashed (Rabin-Karp) and looked up
over the whole corpus.  A window whose words also start in a document with a
smaller id is repeated; overlapping repeated windows merge into the intervals
that are removed.

1. Each slice of documents keeps the smallest id per window and settles its other
   documents itself, so a passage that very many documents share leaves a slice once.
2. The windows of all slices meet by hash range, where all but the smallest id are repeated.
3. The repeated windows return to their documents, which cut them out.

Hashes travel packed, one row per slice and range.  ``parts`` is the number of
ranges and of document groups.  A task holds one of them at a time, so by default it
grows with the text of the corpus.  Two different windows are taken for equal with a chance of 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.words import Words, slices, split_words

PACKED = pa.schema([("part", pa.int64()), ("settled", pa.bool_()), ("ids", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())])
PACKED_DDL = "part bigint, settled boolean, ids binary, counts binary, hashes binary"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("removed", SPANS), ("text", pa.string())])
RESULT_DDL = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>, text string"
PART_BYTES = 128 << 20  # of text for each range and group of documents
NO_ID = np.iinfo(np.int64).max  # a missing id counts as larger than any other


def read_ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy()


def begins(values: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def pack(part: np.ndarray, settled: bool, ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row for each part; in it, each run of equal ids is written as the id and its length."""
    order = np.argsort(part, kind="stable")
    part, ids, hashes = part[order], ids[order], hashes[order]
    new = begins(part)
    run = np.flatnonzero(new | begins(ids))
    lengths = np.diff(np.append(run, len(ids))).astype(np.int32)
    edge = np.append(np.flatnonzero(new), len(part))
    cut = np.searchsorted(run, edge)
    columns = [
        part[edge[:-1]],
        np.full(len(edge) - 1, settled),
        [ids[run[a:b]].tobytes() for a, b in zip(cut[:-1], cut[1:])],
        [lengths[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])],
        [hashes[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:])],
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, PACKED.types)], schema=PACKED)


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The ids and hashes of all rows, one of each per window."""

    def read(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    return np.repeat(read("ids", np.int64), read("counts", np.int32)), read("hashes", np.uint64)


def repeats(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For windows in order of hash and id: which are the first of their hash, and which have a larger id
    than that first one (each id once)."""
    first = begins(hashes)
    smallest = ids[np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))]
    return first, (first | begins(ids)) & (ids != smallest)


def slice_windows(width: int, parts: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = read_ids(batch.column("doc_id"))
            by_id = np.argsort(ids, kind="stable")
            words = split_words(batch.column("text").take(pa.array(by_id)))
            hashes, at = words.windows(width)
            ids = ids[by_id][words.doc[at]]
            order = np.argsort(hashes, kind="stable")  # equal windows stay in order of id
            first, repeated = repeats(ids[order], hashes[order])
            first, repeated = np.sort(order[first]), np.sort(order[repeated])
            ranges = ((hashes[first] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            yield pack(ranges, False, ids[first], hashes[first])
            yield pack(ids[repeated] % parts, True, ids[repeated], hashes[repeated])

    return run


def settle(parts: int):
    def run(table: pa.Table) -> pa.Table:
        settled = table.column("settled")
        ids, hashes = unpack(table.filter(pc.invert(settled)))
        order = np.lexsort((ids, hashes))
        ids, hashes = ids[order], hashes[order]
        _, repeated = repeats(ids, hashes)
        ids, hashes = ids[repeated], hashes[repeated]
        order = np.argsort(ids, kind="stable")
        found = pack(ids[order] % parts, True, ids[order], hashes[order])
        return pa.concat_tables([table.filter(settled), pa.Table.from_batches([found])])

    return run


def cut_out(words: Words, removed: np.ndarray) -> pa.Array:
    """The words that are left of each text, joined by single spaces."""
    kept = np.flatnonzero(~removed)
    doc, size = words.doc[kept], words.end[kept] - words.start[kept]
    gap = ~begins(doc)
    ends = np.cumsum(size + gap)
    out = np.full(ends[-1] if len(ends) else 0, 0x20, np.uint8)
    shift = np.repeat(ends - np.cumsum(size), size)  # spaces so far
    at = np.arange(len(shift))
    out[at + shift] = words.data[at + np.repeat(words.end[kept] - np.cumsum(size), size)]
    offsets = np.concatenate([[0], ends])[np.searchsorted(doc, np.arange(len(words.counts) + 1))]
    return pa.LargeStringArray.from_buffers(len(words.counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def remove_windows(width: int):
    def run(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        marked_ids, marked = unpack(repeated)
        key = np.unique(marked ^ marked_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        affected = np.unique(marked_ids)
        out = []
        for batch in slices(texts.combine_chunks().to_batches()):
            ids = read_ids(batch.column("doc_id"))
            words = split_words(batch.column("text"))
            covered = np.zeros(len(words.start) + 1, np.int32)
            if np.isin(ids, affected).any():
                hashes, at = words.windows(width)
                owner = ids[words.doc[at]].astype(np.uint64)
                hit = at[np.isin(hashes ^ owner * np.uint64(0x9E3779B97F4A7C15), key)]
                covered[hit] += 1
                covered[hit + width] -= 1
            removed = np.cumsum(covered[:-1]) > 0
            first = np.zeros(len(removed), bool)
            first[words.first[words.counts > 0]] = True
            starts = np.flatnonzero(removed & (first | ~np.concatenate([[False], removed[:-1]])[: len(removed)]))
            last = np.concatenate([first[1:], [True]])[: len(removed)]
            ends = np.flatnonzero(removed & (last | ~np.concatenate([removed[1:], [False]])[: len(removed)])) + 1
            base = words.first[words.doc[starts]]
            spans = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], fields=list(SPANS.value_type))
            offsets = np.searchsorted(words.doc[starts], np.arange(len(ids) + 1)).astype(np.int32)
            n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[np.append(words.first, len(removed))])
            columns = [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(words.counts.astype(np.int64)),
                pa.array(n_removed.astype(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), spans, type=SPANS),
                cut_out(words, removed),
            ]
            out.append(pa.RecordBatch.from_arrays(columns, schema=RESULT))
        return pa.Table.from_batches(out, schema=RESULT)

    return run


def count_parts(docs: DataFrame) -> int:
    """One part for every :data:`PART_BYTES` of text, and no fewer than the session's shuffle partitions."""
    n_bytes = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // PART_BYTES))


def remove_repeated_passages(docs: DataFrame, width: int = 13, parts: int | None = None) -> DataFrame:
    """Cut every passage of at least ``width`` words that a document with a smaller ``doc_id`` holds too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a row per
    document: ``doc_id, n_words, n_removed``, ``removed`` (the intervals cut out, in
    words, end exclusive) and ``text`` (the words left, joined by single spaces).

    A missing text is empty; a text under ``width`` words stays whole.  Rows that
    share an id count as one document and do not shorten each other; rows without an
    id come last.  An empty table gives an empty result.
    """
    parts = parts or count_parts(docs)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    windows = docs.mapInArrow(slice_windows(width, parts), PACKED_DDL)
    repeated = windows.groupBy("part").applyInArrow(settle(parts), PACKED_DDL)
    group = F.pmod(F.coalesce("doc_id", F.lit(int(NO_ID))), F.lit(parts)).alias("part")
    texts = docs.select("doc_id", "text", group)
    return texts.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(remove_windows(width), RESULT_DDL)
