"""Token ids of whole documents in compact binary files.

A dataset is a folder of Parquet files that hold one row per block: documents in
ascending order of id, the number of token ids of each, and the ids packed by
Simple-8b.  ``shard`` and ``block`` order the blocks, and ``first_id`` counts the ids
before a block in its shard, so any block can be decoded by itself.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingworks.llm import simple8b
from ratingworks.llm.words import SEPARATORS, Words, find_words, slices, text_bytes

BLOCK_IDS = 1 << 16  # a block ends with the document that reaches this many ids
CACHED_WORDS = 1_000_000
ENCODED_AT_ONCE = 1 << 20  # bytes of text; encoding takes many times as much memory
BLANK, OTHER, LETTER, MARK = 0, 1, 3, 7  # only a letter and a mark add up to 10
KINDS = np.full(256, OTHER, np.uint8)
KINDS[list(SEPARATORS)] = BLANK
KINDS[list(string.ascii_letters.encode())] = LETTER
KINDS[[c for c in string.punctuation.encode() if c not in b"'<|>"]] = MARK
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
BLOCKS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int64()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("packed", pa.binary()),
])
BLOCKS_DDL = "shard int, block bigint, first_id bigint, n_ids bigint, doc_ids array<bigint>, counts array<bigint>, packed binary"


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space and case.

    Such a tokenizer encodes a text as the sequence of its words, and a word as its letters
    and the marks around them, so each of these is encoded once and then looked up.  Words of
    plain lower-case letters skip the steps that clean and cut a text.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        steps = json.loads(tokenizer)
        steps["normalizer"], steps["pre_tokenizer"] = None, steps["pre_tokenizer"]["pretokenizers"][-1]
        self.speller = Tokenizer.from_str(json.dumps(steps))
        self.known: dict[int, bytes] = {}

    @staticmethod
    def units(texts: pa.Array) -> Words:
        """Words, cut between ASCII letters and marks.  An apostrophe belongs to its letters,
        and the brackets of special tokens to what they enclose."""
        data, bounds = text_bytes(texts)
        kind = KINDS[data]
        if b"<|" not in data.tobytes():
            data = LOWER[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = kind[1:] + kind[:-1] == LETTER + MARK
        return find_words(data, bounds, kind != BLANK, cut)

    def spell(self, units: list[str]) -> Iterator[tuple[str, bytes]]:
        plain = [u for u in units if u.isalpha() and u == u.lower() and is_normalized("NFC", u)]
        others = list(set(units) - set(plain))
        for tokenizer, chosen in ((self.speller, plain), (self.tokenizer, others)):
            for unit, found in zip(chosen, tokenizer.encode_batch_fast(chosen, add_special_tokens=False)):
                yield unit, array("I", found.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the number of ids of each text."""
        units = self.units(texts)
        codes, distinct = pd.factorize(units.hash)
        example = np.empty(len(distinct), np.int64)
        example[codes[::-1]] = np.arange(len(codes))[::-1]
        distinct = distinct.tolist()
        new = [k for k, h in enumerate(distinct) if h not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {}, range(len(distinct))
        data = units.data.tobytes()
        spelled = {data[units.start[i] : units.end[i]].decode(): distinct[k] for k, i in zip(new, example[new])}
        self.known.update((spelled[unit], ids) for unit, ids in self.spell(list(spelled)))
        encoded = [self.known[h] for h in distinct]
        ids = np.frombuffer(b"".join(encoded), "<u4")
        size = np.array([len(x) // 4 for x in encoded], np.int64)
        begin = (np.cumsum(size) - size)[codes] if len(codes) else np.zeros(0, np.int64)
        size = size[codes]
        ends = np.concatenate([[0], np.cumsum(size)])
        out = ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
        return out, np.diff(ends[np.append(units.first, len(codes))])


@cache
def shared_encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python process, so that they share the words it knows."""
    return WordEncoder(tokenizer)


def _encode_blocks(tokenizer: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block, first = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        for batch in slices(batches, ENCODED_AT_ONCE):
            ids, counts = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            ends = np.cumsum(counts + 1)
            cuts = np.flatnonzero(np.diff(ends // BLOCK_IDS, append=-1)) + 1
            at = 0
            for cut in cuts.tolist():
                low, high = (ends[at - 1] if at else 0), ends[cut - 1]
                packed = simple8b.encode(ids[low:high]).astype("<u8").tobytes()
                row = [shard, block, first, int(high - low), batch.column("doc_id")[at:cut].to_pylist(), counts[at:cut] + 1, packed]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, BLOCKS.types)], schema=BLOCKS)
                at, block, first = cut, block + 1, first + int(high - low)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, order: Sequence[str] = ("doc_id", "text")) -> None:
    """Encode every text of ``docs`` (``doc_id, text``) and write the ids to the new folder ``path``.

    ``tokenizer_file`` is a file of the tokenizers library whose tokenizer drops white
    space; no special tokens are added but ``end_id`` after each document.  A missing text has
    only that one.  Documents are written in the ``order`` of these columns, missing
    values first.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in order if c not in ("doc_id", "text")]
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *others)
    ordered = docs.repartitionByRange(parts, order[0]).sortWithinPartitions(*order).select("doc_id", "text")
    ordered.mapInArrow(_encode_blocks(tokenizer, end_id), BLOCKS_DDL).write.parquet(path)


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = simple8b.decode(np.frombuffer(row["packed"], "<u8"), row["n_ids"]).astype("<u4")
            counts = np.array(row["counts"], np.int64)
            ends = np.cumsum(counts)
            columns = [
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(row["first_id"] + ends - counts),
                pa.array(counts),
                pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the folder ``path``.

    ``ids`` are little-endian unsigned 32-bit integers, end to end; ``start`` counts the
    ids of all documents before this one.
    """
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))  # a row per written partition
    before = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shards = shards.select("shard", before.alias("before"))
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("first_id", F.col("first_id") + F.col("before"))
    return placed.select("first_id", "n_ids", "doc_ids", "counts", "packed").mapInArrow(
        _decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
