"""Near-duplicate documents by order MinHash.

A text is the sequence of its ``width``-word shingles, each labelled with how often
it occurred before.  A sketch keeps the ``depth`` labelled shingles with the smallest
hashes, in text order; two texts share it if these lie in both in the same order, so
sketches follow edit similarity rather than plain set overlap (Marçais et al., 2019).

Exact copies are joined first.  Then, of the different texts that share one of the
``sketches`` sketches, each is compared with one only: the text that shares most sketches
with others, as the original of many variants does.  That joins most groups with one or two
comparisons a text.  It is repeated once for the sketches whose texts are still in several
groups.  Texts that still aren't joined then are compared in blocks, until every two that
share a sketch are verified or in one group.  Every candidate is verified by aligning the
shingles of both texts within the band that the threshold leaves; similar texts form a
group together with whatever they are linked to.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.components import connected_components
from ratingworks.llm.samples import free_name
from ratingworks.llm.words import Words, mix, slices, split_words
from ratingworks.plans.store import TableStore

TOP = np.uint64(np.iinfo(np.uint64).max)
STEP = np.uint64(0x9E3779B97F4A7C15)
HUB_ROUNDS = 2  # before texts are compared in blocks
BLOCK_TEXTS, BLOCK_BYTES = 1024, 16 << 20  # about as much as is compared at once with another block


def labelled_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each shingle with its earlier occurrences in the text, and the index of its text."""
    hashes, at = words.shingles(width)
    doc = words.doc[at]
    key = hashes + doc.astype(np.uint64) * STEP
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    new = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)])
    occurrence = np.empty(len(key), np.uint64)
    occurrence[order] = np.arange(len(key)) - np.repeat(new, np.diff(np.append(new, len(key))))
    return mix(hashes + occurrence * STEP), doc


def sketch_keys(words: Words, width: int, depth: int, sketches: int) -> np.ndarray:
    """A row of ``sketches`` keys for each text; texts without words have zeros."""
    shingles, doc = labelled_shingles(words, width)
    keys = np.zeros((len(words.counts), sketches), np.uint64)
    if not len(shingles):
        return keys
    first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    size, owner = np.diff(np.append(first, len(doc))), doc[first]
    seeds = mix(np.arange(1, 2 * sketches + 1, dtype=np.uint64) * STEP)
    for s in range(sketches):
        order = (shingles ^ seeds[s]) * (seeds[sketches + s] | np.uint64(1))
        places = np.full((depth, len(first)), len(doc))
        for d in range(depth):
            hit = np.flatnonzero(order == np.repeat(np.minimum.reduceat(order, first), size))
            hit = hit[order[hit] != TOP]
            one, where = np.unique(np.searchsorted(first, hit, "right") - 1, return_index=True)
            places[d, one] = hit[where]
            order[hit] = TOP
        places.sort(axis=0)
        chosen = np.append(shingles, np.uint64(0))[places]
        key = np.full(len(first), s, np.uint64)
        for d in range(depth):
            key = mix(key * STEP + chosen[d])
        keys[owner, s] = key
    return keys


def ordered_matches(a: np.ndarray, b: np.ndarray, threshold: float) -> int:
    """Length of the longest common subsequence of two shingle sequences, within the band that
    ``threshold`` leaves; 0 if it can't reach the threshold.  No shingle occurs twice in a sequence."""
    band = (len(a) + len(b)) * (1 - threshold) / (1 + threshold)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    if len(a) + len(b) - 2 * len(j) > band + 1e-9:
        return 0
    if (np.diff(j) > 0).all():
        return len(j)
    tails: list[int] = []
    for x in j.tolist():
        k = bisect_left(tails, x)
        tails[k : k + 1] = [x]
    return len(tails)


def similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether the shingles in the same order are at least ``threshold`` of all shingles of both sequences."""
    matches = ordered_matches(a, b, threshold)
    return matches > 0 and matches >= threshold * (len(a) + len(b) - matches) - 1e-9


def _sketch_rows(width: int, depth: int, sketches: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            keys = sketch_keys(split_words(batch.column("text")), width, depth, sketches)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, sketches, dtype=np.int32), keys.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), lists], ["doc_id", "content", "keys"])

    return run


def _verify(width: int, threshold: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20, "text_u"):
            sides = []
            for name in ("text_u", "text_v"):
                shingles, doc = labelled_shingles(split_words(batch.column(name)), width)
                sides.append(np.split(shingles, np.searchsorted(doc, np.arange(1, batch.num_rows))))
            found = [similar(a, b, threshold) for a, b in zip(*sides)]
            yield batch.select(["u", "v"]).filter(pa.array(found, pa.bool_()))

    return run


def compare_blocks(rows: pa.Table, width: int, threshold: float) -> list[tuple[int, int]]:
    """Links between the rows of block ``a`` and those of block ``b`` (which may be the same) that join all similar ones.

    Rows with the same ``root`` are in one group already, and so are rows that a link has joined.
    """
    shingles, doc = labelled_shingles(split_words(rows.column("text").combine_chunks()), width)
    values, ids = np.unique(shingles, return_inverse=True)
    first = np.searchsorted(doc, np.arange(rows.num_rows + 1))
    size = np.diff(first)
    group = rows.column("root").combine_chunks().dictionary_encode().indices.to_numpy().copy()
    a, b, block = (np.array(rows.column(c).to_pylist()) for c in ("a", "b", "block"))
    common, links = np.zeros(len(values), bool), []
    left, right = np.flatnonzero(block == a), np.flatnonzero(block == b)
    for i in left[np.argsort(-rows.column("weight").to_numpy()[left], kind="stable")].tolist():
        if (group[right] == group[i]).all():
            continue
        own = slice(first[i], first[i + 1])
        common[ids[own]] = True
        shared = np.add.reduceat(common[ids], first[:-1])
        common[ids[own]] = False
        possible = right[shared[right] >= threshold * (size[i] + size[right] - shared[right]) - 1e-9]
        for j in possible.tolist():
            if group[i] != group[j] and similar(shingles[own], shingles[first[j] : first[j + 1]], threshold):
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _compare(width: int, threshold: float):
    def run(rows: pa.Table) -> pa.Table:
        links = np.array(compare_blocks(rows, width, threshold), np.int64).reshape(-1, 2)
        content = rows.column("content").combine_chunks()
        return pa.table({"u": content.take(pa.array(links[:, 0])), "v": content.take(pa.array(links[:, 1]))})

    return run


def divided_sketches(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The ``members`` (``band, key, content``) of sketches whose texts are in several groups, with ``root`` and the
    number ``n`` of texts of the sketch.  ``roots`` is the result of :func:`connected_components` so far."""
    placed = members.withColumn("root", F.col("content"))
    if roots is not None:
        placed = members.join(roots.toDF("content", "root"), "content", "left").withColumn("root", F.coalesce("root", "content"))
    several = placed.groupBy("band", "key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    return placed.join(several.filter("low < high").select("band", "key", "n"), ["band", "key"])


def hub_pairs(divided: DataFrame) -> DataFrame:
    """``u, v``: each text with the text of its sketch that shares most sketches, unless both are in one group."""
    weight = divided.groupBy("content", "root").agg(F.sum("n").alias("weight"))
    placed = divided.select("band", "key", "content").join(weight, "content")
    hubs = placed.groupBy("band", "key").agg(F.max(F.struct("weight", "content", "root")).alias("hub"))
    pairs = placed.join(hubs, ["band", "key"]).filter("root != hub.root")
    return pairs.select(F.greatest("content", "hub.content").alias("u"), F.least("content", "hub.content").alias("v")).distinct()


def block_pairs(blocks: DataFrame, divided: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of blocks with texts that share a sketch and aren't all in one group.

    Sketches that touch the same blocks count once, so that a group of many variants doesn't name its blocks once a sketch.
    """
    ends = blocks.groupBy("block").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    touched = divided.select("band", "key", "content").join(blocks.select("content", "block"), "content")
    sets = touched.groupBy("band", "key").agg(F.sort_array(F.collect_set("block")).alias("blocks")).select("blocks").distinct()
    pairs = sets.select(F.explode("blocks").alias("a"), "blocks").select("a", F.explode("blocks").alias("b")).filter("a <= b").distinct()
    pairs = pairs.join(ends.toDF("a", "low_a", "high_a"), "a").join(ends.toDF("b", "low_b", "high_b"), "b")
    return pairs.filter(F.least("low_a", "low_b") < F.greatest("high_a", "high_b")).select("a", "b")


def compare_all(divided: DataFrame, texts: DataFrame, width: int, threshold: float, store: TableStore) -> DataFrame:
    """Links ``u, v`` between similar texts of ``divided`` that aren't in one group yet, from comparing all that share a sketch.

    A text is in the block of its most common sketch only, so texts that share many sketches are compared once.
    """
    sized = divided.join(texts.select("content", F.octet_length("text").alias("n_bytes")), "content")
    held = sized.groupBy("content", "n_bytes", "root").agg(F.sum("n").alias("weight"), F.max(F.struct("n", "band", "key")).alias("home"))
    full = F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_bytes") / BLOCK_BYTES)
    parts = held.groupBy("home").agg(F.ceil(full).alias("parts"))
    number = F.pmod(F.xxhash64("content"), F.col("parts"))
    blocks = held.join(parts, "home").select("content", "root", "weight", F.concat_ws(":", "home.band", "home.key", number).alias("block"))
    blocks = store.save(blocks, "blocks")
    pairs = store.save(block_pairs(blocks, divided), "block_pairs").withColumn("block", F.explode(F.array_distinct(F.array("a", "b"))))
    rows = pairs.join(blocks, "block").join(texts, "content").select("a", "b", "block", "content", "root", "weight", "text")
    return store.save(rows.groupBy("a", "b").applyInArrow(_compare(width, threshold), "u string, v string"), "links")


def join_similar(members: DataFrame, texts: DataFrame, width: int, threshold: float, store: TableStore) -> DataFrame | None:
    """``node, root`` as of :func:`connected_components`, once every two texts that share a sketch are verified or in one
    group; None if no two are similar.  ``members`` has ``band, key, content``, and ``texts`` has ``content, text``."""
    roots = links = None
    for step in range(HUB_ROUNDS + 1):
        divided = store.save(divided_sketches(members, roots), "divided")
        if divided.isEmpty():
            break
        if step < HUB_ROUNDS:
            pairs = hub_pairs(divided).join(texts.toDF("u", "text_u"), "u").join(texts.toDF("v", "text_v"), "v")
            found = store.save(pairs.mapInArrow(_verify(width, threshold), "u string, v string"), "links")
        else:
            found = compare_all(divided, texts, width, threshold, store)
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            roots = connected_components(links, store)
        members = divided.select("band", "key", "content")
    return roots


def _with_content(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.md5("text").alias("content"))


def content_groups(docs: DataFrame, width: int, threshold: float, depth: int, sketches: int, store: TableStore) -> DataFrame:
    """``content`` (of every different text), ``keeper`` (id and content of its group's first document)."""
    docs = _with_content(docs)
    found = docs.filter("text IS NOT NULL").mapInArrow(
        _sketch_rows(width, depth, sketches), "doc_id bigint, content string, keys array<bigint>"
    )
    texts = store.save(found.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")), "texts")

    bands = texts.filter(F.element_at("keys", 1) != 0).select("content", F.posexplode("keys").alias("band", "key"))
    shared = bands.groupBy("band", "key").count().filter("count > 1").drop("count")
    members = store.save(bands.join(shared, ["band", "key"]), "shared_sketches")

    wanted = members.select("content").distinct().join(texts.select("content", "doc_id"), "content")
    held = docs.alias("d").join(
        wanted.alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.content") == F.col("w.content"))
    )
    held = store.save(held.select("d.content", "d.text").dropDuplicates(["content"]), "candidate_texts")
    roots = join_similar(members, held, width, threshold, store)
    roots = texts.select("content", F.col("content").alias("root")).limit(0) if roots is None else roots.withColumnRenamed("node", "content")
    linked = texts.select("content", "doc_id").join(roots, "content", "left").withColumn("root", F.coalesce("root", "content"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "content")).alias("keeper")
    return linked.select("content", "root").join(linked.groupBy("root").agg(first), "root").select("content", "keeper")


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, depth: int = 3, sketches: int = 20, store: TableStore | None = None
) -> DataFrame:
    """``doc_id, group_id`` for every row of ``docs``; the group is named by its smallest ``doc_id``.

    Two texts are linked if the shingles that they share in the same order are at least
    ``threshold`` of all their shingles.  Of two texts at a threshold of 0.8, a sketch is
    the same with a chance of about 0.8**depth, so 20 sketches of depth 3 miss fewer than
    one such pair in a million.

    Whole texts are compared, however long.  Texts under ``width`` words are linked only if their words are the same.  Equal texts, empty
    ones included, are one group; a missing text is alone.  Columns other than ``doc_id``
    and ``text`` are ignored, and rows that share an id stay separate rows.  An empty table gives no rows.
    """
    groups = content_groups(docs, width, threshold, depth, sketches, store or TableStore(docs.sparkSession))
    rows = _with_content(docs).select("doc_id", "content").join(groups, "content", "left")
    return rows.select("doc_id", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("group_id"))


def keep_one_of_each_group(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, depth: int = 3, sketches: int = 20, store: TableStore | None = None
) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of each group, with all their columns.

    Of rows that repeat both id and text one is kept; rows without a text all stay.  Odd rows are grouped as
    :func:`near_duplicate_groups` says, and an empty table stays empty.
    """
    groups = content_groups(docs, width, threshold, depth, sketches, store or TableStore(docs.sparkSession))
    name = free_name(docs, "near_duplicate_key")
    keepers = groups.select(F.concat_ws(":", "keeper.content", "keeper.doc_id").alias(name)).distinct()
    keyed = docs.withColumn(name, F.concat_ws(":", F.md5("text"), F.col("doc_id").cast("bigint")))
    kept = keyed.filter("text IS NOT NULL").join(keepers, name, "left_semi").dropDuplicates([name])
    return kept.drop(name).unionByName(docs.filter("text IS NULL"))
