"""Keeping documents whose form resembles their language.

A text is rejected outright if it is short or repeats itself.  Of any other, the
shares of character classes and of common function words are compared by
Jensen-Shannon distance with references learned from the corpus for each language;
a text that is far from all of them is no prose.  Only texts in a language that has
a reference are judged so, since prose in any other is far from all of them too.  Each
comparison has a minimum length, since the histogram of a short text is far from any
reference by chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.text_stats import CLASSES, VOCABULARY, text_stats
from ratingworks.llm.words import slices
from ratingworks.plans.store import TableStore

MIN_WORDS = 50
CLASS_LIMIT, CLASS_MIN_CHARS = 0.18, 200
WORD_LIMIT, WORD_MIN_WORDS = 0.35, 150
MIN_DOCUMENTS = 30  # of a language that gets a reference
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(1, counts.sum(axis=1))[:, None]


def distance(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row from one distribution."""
    middle = (histograms + reference) / 2

    def divergence(p: np.ndarray) -> np.ndarray:
        ratio = np.divide(p, middle, out=np.ones_like(middle), where=(middle > 0) & (p > 0))
        return (p * np.log2(ratio)).sum(axis=1)

    return np.sqrt(np.clip((divergence(histograms) + divergence(np.broadcast_to(reference, middle.shape))) / 2, 0, 1))


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2 << 20):
        stats = text_stats(batch.column("text"))
        rest = stats["n_folded"] - stats["common"].sum(axis=1)
        histograms = [shares(stats["classes"]), shares(np.column_stack([stats["common"], rest]))]
        lists = [pa.ListArray.from_arrays(np.arange(0, h.size + 1, h.shape[1], dtype=np.int32), h.ravel()) for h in histograms]
        columns = [batch.column("doc_id"), batch.column("lang"), *(pa.array(stats[c], pa.int64()) for c in COUNTS), *lists]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", *COUNTS, "classes", "common"])


def references(measured: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Class and word distribution of each language with enough documents: the median share of each class, the mean share of each word."""
    usable = measured.filter(~F.col("base_failed"))
    middle = F.array(*[F.percentile_approx(F.col("classes")[i], 0.5) for i in range(len(CLASSES))])
    mean = F.array(*[F.avg(F.col("common")[i]) for i in range(len(VOCABULARY) + 1)])
    found = [F.count("*").alias("n"), middle.alias("classes"), mean.alias("common")]
    rows = usable.filter("lang IS NOT NULL").groupBy("lang").agg(*found).filter(F.col("n") >= MIN_DOCUMENTS).collect()
    return {r.lang: (np.array(r.classes) / max(sum(r.classes), 1e-9), np.array(r.common)) for r in rows}


def _judge(known: dict[str, tuple[np.ndarray, np.ndarray]]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            classes, common = (batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("classes", "common"))
            form = np.min([distance(classes, c) for c, _ in known.values()] or [np.zeros(batch.num_rows)], axis=0)
            wording = np.min([distance(common, w) for _, w in known.values()] or [np.zeros(batch.num_rows)], axis=0)
            n_words, chars = batch.column("n_words").to_numpy(), batch.column("word_chars").to_numpy()
            odd = (form > CLASS_LIMIT) & (chars >= CLASS_MIN_CHARS) | (wording > WORD_LIMIT) & (n_words >= WORD_MIN_WORDS)
            odd &= np.array([lang in known for lang in batch.column("lang").to_pylist()])
            failed = batch.column("base_failed")
            kept = ~failed.to_numpy(zero_copy_only=False) & ~odd
            columns = [batch.column("doc_id"), *(batch.column(c) for c in COUNTS), failed, pa.array(kept), pa.array(form), pa.array(wording)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept", "class_distance", "word_distance"])

    return run


def judge_quality(docs: DataFrame, store: TableStore | None = None) -> DataFrame:
    """``doc_id``, the counts of each text, ``base_failed``, ``kept`` and both distances, for every row of ``docs``.

    ``docs`` has ``doc_id, text, lang``; ``lang`` may be missing.  A text whose language is
    missing or has fewer than 30 usable documents is kept unless ``base_failed``.  ``base_failed`` marks texts under 50 words and those of which more
    than half lies in repeated three-word windows; they are never kept.  A missing text
    has no words.  The distances are those from the nearest reference, 0 if there is none.
    """
    store = store or TableStore(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "lang")
    schema = "doc_id bigint, lang string, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", classes array<double>, common array<double>"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = store.save(docs.mapInArrow(_measure, schema).withColumn("base_failed", failed), "text_form")
    result = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS)
    result += ", base_failed boolean, kept boolean, class_distance double, word_distance double"
    return measured.mapInArrow(_judge(references(measured)), result)
