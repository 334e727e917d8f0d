"""Toxicity by a weighted lexicon, however its words are disguised.

Texts are folded first: case, look-alike letters of other scripts, digits that stand for
letters, and punctuation.  An Aho-Corasick automaton then finds all entries that begin
at a word; of several at one place only the longest counts, so an exception such as a
harmless longer word or phrase, which weighs nothing, hides the entry inside it.  The
sum of weights is judged against the length of the text.

Entries are words and beginnings of words that a much larger share of the texts labelled toxic
than of the others holds.  Harmless words that begin like one of them become exceptions, and so
do pairs of words that begin with an entry and are as common in texts that aren't toxic.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.linear import fit_logistic, sigmoid
from ratingworks.llm.samples import sample_rows
from ratingworks.llm.words import slices
from ratingworks.plans.store import TableStore

# Letters that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}
FOLD = str.maketrans({c: " " for c in string.punctuation + "\t\n\v\f\r"} | LOOKALIKES | DIGITS)
SHORTEST = 4  # letters of a word beginning that can be an entry
HARMLESS = math.log(1.5)  # weight up to which an entry is no sign of a toxic text


def fold(text: str | None) -> str:
    return f" {(text or '').lower().translate(FOLD)} "


@dataclass
class Lexicon:
    """``entries`` maps folded strings to weights.  Each begins with a space; one that also ends with a
    space stands for whole words.  A weight of 0 makes an exception."""

    entries: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))
    intercept: float = 0.0

    @cached_property
    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            found.add_word(entry, (len(entry), weight))
        found.make_automaton()
        return found

    def __getstate__(self) -> dict:
        return {"entries": self.entries, "weights": self.weights, "intercept": self.intercept}

    def weight_of(self, word: str) -> float:
        """The weight of a folded word that stands by itself."""
        return self._found(f" {word} ").get(0, (0, 0.0))[1]

    def _found(self, folded: str) -> dict[int, tuple[int, float]]:
        """Length and weight of the longest entry at each place that has one, counted from the first space."""
        longest: dict[int, tuple[int, float]] = {}
        if self.entries:
            for end, (size, weight) in self.automaton.iter(folded):
                start = end - size + 1
                longest[start] = max(longest.get(start, (0, 0.0)), (size, weight))
        return longest

    def features(self, text: str | None) -> tuple[float, float, float]:
        """The weight found: per word, per square root of words, and in all."""
        folded = fold(text)
        total = sum(weight for _, weight in self._found(folded).values())
        words = max(1, folded.count(" ") - 1)
        return 10 * total / words, total / math.sqrt(words), math.log1p(total)

    def score(self, texts: list[str | None]) -> np.ndarray:
        features = np.array([self.features(t) for t in texts]).reshape(-1, 3)
        return sigmoid(features @ self.weights + self.intercept)


def _count_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word and beginning occurs, per batch."""
    for batch in slices(batches, 4 << 20):
        found: dict[str, list[int]] = {}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(fold(text).split())
            for entry in {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(SHORTEST, min(len(w), 12) + 1)}:
                found.setdefault(entry, [0, 0])[toxic] += 1
        entries, counts = list(found), np.array(list(found.values()), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array(counts[:, 1]), pa.array(counts[:, 0])], ["entry", "toxic", "other"])


def lift(toxic_texts: int, other_texts: int, smoothing: float = 5.0) -> Column:
    """How many times larger the share of toxic texts with an entry is than that of other texts.

    It doesn't depend on how many texts of each label there are; ``smoothing`` texts are added to both in proportion.
    """
    more = F.lit(smoothing / max(1, toxic_texts + other_texts))
    return (F.col("toxic") / max(1, toxic_texts) + more) / (F.col("other") / max(1, other_texts) + more)


def choose_entries(counts: DataFrame, toxic_texts: int, other_texts: int, least: float = 12.0) -> dict[str, float]:
    """Weights of the entries in ``counts`` (``entry, toxic, other``) that set toxic texts apart from other ones,
    and the exceptions to them.  Only these leave the cluster."""
    weighted = counts.withColumn("weight", F.log(lift(toxic_texts, other_texts)))
    telling = weighted.filter((F.col("weight") >= math.log(3)) & (F.col("toxic") * F.col("weight") >= least))
    entries = {r.entry: r.weight for r in telling.select("entry", "weight").collect()}
    beginnings = telling.select(F.col("entry").alias("beginning"))
    harmless = weighted.filter((F.col("other") >= 3) & (F.col("weight") <= HARMLESS) & F.col("entry").endswith(" "))
    cut = F.transform(F.sequence(F.lit(SHORTEST + 1), F.greatest(F.length("entry") - 1, F.lit(SHORTEST + 1))), lambda n: F.substring("entry", F.lit(1), n))
    harmless = harmless.select("entry", F.explode(cut).alias("beginning")).join(beginnings, "beginning", "left_semi")
    return {r.entry: 0.0 for r in harmless.select("entry").distinct().collect()} | entries


def _count_phrases(lexicon: Lexicon):
    """In how many toxic and other texts each pair of words occurs that begins with an entry, per batch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            found: dict[str, list[int]] = {}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = fold(text).split()
                for phrase in {f" {a} {b} " for a, b in zip(words, words[1:]) if lexicon.weight_of(a)}:
                    found.setdefault(phrase, [0, 0])[toxic] += 1
            counts = np.array(list(found.values()), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(counts[:, 1]), pa.array(counts[:, 0])], ["entry", "toxic", "other"])

    return run


def harmless_phrases(texts: DataFrame, lexicon: Lexicon, toxic_texts: int, other_texts: int) -> list[str]:
    """Pairs of words that begin with an entry of ``lexicon`` though they are no sign of a toxic text."""
    counts = texts.mapInArrow(_count_phrases(lexicon), "entry string, toxic bigint, other bigint").groupBy("entry")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).filter("other >= 3")
    return [r.entry for r in counts.filter(F.log(lift(toxic_texts, other_texts)) <= HARMLESS).select("entry").collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10000, exceptions: Iterable[str] = (), store: TableStore | None = None) -> Lexicon:
    """Learn a lexicon from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``), from about ``sample``
    documents of each label.

    ``exceptions`` are further phrases that aren't toxic though an entry begins them.  A
    document labelled twice is toxic if either label says so; rows without a text or label are
    ignored.  Without both labels, every text scores alike.  Scores are chances among all labelled
    documents, whatever the shares of the labels in the sample.
    """
    store = store or TableStore(docs.sparkSession)
    labels = labels.filter("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("bigint").alias("toxic"))
    labelled = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = F.broadcast(sample_rows(labels, sample, "toxic", "doc_id"))  # two samples at most
    rows = docs.select("doc_id", "text").filter("text IS NOT NULL").join(chosen, "doc_id")
    texts = store.save(rows.select("text", "toxic").distinct(), "labelled_texts")
    size = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    sizes = size.get(1, 0), size.get(0, 0)
    counts = texts.mapInArrow(_count_entries, "entry string, toxic bigint, other bigint").groupBy("entry")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).filter("toxic >= 3 OR other >= 3")
    entries = choose_entries(store.save(counts, "lexicon_counts"), *sizes) if all(sizes) else {}
    phrases = harmless_phrases(texts, Lexicon(entries), *sizes) if entries else []
    told = [fold(" ".join(e.split())).replace("  ", " ") for e in exceptions]
    lexicon = Lexicon(entries | dict.fromkeys([*phrases, *told], 0.0))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([lexicon.features(t) for t in batch.column("text").to_pylist()]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*map(pa.array, found.T.copy()), batch.column("toxic")], ["a", "b", "c", "toxic"])

    found = texts.mapInArrow(measure, "a double, b double, c double, toxic bigint").toPandas()
    stands_for = found["toxic"].map({label: labelled[label] / n for label, n in size.items()}).to_numpy(float)
    stands_for *= len(found) / max(1.0, stands_for.sum())
    lexicon.weights, lexicon.intercept = fit_logistic(found[["a", "b", "c"]].to_numpy(), found["toxic"].to_numpy(), ridge=0.1, counts=stands_for)
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; ``predicted`` is 1 from a score of 0.5.

    Only ``text`` is looked at, as a whole however long it is; a missing text scores as an empty one.  Repeated
    rows score alike, and an empty table gives no rows.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            score = lexicon.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(run, "doc_id bigint, score double, predicted int")
