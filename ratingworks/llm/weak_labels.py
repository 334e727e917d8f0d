"""A quality classifier learned without labels.

Several rough rules vote on a text: fine, poor, or no opinion.  Expectation-maximisation
(Dawid and Skene, 1979) estimates from their agreement how accurate each rule is, which
gives every combination of votes a probability of being fine.  A linear model on hashed
word shapes then learns these probabilities, so it also judges texts on which the rules
are silent.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingworks.llm.linear import fit_logistic, sigmoid
from ratingworks.llm.samples import sample_texts
from ratingworks.llm.text_stats import CLASSES, repeated_words, text_stats
from ratingworks.llm.words import SEPARATORS, find_words, slices, split_words, text_bytes

DIMENSIONS = 512
POOR, SILENT, FINE = 0, 1, 2


def votes(texts: pa.Array) -> np.ndarray:
    """A row of votes for each text, one column per rule."""
    stats = text_stats(texts)
    words = np.maximum(1, stats["n_words"])
    chars = np.maximum(1, stats["word_chars"])
    of = {name: stats["classes"][:, k] for k, name in enumerate(CLASSES)}
    letters = np.maximum(1, of["lower"] + of["upper"])
    length = chars / words
    common = stats["common"].sum(axis=1) / words
    never = np.zeros(len(words), bool)
    prose = (of["sentence"] > 0.002 * chars) & (of["sentence"] < 0.05 * chars) & (of["upper"] < 0.1 * letters)
    prose &= (stats["n_symbols"] < 0.02 * words) & (stats["n_repeat_words"] < 0.2 * words)
    rules = [  # poor if, fine if; most know one fault and can't tell that a text is fine
        (stats["n_symbols"] > 0.1 * words, never),
        (of["upper"] > 0.3 * letters, never),
        (stats["n_repeat_words"] > 0.3 * words, never),
        (of["sentence"] > 0.1 * chars, never),
        ((length < 2.5) | (length > 12), never),
        (stats["n_dup_lines"] > 3, never),
        (common < 0.02, common > 0.1),
        (never, prose),
    ]
    silent = stats["n_words"] < 10
    return np.stack([np.where(silent, SILENT, np.where(poor, POOR, np.where(fine, FINE, SILENT))) for poor, fine in rules], axis=1)


def fit_votes(ballots: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each text is fine, from the votes alone.

    A rule's accuracy is its chance of each vote given the truth.  Faults are rarely found
    together, so the first guess follows any poor vote rather than the majority; that
    also fixes which of the two classes is called fine.
    """
    patterns, which, count = np.unique(ballots, axis=0, return_inverse=True, return_counts=True)
    chance = np.where((patterns == POOR).any(axis=1), 0.1, 0.9)
    cast = np.stack([patterns == vote for vote in (POOR, SILENT, FINE)], axis=2)
    for _ in range(rounds):
        logs = []
        for weight in (chance * count, (1 - chance) * count):
            votes_cast = np.einsum("p,prv->rv", weight, cast) + 0.5
            given = np.log(votes_cast / votes_cast.sum(axis=1, keepdims=True))
            logs.append(np.log(weight.sum() + 1) + (cast * given).sum(axis=(1, 2)))
        chance = sigmoid(logs[0] - logs[1])
    return chance[which.ravel()]


@cache
def _shapes() -> np.ndarray:
    """Every byte as its kind: a, A or 0 for letters and digits, itself otherwise; 1 continues a letter."""
    table = np.arange(256, dtype=np.uint8)
    for members, kind in ((string.ascii_lowercase, "a"), (string.ascii_uppercase, "A"), (string.digits, "0")):
        table[list(members.encode())] = ord(kind)
    table[0x80:] = ord("a")
    return table


def shape_features(texts: pa.Array) -> np.ndarray:
    """Shares of hashed word shapes such as ``Aa,`` (runs count once), and of words in repeated passages."""
    data, bounds = text_bytes(texts)
    shape = _shapes()[data]
    kept = np.concatenate([[True], shape[1:] != shape[:-1]])[: len(shape)]
    kept[bounds[:-1][bounds[:-1] < len(shape)]] = True
    squeezed, edges = shape[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]
    shapes = find_words(squeezed, edges, ~np.isin(squeezed, SEPARATORS))
    cell = shapes.doc * DIMENSIONS + (shapes.hash % np.uint64(DIMENSIONS - 2)).astype(np.int64)
    features = np.bincount(cell, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS).astype(float)
    words = split_words(texts)
    again = np.bincount(words.doc[repeated_words(words, 3)], minlength=len(texts))
    features[:, -1] = again
    features[:, -2] = again > 0.3 * words.counts
    features[:, :-2] /= np.maximum(1, shapes.counts)[:, None]
    features[:, -1] /= np.maximum(1, words.counts)
    return features


@dataclass
class QualityModel:
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is fine; 0 for texts without words."""
        features = shape_features(texts)
        wordless = features[:, :-2].sum(axis=1) == 0
        return np.where(wordless, 0.0, sigmoid(features @ self.weights + self.intercept))


def _examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2 << 20):
        columns = [votes(batch.column("text")).astype("u1"), shape_features(batch.column("text")).astype("<f4")]
        yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in c]) for c in columns], ["votes", "features"])


def fit_quality(docs: DataFrame, sample: int = 8000) -> QualityModel:
    """Fit the rules' accuracies and the linear model on about ``sample`` different texts of ``docs``.

    Without any text, every text scores 0.5.
    """
    rows = sample_texts(docs.select("text"), sample).mapInArrow(_examples, "votes binary, features binary").toPandas()
    if not len(rows):
        return QualityModel(np.zeros(DIMENSIONS), 0.0)
    ballots = np.stack([np.frombuffer(x, "u1") for x in rows["votes"]])
    features = np.stack([np.frombuffer(x, "<f4") for x in rows["features"]])
    voted, fine = (ballots != SILENT).any(axis=1), np.full(len(rows), 0.5)
    if voted.any():
        fine[voted] = fit_votes(ballots[voted])
        fine[~voted] = fine[voted].mean()  # texts that no rule knows are as good as the others
    return QualityModel(*fit_logistic(features, fine, ridge=0.1))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score, accepted`` for every row of ``docs``; texts that score 0.5 or more are accepted.

    Missing texts and texts without words are not.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            score = model.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(score >= 0.5)], ["doc_id", "score", "accepted"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(run, "doc_id bigint, score double, accepted boolean")


def keep_accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` accepts, with all their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            yield batch.filter(pa.array(model.score(batch.column("text")) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
