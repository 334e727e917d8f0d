"""Language identification by unigrams of word pieces, summed over all segmentations.

For each language, every piece of a fixed vocabulary has a probability.  A word's
probability is the sum over all ways to cut it into pieces, found by the forward
algorithm; a text's is the product over its words.  The piece probabilities are
estimated by expectation-maximisation from the words of labelled texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.samples import sample_texts
from ratingworks.llm.words import BASE, SEPARATORS, Words, slices, split_words
from ratingworks.plans.store import TableStore

START = "▁"  # begins every word, and the pieces that begin one
LONGEST_PIECE = 10
LONGEST_LEARNED = 24  # longer runs of letters are learned from in parts of this length, but scored whole
FLOOR = 1e-7  # probability of a single letter that the model hasn't seen
APART = (*SEPARATORS, *string.punctuation.encode(), *string.digits.encode())
ROUNDS = 4


def read_vocabulary(path: str) -> list[str]:
    """Lower-case pieces of letters of a sentencepiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.removeprefix(START).isalpha() and len(p) <= LONGEST_PIECE)


def letters(texts: pa.Array) -> Words:
    """Words without case, ASCII punctuation and digits."""
    return split_words(pc.utf8_lower(pc.fill_null(texts, "")), APART)


def distinct_words(words: Words) -> tuple[np.ndarray, list[str]]:
    """The number of each word's spelling, and the spellings without anything but letters."""
    codes, found = pd.factorize(words.hash)
    example = np.empty(len(found), np.int64)
    example[codes[::-1]] = np.arange(len(codes))[::-1]
    data = words.data.tobytes()
    spelled = [data[a:b].decode() for a, b in zip(words.start[example].tolist(), words.end[example].tolist())]
    return codes, [w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in spelled]


class PieceModel:
    """Piece probabilities of several languages; ``table`` has a row per piece and a column per language."""

    def __init__(self, pieces: list[str], table: np.ndarray):
        hashes = np.array([self.spell(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.order = hashes[order], order
        self.table = np.vstack([table, np.zeros(table.shape[1])])

    @staticmethod
    def spell(piece: str) -> int:
        value = 0
        for letter in piece:
            value = (value * BASE + ord(letter) + 1) % (1 << 64)
        return value

    def cut(self, words: list[str], longest: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words, or their parts of up to ``longest`` letters, one length at a time: the index of each one's word, and their letters."""
        parts = [(i, (START + w)[a : a + (longest or len(w) + 1)]) for i, w in enumerate(words) if w for a in range(0, len(w) + 1, longest or len(w) + 1)]
        size = np.array([len(p) for _, p in parts], np.int64)
        owner = np.array([i for i, _ in parts], np.int64)
        for n in np.unique(size):
            own = np.flatnonzero(size == n)
            yield owner[own], np.array([parts[i][1] for i in own], f"U{n}").view(np.uint32).reshape(-1, n).astype(np.uint64)

    def lattice(self, text: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Start, end and piece number of all pieces in words of one length, by rising end."""
        n = text.shape[1]
        rolled, found = np.zeros_like(text), {}
        for size in range(1, min(n, LONGEST_PIECE) + 1):
            rolled = rolled[:, : n - size + 1] * np.uint64(BASE) + text[:, size - 1 :] + np.uint64(1)
            place = np.minimum(np.searchsorted(self.hashes, rolled), len(self.hashes) - 1)
            found[size] = np.where(self.hashes[place] == rolled, self.order[place], len(self.order))
        for end in range(1, n + 1):
            for size in range(1, min(end, LONGEST_PIECE) + 1):
                yield end - size, end, found[size][:, end - size]

    def chance(self, start: int, end: int, piece: np.ndarray, language: np.ndarray | None) -> np.ndarray:
        chance = self.table[piece] if language is None else self.table[piece, language][:, None]
        return np.maximum(chance, FLOOR) if end - start == 1 else chance

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        out = np.zeros((len(words), self.table.shape[1]))
        for owner, text in self.cut(words):
            # Chances of the beginnings that a piece can still follow, as multiples of exp(scale), so that long words don't vanish.
            scale, forward = np.zeros((len(text), self.table.shape[1])), [np.ones((len(text), self.table.shape[1]))]
            for end, cells in groupby(self.lattice(text), itemgetter(1)):
                forward.append(sum(forward[start - end] * self.chance(start, end, piece, None) for start, _, piece in cells))
                if end % LONGEST_PIECE == 0:
                    top = np.max(forward[-LONGEST_PIECE:], axis=0)
                    forward, scale = [f / top for f in forward[-LONGEST_PIECE:]], scale + np.log(top)
            np.add.at(out, owner, np.log(forward[-1]) + scale)
        return out

    def expected(self, words: list[str], language: np.ndarray, count: np.ndarray) -> np.ndarray:
        """How often each piece is expected in each language, given how often each word occurs in one."""
        out = np.zeros(self.table.size)
        for owner, text in self.cut(words, LONGEST_LEARNED):
            own, cells = language[owner], list(self.lattice(text))
            chances = [self.chance(*cell, own)[:, 0] for cell in cells]
            forward = np.zeros((text.shape[1] + 1, len(text)))
            backward = np.zeros_like(forward)
            forward[0] = backward[-1] = 1
            for (start, end, _), chance in zip(cells, chances):
                forward[end] += forward[start] * chance
            for (start, end, _), chance in sorted(zip(cells, chances), key=lambda x: -x[0][1]):
                backward[start] += backward[end] * chance
            for (start, end, piece), chance in zip(cells, chances):
                weight = forward[start] * chance * backward[end] / forward[-1] * count[owner]
                out += np.bincount(piece * self.table.shape[1] + own, weight, self.table.size)
        return out.reshape(self.table.shape)[:-1]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = letters(batch.column("text"))
        codes, spelled = distinct_words(words)
        lang = batch.column("lang").dictionary_encode()
        own = lang.indices.to_numpy()[words.doc]
        cells, count = np.unique(codes.astype(np.int64) * len(lang.dictionary) + own, return_counts=True)
        chosen = pa.array(spelled, pa.string()).take(pa.array(cells // len(lang.dictionary)))
        yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(cells % len(lang.dictionary))), chosen, pa.array(count)], ["lang", "word", "n"])


def fit_languages(labelled: DataFrame, pieces: list[str], sample: int = 3000, store: TableStore | None = None) -> tuple[list[str], PieceModel]:
    """Languages of ``labelled`` (``text, lang``) and their piece model, from about ``sample`` texts of each."""
    store = store or TableStore(labelled.sparkSession)
    texts = sample_texts(labelled.select("text", "lang"), sample, "lang")
    counts = texts.mapInArrow(_count_words, "lang string, word string, n bigint").filter("word != ''")
    counts = store.save(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language_words")
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    table = np.full((len(pieces), len(languages)), 1 / max(1, len(pieces)))
    for _ in range(ROUNDS if languages else 0):
        model = PieceModel(pieces, table)

        def expect(batches: Iterable[pa.RecordBatch], model: PieceModel = model) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = np.searchsorted(languages, np.array(batch.column("lang").to_pylist(), object))
                found = model.expected(batch.column("word").to_pylist(), own, batch.column("n").to_numpy())
                piece, language = np.nonzero(found > 1e-9)
                yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(found[piece, language])], ["piece", "language", "n"])

        found = counts.mapInArrow(expect, "piece bigint, language bigint, n double").groupBy("piece", "language").agg(F.sum("n").alias("n"))
        rows = found.toPandas()  # pieces times languages at most
        table = np.zeros_like(table)
        table[rows["piece"], rows["language"]] = rows["n"]
        table = (table + 1e-3) / (table + 1e-3).sum(axis=0)
    return languages, PieceModel(pieces, table)


def identify_language(docs: DataFrame, languages: list[str], model: PieceModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``: the likeliest language, and its probability.

    Only ``text`` is looked at.  A missing text, and one without a letter, is ``und``
    with score 0; so is every text if no language was learned.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, "und"], object)
        for batch in slices(batches):
            words = letters(batch.column("text"))
            codes, spelled = distinct_words(words)
            chosen, score = np.full(batch.num_rows, len(languages)), np.zeros(batch.num_rows)
            lettered = np.array([bool(w) for w in spelled], bool)[codes]
            known = np.bincount(words.doc[lettered], minlength=batch.num_rows) > 0
            if languages and known.any():
                scores = model.score(spelled)[codes]
                total = np.stack([np.bincount(words.doc, s, batch.num_rows) for s in scores.T], axis=1)
                chance = np.exp(total - total.max(axis=1, keepdims=True))
                chance /= chance.sum(axis=1, keepdims=True)
                chosen, score = np.where(known, chance.argmax(axis=1), chosen), np.where(known, chance.max(axis=1), 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[chosen], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id bigint, lang_pred string, score double")
