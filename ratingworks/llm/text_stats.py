"""Counts that describe the form of whole texts: repetition, symbols, character classes, common words."""

from __future__ import annotations

import string
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ratingworks.llm.words import SEPARATORS, Words, split_words

SYMBOLS = "#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "space", "newline", "symbol", "sentence", "quote", "other")

# Function words of English, German, French and Spanish.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was on are as with they be at one have this from or had by not but what all were".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son mais ou".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este sí porque".split(),
}
VOCABULARY = sorted({word for words in COMMON_WORDS.values() for word in words})


@cache
def _byte_classes() -> np.ndarray:
    """Class of each byte; a letter beyond ASCII counts once, by its first byte."""
    table = np.full(256, CLASSES.index("other"), np.int8)
    groups = {
        "lower": string.ascii_lowercase, "upper": string.ascii_uppercase, "digit": string.digits, "space": " \t\r\v\f",
        "newline": "\n", "symbol": SYMBOLS, "sentence": ".,;:!?", "quote": "'\"()-",
    }
    for name, members in groups.items():
        table[list(members.encode())] = CLASSES.index(name)
    table[0xC0:] = CLASSES.index("lower")
    table[0x80:0xC0] = -1
    return table


@cache
def _common_hashes() -> tuple[np.ndarray, np.ndarray]:
    hashes = split_words(pa.array(VOCABULARY)).hash
    order = np.argsort(hashes)
    return hashes[order], order


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set in each stretch between two ``bounds``."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def repeated_words(words: Words, width: int) -> np.ndarray:
    """Which words lie in a window of ``width`` words that its text holds twice or more."""
    hashes, at = words.windows(width)
    twice = pd.Series(hashes + words.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).duplicated(keep=False)
    covered = np.zeros(len(words.start) + 1, np.int32)
    starts = at[twice.to_numpy()]
    covered[starts] += 1
    covered[starts + width] -= 1
    return np.cumsum(covered[:-1]) > 0


def repeated_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    lines = split_words(texts, [0x0A])
    worded = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    key = pd.Series(lines.hash + lines.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.bincount(lines.doc[key.duplicated().to_numpy() & worded], minlength=len(texts))


def text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """One entry per text; ``classes`` and ``common`` are count matrices over CLASSES and VOCABULARY."""
    words = split_words(texts)
    kinds = _byte_classes()[words.data]
    classes = np.stack([per_text(kinds == k, words.bounds) for k in range(len(CLASSES))], axis=1)
    blank = [CLASSES.index("space"), CLASSES.index("newline")]
    folded = split_words(pc.utf8_lower(pc.fill_null(texts, "")), (*SEPARATORS, *string.punctuation.encode()))
    known, order = _common_hashes()
    place = np.minimum(np.searchsorted(known, folded.hash), len(known) - 1)
    hit = np.flatnonzero(known[place] == folded.hash)
    common = np.bincount(folded.doc[hit] * len(known) + order[place[hit]], minlength=len(texts) * len(known))
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": classes.sum(axis=1) - classes[:, blank].sum(axis=1),
        "n_symbols": classes[:, CLASSES.index("symbol")],
        "n_dup_lines": repeated_lines(texts, words),
        "n_repeat_words": np.diff(np.append(0, np.cumsum(repeated_words(words, 3)))[np.append(words.first, len(words.start))]),
        "classes": classes,
        "common": common.reshape(len(texts), len(known)),
        "n_folded": folded.counts.astype(np.int64),
    }
