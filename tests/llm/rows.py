"""Small document tables with odd rows.  All texts are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, content int, part string, score string, keys int"
SYLLABLES = {"en": "the of and ing er on at th".split(), "fr": "le la eau que é ment oi eux".split()}


def prose(lang: str, n: int, seed: int) -> str:
    """``n`` words in sentences of ten; few of them repeat."""
    rng = random.Random(f"{lang}{n}{seed}")
    common = {"en": "the of and to in".split(), "fr": "de la le et les".split()}[lang]
    words = [rng.choice(common) if rng.random() < 0.3 else "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n)]
    return " ".join(w.capitalize() if i % 10 == 0 else w + "." * (i % 10 == 9) for i, w in enumerate(words))


def edited(text: str, places: list[int]) -> str:
    words = text.split()
    for place in places:
        words[place] = f"changed{place}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of id, text, and optionally language and source; further columns have names that operators use inside."""
    full = [r if len(r) == 4 else (*r, "en", "s") for r in rows]
    return spark.createDataFrame([(*r, len(r[1] or ""), 7, "p", "x", 1) for r in full], SCHEMA)


def odd_rows() -> list[tuple]:
    """Missing ids and texts, empty and blank texts, repeated rows, one id with two texts, a very long word."""
    long = prose("en", 120, 1)
    return [
        (1, long), (1, long), (2, None), (2, None), (None, long), (None, None), (3, ""), (4, ""), (5, " \n\t "), (6, "word"), (7, "word"),
        (8, prose("fr", 90, 2)), (8, prose("fr", 90, 3)), (9, "x" * 700_000), (10, "é ’ … 漢字"), (11, edited(long, [60])),
    ]
