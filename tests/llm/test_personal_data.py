"""All names, numbers and keys are made up for the tests."""

import itertools
import re

import numpy as np
import pytest

from ratingworks.llm.personal_data import KINDS, Writer, default_model, find_personal_data, mask_personal_data, passes_luhn, plain_spans
from ratingworks.llm.span_model import best_spans
from tests.llm.rows import documents, odd_rows

PATTERNS = (  # as a reader would write the rules down; slow on long runs of letters or digits
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda s, d: 16 <= len(d) <= 19 and passes_luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 8 <= len(d) <= 15),
)
CASES = [
    "a@b.c x@@y.zz a.b@c-d.e.f@g.h @q.w é@x.yz a@b", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.004 1.2.3 ..1.1.1.1.", "+1 (131) 555-7634. +49 30 +1234567 +1-2-3-4-5-6-7-8-",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111 99", "+4111111111111111", "", "1", "@", "+", "..@-.-", "user@host.com@other.org",
]


@pytest.mark.parametrize("text", [*CASES, *(Writer(9).sentence()[0] for _ in range(1)), " ".join(Writer(s).sentence()[0] for s in range(60))])
def test_rules_equal_plain_patterns(text):
    expected = []
    for kind, (_, pattern, keeps) in enumerate(PATTERNS):
        expected += [(kind, *m.span()) for m in re.finditer(pattern, text) if keeps(m.group(), re.sub("[^0-9]", "", m.group()))]
    assert plain_spans(text) == expected


def test_decoding_equals_exhaustive_search():
    rng = np.random.default_rng(0)
    for _ in range(60):
        start = rng.integers(0, 8, 9)
        end, score = start + rng.integers(1, 4, 9), rng.normal(size=9)
        best = 0.0
        for size in range(1, 6):
            for picked in itertools.combinations(range(9), size):
                ordered = sorted(picked, key=lambda c: start[c])
                if all(end[a] <= start[b] for a, b in zip(ordered, ordered[1:])):
                    best = max(best, score[list(picked)].sum())
        chosen = best_spans(np.zeros(9, int), start, end, score)
        assert np.isclose(score[chosen].sum() if chosen else 0, best)


def test_model_finds_spans_in_new_sentences():
    writer = Writer(12345)
    sentences = [writer.sentence() for _ in range(400)]
    wanted = {(i, *s) for i, (_, spans) in enumerate(sentences) for s in spans}
    found = {(i, *s) for i, spans in enumerate(default_model().find([text for text, _ in sentences])) for s in spans}
    assert len(wanted & found) > 0.97 * len(wanted) and len(wanted & found) > 0.97 * len(found)


def test_spans_and_masks_of_documents(spark):
    rows = [
        (100, "Call (212) 555-0187 today, or write to jo.field at example dot org."), (101, "On 2021-03-04 at 12:30 we sold 1,250 copies of version 2.0 for $19.99."),
        (102, "é mail: a@b.org, card 4111 1111 1111 1111"), (103, 'token = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"'), (104, "turn to page 7. " * 5000 + "(212) 555-0187"),
    ]
    docs = documents(spark, rows + odd_rows())
    got = {r.doc_id: [(s.kind, s.start, s.end, s.by_rule) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got[100] == [("email", 39, 66, False), ("phone", 5, 19, False)] and got[101] == []
    assert got[102] == [("email", 8, 15, True), ("card", 22, 41, True)] and got[103] == [("secret", 9, 49, False)]
    assert ("phone", 80_000, 80_014, False) in got[104]
    assert all(got[i] == [] for i in (1, 2, 3, 5, 9, None)) and find_personal_data(docs).count() == len(rows) + len(odd_rows())
    masked = mask_personal_data(docs)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns and texts[102] == "é mail: <email>, card <card>" and texts[2] is None
    assert find_personal_data(docs.limit(0)).count() == 0 and set(KINDS) >= {s[0] for spans in got.values() for s in spans}
