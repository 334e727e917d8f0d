"""Personal data in texts: e-mail and IP addresses, card and phone numbers, and secret keys.

Plain rules find everything that is written in the usual form.  A span model
(:mod:`~ratingworks.llm.span_model`) adds what they miss, such as phone numbers without a country
code, addresses written with "at" and "dot", and keys.  It learns from generated sentences in
which such data stands beside ordinary numbers: dates, prices, versions, page and order numbers.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingworks.llm.span_model import SpanModel, fit_spans
from ratingworks.llm.words import slices

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of what the rules find, by kind and start.  Spans of one kind don't overlap."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for hit in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in hit.group().split(".")):
            found.append((1, *hit.span()))
    for kind, pattern, least, most in ((2, CARD, 16, 19), (3, PHONE, 8, 15)):
        for hit in pattern.finditer(text):
            if hit.end() - hit.start() >= least:
                digits = re.sub("[^0-9]", "", hit.group())
                if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                    found.append((kind, *hit.span()))
    return found


class Writer:
    """Made-up sentences with personal data and ordinary numbers, the same for each seed."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def digits(self, *sizes: int) -> list[str]:
        return ["".join(self.rng.choices(string.digits, k=n)) for n in sizes]

    def word(self, least: int = 2, most: int = 9) -> str:
        return "".join(self.rng.choices(string.ascii_lowercase, k=self.rng.randint(least, most)))

    def email(self) -> str:
        pick, word = self.rng.choice, self.word
        name = pick([word(), f"{word()}{pick('._-')}{word()}", word() + self.digits(2)[0]])
        hosts = [word() for _ in range(pick([1, 1, 2]))]
        end = pick(["com", "org", "net", "de", "fr", "es", "info", "co"])
        at, dot = pick([("@", "."), (" at ", " dot "), ("(at)", "."), (" [at] ", " [dot] "), (" @ ", "."), ("[at]", "[dot]")])
        return name.replace(".", dot) + at + dot.join([*hosts, end])

    def ip(self) -> str:
        return self.rng.choice([".", "[.]", " . ", "."]).join(str(self.rng.randint(0, 255)) for _ in range(4))

    def card(self) -> str:
        size = self.rng.choice([16, 16, 15])
        number = self.digits(size - 1)[0]
        number += next(c for c in string.digits if passes_luhn(number + c))
        cuts = [0, 4, 10, 15] if size == 15 else [0, 4, 8, 12, 16]
        return self.rng.choice(["", " ", "-", ".", "/"]).join(number[a:b] for a, b in zip(cuts, cuts[1:]))

    def phone(self) -> str:
        a, b, c, d, e = self.digits(3, 3, 4, 2, 2)
        return self.rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+{d} {a} {b} {c}", f"({a}){b}-{c}", f"0{a} {b} {d} {e}", f"00{d} {a} {b}{c}", f"1-{a}-{b}-{c}", f"+{d} ({a}) {b}-{c}"])

    def secret(self) -> str:
        letters = self.rng.choice(["0123456789abcdef", "0123456789ABCDEF", string.ascii_letters + string.digits])
        key = "".join(self.rng.choices(letters, k=self.rng.choice([24, 32, 40, 64])))
        return key[:3] + "4d7" + key[6:]

    def ordinary(self) -> str:
        a, b, c, d, n = self.digits(2, 2, 3, 4, self.rng.randint(1, 9))
        number = self.digits(15)[0]
        number += next(x for x in self.rng.sample(string.digits, 2) if not passes_luhn(number + x))
        split = self.rng.choice([" ", "-", ""]).join(number[i : i + 4] for i in range(0, 16, 4))
        return self.rng.choice([
            n, n, f"19{a}", f"20{a}-{b}-{a}", f"{a}/{b}/{d}", f"{a}.{b}.20{a}", f"{a}:{b}", f"{a}:{b}:{a}", f"${c},{c}.{a}", f"{c},{c},{c}", f"{a}.{b}", f"0.{d}",
            f"{a[0]}.{b[0]}.{c[0]}", f"{a[0]}.{b}", f"{a}%", f"19{a}-19{b}", f"978-{a[0]}-{a}-{d}{b}-{b[0]}", split, split, number, f"{a} {b} {c}", f"{c} {c}", f"@{self.word()}",
            f"{self.word()}{a}", f"{self.word(1, 3)}-{c}", f"{a} @ {b}", f"{a[0]} dot {b[0]}", "the dot", f"{d} {d}", f"#{n}", f"{a}x{b}", f"{c}-{d}", f"({a})", f"{d}.{d}, {a}.{d}",
        ])

    def sentence(self) -> tuple[str, list[tuple[int, int, int]]]:
        makers, cues = (self.email, self.ip, self.card, self.phone, self.secret), ("mail", "ip", "card", "phone", "key")
        text, spans = "", []
        for _ in range(self.rng.choice([1, 2, 2, 3])):
            text += " ".join(self.rng.choice([self.word(), self.word(), "at", "the", "of", "from"]) for _ in range(self.rng.choice([0, 1, 2, 3, 4, 5, 6]))) + " "
            kind = self.rng.choice([None, None, *range(len(KINDS))])
            if self.rng.random() < 0.3:
                cue = self.rng.choice(["page", "order", "version", "id", "no"]) if kind is None else cues[kind]
                text += cue + self.rng.choice([" ", ": ", " = ", " = \"", " is "])
            item = self.ordinary() if kind is None else makers[kind]()
            if kind is not None:
                spans.append((kind, len(text), len(text) + len(item)))
            text += item + self.rng.choice(["", "", ".", ",", ";", ")", "\"", "!!", "***"]) + " "
        return text + self.word(), spans


@cache
def default_model(sentences: int = 1000, seed: int = 1) -> SpanModel:
    writer = Writer(seed)
    return fit_spans(KINDS, [writer.sentence() for _ in range(sentences)])


def find_spans(texts: list[str | None], model: SpanModel) -> list[list[tuple[int, int, int, bool]]]:
    """Kind, start and end of all spans of each text in that order, and whether a plain rule gives them."""
    texts = [text or "" for text in texts]
    plain = [plain_spans(text) for text in texts]
    more = model.find(texts, [[(start, end) for _, start, end in spans] for spans in plain])
    return [sorted([(*s, True) for s in found] + [(*s, False) for s in added]) for found, added in zip(plain, more)]


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id, text``).

    ``spans`` holds ``kind, start, end`` (in code points, ``end`` exclusive) and ``by_rule``, ordered by kind as in
    :data:`KINDS` and by start.  Spans of the model overlap no other; those of different rules may.  Whole texts are read,
    however long; missing and empty ones have no spans.  Repeated rows are judged one by one, an empty table gives no
    rows, and other columns are ignored.
    """
    model = model or default_model()
    kind = pa.array(KINDS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            found = find_spans(batch.column("text").to_pylist(), model)
            flat = [s for spans in found for s in spans]
            kinds, starts, ends, by_rule = zip(*flat) if flat else ((), (), (), ())
            fields = [kind.take(pa.array(kinds, pa.int32())), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(by_rule, pa.bool_())]
            offsets = [0]
            for spans in found:
                offsets.append(offsets[-1] + len(spans))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["kind", "start", "end", "by_rule"]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "spans"])

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, by_rule: boolean>>"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)


def mask_text(text: str | None, spans: list[tuple[int, int, int, bool]]) -> str | None:
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return text if text is None else "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs`` with all its columns, each span of :func:`find_personal_data` in ``text`` replaced by its kind, such as ``<email>``.

    Of spans that overlap, the first one gives the name.
    """
    model = model or default_model()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            texts = batch.column("text").to_pylist()
            masked = [mask_text(text, spans) for text, spans in zip(texts, find_spans(texts, model))]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(masked, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
