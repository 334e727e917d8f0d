"""A semi-Markov conditional random field over short spans of text.

Text is cut into tokens: runs of letters and digits, and single other signs.  Every stretch of
up to 18 tokens is a candidate for an entity of each kind.  It is scored as a whole, by how many
digits it has, how they are grouped, whether a check digit fits, what stands around it; a token
outside entities scores 0.  The best labelling of a text is found by dynamic programming over
the candidates, which decides on boundaries and kinds together.  Training maximises the
likelihood of labelled texts, summed over all labellings.

A candidate has at most 80 characters, holds a digit, an ``@``, a written-out "dot" or a bracketed "at", and has
no line break, wider gap or end of a sentence inside, so only the surroundings of such signs are looked at.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

MAX_TOKENS, MAX_CHARS = 18, 80
TOKEN = re.compile(r"[^\W_]+|\S")
TRIGGER = re.compile(r"[0-9]+|@|(?<![^\W_])dot(?![^\W_])|[(\[]at[)\]]", re.IGNORECASE)
SIGNS = "@.-+()/_:=#,[]$%"
CUES = (
    {"phone", "tel", "telephone", "mobile", "call", "fax", "cell", "telefon", "téléphone", "teléfono"},
    {"mail", "email", "contact", "write"},
    {"card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"},
    {"ip", "host", "server", "address", "from"},
    {"key", "token", "secret", "password", "passwd", "api", "auth"},
    {"page", "order", "version", "isbn", "room", "date", "no", "number", "id", "chapter", "section"},
)
DIGITS, LETTERS, MIXED, SIGN = range(4)


@dataclass
class Tokens:
    """Tokens of several windows, one after the other."""

    window: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    digits: np.ndarray  # how many
    sign: np.ndarray  # index in SIGNS, or -1
    over_byte: np.ndarray  # a number above 255
    word: np.ndarray  # a bit for each group of CUES; the next bits stand for "at" and "dot"
    figures: np.ndarray  # all digits of all tokens


def find_windows(text: str) -> list[tuple[int, int]]:
    """The stretches of ``text`` in which an entity can lie."""
    found: list[tuple[int, int]] = []
    for hit in TRIGGER.finditer(text):
        low, high = max(0, hit.start() - MAX_CHARS), min(len(text), hit.end() + MAX_CHARS)
        low = max(low, text.rfind("\n", low, hit.start()) + 1)
        line_end = text.find("\n", hit.end(), high)
        high = line_end if line_end >= 0 else high
        if found and low <= found[-1][1]:
            found[-1] = (found[-1][0], high)
        else:
            found.append((low, high))
    return found


def read_tokens(windows: list[tuple[str, int, int]]) -> Tokens:
    """Tokens of the stretches ``(text, start, end)``."""
    rows, figures = [], []
    for w, (text, low, high) in enumerate(windows):
        for hit in TOKEN.finditer(text, low, high):
            token = hit.group()
            if token.isascii() and token.isdigit():
                rows.append((w, hit.start(), hit.end(), DIGITS, len(token), -1, len(token) > 3 or int(token) > 255, 0))
                figures.append(token)
            elif not token.isalnum():
                rows.append((w, hit.start(), hit.end(), SIGN, 0, SIGNS.find(token), 0, 0))
            else:
                inside = re.sub("[^0-9]", "", token)
                figures.append(inside)
                lower = token.lower()
                word = sum(1 << i for i, cues in enumerate((*CUES, {"at"}, {"dot"})) if lower in cues)
                rows.append((w, hit.start(), hit.end(), MIXED if inside else LETTERS, len(inside), -1, 0, word))
    columns = np.array(rows, np.int64).reshape(-1, 8).T
    return Tokens(*columns, np.frombuffer("".join(figures).encode(), np.uint8).astype(np.int64) - ord("0"))


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def candidates(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """First token and the one after the last of every stretch that can be an entity."""
    n = len(t.start)
    gap = np.ones(n, np.int64)
    gap[1:] = np.where(t.window[1:] == t.window[:-1], t.start[1:] - t.end[:-1], 99)
    stops = np.isin(t.sign[:-1], [SIGNS.index("."), SIGNS.index(",")]) & (gap[:-1] == 0) & (gap[1:] > 0)
    gap[1:][stops] = 99
    breaks = _sums(gap > 1)
    bracket = np.append(False, np.isin(t.sign, [SIGNS.index("("), SIGNS.index("[")])[:-1])[:n]
    telling = _sums((t.digits > 0) | (t.sign == SIGNS.index("@")) | (t.word >> len(CUES) + 1 & 1) | (t.word >> len(CUES) & bracket))
    opens = (t.kind != SIGN) | (t.sign == SIGNS.index("+")) | (t.sign == SIGNS.index("("))
    starts, ends = [], []
    for length in range(1, MAX_TOKENS + 1):
        s = np.flatnonzero(opens[: max(0, n - length + 1)])
        e = s + length
        good = (t.kind[e - 1] != SIGN) & (breaks[e] == breaks[s + 1]) & (telling[e] > telling[s]) & (t.end[e - 1] - t.start[s] <= MAX_CHARS)
        starts.append(s[good])
        ends.append(e[good])
    return np.concatenate(starts), np.concatenate(ends)


def _check_digit_fits(t: Tokens, s: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Whether the digits of each candidate pass the Luhn test."""
    at = _sums(t.digits)
    first, last = at[s], at[e]
    odd = np.arange(len(t.figures)) % 2
    doubled = 2 * t.figures - 9 * (t.figures > 4)
    ends_even, ends_odd = _sums(np.where(odd == 0, t.figures, doubled)), _sums(np.where(odd == 1, t.figures, doubled))
    return np.where(last % 2 == 1, ends_even[last] - ends_even[first], ends_odd[last] - ends_odd[first]) % 10 == 0


def features(t: Tokens, s: np.ndarray, e: np.ndarray) -> np.ndarray:
    """A row of 0 and 1 for each candidate."""
    n, last = len(t.start), e - 1

    def count(flags: np.ndarray, a: np.ndarray = s, b: np.ndarray = e) -> np.ndarray:
        total = _sums(flags)
        return total[b] - total[a]

    def steps(values: np.ndarray, *bounds: int) -> list[np.ndarray]:
        place = np.searchsorted(bounds, values, "right")
        return [place == i for i in range(len(bounds) + 1)]

    sign = {c: count(t.sign == i) for i, c in enumerate(SIGNS)}
    spaced = np.zeros(n, bool)
    spaced[1:] = t.start[1:] > t.end[:-1]
    spaces = count(spaced, s + 1)
    digits, groups = count(t.digits), count(t.kind == DIGITS)
    plain = count((t.kind == LETTERS) | (t.kind == MIXED)) == 0
    bytes_only = plain & (groups == 4) & (count(t.over_byte) == 0)
    long = plain & (digits >= 13) & (digits <= 19)
    fits = _check_digit_fits(t, s, e)
    spoken_at, spoken_dot = count(t.word >> len(CUES) & 1), count(t.word >> len(CUES) + 1 & 1)
    ats, points = sign["@"] + spoken_at, sign["."] + spoken_dot
    tail = t.end[last] - t.start[last]
    named = (ats == 1) & (points >= 1) & (t.kind[last] == LETTERS) & (tail >= 2) & (tail <= 6)
    spoken = (t.word >> len(CUES)) > 0
    joined = np.ones(n, bool)  # to the token before, by a sign or a spoken one
    joined[1:] = ~spaced[1:] | spoken[1:] | spoken[:-1] | (t.kind[1:] == SIGN) | (t.kind[:-1] == SIGN)
    loose = count(~joined, s + 1) > 0
    size = np.append(t.end - t.start, 0)
    single = (e - s == 1) & (t.kind[s] == MIXED)

    before, after = np.maximum(s - 1, 0), np.minimum(e, n - 1)
    has_before = (s > 0) & (t.window[before] == t.window[s]) & (t.start[s] - t.end[before] <= 1)
    has_after = (e < n) & (t.window[after] == t.window[s]) & (t.start[after] - t.end[last] <= 1)
    glued_before = has_before & (t.start[s] == t.end[before])
    glued_after = has_after & (t.start[after] == t.end[last])
    beyond = np.minimum(e + 1, n - 1)
    goes_on = glued_after & (t.kind[after] == SIGN) & (e + 1 < n) & (t.start[beyond] == t.end[after]) & (t.kind[beyond] != SIGN)
    dot = (t.word >> len(CUES) + 1 & 1).astype(bool)
    bracket = np.isin(t.sign, [SIGNS.index(c) for c in "()[]"])
    dot_after = has_after & (dot[after] | bracket[after] & dot[beyond])
    dot_before = has_before & (spoken[before] | bracket[before] & spoken[np.maximum(s - 2, 0)])
    near = np.zeros(len(s), np.int64)
    for back in (1, 2, 3, 4):
        place = np.maximum(s - back, 0)
        near |= np.where((s >= back) & (t.window[place] == t.window[s]), t.word[place], 0)

    columns = [np.ones(len(s), bool), plain, ~plain, bytes_only, bytes_only & (sign["."] == 3), long & fits, long & ~fits, named, named & (sign["@"] == 1)]
    columns += [named & ~loose, named & loose, ~plain & loose, spoken[s] | spoken[last], dot_after, dot_before]
    columns += [named & (spaces == 0), (ats == 1) & ~named, ats > 1, spoken_at > 0, spoken_dot > 0, single]
    columns += [c & plain for c in steps(digits, 4, 7, 8, 9, 10, 11, 12, 13, 16, 17, 20)]
    columns += [c & plain for c in steps(groups, 2, 3, 4, 5, 6)]
    columns += [c & plain for c in steps(size[last], 2, 3, 4, 5, 8)]
    columns += [c & plain & (t.kind[s] == DIGITS) for c in steps(size[s], 2, 3, 4, 5, 8)]
    columns += [c & single for c in steps(size[s], 12, 20, 32)]
    columns += [c & single for c in steps(t.digits[s], 2, 4, 8)]
    columns += [c & plain for c in steps(sign["-"], 1, 2, 3)] + [c & plain for c in steps(sign["."], 1, 2, 3, 4)]
    columns += [c & plain for c in steps(spaces, 1, 2, 4)]
    columns += [plain & (sign["("] == 1) & (sign[")"] == 1), sign["("] != sign[")"], t.sign[s] == SIGNS.index("+"), sign["["] != sign["]"]]
    columns += [plain & (sign[c] > 0) for c in "/:,"] + [sum(sign[c] for c in "=#$%_+") - (t.sign[s] == SIGNS.index("+")) > 0]
    columns += [glued_before & (t.kind[before] != SIGN), glued_before & np.isin(t.sign[before], [SIGNS.index(c) for c in "@.-+/_#$,"])]
    columns += [glued_after & (t.kind[after] != SIGN), goes_on, has_after & (t.sign[after] == SIGNS.index("%"))]
    columns += [has_before & (t.kind[before] == DIGITS), has_after & (t.kind[after] == DIGITS), glued_before & (t.sign[before] == SIGNS.index("("))]
    columns += [near >> i & 1 for i in range(len(CUES))]
    return np.stack(columns, axis=1).astype(np.float32)


def best_spans(window: np.ndarray, start: np.ndarray, end: np.ndarray, score: np.ndarray) -> list[int]:
    """The candidates of the labelling with the highest total score; none overlap, and the rest of the text scores 0.

    Of equal totals the one with fewer candidates wins.
    """
    chosen, useful = [], np.flatnonzero(score > 0)
    useful = useful[np.lexsort((start[useful], end[useful], window[useful]))]
    at = 0
    while at < len(useful):
        upto = at + 1  # candidates that touch each other are decided together
        reach = (window[useful[at]], end[useful[at]])
        run = [int(useful[at])]
        while upto < len(useful) and window[useful[upto]] == reach[0]:
            run.append(int(useful[upto]))
            upto += 1
        ends = end[run]
        total, taken = np.zeros(len(run) + 1), [False] * len(run)
        before = np.searchsorted(ends, start[run], "right")
        for i, c in enumerate(run):
            with_it = score[c] + total[before[i]]
            taken[i] = bool(with_it > total[i])
            total[i + 1] = max(total[i], with_it)
        i = len(run)
        while i:
            if taken[i - 1]:
                chosen.append(run[i - 1])
                i = int(before[i - 1])
            else:
                i -= 1
        at = upto
    return chosen


@dataclass
class SpanModel:
    """``weights`` has a row per feature and a column per kind."""

    kinds: tuple[str, ...]
    weights: np.ndarray

    def find(self, texts: list[str], blocked: list[list[tuple[int, int]]] | None = None) -> list[list[tuple[int, int, int]]]:
        """Kind, start and end of the entities of each text, outside the ``blocked`` stretches."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        windows = [(i, low, high) for i, text in enumerate(texts) for low, high in find_windows(text)]
        while windows:
            size = np.cumsum([high - low for _, low, high in windows])
            upto = max(1, int(np.searchsorted(size, 1 << 18)))
            self._find(texts, windows[:upto], blocked, found)
            windows = windows[upto:]
        return found

    def _find(self, texts: list[str], windows: list[tuple[int, int, int]], blocked, found) -> None:
        t = read_tokens([(texts[i], low, high) for i, low, high in windows])
        s, e = candidates(t)
        if blocked is not None:
            taken = np.zeros(len(t.start), np.int64)
            for w, (first, last) in enumerate(zip(*(np.searchsorted(t.window, np.arange(len(windows)), side) for side in ("left", "right")))):
                for low, high in blocked[windows[w][0]]:
                    taken[first + np.searchsorted(t.end[first:last], low, "right") : first + np.searchsorted(t.start[first:last], high)] = 1
            free = _sums(taken)
            s, e = s[free[e] == free[s]], e[free[e] == free[s]]
        if not len(s):
            return
        score = features(t, s, e) @ self.weights
        kind = score.argmax(axis=1)
        for c in best_spans(t.window[s], s, e, score.max(axis=1)):
            found[windows[t.window[s[c]]][0]].append((int(kind[c]), int(t.start[s[c]]), int(t.end[e[c] - 1])))


def _log_sums(size: int, windows: int, groups: list[np.ndarray], window: np.ndarray, source: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Log of the summed weight of all labellings up to each place; ``groups`` holds the candidates that end at each."""
    total = np.zeros((windows, size + 1))
    for place in range(1, size + 1):
        total[:, place] = total[:, place - 1]
        here = groups[place]
        np.logaddexp.at(total[:, place], window[here], total[window[here], source[here]] + score[here])
    return total


def fit_spans(kinds: tuple[str, ...], examples: list[tuple[str, list[tuple[int, int, int]]]], steps: int = 60, ridge: float = 0.02) -> SpanModel:
    """Fit to texts with the kind, start and end of their entities."""
    t = read_tokens([(text, 0, len(text)) for text, _ in examples])
    s, e = candidates(t)
    rows, window = features(t, s, e), t.window[s]
    first = np.searchsorted(t.window, np.arange(len(examples) + 1))
    size = int(np.diff(first).max())
    low, high = s - first[window], e - first[window]
    place = {key: i for i, key in enumerate(zip(window.tolist(), t.start[s].tolist(), t.end[e - 1].tolist()))}
    truth = np.zeros((len(s), len(kinds)), np.float32)
    for w, (_, spans) in enumerate(examples):
        for kind, start, end in spans:
            truth[place[w, start, end], kind] = 1
    by_end = [np.flatnonzero(high == p) for p in range(size + 1)]
    by_start = [np.flatnonzero(low == size - p) for p in range(size + 1)]

    weights = np.zeros((rows.shape[1], len(kinds)))
    seen = np.full_like(weights, 1e-6)
    for _ in range(steps):
        score = (rows @ weights.astype(np.float32)).astype(float)
        whole = np.logaddexp.reduce(score, axis=1)
        left = _log_sums(size, len(examples), by_end, window, low, whole)
        right = _log_sums(size, len(examples), by_start, window, size - high, whole)
        chance = np.exp(score + (left[window, low] + right[window, size - high] - left[window, -1])[:, None])
        slope = rows.T @ (truth - chance).astype(np.float32) - ridge * weights
        seen += slope**2
        weights += 0.5 * slope / np.sqrt(seen)
    return SpanModel(kinds, weights)
