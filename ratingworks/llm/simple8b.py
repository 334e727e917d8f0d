"""Simple-8b: integers packed into 64-bit words.

The top four bits of a word are its selector, which says how many integers of how
many bits share the other 60.  Selector 1 is an escape: the integer needs more than
60 bits and is the whole next word.
"""

from __future__ import annotations

import numpy as np

# selector, integers in the word, bits of each
LAYOUTS = (
    (0, 120, 0), (2, 60, 1), (3, 30, 2), (4, 20, 3), (5, 15, 4), (6, 12, 5), (7, 10, 6), (8, 8, 7),
    (9, 7, 8), (10, 6, 10), (11, 5, 12), (12, 4, 15), (13, 3, 20), (14, 2, 30), (15, 1, 60),
)
ESCAPE = 1
PER_WORD = np.zeros(16, np.int64)
for _selector, _count, _ in LAYOUTS:
    PER_WORD[_selector] = _count
PER_WORD[ESCAPE] = 1


def encode(values: np.ndarray) -> np.ndarray:
    """Pack unsigned integers; each word takes as many of the next ones as fit."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    # Bits of the largest of the next 1, 2, 3, ... integers; what lies beyond the end has none.
    widest = {1: np.concatenate([np.frexp(values.astype(float))[1], np.zeros(120)]).astype(np.uint8)}
    selector = np.full(n, ESCAPE, np.uint8)
    for code, count, bits in reversed(LAYOUTS):
        if count not in widest:
            half = max(k for k in widest if 2 * k >= count)
            widest[count] = np.maximum(widest[half], np.append(widest[half][count - half :], np.zeros(count - half, np.uint8)))
        selector[widest[count][:n] <= bits] = code
    steps, chosen, at = PER_WORD[selector].tolist(), [], 0
    while at < n:
        chosen.append(at)
        at += steps[at]
    starts = np.array(chosen, np.int64)
    codes = selector[starts]
    place = np.arange(len(starts)) + np.cumsum(codes == ESCAPE) - (codes == ESCAPE)
    out = np.zeros(len(starts) + int((codes == ESCAPE).sum()), np.uint64)
    out[place] = codes.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([values, np.zeros(120, np.uint64)])
    for code, count, bits in LAYOUTS[1:]:
        own = codes == code
        for k in range(count if own.any() else 0):
            out[place[own]] |= padded[starts[own] + k] << np.uint64(k * bits)
    own = codes == ESCAPE
    out[place[own] + 1] = values[starts[own]]
    return out


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` integers of packed ``words``."""
    words = np.ascontiguousarray(words, np.uint64)
    codes = (words >> np.uint64(60)).astype(np.uint8)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(codes == ESCAPE):  # a word after an escape has no selector
        if not raw[at] and at + 1 < len(words):
            raw[at + 1] = True
    place = np.flatnonzero(~raw)
    codes = codes[place]
    counts = PER_WORD[codes]
    first = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for code, count, bits in LAYOUTS[1:]:
        own = codes == code
        mask = np.uint64((1 << bits) - 1)
        for k in range(count if own.any() else 0):
            out[first[own] + k] = words[place[own]] >> np.uint64(k * bits) & mask
    own = codes == ESCAPE
    out[first[own]] = words[place[own] + 1]
    return out[:n]
