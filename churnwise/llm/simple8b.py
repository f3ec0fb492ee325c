"""Simple-8b coding of token ids: many small numbers in one 64-bit word.

The top four bits of a word say how many values share the other sixty and how
wide each is; a value beyond sixty bits follows an escape in a word of its own.
Values are coded in blocks of ``BLOCK`` whose first words are listed beside the
data, so blocks can be encoded side by side, and decoded alone or all at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values per word and bits per value, by selector; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of ``values`` (unsigned integers) and the place of each block's first word."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    blocks = -(-n // BLOCK)
    padded = np.zeros(n + 60, np.uint64)
    padded[:n] = values
    # Bits of each value; rounding in floats can only count one too many.
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.int8)
    # Widest selector that fits at each place: only places where fewer values fit can take more.
    choice = np.zeros(n, np.int8)
    fits, widest, taken = np.arange(n), bits[:n], 1
    left = np.minimum(BLOCK - fits % BLOCK, n - fits).astype(np.int16)
    for selector in range(len(COUNTS) - 1, 0, -1):
        for i in range(taken, COUNTS[selector]):
            widest = np.maximum(widest, bits[fits + i])
        taken = COUNTS[selector]
        ok = (widest <= WIDTHS[selector]) & (left >= taken)
        fits, widest, left = fits[ok], widest[ok], left[ok]
        choice[fits] = selector
    # All blocks step through their values together.
    at = np.arange(blocks) * BLOCK
    ends = np.minimum(at + BLOCK, n)
    places, owners = [], []
    active = np.arange(blocks)
    while len(active):
        places.append(at[active])
        owners.append(active)
        at[active] += COUNTS[choice[at[active]]]
        active = active[at[active] < ends[active]]
    place = np.sort(np.concatenate(places)) if places else np.zeros(0, np.int64)
    selectors = choice[place]
    words = np.zeros(len(place), np.uint64)
    for selector in np.unique(selectors):
        own = selectors == selector
        if selector:
            first = place[own]
            word = np.full(len(first), np.uint64(selector) << np.uint64(60))
            for i in range(COUNTS[selector]):
                word |= padded[first + i] << np.uint64(i * WIDTHS[selector])
            words[own] = word
    # An escape is a zero word before the value itself.
    escaped = np.nonzero(selectors == 0)[0]
    words = np.insert(words, escaped + 1, padded[place[escaped]])
    first = np.searchsorted(place, np.arange(blocks) * BLOCK)
    return words, first + np.searchsorted(escaped, first)


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``words`` hold, all words at once."""
    words = np.asarray(words, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    # A word after an escape is a value, whatever its top bits say; runs of zeros alternate.
    raw = np.zeros(len(words), bool)
    for i in np.nonzero(selectors == 0)[0].tolist():
        if not raw[i]:
            raw[i + 1] = True
    coded = np.nonzero(~raw)[0]
    selectors = selectors[coded]
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(n, np.uint64)
    for selector in np.unique(selectors):
        own = selectors == selector
        if selector == 0:
            values[starts[own]] = words[coded[own] + 1]
            continue
        mask, first, packed = np.uint64((1 << int(WIDTHS[selector])) - 1), starts[own], words[coded[own]]
        for i in range(COUNTS[selector]):
            values[first + i] = (packed >> np.uint64(i * WIDTHS[selector])) & mask
    return values
