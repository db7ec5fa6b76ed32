"""Equal substrings of a text by breadth-first backward extension on its Burrows-Wheeler transform.

After Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
the Burrows-Wheeler transform" (2013). An interval of the suffix order holds the suffixes that start with
one string. Extending all intervals by the characters before them finds the common prefixes of
neighbours by increasing length; the search stops at the length wanted, so longer ones cost nothing.
"""

from __future__ import annotations

import numpy as np

# Symbols packed into one 63-bit number when the suffixes are first ranked.
FIRST_SYMBOLS = 7


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of at least their first ``depth`` symbols (0 to 256)."""
    size = len(symbols)
    padded = np.append(symbols.astype(np.uint64), np.zeros(FIRST_SYMBOLS, np.uint64))
    packed = np.zeros(size, np.uint64)
    for k in range(FIRST_SYMBOLS):
        packed = packed << np.uint64(9) | padded[k : k + size]
    order = np.argsort(packed)
    rank = np.empty(size, np.int64)
    places, keys, width = np.arange(size), packed[order], FIRST_SYMBOLS
    while True:
        # A suffix ranks as the first place of those that are equal to it so far.
        starts = np.append(True, keys[1:] != keys[:-1])
        rank[order[places]] = places[np.maximum.accumulate(np.where(starts, np.arange(len(keys)), 0))]
        places = places[~(starts & np.append(starts[1:], True))]
        if width >= depth or not len(places):
            return order
        tied = order[places]
        following = np.where(tied + width < size, rank[np.minimum(tied + width, size - 1)] + 1, 0)
        keys = rank[tied] * (size + 1) + following
        sorting = np.argsort(keys)
        order[places], keys = tied[sorting], keys[sorting]
        width *= 2


def prefix_classes(symbols: np.ndarray, length: int) -> np.ndarray:
    """For each start in ``symbols`` a number that equal strings of ``length`` symbols share.

    Symbol 0 separates texts. Starts with a separator among their next ``length`` symbols have
    numbers of no meaning.
    """
    size = len(symbols)
    order = suffix_order(symbols, length)
    before = symbols[order - 1]
    back = np.argsort(before, kind="stable")  # place in the transform of each place in the order
    forth = np.empty(size, np.int64)
    forth[back] = np.arange(size)
    same = before[back[1:]] == before[back[:-1]]
    following, preceding = np.full(size, size), np.full(size, -1)  # next and last place of the same character
    following[back[:-1][same]] = back[1:][same]
    preceding[back[1:][same]] = back[:-1][same]
    parted = np.zeros(size + 1, bool)  # whether neighbours in the order differ within the length reached
    parted[[0, size]] = True
    low, high = np.array([0]), np.array([size])
    for _ in range(length):
        sizes = high - low
        places = np.repeat(low - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        lows, highs = np.repeat(low, sizes), np.repeat(high, sizes)
        inner = before[places] > 0
        first = forth[places[inner & (preceding[places] < lows)]]
        last = forth[places[inner & (following[places] >= highs)]]
        low, high = np.sort(first), np.sort(last) + 1
        fresh = ~parted[high]
        low, high = low[fresh], high[fresh]
        parted[high] = True
        if not len(low):
            break
    classes = np.empty(size, np.int64)
    classes[order] = np.cumsum(parted[:-1])
    return classes
