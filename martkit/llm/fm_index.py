"""An FM-index over a sequence of words, with wavelet-tree ranks, in numpy.

It answers "where does this phrase occur?" for many phrases at once: a backward
search narrows the range of suffixes that start with the phrase, one word at a
time from its end, and the suffixes' positions are found by walking back to the
next sampled one.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Ranks over an integer sequence: one bit plane per level, most significant first."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self._planes = []
        for shift in range(levels - 1, -1, -1):
            bits = (symbols >> shift) & 1
            ones = np.concatenate(([0], np.cumsum(bits, dtype=np.int64)))
            self._planes.append((shift, bits.astype(np.int8), ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in front of its end."""
        starts = np.zeros_like(ends)
        for shift, _, ones, zeros in self._planes:
            high = ((symbols >> shift) & 1).astype(bool)
            starts = np.where(high, zeros + ones[starts], starts - ones[starts])
            ends = np.where(high, zeros + ones[ends], ends - ones[ends])
        return ends - starts

    def symbol(self, positions: np.ndarray) -> np.ndarray:
        """The symbols at the positions."""
        found = np.zeros_like(positions)
        for shift, bits, ones, zeros in self._planes:
            bit = bits[positions].astype(np.int64)
            found |= bit << shift
            positions = np.where(bit, zeros + ones[positions], positions - ones[positions])
        return found


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, by doubling the compared length."""
    n = len(symbols)
    ranks, width = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1, 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - width] = ranks[width:]
        keys = ranks * (n + 1) + following
        order = np.argsort(keys, kind="stable")
        steps = np.concatenate(([1], np.diff(keys[order]) != 0)).cumsum()
        ranks[order] = steps
        if steps[-1] == n:
            return order
        width *= 2


class FMIndex:
    """Index of a sequence of symbols >= 1, cut into runs by zeros.

    The sequence must start with a zero.  Phrases hold no zeros, so none is
    found across a cut.
    """

    SAMPLE = 8

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        symbols = symbols.astype(np.int64)
        cuts = symbols == 0
        # Each cut sorts as a symbol of its own: equal runs are then told apart early.
        distinct = np.where(cuts, np.cumsum(cuts), symbols + cuts.sum())
        suffixes = suffix_order(distinct)
        last = symbols[suffixes - 1]
        self._tree = WaveletTree(last, max(1, int(n_symbols).bit_length()))
        self._before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=n_symbols + 1))))
        # Positions after a cut are sampled too, so no walk has to cross one.
        self._sampled = (suffixes % self.SAMPLE == 0) | (last == 0)
        self._samples = np.where(self._sampled, suffixes, -1)

    def ranges(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the suffixes that begin with each phrase (one per row)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self._samples), np.int64)
        alive = np.arange(len(phrases))
        for word in phrases.T[::-1]:
            symbols = word[alive]
            low[alive] = self._before[symbols] + self._tree.rank(symbols, low[alive])
            high[alive] = self._before[symbols] + self._tree.rank(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
        found = np.zeros(len(phrases), bool)
        found[alive] = True
        return np.where(found, low, 0), np.where(found, high, 0)

    def locate(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the phrase's row and the position in the sequence."""
        low, high = self.ranges(phrases)
        counts = high - low
        which = np.repeat(np.arange(len(phrases)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        steps = np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self._sampled[rows])
        while len(walking):
            symbols = self._tree.symbol(rows[walking])
            rows[walking] = self._before[symbols] + self._tree.rank(symbols, rows[walking])
            steps[walking] += 1
            walking = walking[~self._sampled[rows[walking]]]
        return which, self._samples[rows] + steps
