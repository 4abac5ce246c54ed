"""A compressed full-text index over words: a Burrows-Wheeler transform in a wavelet tree."""

from __future__ import annotations

import numpy as np

#: Words of context that order the suffixes, by default; longer patterns can't be searched at once.
DEPTH = 64


def suffix_order(symbols: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Positions sorted by the `depth` symbols that follow, by prefix doubling."""
    ranks, width = symbols.astype(np.int64), 1
    while width < depth:
        following = np.zeros_like(ranks)
        following[:-width] = ranks[width:] + 1
        _, ranks = np.unique(ranks * (len(ranks) + 2) + following, return_inverse=True)
        width *= 2
        if ranks.max(initial=0) == len(ranks) - 1:
            break
    return np.argsort(ranks, kind="stable")


class WaveletTree:
    """Counts a symbol's occurrences before a position, with one bit vector per bit of a symbol."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.size, self.levels = len(symbols), []
        for shift in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1
            packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
            raw = np.packbits(bits.astype(np.uint8), bitorder="little")
            packed[:len(raw)] = raw
            words = packed.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            zeros = len(bits) - int(before[-1])
            self.levels.append((np.uint64(shift), words, before, zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.base = self._descend(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        symbols = symbols.astype(np.uint64)
        for shift, words, before, zeros in self.levels:
            block = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(words[block] & mask)
            at = np.where((symbols >> shift) & np.uint64(1), zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbols, at) - self.base[symbols]


class FmIndex:
    """Backward search over symbols from 1 up, each position with a weight; the text ends with 0."""

    def __init__(self, symbols: np.ndarray, weights: np.ndarray, depth: int = DEPTH):
        self.depth, order = depth, suffix_order(symbols, depth)
        alphabet = int(symbols.max(initial=0)) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        self.tree = WaveletTree(symbols[order - 1], alphabet)
        self.weight = np.concatenate([[0], np.cumsum(weights[order])])

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Ranges of the suffixes that begin with a symbol and go on as those of given ranges."""
        both = self.tree.rank(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        return self.first[symbols] + both[:len(low)], self.first[symbols] + both[len(low):]

    def repeats(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int):
        """Longest runs of `least` words or more, within spans of a text, that the index holds twice.

        For the last word of each span, the search goes back as far as the weight of the matches
        stays above one. Runs that begin earlier must end earlier, so it resumes at the last
        end that such a run can have. `least` can be the index's depth at most. Returns span numbers and each run's first and last word.
        """
        span = np.flatnonzero(ends - starts >= least)
        end = ends[span] - 1
        found = []
        at = end.copy()
        low, high = self.first[text[at]], self.first[text[at] + 1]
        while len(span):
            more = self.weight[high] - self.weight[low] > 1
            reached = np.where(more, at, at + 1)
            done = ~more | (at == starts[span]) | (end - at + 1 >= self.depth)
            hit = done & (end - reached + 1 >= least)
            found.append(np.stack([span[hit], reached[hit], end[hit]]))
            end = np.where(done, np.where(hit, reached + least - 2, end - 1), end)
            keep = end - starts[span] + 1 >= least
            span, end, at, low, high, done = (x[keep] for x in (span, end, at, low, high, done))
            at = np.where(done, end, at - 1)
            symbols = text[at]
            on = np.flatnonzero(~done)
            low, high = np.where(done, self.first[symbols], low), np.where(done, self.first[symbols + 1], high)
            if len(on):
                low[on], high[on] = self.extend(symbols[on], low[on], high[on])
        return np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
