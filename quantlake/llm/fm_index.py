"""A compressed full-text index over words, searched backwards."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class WaveletMatrix:
    """Rank queries on a sequence of numbers, at one bit per number and binary digit."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.levels = []
        for shift in reversed(range(max(1, int(symbols - 1).bit_length()))):
            bit = (values >> shift & 1).astype(bool)
            padded = np.zeros((len(bit) // 64 + 1) * 64, bool)
            padded[:len(bit)] = bit
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])[:-1]
            zeros = len(bit) - int(bit.sum())
            self.levels.append((shift, words, before, zeros))
            values = np.concatenate([values[~bit], values[bit]])
        # Where each symbol's occurrences begin once all levels are sorted.
        self.begins = self._walk(np.arange(symbols), np.zeros(symbols, np.int64))

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, words, before, zeros in self.levels:
            block, rest = at >> 6, (at & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(words[block] & ((_ONE << rest) - _ONE))
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position given with it."""
        return self._walk(symbol, at) - self.begins[symbol]


def _order(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs."""
    return np.unique(high * np.int64(len(low) + 1) + low, return_inverse=True)[1]


def _ahead(ranks: np.ndarray, by: int) -> np.ndarray:
    """Each position's rank ``by`` words further on, 0 beyond the end; others move up by one."""
    out = np.zeros(len(ranks), np.int64)
    out[:len(ranks) - by] = ranks[by:] + 1
    return out


class FmIndex:
    """Index over word sequences that finds windows of exactly ``window`` words.

    ``words`` holds the sequences as numbers from 1, each followed by 0, and
    ``owner`` a number for every position. Rows are sorted by their first
    ``window`` words, which is all that windows of that length need.
    """

    def __init__(self, words: np.ndarray, owner: np.ndarray, window: int):
        self.window, self.symbols = window, int(words.max()) + 1
        ranks, length = words.astype(np.int64), 1
        while length * 2 < window:
            ranks, length = _order(ranks, _ahead(ranks, length)), length * 2
        shorter = _order(ranks, _ahead(ranks, window - 1 - length)) if window > 1 + length else ranks
        full = _order(ranks, _ahead(ranks, window - length))
        rows = np.argsort(full, kind="stable")
        self.last_words = WaveletMatrix(words[rows - 1].astype(np.int64), self.symbols)
        counts = np.bincount(words, minlength=self.symbols)
        self.first_row = np.cumsum(counts) - counts
        # Rows that agree in one word less than a window: where each such block begins and ends.
        begins = np.flatnonzero(np.diff(shorter[rows], prepend=-1))
        self.block = np.cumsum(np.bincount(begins, minlength=len(rows))) - 1
        self.begins, self.ends = begins, np.append(begins[1:], len(rows))
        groups = np.flatnonzero(np.diff(full[rows], prepend=-1))
        self.group = np.cumsum(np.bincount(groups, minlength=len(rows))) - 1
        self.least_owner = np.minimum.reduceat(owner[rows], groups)

    def least_owners(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, none: int) -> np.ndarray:
        """For each position of ``words``, the least owner of the window that starts there.

        Sequences begin at ``starts``; all are read together, from their last word to
        their first. Each step extends the match by one word to the left, after
        letting go of the last one if the match has a full window already. Where a
        match ends, the rest of that sequence is searched window by window. Words
        that the index lacks are 0; ``none`` stands where no window matches.
        """
        found = np.full(len(words), none, np.int64)
        everything = len(self.group)
        live, low, high = np.arange(len(starts)), np.zeros(len(starts), np.int64), np.full(len(starts), everything)
        broken = []
        for matched in range(int(lengths.max(initial=0))):
            more = lengths[live] > matched
            live, low, high = live[more], low[more], high[more]
            at = starts[live] + lengths[live] - matched - 1
            if matched >= self.window:
                block = self.block[low]
                low, high = self.begins[block], self.ends[block]
            word = words[at]
            first = self.first_row[word]
            low, high = first + self.last_words.rank(word, low), first + self.last_words.rank(word, high)
            hit = (high > low) & (word > 0)
            if not hit.all():
                lost = live[~hit]
                rest = lengths[lost] - matched + self.window - 2
                broken.append((lost, np.minimum(rest, lengths[lost])))
                live, low, high, at = live[hit], low[hit], high[hit], at[hit]
            if matched + 1 >= self.window:
                found[at] = self.least_owner[self.group[low]]
        for lost, rest in broken:
            longer = lengths[lost] > self.window
            windows = np.maximum(rest[longer] - self.window + 1, 0)
            offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            each = np.repeat(starts[lost[longer]], windows) + offset
            if len(each):
                alone = self.least_owners(words, each, np.full(len(each), self.window), none)
                found[each] = alone[each]
        return found
