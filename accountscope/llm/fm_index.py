"""Full-text index of a sequence of small integers: counts and finds phrases without scanning.

The index keeps the Burrows-Wheeler transform in a wavelet matrix, whose ranks drive
backward search, and every ``SAMPLE``-th suffix position, from which the others follow.
All steps work on arrays of phrases at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the compared length each round."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        key = rank * (len(text) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.empty_like(rank)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank, width = new, width * 2
        if rank.max() == len(text) - 1 or width >= len(text):
            return order


class WaveletMatrix:
    """Ranks of symbols in a sequence: one bit vector with running counts for each bit of a symbol."""

    def __init__(self, sequence: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (sequence >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int(len(ones) - ones.sum())))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        starts, ends = np.zeros_like(ends), ends.copy()
        for bit, ones, zeros in self.levels:
            high = (symbols >> bit) & 1 == 1
            starts = np.where(high, zeros + ones[starts], starts - ones[starts])
            ends = np.where(high, zeros + ones[ends], ends - ones[ends])
        return ends - starts


class FMIndex:
    """Index of ``text``, whose symbols are 1 or more; 0 is kept for the end."""

    def __init__(self, text: np.ndarray) -> None:
        text = np.append(text, 0).astype(np.int64)
        order = suffix_order(text)
        self.transform = text[order - 1]
        self.size = len(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.ranks = WaveletMatrix(self.transform, int(text.max()).bit_length())
        sampled = order % SAMPLE == 0
        self.sampled, self.positions = sampled, order[sampled]
        self.sample_rank = np.cumsum(sampled) - 1

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases, rows padded at the end; an empty range means no occurrence."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for i in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((i < lengths) & (low < high))
            symbols = phrases[live, i]
            known = symbols < len(self.before) - 1
            low[live[~known]] = high[live[~known]] = 0
            live, symbols = live[known], symbols[known]
            low[live] = self.before[symbols] + self.ranks.rank(symbols, low[live])
            high[live] = self.before[symbols] + self.ranks.rank(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: each steps back through the text to a sampled one."""
        found, rows, steps = np.empty(len(rows), np.int64), rows.copy(), 0
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows]
            found[left[done]] = self.positions[self.sample_rank[rows[done]]] + steps
            left, rows = left[~done], rows[~done]
            symbols = self.transform[rows]
            rows = self.before[symbols] + self.ranks.rank(symbols, rows)
            steps += 1
        return found
