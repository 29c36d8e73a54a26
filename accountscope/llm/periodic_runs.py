"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with period q, at least three periods long, that no
neighbouring word continues.  Runs are found from names of factors, which are stretches
of 1, 2, 4, 8, ... words; equal factors have equal names, and the name of a factor comes
from those of its halves.  Where a factor of m words occurs again within the next m words,
the distance proposes a period.  Inside a run, and only there, all neighbouring positions
propose the same period, so a chain of them is the run, with its start and end.

For periods above m / 2 and up to m this finds each run once.  A run of period q has
a factor of m >= q words at each of its first positions, and any nearer occurrence of it
would give the run a smaller period.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run covers so many words and so many periods at least.
MIN_WORDS = 24
MIN_PERIODS = 3
#: Words of texts that are searched together; one text is never cut.
WORDS_AT_A_TIME = 1_000_000

FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def periodic_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs by start, then period.

    ``words`` are word numbers of texts in a row, ``text`` says to which text each belongs.
    """
    size = len(words)
    names = words.astype(np.int64) + text.astype(np.int64) * (int(words.max(initial=0)) + 1)
    at, width, found = np.arange(size), 1, []
    while len(at):
        order = at[np.argsort(names[at], kind="stable")]
        same = names[order[1:]] == names[order[:-1]]
        found.append(_chains(order[:-1][same], (order[1:] - order[:-1])[same], width))
        # Only factors that occur again can be halves of longer ones that do.
        again = np.append(same, False) | np.insert(same, 0, False)
        number = np.insert(np.cumsum(~same), 0, 0)
        names = np.full(size, -1)
        names[order[again]] = number[again]
        at = np.sort(order[again])
        at = at[at + width < size]
        at = at[names[at + width] >= 0]
        pairs = names[at] * (int(number[-1]) + 1) + names[at + width]
        names[at] = pairs
        width *= 2
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _chains(start: np.ndarray, step: np.ndarray, width: int) -> np.ndarray:
    """Runs from the positions whose factor of ``width`` words occurs again ``step`` words later."""
    near = (step <= width) & (2 * step > width)
    start, step = start[near], step[near]
    order = np.lexsort((start, step))
    start, step = start[order], step[order]
    breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(step) != 0)) + 1
    if not len(start):
        return np.empty((0, 3), np.int64)
    first, last = np.insert(breaks, 0, 0), np.append(breaks - 1, len(start) - 1)
    period = step[first]
    length = start[last] + period + width - start[first]
    long_enough = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    return np.stack([start[first], length, period], axis=1)[long_enough]


def run_finder() -> Callable[[Column], Column]:
    """A column function: text -> its runs, and its words joined by one space with each run cut to one period.

    Words are separated by ASCII white space.  A word that several runs repeat is dropped
    once.  Null and empty texts have no words, so no runs and an empty collapsed text.
    """

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts, waiting, size = [], [], 0
            for value in batch:
                waiting.append((value.as_py() or "").encode().split())
                size += len(waiting[-1])
                if size >= WORDS_AT_A_TIME:
                    parts.append(_described(waiting))
                    waiting, size = [], 0
            yield pa.concat_arrays([*parts, _described(waiting)])

    return find


def _described(texts: list[list[bytes]]) -> pa.StructArray:
    ends = np.cumsum([0, *map(len, texts)])
    numbers = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
    runs = periodic_runs(numbers, np.repeat(np.arange(len(texts)), np.diff(ends)))
    owner = np.searchsorted(ends, runs[:, 0], side="right") - 1
    runs[:, 0] -= ends[owner]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    for text in np.unique(owner).tolist():
        kept = np.ones(len(texts[text]), bool)
        for start, length, period in runs[first[text]:first[text + 1]].tolist():
            kept[start + period:start + length] = False
        texts[text] = [texts[text][i] for i in np.flatnonzero(kept)]
    spans = pa.StructArray.from_arrays([pa.array(column) for column in runs.T], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans), pa.array([b" ".join(words).decode() for words in texts], pa.string())],
        ["runs", "collapsed"],
    )
