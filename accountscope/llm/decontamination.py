"""Finds benchmark passages inside training texts.

A benchmark item is cut into windows of ``WINDOW`` consecutive words; a shorter item is
one window.  Each shard of training texts, one Arrow batch, gets an FM-index, and all
windows are searched in it at once.  The indexed text leaves out what cannot match:
words that no item has, and runs of known words shorter than the shortest window.

A large benchmark is cut into blocks of bounded size, which are searched one after
another, so neither the driver nor a worker ever has all of it in memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountscope.llm.fm_index import FMIndex
from accountscope.llm.ngrams import words

WINDOW = 13
#: Texts in one shard at most.
SHARD_TEXTS = 5_000
#: Words of an item that stay together, and about as many words as a block of the benchmark has.
PIECE_WORDS = 1_000
BLOCK_WORDS = 200_000
#: Words as ``ngrams.words`` takes them, but with their places in the text.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

MATCH = "n_words long, n_hit long, items array<long>, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Windows:
    """The distinct windows of a benchmark and the items that hold them."""

    vocabulary: dict[bytes, int]
    phrases: np.ndarray
    lengths: np.ndarray
    items: list[list[int]]


def windows_of(items: list[tuple[int, str | None]], size: int = WINDOW) -> Windows:
    vocabulary: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[int]] = {}
    for item, text in items:
        codes = [vocabulary.setdefault(w, len(vocabulary) + 2) for w in words(text)]
        for i in range(max(1, len(codes) - size + 1) if codes else 0):
            holders.setdefault(tuple(codes[i:i + size]), set()).add(item)
    phrases = np.zeros((len(holders), size), np.int64)
    for row, phrase in enumerate(holders):
        phrases[row, : len(phrase)] = phrase
    return Windows(vocabulary, phrases, (phrases > 0).sum(1), [sorted(h) for h in holders.values()])


def pieces(benchmark: DataFrame, id_col: str, text_col: str, size: int = WINDOW) -> DataFrame:
    """(item, text, n): items cut into pieces of bounded length, which together have the windows of the whole items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = words(text)
                starts = range(0, max(1, len(found) - size + 1) if found else 0, PIECE_WORDS)
                parts = [found[i:i + PIECE_WORDS + size - 1] for i in starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(parts), pa.int64()), pa.array([b" ".join(p).decode() for p in parts], pa.string()),
                     pa.array(map(len, parts), pa.int64())], ["item", "text", "n"])

    items = benchmark.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.col(text_col))
    return items.mapInArrow(cut, "item long, text string, n long")


def benchmark_matcher(benchmark: DataFrame, id_col: str, text_col: str, size: int = WINDOW, block_words: int = BLOCK_WORDS) -> Callable[[Column], Column]:
    """Text -> its match with the benchmark.

    n_words: words of the text.  n_hit: words inside an occurrence of a window.  items:
    ids of the items with an occurring window, sorted.  spans: the parts to remove, as
    merged character ranges.  Null and empty texts have no words.  Items without an id
    or without words never match.  Blocks of about ``block_words`` words of the benchmark
    are sent to the workers.
    """
    context, cut = benchmark.sparkSession.sparkContext, pieces(benchmark, id_col, text_col, size).distinct().persist()
    n_blocks = max(1, -(-(cut.agg(F.sum("n")).first()[0] or 0) // block_words))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks))
    blocks = [context.broadcast(windows_of(sorted((r.item, r.text) for r in cut.where(block == i).collect()), size)) for i in range(n_blocks)]
    cut.unpersist()

    @F.arrow_udf(MATCH)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_in_all(batch.slice(i, SHARD_TEXTS).to_pylist(), blocks) for i in range(0, len(batch), SHARD_TEXTS)]
            yield pa.concat_arrays(parts or [_in_all([], blocks)])

    return match


def _in_all(texts: list[str | None], blocks: list[Broadcast]) -> pa.StructArray:
    """Searches one block after another; of several, only the one in use is in memory."""
    if len(blocks) == 1:
        return matches(texts, blocks[0].value)
    found = None
    for block in blocks:
        found = matches(texts, block.load_from_path(block._path), found)
    return found


def matches(texts: list[str | None], windows: Windows, earlier: pa.StructArray | None = None) -> pa.StructArray:
    """Searches all windows in one shard and adds what was found ``earlier`` in the same texts."""
    known, lengths = [], []
    for text in texts:
        found = words(text)
        lengths.append(len(found))
        known.append(np.fromiter(map(windows.vocabulary.get, found, repeat(0)), np.int32, len(found)))
        known.append(np.zeros(1, np.int32))
    lengths = np.array(lengths, np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    codes = np.concatenate(known) if known else np.zeros(0, np.int32)
    covered, pairs = _search(codes, windows)
    items: list[set[int]] = [set() for _ in texts]
    for i, before in enumerate(earlier.to_pylist() if earlier is not None else []):
        items[i].update(before["items"])
        if before["spans"]:
            covered[starts[i]:starts[i] + lengths[i]] |= _inside(texts[i], before["spans"])

    hits = np.concatenate([[0], np.cumsum(covered)])
    n_hit = hits[starts + lengths] - hits[starts]
    owners = np.searchsorted(starts, pairs[:, 0], side="right") - 1
    for owner, phrase in np.unique(np.column_stack([owners, pairs[:, 1]]), axis=0):
        items[owner].update(windows.items[phrase])
    spans = [_spans(t, covered[s:s + n]) if h else [] for t, s, n, h in zip(texts, starts, lengths, n_hit, strict=True)]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.StructArray.from_arrays(
        [pa.array(lengths), pa.array(n_hit, pa.int64()), pa.array(map(sorted, items), pa.list_(pa.int64())), pa.array(spans, kind)],
        ["n_words", "n_hit", "items", "spans"],
    )


def _search(codes: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Which words lie inside an occurrence, and (word, window) of each occurrence."""
    nothing = np.zeros(len(codes), bool), np.empty((0, 2), np.int64)
    if not len(windows.lengths) or not len(codes):
        return nothing
    edges = np.flatnonzero(np.diff(np.concatenate([[0], codes > 0, [0]]).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    long = ends - begins >= windows.lengths.min()
    begins, sizes = begins[long], (ends - begins)[long]
    if not len(begins):
        return nothing
    shifts = np.repeat(begins - np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]), sizes + 1)
    places = np.arange(len(shifts)) + shifts  # where each indexed word stands; after each run one place more
    text = codes[places].astype(np.int64)
    text[np.cumsum(sizes + 1) - 1] = 1

    index = FMIndex(text)
    low, high = index.search(windows.phrases, windows.lengths)
    counts = high - low
    phrase = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
    found = places[index.locate(rows)]
    depth = np.zeros(len(codes) + 1, np.int64)
    np.add.at(depth, found, 1)
    np.add.at(depth, found + windows.lengths[phrase], -1)
    return np.cumsum(depth)[:-1] > 0, np.column_stack([found, phrase])


def _spans(text: str, covered: np.ndarray) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    open_span = False
    for word, hit in zip(WORD.finditer(text), covered, strict=True):
        if hit and open_span:
            spans[-1]["end"] = word.end()
        elif hit:
            spans.append({"start": word.start(), "end": word.end()})
        open_span = bool(hit)
    return spans


def _inside(text: str, spans: list[dict[str, int]]) -> np.ndarray:
    """Which words of a text lie in its spans."""
    places = np.array([word.start() for word in WORD.finditer(text)])
    last = np.searchsorted([s["start"] for s in spans], places, side="right") - 1
    return (last >= 0) & (places < np.array([s["end"] for s in spans])[last])
