"""Byte-level BPE encoding and decoding of whole texts through a table of distinct words.

Spark splits texts into words where no token can cross.  For each batch of texts, every
distinct word is encoded once, and the ids are joined back by the words' positions.
Decoding joins ids with the pieces of the vocabulary.  Both joins are array look-ups, so
no word is shuffled and memory depends on the batch alone.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Before a space that follows a letter, number, mark or symbol.  A token never goes on after such a place.
WORD_END = r"(?= )(?<=[\p{L}\p{N}\p{P}\p{S}])"
#: Words that the tokenizer gets at once, and texts whose ids are joined at once.
WORDS_AT_A_TIME = 5_000
TEXTS_AT_A_TIME = 1_000

_CODECS: dict[int, WordCodec] = {}


def split_words(text: Column) -> Column:
    """The words of a text, with the spaces before them; a null text has one empty word."""
    return F.split(F.coalesce(text, F.lit("")), WORD_END)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class WordCodec:
    """Encodes lists of words and decodes ids, for byte-level BPE of the tokenizers library."""

    def __init__(self, model: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if any(c.isspace() for t in self.tokenizer.get_added_tokens_decoder().values() for c in t.content):
            raise ValueError("this tokenizer has special tokens that cross words")
        byte_of, names = byte_characters(), self.tokenizer.get_vocab(with_added_tokens=True)
        pieces = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            pieces[number] = bytes(map(byte_of.__getitem__, name)) if set(name) <= byte_of.keys() else name.encode()
        self.pieces = pa.array(pieces, pa.large_binary())
        self.starts_word = np.array([piece[:1] == b" " for piece in pieces])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, number of ids of each word).

        The tokenizer is slow on single words, so most are encoded as one text.  In it, a
        word starts at each id whose piece starts with a space.
        """
        joins = np.array([w.rfind(" ") == 0 and not w[-1].isspace() for w in words], bool)
        plain, others = [w for w, j in zip(words, joins, strict=True) if j], [w for w, j in zip(words, joins, strict=True) if not j]
        ids, counts = [], np.zeros(len(words), np.int64)
        for i in range(0, len(plain), WORDS_AT_A_TIME):
            text = "".join(plain[i:i + WORDS_AT_A_TIME])
            ids.append(np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32))
        joined = np.concatenate([*ids, np.empty(0, np.uint32)])
        counts[joins] = np.diff(np.append(np.flatnonzero(self.starts_word[joined]), len(joined)))
        single = []
        for i in range(0, len(others), WORDS_AT_A_TIME):
            found = self.tokenizer.encode_batch_fast(others[i:i + WORDS_AT_A_TIME], add_special_tokens=False)
            single += [np.array(e.ids, np.uint32) for e in found]
        counts[~joins] = [len(s) for s in single]
        flat, from_joined = np.empty(counts.sum(), np.uint32), np.repeat(joins, counts)
        flat[from_joined], flat[~from_joined] = joined, np.concatenate([*single, np.empty(0, np.uint32)])
        return flat, counts

    def encode(self, texts: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, where each text's ids end, after a leading 0) for ``TEXTS_AT_A_TIME`` texts at a time, each a list of words."""
        if not len(texts):
            return
        coded = texts.flatten().dictionary_encode()
        ids, counts = self.encode_words(coded.dictionary.to_pylist())
        starts, places = np.cumsum(counts) - counts, coded.indices.to_numpy()
        ends = texts.offsets.to_numpy() - texts.offsets[0].as_py()
        for i in range(0, len(texts), TEXTS_AT_A_TIME):
            some = ends[i:i + TEXTS_AT_A_TIME + 1]
            words = places[some[0]:some[-1]]
            before = np.insert(np.cumsum(counts[words]), 0, 0)
            where = np.repeat(starts[words] - before[:-1], counts[words]) + np.arange(before[-1])
            yield ids[where], before[some - some[0]]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The text of each stretch of ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        known = ids < len(self.pieces)
        if not known.all():
            ends, ids = np.insert(np.cumsum(known), 0, 0)[ends], ids[known]
        found = self.pieces.take(pa.array(ids))
        bounds = np.frombuffer(found.buffers()[1], np.int64)[:len(ids) + 1][ends] if len(ids) else np.zeros(len(ends), np.int64)
        content = found.buffers()[2] or pa.py_buffer(b"")
        whole = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), content])
        try:
            return whole.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([value.as_py().decode(errors="replace") for value in whole], pa.string())


def worker_codec(model: bytes) -> WordCodec:
    """The codec of this Python worker, kept between tasks."""
    if (key := hash(model)) not in _CODECS:
        _CODECS[key] = WordCodec(model)
    return _CODECS[key]


def packed(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian unsigned 32-bit integers, the form of training files."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int64)), pa.py_buffer(ids.astype("<u4").tobytes())]
    ).cast(pa.binary())


def encoder(model: bytes) -> Callable[[Column], Column]:
    """Text -> token ids as little-endian unsigned 32-bit integers.  Null and empty texts have none."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (packed(*part) for part in worker_codec(model).encode(batch))

    return lambda text: encode(split_words(text))


def decoder(model: bytes) -> Callable[[Column], Column]:
    """Token ids as little-endian unsigned 32-bit integers -> text.  Null counts as no ids."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = [value.as_py() or b"" for value in batch]
            yield worker_codec(model).decode(np.frombuffer(b"".join(ids), "<u4"), np.cumsum([0, *map(len, ids)]) // 4)

    return decode


def round_trip(model: bytes) -> Callable[[Column], Column]:
    """Text -> its token ids, as ``encoder`` gives them, and the text that they decode to, in one Python worker."""

    @F.arrow_udf("ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = worker_codec(model)
        for batch in batches:
            for part in codec.encode(batch):
                yield pa.StructArray.from_arrays([packed(*part), codec.decode(*part)], ["ids", "decoded"])

    return lambda text: both(split_words(text))
