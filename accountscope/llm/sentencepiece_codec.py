"""SentencePiece encoding and decoding of whole texts as column functions.

Pieces of the model never continue after a space, so a text's ids are those of its
marked words in a row.  Each distinct marked word is segmented once per worker, and
the ids are joined back by position.  Decoding is the library's own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from accountscope.llm.token_table import SentencePieceTable, worker_table

#: Texts whose ids are gathered before they are handed on.
TEXTS_AT_A_TIME = 1_000


def encoder(model: bytes) -> Callable[[Column], Column]:
    """Text -> token ids, without begin or end ids.  Null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = worker_table(SentencePieceTable, model)
        for batch in batches:
            parts = [_ids(table, batch.slice(i, TEXTS_AT_A_TIME)) for i in range(0, len(batch), TEXTS_AT_A_TIME)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode


def _ids(table: SentencePieceTable, texts: pa.Array) -> pa.ListArray:
    ids = [table.token_bytes(value.as_py()) for value in texts]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def round_trip(model: bytes) -> Callable[[Column], Column]:
    """Text -> its token ids and the text that they decode to.

    The same worker does both; an encoder and a decoder column take two workers and their memory.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = worker_table(SentencePieceTable, model)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_A_TIME):
                ids = _ids(table, batch.slice(start, TEXTS_AT_A_TIME))
                decoded = pa.array([table.processor.decode(value.as_py()) for value in ids], pa.string())
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])
        table.clear()  # the worker may go on to other work, which needs the memory

    return both


def decoder(model: bytes) -> Callable[[Column], Column]:
    """Token ids -> text.  Null counts as no ids, which give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = worker_table(SentencePieceTable, model).processor
        for batch in batches:
            yield pa.array([processor.decode(value.as_py() or []) for value in batch], pa.string())

    return decode
