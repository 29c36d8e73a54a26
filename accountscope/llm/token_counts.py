"""Token counts of whole texts, without shuffling their words.

Two tiers of lookup run inside each task.  The first is a broadcast table of the
corpus's most frequent pieces and their token counts, at most ``FREQUENT_PIECES``
entries.  Pieces that it lacks go through the worker's own table, which encodes each
distinct piece once.  The sum equals the length of the encoded text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountscope.llm.token_table import PieceTable, worker_table

FREQUENT_PIECES = 20_000
#: What each task reports, and how many pieces it counts before it forgets those met once.
PER_TASK = 4_000
COUNTED = 200_000


def frequent_pieces(texts: DataFrame, text: str, kind: type[PieceTable], model: bytes, size: int = FREQUENT_PIECES) -> list[str]:
    """The pieces met most often in all texts, by the tasks' own leaders."""

    def leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = worker_table(kind, model), Counter()
        for batch in batches:
            for value in batch.column(0):
                if content := value.as_py():
                    counts.update(table.split(content))
                    if len(counts) > COUNTED:
                        counts = Counter(dict(counts.most_common(COUNTED // 4)))
        top = [(piece, n) for piece, n in counts.most_common(PER_TASK) if len(piece) <= 64]
        yield pa.RecordBatch.from_pydict(
            {"piece": pa.array([p for p, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())}
        )

    found = texts.select(F.col(text)).mapInArrow(leaders, "piece string, n long")
    ranked = found.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [row.piece for row in ranked.collect()]


def token_counter(texts: DataFrame, text: str, kind: type[PieceTable], model: bytes) -> Callable[[Column], Column]:
    """A column function giving the number of tokens of a text; null counts as empty.

    ``texts`` is the corpus whose frequent pieces fill the broadcast table.  Its choice
    changes the speed, never a count.
    """
    table = worker_table(kind, model)
    lengths = {piece: len(table[piece]) // 4 for piece in frequent_pieces(texts, text, kind, model)}
    frequent = texts.sparkSession.sparkContext.broadcast(lengths)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, table = frequent.value, worker_table(kind, model)

        class Lengths(dict):
            def __missing__(self, piece: str) -> int:
                return len(table[piece]) // 4

        look_up = Lengths(known).__getitem__
        for batch in batches:
            contents = (value.as_py() for value in batch)
            yield pa.array([sum(map(look_up, table.split(c))) if c else 0 for c in contents], pa.int64())

    return count
