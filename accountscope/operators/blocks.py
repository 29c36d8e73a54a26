"""Near neighbours among many points, found between compact blocks of them.

Points are put in an order that keeps near ones together and packed into blocks of at most
``BLOCK_POINTS``, each with the box that holds its points.  A task holds two groups of blocks,
and compares two blocks only if their boxes are near enough for what is asked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountscope.config import run_path

BLOCK_POINTS = 1000
#: Blocks are compared in groups: so many if each then holds at most ``GROUP_BYTES`` of points, else more.
SPREAD_GROUPS, GROUP_BYTES = 8, 64 << 20
#: The columns with the widest spread put the points in order.
ORDERING_COLUMNS = 3


@dataclass(frozen=True)
class Blocks:
    """``table`` has a row per block: block, ids, points (doubles, point after point), low, high."""

    table: DataFrame
    id_type: str

    def compare(self, firsts: DataFrame, others: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """``work`` on every group of ``firsts`` with every group of ``others``, which have rows of single blocks.

        The columns a and b number the groups.  Groups of blocks meet in a task, so a block moves once for each
        group and not for each block near it.
        """
        count, size = self.table.agg(F.count("*"), F.coalesce(F.sum(F.length("points")), F.lit(0))).first()
        groups = max(1, min(count, SPREAD_GROUPS), -(-size // GROUP_BYTES))
        own, every = F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
        lhs = firsts.select(own.alias("a"), every.alias("b"), "*")
        rhs = others.select(every.alias("a"), own.alias("b"), *[F.col(c).alias(c) for c in others.columns])
        return lhs.groupBy("a", "b").cogroup(rhs.groupBy("a", "b")).applyInArrow(work, schema)


def pack_blocks(points: DataFrame, id_col: str, columns: Sequence[str]) -> Blocks:
    """Packs the points, which must have no null coordinate, and writes the blocks to the shared folder."""
    names = [f"x{i}" for i in range(len(columns))]
    rows = points.select(F.col(id_col).alias("id"), *[F.col(c).cast("double").alias(n) for c, n in zip(columns, names, strict=True)])
    id_type, dimensions = rows.schema["id"].dataType.simpleString(), len(names)
    count, *spread = rows.agg(F.count("*"), *[F.stddev_pop(n) for n in names]).first()
    widest = [names[i] for i in sorted(range(dimensions), key=lambda i: -(spread[i] or 0))[:ORDERING_COLUMNS]]
    slices = max(1, round((count / BLOCK_POINTS) ** (1 / len(widest))))
    edges = rows.approxQuantile(widest[:-1], [i / slices for i in range(1, slices)], 0.01) if slices > 1 else [[] for _ in widest[:-1]]
    place = [sum((F.when(F.col(n) > e, 1).otherwise(0) for e in cuts), F.lit(0)) for n, cuts in zip(widest, edges)]
    order = [*[f"slice{i}" for i in range(len(place))], widest[-1], "id"]
    placed = rows.select("*", *[p.alias(f"slice{i}") for i, p in enumerate(place)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for some in (batch.slice(i, BLOCK_POINTS) for i in range(0, batch.num_rows, BLOCK_POINTS)):
                values = np.stack([column.to_numpy() for column in some.columns[1:]], axis=1)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in (some.column(0), *map(pa.array, (values.min(0), values.max(0))))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), lists[0], pa.array([values.tobytes()], pa.binary()), *lists[1:]],
                    names=["block", "ids", "points", "low", "high"],
                )
                number += 1

    path = run_path(points.sparkSession, "blocks")
    ranged = placed.repartitionByRange(max(1, -(-count // (8 * BLOCK_POINTS))), *order).sortWithinPartitions(*order)
    ranged.select("id", *names).mapInArrow(pack, f"block long, ids array<{id_type}>, points binary, low array<double>, high array<double>").write.parquet(path)
    return Blocks(points.sparkSession.read.parquet(path), id_type)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each point of ``a`` from each of ``b``."""
    squares = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T, strict=True):
        squares += (x[:, None] - y) ** 2
    return np.sqrt(squares)


def nearest_pairs(a: np.ndarray, b: np.ndarray, left_out: np.ndarray, names: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of ``a``, row of ``b``, distance) of the ``k`` nearest of each row of ``a``, ties by name.

    A matrix product gives all distances up to rounding; only pairs that can be among the nearest are then worked out exactly.
    """
    middle = a.mean(axis=0)
    x, y = a - middle, b - middle
    x_squares, y_squares = (x * x).sum(axis=1)[:, None], (y * y).sum(axis=1)
    rough = x_squares + y_squares - 2.0 * (x @ y.T)
    rough[left_out] = np.inf
    rounding = 8 * (a.shape[1] + 4) * np.finfo(float).eps * (x_squares + y_squares.max() + (middle * middle).sum())
    limit = np.partition(rough, k - 1, axis=1)[:, k - 1:k] if k < len(b) else np.inf
    owner, other = np.nonzero((rough <= limit + 2 * rounding) & ~left_out)
    squares = np.zeros(len(owner))
    for p, q in zip(a.T, b.T, strict=True):
        squares += (p[owner] - q[other]) ** 2
    far = np.sqrt(squares)
    order = np.lexsort((names[other], far, owner))
    owner, other, far = owner[order], other[order], far[order]
    kept = np.arange(len(owner)) - np.searchsorted(owner, owner) < k
    return owner[kept], other[kept], far[kept]


def k_nearest(points: DataFrame, id_col: str, columns: Sequence[str], k: int) -> DataFrame:
    """(id, neighbour_id, distance, rank): the ``k`` nearest other rows of each row, ties by neighbour id.

    The k-th distance inside a row's own block bounds how far its neighbours can be, so
    blocks beyond that are skipped.  Ids must be unique.
    """
    blocks, dimensions = pack_blocks(points, id_col, columns), len(columns)

    def unpacked(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for ids, packed in zip(rows.column("ids"), rows.column("points"), strict=True):
            yield ids.values, np.frombuffer(packed.as_py()).reshape(-1, dimensions)

    def own_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.sort(distances(x, x), axis=1)[:, k].max() if len(x) > k else np.inf for _, x in unpacked(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(found, pa.float64())], names=["block", "reach"])

    def nearest(lhs: pa.Table, rhs: pa.Table) -> pa.Table:
        id_type = lhs.schema.field("ids").type.value_type
        others = [(b_ids, b, b.min(axis=0), b.max(axis=0)) for b_ids, b in unpacked(rhs)]
        found = [pa.table({"id": pa.array([], id_type), "neighbour_id": pa.array([], id_type), "distance": pa.array([], pa.float64())})]
        for (a_ids, a), reach in zip(unpacked(lhs), lhs.column("reach").to_pylist(), strict=True):
            low, high, own, parts = a.min(axis=0), a.max(axis=0), a_ids.to_numpy(zero_copy_only=False), []
            for b_ids, b, b_low, b_high in others:
                gap = np.maximum(0.0, np.maximum(low - b_high, b_low - high))
                if np.sqrt((gap * gap).sum()) <= reach * (1 + 1e-9):  # rounding never loses a pair
                    names = b_ids.to_numpy(zero_copy_only=False)
                    owner, other, far = nearest_pairs(a, b, own[:, None] == names, names, k)
                    parts.append((owner, names[other], far))
            if parts:
                owner, names, far = map(np.concatenate, zip(*parts, strict=True))
                order = np.lexsort((names, far, owner))
                order = order[np.arange(len(order)) - np.searchsorted(owner[order], owner[order]) < k]
                found.append(pa.table({"id": a_ids.take(pa.array(owner[order])), "neighbour_id": pa.array(names[order], id_type), "distance": far[order]}))
        return pa.concat_tables(found)

    reach = blocks.table.select("block", "ids", "points").mapInArrow(own_reach, "block long, reach double")
    firsts = blocks.table.select("block", "ids", "points").join(reach, "block")
    found = blocks.compare(firsts, blocks.table.select("block", "ids", "points"), nearest, f"id {blocks.id_type}, neighbour_id {blocks.id_type}, distance double")
    order = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).withColumnRenamed("id", id_col)
