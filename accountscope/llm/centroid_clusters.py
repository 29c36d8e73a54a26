"""k-means on whole-number vectors, with distances read from tables of squared differences.

Components are rounded down to multiples of ``1 / scale``, so few values occur in each
dimension.  Vectors are written once in blocks that hold the values occurring in them and,
for each component, the place of its value.  A round tabulates the squared difference
between each of these values and each centroid; a distance is then a sum of table entries.
All sums are exact, so the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountscope.config import run_path

BLOCK = "ids array<long>, sizes array<int>, values array<long>, places binary"


@dataclass(frozen=True)
class Clusters:
    """(id, cluster, distance) of each vector, and the centroids; distances are squared."""

    assigned: DataFrame
    centroids: list[list[int]]


def cluster_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1
) -> Clusters:
    """Assigns each vector to the nearest of ``clusters`` centroids after ``rounds`` updates.

    Vectors that are null, of another length, or have a null or non-finite component are
    left out.  The first centroids are the vectors whose seeded id hash is smallest; fewer
    vectors than ``clusters`` give fewer centroids, and none give an empty result.  Null
    ids are hashed like the text "null".  Of equally near centroids the first is taken.
    Components too large for exact sums raise an error.
    """
    spark, folder = vectors.sparkSession, run_path(vectors.sparkSession, "clusters")
    whole = _whole_numbers(vectors, id_col, vector_col, dimensions, scale)
    whole.mapInArrow(lambda batches: _blocks(batches, dimensions), BLOCK).write.parquet(folder)
    blocks = spark.read.parquet(folder)

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null")))
    centroids = [list(row.whole) for row in whole.orderBy(F.sha2(name, 256), "whole").limit(clusters).collect()]
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distance in _nearest(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())], names=["id", "cluster", "distance"])

    return Clusters(blocks.mapInArrow(assign, "id long, cluster int, distance long"), centroids)


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """(id, whole): the usable vectors, with each component x as the whole number floor(scale * x)."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where((F.size(vector_col) == dimensions) & usable)
    return kept.select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * F.lit(float(scale)))).alias("whole")
    )


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    """One row per batch of vectors: the values that occur in each dimension, and where each component's value stands among them."""
    largest = int((2**63 - 1) // dimensions) ** 0.5 / 2
    for batch in batches:
        if not batch.num_rows:
            continue
        whole = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
        if max(-int(whole.min()), int(whole.max())) >= largest:
            raise ValueError(f"components beyond {largest:.0f} after scaling are too large for exact distances")
        found = [np.unique(column, return_inverse=True) for column in whole.T]
        sizes = [len(values) for values, _ in found]
        first = np.cumsum([0, *sizes[:-1]])
        places = np.stack([place + start for (_, place), start in zip(found, first, strict=True)])
        row = [batch.column(0).to_pylist(), sizes, np.concatenate([values for values, _ in found]).tolist(),
               places.astype("<u2" if sum(sizes) <= 1 << 16 else "<u4").tobytes()]
        types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=["ids", "sizes", "values", "places"])


def _nearest(batches: Iterator[pa.RecordBatch], centroids: list[list[int]]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, nearest centroid, squared distance) of each block."""
    centres = np.array(centroids, np.int64)
    for batch in batches:
        for row in range(batch.num_rows):
            ids, sizes, values = (batch.column(i)[row].values for i in range(3))
            sizes, values, packed = sizes.to_numpy(), values.to_numpy(), batch.column(3)[row].as_py()
            places = np.frombuffer(packed, f"<u{len(packed) // (len(ids) * len(sizes))}").reshape(len(sizes), -1)
            differences = (values[:, None] - np.repeat(centres.T, sizes, axis=0)) ** 2
            distances = np.zeros((len(ids), len(centres)), np.int64)
            for places_in_dimension in places:
                distances += differences[places_in_dimension]
            nearest = distances.argmin(axis=1)
            yield ids, values[places], nearest, distances[np.arange(len(ids)), nearest]


def _moved(blocks: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down; those without vectors stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, components, nearest, _ in _nearest(batches, centroids):
            used = np.unique(nearest)
            totals = [components[:, nearest == c].sum(axis=1) for c in used]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array([int((nearest == c).sum()) for c in used], pa.int64()), pa.array(totals, pa.list_(pa.int64()))],
                names=["cluster", "n", "totals"],
            )

    parts = blocks.mapInArrow(sums, "cluster int, n long, totals array<long>")
    totals = parts.select("cluster", "n", F.posexplode("totals").alias("dimension", "total")).groupBy("cluster", "dimension").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    )
    moved = [list(centre) for centre in centroids]
    for row in totals.collect():
        moved[row.cluster][row.dimension] = int(row.total) // row.n
    return moved
