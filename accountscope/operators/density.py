"""Density clusters (DBSCAN) for one or several radii.

A point is core at a radius if at least ``min_points`` points, itself included, lie within
it.  Core points within the radius of each other share a cluster; other points join the
cluster of their nearest core point within the radius, and the rest are noise.

Near points lie in the same block, so most are found to be core there and need no other block.
The core points of a block fall into a few linked parts.  Between blocks only parts are linked, and
two that are linked already are not compared, so dense places take little work.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.operators.blocks import distances, pack_blocks
from accountscope.operators.components import connected_components
from accountscope.operators.ranking import prefix_sums

#: Rounding never loses a pair of blocks.
SLACK = 1 + 1e-9


def linked_parts(near: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each point the first in ``order`` that links lead to; ``near`` says which points are linked.

    A point that is not linked to itself takes no part and gets -1.
    """
    part = np.full(len(near), -1, np.int32)
    for first in order:
        if part[first] < 0 and near[first, first]:
            reached = new = near[first]
            while new.any():
                new = near[new].any(axis=0) & ~reached
                reached = reached | new
            part[reached] = first
    return part


def density_clusters(points: DataFrame, id_col: str, columns: Sequence[str], radii: Sequence[float], min_points: int) -> DataFrame:
    """(radius, id, cluster, core) for each radius and point.

    Clusters are numbered from 0 by their smallest core id; noise is -1.  Of equally near
    core points, a border point takes the one with the smallest id.  Ids must be unique and
    coordinates not null.  An empty table gives an empty result.
    """
    radii, dimensions = sorted(map(float, radii)), len(columns)
    blocks, spark = pack_blocks(points, id_col, columns), points.sparkSession
    folder, id_type = run_path(spark, "density"), blocks.id_type
    counts = [f"n{i}" for i in range(len(radii))]

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def coordinates(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(packed.as_py()).reshape(-1, dimensions) for packed in rows.column("points")]

    def numbers(rows: pa.RecordBatch | pa.Table, name: str, kind: type) -> list[np.ndarray]:
        """Per block a line of numbers for each radius."""
        return [np.frombuffer(packed.as_py(), kind).reshape(len(radii), -1) for packed in rows.column(name)]

    def boxes(some: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([x.min(axis=0) for x in some]), np.array([x.max(axis=0) for x in some])

    def gaps(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """How far each point is from each box."""
        squares = np.zeros((len(x), len(low)))
        for at, lowest, highest in zip(x.T, low.T, high.T, strict=True):
            squares += np.maximum(0.0, np.maximum(lowest - at[:, None], at[:, None] - highest)) ** 2
        return np.sqrt(squares)

    def nearest_first(away: np.ndarray, reach: float) -> list[int]:
        """Boxes within ``reach`` of any point."""
        least = away.min(axis=0, initial=np.inf)
        return [i for i in np.argsort(least, kind="stable").tolist() if least[i] <= reach * SLACK]

    def near_counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        far = distances(a, b)
        return np.array([(far <= r).sum(axis=1) for r in radii])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many points of its own block are near each point, and whether that leaves open if one is core."""
        for batch in batches:
            near = [near_counts(x, x) for x in coordinates(batch)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("block", "ids", "points")), pa.array([n.tobytes() for n in near], pa.binary()), pa.array([bool(n[0].min() < min_points) for n in near], pa.bool_())],
                names=["block", "ids", "points", "near", "open"])

    def counted_elsewhere(lhs: pa.Table, rhs: pa.Table) -> pa.Table:
        """Near points in other blocks, for points that are not yet core at the smallest radius."""
        others, found = coordinates(rhs), [pa.table({"block": pa.array([], pa.int64()), "place": pa.array([], pa.int32()), **{c: pa.array([], pa.int64()) for c in counts}})]
        numbered = rhs.column("block").to_pylist()
        low, high = boxes(others)
        for block, x, near in zip(lhs.column("block").to_pylist(), coordinates(lhs), numbers(lhs, "near", np.int64), strict=True) if others else ():
            total, left = near.copy(), np.flatnonzero(near[0] < min_points)
            reach = max(r for r, n in zip(radii, near, strict=True) if n.min() < min_points)
            away = np.full((len(x), len(others)), np.inf)
            away[left] = gaps(x[left], low, high)
            for i in nearest_first(away, reach):
                some = left[away[left, i] <= reach * SLACK]
                if numbered[i] != block and len(some):
                    total[:, some] += near_counts(x[some], others[i])
                    left = left[total[0, left] < min_points]
            places = np.flatnonzero((total > near).any(axis=0))
            found.append(pa.table({"block": np.full(len(places), block), "place": places.astype(np.int32), **dict(zip(counts, (total - near)[:, places], strict=True))}))
        return pa.concat_tables(found)

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each radius and core point the point of its block that names its part."""
        for batch in batches:
            parts = []
            for ids, x, near, more in zip(batch.column("ids"), coordinates(batch), numbers(batch, "near", np.int64), batch.column("more"), strict=True):
                total, far = near.copy(), distances(x, x)
                if more.is_valid:
                    total[:, more.values.field("place").to_numpy()] += np.array([more.values.field(c).to_numpy() for c in counts])
                order = np.argsort(ids.values.to_numpy(zero_copy_only=False), kind="stable")
                core = total >= min_points
                parts.append(np.array([linked_parts((far <= r) & c & c[:, None], order) for r, c in zip(radii, core, strict=True)]).tobytes())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("block", "ids", "points")), pa.array(parts, pa.binary())], names=["block", "ids", "points", "parts"])

    def linked(lhs: pa.Table, rhs: pa.Table) -> pa.Table:
        """Links between parts, and for each point and radius at which it is not core the nearest core point and its part."""
        kind = lhs.schema.field("ids").type.value_type
        schema = pa.schema([("number", pa.int32()), ("id", kind), ("other", kind), ("part", kind), ("away", pa.float64())])
        found = [schema.empty_table()]
        if not (lhs.num_rows and rhs.num_rows):
            return found[0]
        (a_blocks, a_points, a_parts, a_names), (b_blocks, b_points, b_parts, b_names) = (
            (rows.column("block").to_pylist(), coordinates(rows), numbers(rows, "parts", np.int32), [ids.values.to_numpy(zero_copy_only=False) for ids in rows.column("ids")])
            for rows in (lhs, rhs))
        low, high = boxes(b_points)
        by_id, links_too = [np.argsort(names, kind="stable") for names in b_names], lhs.column("a")[0].as_py() <= lhs.column("b")[0].as_py()
        for number, radius in enumerate(radii):
            cores = [order[parts[number][order] >= 0] for order, parts in zip(by_id, b_parts, strict=True)]
            nodes, named, links = {}, [], []

            def node(block: int, place: int, names: np.ndarray) -> int:
                if (block, place) not in nodes:
                    nodes[block, place] = len(named)
                    named.append(names[place])
                return nodes[block, place]

            def nodes_of(block: int, part: np.ndarray, names: np.ndarray) -> np.ndarray:
                places, which = np.unique(part, return_inverse=True)
                return np.array([node(block, p, names) for p in places.tolist()], int)[which]

            b_nodes = [nodes_of(b_blocks[b], b_parts[b][number][core], b_names[b]) for b, core in enumerate(cores)]
            a_nodes = [nodes_of(a_blocks[a], parts[number][parts[number] >= 0], a_names[a]) for a, parts in enumerate(a_parts)]
            root = np.arange(len(named))
            for a, x in enumerate(a_points):
                part = a_parts[a][number]
                core, border, mine = x[part >= 0], np.flatnonzero(part < 0), a_nodes[a]
                gap = gaps(core, low, high) if links_too else np.zeros((0, len(low)))
                for b in nearest_first(gap, radius):
                    theirs = b_nodes[b]
                    if a_blocks[a] == b_blocks[b] or not len(theirs):
                        continue
                    for group in np.unique(root[mine]).tolist():
                        apart = np.flatnonzero(root[theirs] != group)
                        own = np.flatnonzero((root[mine] == group) & (gap[:, b] <= radius * SLACK)) if len(apart) else apart
                        if len(own):
                            reached = (distances(core[own], b_points[b][cores[b][apart]]) <= radius).any(axis=0)
                            for other in np.unique(theirs[apart[reached]]).tolist():
                                if root[other] != group:
                                    links.append((named[group], named[other]))
                                    root[root == root[other]] = group
                away, nearest, to = np.full(len(border), np.inf), np.zeros(len(border), a_names[a].dtype), np.zeros(len(border), a_names[a].dtype)
                gap = gaps(x[border], low, high)
                for b in nearest_first(gap, radius):
                    some = np.flatnonzero(gap[:, b] <= np.minimum(radius, away) * SLACK)
                    if len(cores[b]) and len(some):
                        far = distances(x[border[some]], b_points[b][cores[b]])
                        first = far.argmin(axis=1)
                        far, place = far[np.arange(len(some)), first], cores[b][first]
                        nearer = (far <= radius) & (far <= away[some])
                        some, far, place = some[nearer], far[nearer], place[nearer]
                        nearer = (far < away[some]) | (b_names[b][place] < nearest[some])
                        some, far, place = some[nearer], far[nearer], place[nearer]
                        away[some], nearest[some], to[some] = far, b_names[b][place], b_names[b][b_parts[b][number][place]]
                held = np.isfinite(away)
                found.append(pa.table([np.full(held.sum(), number, np.int32), pa.array(a_names[a][border[held]], kind), pa.array(nearest[held], kind), pa.array(to[held], kind), away[held]], schema=schema))
            ids, others = zip(*links, strict=True) if links else ((), ())
            found.append(pa.table([np.full(len(links), number, np.int32), pa.array(ids, kind), pa.array(others, kind), pa.nulls(len(links), kind), pa.nulls(len(links), pa.float64())], schema=schema))
        return pa.concat_tables(found)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each radius and point, with the part of core points."""
        for batch in batches:
            for ids, parts in zip(batch.column("ids"), numbers(batch, "parts", np.int32), strict=True):
                for number, part in enumerate(parts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), number, np.int32)), ids.values, ids.values.take(pa.array(part, mask=part < 0))], names=["number", "id", "part"])

    block = f"block long, ids array<{id_type}>, points binary"
    own = written(blocks.table.mapInArrow(counted, f"{block}, near binary, open boolean"), "own")
    elsewhere = blocks.compare(own.where("open").select("block", "points", "near"), own.select("block", "points"), counted_elsewhere,
                               "block long, place int, " + ", ".join(f"{c} long" for c in counts))
    summed = elsewhere.groupBy("block", "place").agg(*[F.sum(c).alias(c) for c in counts])
    more = summed.groupBy("block").agg(F.collect_list(F.struct("place", *counts)).alias("more"))
    parts = written(own.join(more, "block", "left").mapInArrow(graded, f"{block}, parts binary"), "parts")
    links = written(blocks.compare(parts, parts, linked, f"number int, id {id_type}, other {id_type}, part {id_type}, away double"), "links")

    members = written(parts.mapInArrow(placed, f"number int, id {id_type}, part {id_type}"), "members")
    ends = links.where("away is null").select(F.struct("number", "id").alias("one"), F.struct("number", F.col("other").alias("id")).alias("two"))
    joined = connected_components(ends, "one", "two").select("node.number", F.col("node.id").alias("part"), F.col("component.id").alias("group"))
    grouped = members.where("part is not null").select("number", "part").distinct().join(joined, ["number", "part"], "left").withColumn("group", F.coalesce("group", "part"))
    numbered = prefix_sums(grouped.select("number", "group").distinct().withColumn("one", F.lit(1)), ["number"], ["group"], ["one"])
    clusters = grouped.join(numbered, ["number", "group"]).select("number", "part", F.col("one_below").cast("int").alias("cluster"))
    border = links.where("away is not null").groupBy("number", "id").agg(F.min(F.struct("away", "other", "part"))["part"].alias("border"))
    whole = members.join(border, ["number", "id"], "left").select("number", "id", F.col("part").isNotNull().alias("core"), F.coalesce("part", "border").alias("part"))
    return whole.join(clusters, ["number", "part"], "left").select(
        F.array(*map(F.lit, radii))[F.col("number")].alias("radius"), F.col("id").alias(id_col), F.coalesce("cluster", F.lit(-1)).alias("cluster"), "core")
