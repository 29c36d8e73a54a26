"""Nearest neighbours and density clusters against all pairs."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from accountscope.operators import blocks, density


def made_up_points(n, seed):
    """Few distinct values, so distances tie and points repeat."""
    rng = random.Random(seed)
    return [(i, rng.choice([0, 0, 0, 20]) + rng.randint(0, 9) / 2, rng.randint(0, 12) / 2, rng.randint(0, 2) / 2) for i in range(n)]


def plain_dbscan(rows, radius, min_points):
    near = {a[0]: [(math.dist(a[1:], b[1:]), b[0]) for b in rows if math.dist(a[1:], b[1:]) <= radius] for a in rows}
    core = {i for i in near if len(near[i]) >= min_points}
    group = {}
    for i in sorted(core):
        if i not in group:
            number, waiting = len(set(group.values())), [i]
            while waiting:
                j = waiting.pop()
                if j not in group:
                    group[j] = number
                    waiting += [k for _, k in near[j] if k in core]
    return {i: (group[min((d, j) for d, j in near[i] if j in core)[1]] if any(j in core for _, j in near[i]) else -1, i in core) for i in near}


@pytest.mark.parametrize("block_points", [7, 1000])
def test_neighbours_equal_all_pairs(spark, monkeypatch, block_points):
    monkeypatch.setattr(blocks, "BLOCK_POINTS", block_points)
    rows = made_up_points(120, 1)
    found = blocks.k_nearest(spark.createDataFrame(rows, "id long, x double, y double, z double"), "id", ["x", "y", "z"], 4).collect()
    expected = {a[0]: sorted((math.dist(a[1:], b[1:]), b[0]) for b in rows if b[0] != a[0])[:4] for a in rows}
    assert sorted((r.id, r["rank"], r.distance, r.neighbour_id) for r in found) == [(i, n + 1, *e) for i in expected for n, e in enumerate(expected[i])]


@pytest.mark.parametrize("block_points", [15, 1000])
def test_density_clusters_equal_plain_dbscan(spark, monkeypatch, block_points):
    monkeypatch.setattr(blocks, "BLOCK_POINTS", block_points)
    rows, radii = made_up_points(110, 2), [0.5, 1.0, 3.0]
    table = spark.createDataFrame(rows, "customer long, x double, group double, id double")  # the last two clash with names used inside
    found = {(r.radius, r.customer): (r.cluster, r.core) for r in density.density_clusters(table, "customer", ["x", "group", "id"], radii, 4).collect()}
    assert found == {(r, i): v for r in radii for i, v in plain_dbscan(rows, r, 4).items()}
    assert density.density_clusters(table.where("false"), "customer", ["x"], [1.0], 4).count() == 0


def test_nearest_pairs_are_exact_far_from_the_origin():
    rng = np.random.default_rng(2)
    a = np.round(rng.normal(size=(40, 6)), 1) + 1e7
    b = np.concatenate([a[:20], np.round(rng.normal(size=(60, 6)), 1) + 1e7])
    names = rng.permutation(len(b))
    left_out = np.arange(len(a))[:, None] == np.arange(len(b))
    owner, other, far = blocks.nearest_pairs(a, b, left_out, names, 3)
    every = blocks.distances(a, b)
    every[left_out] = np.inf
    expected = np.lexsort((np.broadcast_to(names, every.shape), every), axis=1)[:, :3]
    assert np.array_equal(other.reshape(-1, 3), expected)
    assert np.array_equal(far, np.take_along_axis(every, expected, 1).ravel()) and np.array_equal(owner, np.repeat(np.arange(40), 3))


def test_neighbours_are_found_across_groups_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_POINTS", 20)
    monkeypatch.setattr(blocks, "GROUP_BYTES", 500)
    at = np.random.default_rng(5).integers(0, 12, (300, 2)).astype(float)
    found = blocks.k_nearest(spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(at)], "id long, x double, y double"), "id", ["x", "y"], 3)
    got = {(r["id"], r["rank"]): (r["neighbour_id"], r["distance"]) for r in found.collect()}
    far = np.sqrt(((at[:, None] - at) ** 2).sum(axis=2))
    want = {}
    for i, row in enumerate(far):
        nearest = sorted((d, j) for j, d in enumerate(row.tolist()) if j != i)[:3]
        want |= {(i, n + 1): (j, d) for n, (d, j) in enumerate(nearest)}
    assert got == want


def test_a_block_moves_once_for_each_group(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_POINTS", 10)
    packed = blocks.pack_blocks(spark.createDataFrame(made_up_points(400, 3), "id long, x double, y double, z double"), "id", ["x", "y", "z"])
    table = packed.table.select("block", "points")
    met = packed.compare(table, table, lambda a, b: pa.table({"a": [a.num_rows], "b": [b.num_rows]}), "a long, b long").collect()
    count = table.count()
    assert count > blocks.SPREAD_GROUPS and sum(r.a for r in met) == sum(r.b for r in met) == count * blocks.SPREAD_GROUPS
    assert sum(r.a * r.b for r in met) == count * count


def test_clusters_reach_across_groups_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_POINTS", 12)
    rows = [(f"c{i:03}", float(i % 90) / 2 + (40 if i % 90 > 60 else 0), float(i // 90)) for i in range(260)]
    found = density.density_clusters(spark.createDataFrame(rows, "id string, x double, y double"), "id", ["x", "y"], [0.5, 1.2], 4).collect()
    assert {(r.radius, r.id): (r.cluster, r.core) for r in found} == {(r, i): v for r in (0.5, 1.2) for i, v in plain_dbscan(rows, r, 4).items()}
