"""Clusters of whole-number vectors against plain k-means."""

import hashlib
import math
import random

import pytest

from accountscope.llm.centroid_clusters import cluster_vectors
from accountscope.llm.jobs import cluster_embeddings

SCHEMA = "vec_id long, embedding array<float>, id string, places string"  # the last two clash with names used inside


def plain_clusters(rows, clusters, rounds):
    """[(id, cluster, squared distance)] and the centroids, one vector at a time."""
    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    centres = [v for _, _, v in sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), i, v) for i, v in vectors)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        members = {}
        for _, v in vectors:
            members.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(column) // len(members[n]) for column in zip(*members[n], strict=True)] if n in members else c for n, c in enumerate(centres)]
    return sorted((i, *nearest(v)[::-1]) for i, v in vectors), centres


def made_up_vectors(size, n):
    rng = random.Random(5)
    usable = [(i, [rng.choice([-1, 0, 0.25, 1]) + rng.gauss(0, 0.1) for _ in range(size)]) for i in range(n)]
    usable = [(i, [float(f"{x:.2f}") for x in v]) for i, v in usable] + [(n + i, usable[0][1]) for i in range(20)] + [(n + 30, [3e4] * size)]
    unusable = [None, [], [0.5] * (size - 1), [0.5] * (size + 1), [None] + [0.5] * (size - 1), [float("nan")] * size, [float("-inf")] + [0.0] * (size - 1)]
    return usable, [(1000 + i, v) for i, v in enumerate(unusable)]


def test_clusters_equal_plain_kmeans(spark):
    usable, unusable = made_up_vectors(8, 150)
    table = spark.createDataFrame([(*row, "x", "y") for row in usable + unusable], SCHEMA.replace("float", "double")).repartition(5)
    found = cluster_vectors(table, "vec_id", "embedding", 8, clusters=6)
    assigned, centres = plain_clusters(usable, 6, 3)
    assert found.centroids == centres
    assert sorted(map(tuple, found.assigned.collect())) == assigned


def test_few_large_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (None, [1.0, 2.0], "", "")], SCHEMA)
    assert sorted((r.id or 0, r.distance) for r in cluster_vectors(few, "vec_id", "embedding", 2).assigned.collect()) == [(0, 0), (1, 0)]
    assert cluster_vectors(few.where("false"), "vec_id", "embedding", 2).assigned.count() == 0
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0], "", "")], SCHEMA), "vec_id", "embedding", 2)


def test_embeddings_job(spark, tmp_path):
    usable, unusable = made_up_vectors(64, 60)
    usable = [(i, [round(x * 16) / 16 for x in v]) for i, v in usable]  # whole in single precision
    table = spark.createDataFrame([(*row, "x", "y") for row in usable + unusable], SCHEMA)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    assigned, centres = plain_clusters(usable, 16, 3)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    total = {c: sum(d for _, k, d in assigned if k == c) for _, c, _ in assigned}
    expected = [(i, c, d, total[c], sum(total.values()), digest[c]) for i, c, d in assigned]
    assert sorted(map(tuple, cluster_embeddings(spark, str(tmp_path)).collect())) == expected
