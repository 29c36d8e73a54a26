"""Ranks, splits and folds stay exact on many rows that carry further columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from accountscope.operators.evaluation import roc_auc
from accountscope.operators.joins import GrainCheckError, grain_checked_join, require_unique
from accountscope.operators.ranking import average_rank_fractions
from accountscope.operators.sampling import assign_folds, split
from accountscope.operators.segmentation import silhouette_from_sums

ROWS = 120_000


@pytest.fixture(scope="module")
def people(spark):
    label = (F.pmod(F.xxhash64("id"), F.lit(10)) == 0).cast("int")
    return spark.range(ROWS).select("id", label.alias("label"), F.rand(1).alias("a"), F.rand(2).alias("b"))


def test_split_sizes_are_exact_whatever_columns_ride_along(people):
    wide, narrow = split(people, "id", "label"), split(people.select("id", "label", "a"), "id", "label")
    test = wide.where("split = 'test'")
    assert test.count() == ROWS // 5 and wide.select("id").distinct().count() == ROWS
    assert test.join(narrow.where("split = 'test'"), "id").count() == ROWS // 5
    sizes = [r["count"] for r in assign_folds(people, "id", "label").where("label = 0").groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_auc_equals_numpy(spark, people):
    scored = people.select("id", "label", (F.col("a") + F.col("label") * 0.2).alias("score")).toPandas()
    order = np.argsort(scored.score.to_numpy())
    ranks = np.empty(ROWS)
    ranks[order] = np.arange(1, ROWS + 1)
    hit = scored.label.to_numpy() == 1
    want = (ranks[hit].sum() - hit.sum() * (hit.sum() + 1) / 2) / (hit.sum() * (~hit).sum())
    row = roc_auc(spark.createDataFrame(scored)).first().asDict()
    assert any(isinstance(v, float) and abs(v - want) < 1e-9 for v in row.values())


def test_rank_fractions_of_several_columns(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, None), (3, 7.0, 0.0)], "k long, x double, y double")
    found = {r.k: (r.rx, r.ry) for r in average_rank_fractions(df, "k", {"x": "rx", "y": "ry"}).collect()}
    assert found == {1: (0.5, 1.0), 2: (0.5, None), 3: (1.0, 0.5)}


def test_grain_checks(spark):
    left = spark.createDataFrame([(1,), (2,)], "k long")
    right = spark.createDataFrame([(1, "a"), (3, "b"), (3, "c")], "k long, v string")
    assert grain_checked_join(left, right, "k").count() == 2
    with pytest.raises(GrainCheckError):
        grain_checked_join(left.union(spark.createDataFrame([(3,)], "k long")), right, "k")
    with pytest.raises(GrainCheckError):
        require_unique(right, "k")


def test_silhouette_of_coinciding_rows_is_zero(spark):
    sums = spark.createDataFrame([(1, "a", 0.0, 2), (1, "b", 0.0, 2)], "id long, segment string, dist_sum double, dist_count long")
    own = spark.createDataFrame([(1, "a")], "id long, seg string")
    assert silhouette_from_sums(sums, "id", own, "seg").first().s == 0.0
