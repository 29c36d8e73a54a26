"""Mixtures of normal distributions and the soft segments built on them."""

import numpy as np
import pytest

from accountscope.operators import mixture
from accountscope.plans import segments

CENTRES = [(0, 0), (8, 0), (0, 9)]


def plain_step(points, shares):
    """Memberships after one more estimate, from textbook formulas."""
    densities = []
    for share in shares.T:
        size = share.sum()
        centre = share @ points / size
        covariance = (share[:, None] * (points - centre)).T @ (points - centre) / size
        gap = points - centre
        power = -np.einsum("nd,de,ne->n", gap, np.linalg.inv(covariance), gap) / 2
        densities.append(size / len(points) * np.exp(power) / np.sqrt(np.linalg.det(2 * np.pi * covariance)))
    return np.array(densities).T / np.sum(densities, axis=0)[:, None]


@pytest.fixture(scope="module")
def clouds(spark):
    rng = np.random.default_rng(4)
    points = np.vstack([rng.multivariate_normal(c, [[1, 0.6], [0.6, 1]], 100 * (i + 2)) for i, c in enumerate(CENTRES)])
    return points, spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, x double, y double").repartition(4)


@pytest.mark.parametrize("sample", [150, 10_000])
def test_mixture_finds_three_clouds(clouds, monkeypatch, sample):
    monkeypatch.setattr(mixture, "SAMPLE_ROWS", sample)
    points, rows = clouds
    found = mixture.fit_mixture(rows, "id", ["x", "y"], range(2, 6))
    assert np.allclose(found.centres, CENTRES[::-1], atol=0.3) and np.allclose(found.weights, [4 / 9, 3 / 9, 2 / 9], atol=0.02)
    shares, _ = found.memberships(points)
    assert np.abs(plain_step(points, shares) - shares).max() <= 0.02


def test_mixture_of_few_and_repeated_points(spark):
    for values in ([1.0], [1.0, 1.0, 1.0], [0.0] * 30 + [5.0] * 30):
        rows = spark.createDataFrame([(i, v, 2.0) for i, v in enumerate(values)], "id long, x double, y double")
        shares, _ = mixture.fit_mixture(rows, "id", ["x", "y"], [2, 3]).memberships(np.array([[v, 2.0] for v in values]))
        assert np.allclose(shares.sum(axis=1), 1)


def test_soft_segments_stand_still_and_are_saved(spark, sf001, tmp_path):
    rows = segments.segment_rows(spark, sf001).persist()
    model = segments.fit_soft_segments(rows)
    model.save(spark, f"{tmp_path}/model")
    found = segments.SoftSegmentation.load(spark, f"{tmp_path}/model").score(rows).toPandas().set_index("Customer_ID")
    shares = np.array(found.memberships.to_list())
    assert len(found) == rows.count() >= 400 and np.allclose(shares.sum(axis=1), 1)
    assert (found.segment == shares.argmax(axis=1)).all() and (found.confidence == shares.max(axis=1)).all()
    inputs = rows.toPandas().set_index("Customer_ID").loc[found.index, segments.SEGMENT_FEATURES].to_numpy()
    scaled = (inputs - inputs.mean(axis=0)) / inputs.std(axis=0)
    values, vectors = np.linalg.eigh(np.cov(scaled.T))
    keep = int(np.searchsorted(np.cumsum(values[::-1]) / values.sum(), 0.9, side="right")) + 1
    points = scaled @ vectors[:, ::-1][:, :keep]
    assert np.abs(plain_step(points, shares) - shares).max() <= 0.02
    rows.unpersist()
