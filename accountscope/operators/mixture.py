"""Mixtures of normal distributions with full covariances, fitted by expectation-maximisation.

A bounded sample gives the start: mixtures of each size are fitted to it from several
first guesses, one Spark task each.  All rows then refine the mixtures of every size in the
same passes, and the one with the lowest Bayesian information criterion is refined until
its memberships stand still.  A table no larger than the sample bound is its own sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountscope.operators.ranking import seeded_hash

#: Rows that the first fits see.
SAMPLE_ROWS = 10_000
#: Tasks for each number of components, the first guesses that each tries, and the steps after which it keeps the best.
STARTS = 4
GUESSES = 6
FIRST_STEPS = 40
LOCAL_STEPS = 3000
SHARED_STEPS = 100
#: Fits end once a step changes no membership by more than this, and the refinement of several sizes once no mean log-likelihood grows by more.
STILL = 0.002
#: Variance that a component keeps in each direction, so that repeated points cannot make it infinitely narrow.
LEAST_VARIANCE = 1e-6


@dataclass(frozen=True)
class Mixture:
    """Weights (k), centres (k, d) and covariances (k, d, d)."""

    weights: np.ndarray
    centres: np.ndarray
    covariances: np.ndarray

    def log_densities(self, points: np.ndarray) -> np.ndarray:
        """Log of weight times density of each point under each component."""
        values, vectors = np.linalg.eigh(self.covariances)
        values = np.maximum(values, LEAST_VARIANCE)
        spread = np.einsum("nkd,kde->nke", points[:, None] - self.centres, vectors)
        constant = np.log(values).sum(axis=1) + points.shape[1] * np.log(2 * np.pi)
        with np.errstate(divide="ignore"):
            return np.log(self.weights) - (np.square(spread) / values[:, None].transpose(1, 0, 2)).sum(axis=2) / 2 - constant / 2

    def memberships(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(each point's probability of belonging to each component, its log-likelihood)."""
        logs = self.log_densities(points)
        top = logs.max(axis=1, keepdims=True)
        shares = np.exp(logs - top)
        total = shares.sum(axis=1, keepdims=True)
        return shares / total, (np.log(total) + top)[:, 0]

    def criterion(self, log_likelihood: float, rows: int) -> float:
        """Bayesian information criterion: lower is better."""
        k, d = self.centres.shape
        return (k * (d + 1) * (d + 2) // 2 - 1) * np.log(rows) - 2 * log_likelihood


def moments(points: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """(k, 1 + d + d * d): sums of memberships, of points and of their products, weighted by membership."""
    products = (points[:, :, None] * points[:, None]).reshape(len(points), -1)
    return shares.T @ np.hstack([np.ones((len(points), 1)), points, products])


def estimated(sums: np.ndarray, dimensions: int) -> Mixture:
    """The most likely mixture for given ``moments``."""
    size = np.maximum(sums[:, 0], 1e-12)
    centres = sums[:, 1:dimensions + 1] / size[:, None]
    products = (sums[:, dimensions + 1:] / size[:, None]).reshape(-1, dimensions, dimensions)
    return Mixture(size / size.sum(), centres, products - centres[:, :, None] * centres[:, None])


def _guess(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """First memberships: mostly those of the nearest of k points that lie apart."""
    centres = points[rng.integers(len(points), size=1)]
    while len(centres) < k:  # far points are likelier to become centres
        away = np.square(points[:, None] - centres).sum(axis=2).min(axis=1)
        chance = away / away.sum() if away.sum() > 0 else None
        centres = np.vstack([centres, points[rng.choice(len(points), p=chance)]])
    nearest = np.square(points[:, None] - centres).sum(axis=2).argmin(axis=1)
    return (np.eye(k)[nearest] + 0.01) / (1 + 0.01 * k)


def _improved(points: np.ndarray, shares: np.ndarray, steps: int) -> tuple[bool, float, Mixture, np.ndarray]:
    """(no component rests on a handful of points, log-likelihood, mixture, memberships) after at most ``steps`` steps."""
    for _ in range(steps):
        mixture = estimated(moments(points, shares), points.shape[1])
        before, (shares, logs) = shares, mixture.memberships(points)
        if np.abs(shares - before).max() <= STILL:
            break
    return bool(mixture.weights.min() * len(points) > 2 * points.shape[1]), float(logs.sum()), mixture, shares


def fit_local(points: np.ndarray, k: int, seed: int) -> tuple[bool, float, Mixture]:
    """The best of ``GUESSES`` mixtures after a few steps, fitted to the end."""
    rng = np.random.default_rng(seed)
    tried = [_improved(points, _guess(points, k, rng), FIRST_STEPS) for _ in range(GUESSES)]
    best = max(tried, key=lambda t: t[:2])
    return _improved(points, best[3], LOCAL_STEPS)[:3]


def _first_fits(rows: DataFrame, key: str, columns: Sequence[str], sizes: Sequence[int], seed: int) -> list[Mixture]:
    """The likeliest mixture of each size for the sample."""
    chosen = rows.orderBy(seeded_hash(key, seed), key).limit(SAMPLE_ROWS).select(*columns).collect()
    points, dimensions = np.array(chosen, float), len(columns)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.to_pylist():
                sound, likelihood, mixture = fit_local(points, task["k"], task["start"])
                packed = np.concatenate([mixture.weights, mixture.centres.ravel(), mixture.covariances.ravel()])
                yield pa.RecordBatch.from_pylist([{"k": task["k"], "sound": sound, "likelihood": likelihood, "packed": packed.tolist()}])

    spark = rows.sparkSession
    tasks = spark.createDataFrame([(k, seed + s) for k in sizes for s in range(STARTS)], "k long, start long").repartition(len(sizes) * STARTS)
    best = tasks.mapInArrow(fit, "k long, sound boolean, likelihood double, packed array<double>").groupBy("k").agg(
        F.max(F.struct("sound", "likelihood", "packed"))["packed"].alias("packed")).orderBy("k").collect()
    return [Mixture(*(part.reshape(shape) for part, shape in zip(
        np.split(np.array(r.packed), [r.k, r.k * (1 + dimensions)]), [(r.k,), (r.k, dimensions), (r.k, dimensions, dimensions)], strict=True)))
        for r in best]


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([column.to_numpy() for column in batch.columns], axis=1)


def refined(rows: DataFrame, columns: Sequence[str], mixtures: Sequence[Mixture]) -> tuple[list[Mixture], list[float]]:
    """Each mixture re-estimated from the memberships of all rows, and the log-likelihood it had before."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points, values = _points(batch), []
                for mixture in mixtures:
                    shares, logs = mixture.memberships(points)
                    values += [logs.sum(), *moments(points, shares).ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values, pa.float64())], names=["place", "value"])

    found = rows.select(*columns).mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value")).orderBy("place").collect()
    totals, d, new, likelihoods = np.array([value for _, value in found]), len(columns), [], []
    for mixture in mixtures:
        size = len(mixture.weights) * (1 + d + d * d)
        likelihoods.append(float(totals[0]))
        new.append(estimated(totals[1:1 + size].reshape(len(mixture.weights), -1), d))
        totals = totals[1 + size:]
    return new, likelihoods


def largest_change(rows: DataFrame, columns: Sequence[str], a: Mixture, b: Mixture) -> float:
    """The most that a membership differs between two mixtures, over all rows."""

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _points(batch)
                yield pa.RecordBatch.from_pydict({"change": [float(np.abs(a.memberships(points)[0] - b.memberships(points)[0]).max())]})

    return rows.select(*columns).mapInArrow(change, "change double").agg(F.max("change")).first()[0] or 0.0


def fit_mixture(rows: DataFrame, key: str, columns: Sequence[str], sizes: Sequence[int], seed: int = 42) -> Mixture:
    """The mixture with the lowest information criterion among ``sizes`` components, largest component first.

    ``rows`` must not be empty and have no null in ``columns``.
    """
    count = rows.count()
    mixtures, before = _first_fits(rows, key, columns, sizes, seed), None
    for _ in range(SHARED_STEPS):
        after, likelihoods = refined(rows, columns, mixtures)
        if count <= SAMPLE_ROWS or (before and max(np.subtract(likelihoods, before)) <= STILL * count / SAMPLE_ROWS):
            break
        mixtures, before = after, likelihoods
    scores = [mixture.criterion(likelihood, count) for mixture, likelihood in zip(mixtures, likelihoods, strict=True)]
    chosen = mixtures[int(np.argmin(scores))]
    for _ in range(LOCAL_STEPS):
        (step,), _ = refined(rows, columns, [chosen])
        if largest_change(rows, columns, chosen, step) <= 2 * STILL:
            break
        chosen = step
    order = np.argsort(-chosen.weights, kind="stable")
    return Mixture(chosen.weights[order], chosen.centres[order], chosen.covariances[order])
