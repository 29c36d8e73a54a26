"""Text quality from how well a text compresses beside known good and bad texts.

Two zstandard dictionaries are built, one from good and one from bad labelled texts.
A text like the good ones gets smaller with the first.  The difference of the two
compressed sizes, divided by their sum, is the main feature.  The size left of the
text and its length go along, since repeated text shrinks under any dictionary and short texts say
little.  A logistic curve over these three and their products turns them into a
score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class that build the dictionaries, and as many more that fit the curve.
SAMPLE_PER_CLASS = 1_000
#: Longer texts are scored whole but left out of the sample, which the driver holds.
SAMPLE_TEXT_BYTES = 50_000
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and calibration of a fitted classifier."""

    good: bytes
    bad: bytes
    centre: tuple[float, ...]
    spread: tuple[float, ...]
    weights: tuple[float, ...]

    def scorer(self) -> Callable[[Column], Column]:
        """Text -> score; higher means that a good label is likelier.  Null counts as empty."""
        model = self

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            measure = size_measure(model.good, model.bad)
            for batch in batches:
                sizes = np.array([measure(value.as_py()) for value in batch]).reshape(-1, 3)
                yield pa.array(model.calibrate(sizes))

        return score

    def calibrate(self, sizes: np.ndarray) -> np.ndarray:
        scaled = (sizes - self.centre) / self.spread
        return _logistic(_with_products(scaled) @ np.array(self.weights))


def size_measure(good: bytes, bad: bytes) -> Callable[[str | None], tuple[float, float, float]]:
    """Text -> (normalised size difference, share of the size left, log length)."""
    small_good, small_bad = (
        zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False)
        for d in (good, bad)
    )

    def measure(text: str | None) -> tuple[float, float, float]:
        content = (text or "").encode()
        a, b = len(small_good.compress(content)), len(small_bad.compress(content))
        return (b - a) / (a + b), (a + b) / 2 / (len(content) + 16), float(np.log(len(content) + 16))

    return measure


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_class: int = SAMPLE_PER_CLASS
) -> QualityModel:
    """Fits on a bounded sample: the ``2 * per_class`` labelled ids of each class with the lowest hashes.

    Both classes must have labels.  Labels of unknown documents and null labels are ignored.
    """
    ids = labels.select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).where("_id is not null")
    chosen = None
    for label in (0, 1):
        part = ids.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(2 * per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    sample = (
        documents.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
        .where(F.octet_length("_text") <= SAMPLE_TEXT_BYTES)
        .join(F.broadcast(chosen), "_id")
        .select("_label", "_text", F.xxhash64("_id", "_text").alias("_rank"))
    )
    rows = sorted((r._rank, r._label, r._text) for r in sample.collect())
    texts = {label: [t for _, kind, t in rows if kind == label] for label in (0, 1)}
    if not all(texts.values()):
        raise ValueError("quality labels must name at least one good and one bad text")
    halves = {label: max(1, len(found) // 2) for label, found in texts.items()}
    good, bad = (_dictionary(texts[label][: halves[label]]) for label in (1, 0))
    held = [(t, label) for label in (0, 1) for t in texts[label][halves[label]:] or texts[label]]
    measure = size_measure(good, bad)
    return _calibrated(good, bad, np.array([measure(t) for t, _ in held]), np.array([label for _, label in held]), _shares(ids))


def _shares(ids: DataFrame) -> np.ndarray:
    """How often each class occurs among all labels."""
    counts = {r._label: r["count"] for r in ids.groupBy("_label").count().collect()}
    return np.array([counts.get(0, 0), counts.get(1, 0)], float)


def _dictionary(texts: list[str]) -> bytes:
    samples = [t.encode() for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples: their text itself serves as the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:] or b" " * 8


def _with_products(x: np.ndarray) -> np.ndarray:
    pairs = [x[:, i] * x[:, j] for i in range(x.shape[1]) for j in range(i, x.shape[1])]
    return np.column_stack([x, *pairs, np.ones(len(x))])


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _calibrated(good: bytes, bad: bytes, sizes: np.ndarray, labels: np.ndarray, shares: np.ndarray) -> QualityModel:
    """Logistic regression by Newton steps, each row weighted so that classes count as often as they occur."""
    centre, spread = sizes.mean(0), sizes.std(0) + 1e-9
    x = _with_products((sizes - centre) / spread)
    counts = np.array([(labels == 0).sum(), (labels == 1).sum()])
    weight = (shares / shares.sum() / counts * len(labels))[labels]
    ridge = np.full(x.shape[1], 0.01)

    def loss(w: np.ndarray) -> float:
        return float(weight @ np.logaddexp(0, np.where(labels == 1, -1, 1) * (x @ w)) + ridge @ w**2 / 2)

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ w)
        gradient = x.T @ (weight * (p - labels)) + ridge * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-6:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return QualityModel(good, bad, tuple(centre), tuple(spread), tuple(w))
