"""Segmentation: scaling, principal components, k-means and cluster-quality scores.

Scaling statistics, centres and the 5 x 5 covariance are bounded summaries
that reach the driver; everything per row stays distributed.  The exact
silhouette is quadratic and runs as a blocked pair job; the sampled estimate
scores a bounded seeded sample of rows against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountscope.operators.pairs import segment_distance_sums
from accountscope.operators.ranking import seeded_hash

#: Rows that the first centres of k-means are drawn from, and rows that a task compares with centres at a time.
START_ROWS = 10_000
CHUNK_ROWS = 4096


def standardise(df: DataFrame, columns: Sequence[str], out_names: Sequence[str]) -> tuple[DataFrame, dict]:
    """z = (x - mean) / population std; 0 where the std is 0.  Returns the frame and the fitted stats."""
    stats = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)]).first()
    fitted = {c: (stats[f"m_{i}"], stats[f"s_{i}"]) for i, c in enumerate(columns)}
    exprs = []
    for i, (c, name) in enumerate(zip(columns, out_names)):
        m, s = fitted[c]
        if m is None or not s:
            exprs.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(name))
        else:
            exprs.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(name))
    keep = [c for c in df.columns if c not in columns]
    return df.select(*keep, *exprs), fitted


def covariance_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = df.agg(*[F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        v = row[f"c{i}_{j}"] or 0.0
        cov[i, j] = cov[j, i] = v
    return cov


def principal_components(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns) of the covariance matrix.

    Each vector's sign is fixed so its largest-magnitude loading is positive.
    """
    vals, vecs = np.linalg.eigh(covariance_matrix(df, columns))
    order = np.argsort(vals)[::-1]
    vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def project(df: DataFrame, columns: Sequence[str], vectors: np.ndarray, k: int, prefix: str = "pc") -> DataFrame:
    exprs = []
    for j in range(k):
        e = F.lit(0.0)
        for i, c in enumerate(columns):
            e = e + F.col(c) * F.lit(float(vectors[i, j]))
        exprs.append(e.alias(f"{prefix}{j + 1}"))
    return df.select("*", *exprs)


def centres(df: DataFrame, segment: str, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(segment).agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in columns])


def _distance_to(columns: Sequence[str], prefix: str) -> F.Column:
    return F.sqrt(sum(((F.col(c) - F.col(prefix + c)) ** 2 for c in columns), F.lit(0.0)))


def davies_bouldin(df: DataFrame, segment: str, columns: Sequence[str]) -> float | None:
    cols = list(columns)
    cen = centres(df, segment, cols)
    cen_b = cen.select(segment, *[F.col(c).alias("c_" + c) for c in cols])
    spread = df.join(F.broadcast(cen_b), segment).groupBy(segment).agg(F.avg(_distance_to(cols, "c_")).alias("s"))
    rows = cen.join(spread, segment).collect()
    if len(rows) < 2:
        return None
    pts = np.array([[r[c] for c in cols] for r in rows])
    s = np.array([r["s"] for r in rows])
    worst = []
    for i in range(len(rows)):
        ratios = [(s[i] + s[j]) / np.linalg.norm(pts[i] - pts[j]) for j in range(len(rows)) if j != i]
        worst.append(max(ratios))
    return float(np.mean(worst))


def calinski_harabasz(df: DataFrame, segment: str, columns: Sequence[str]) -> tuple[float | None, float]:
    """(score, inertia W)."""
    cols = list(columns)
    cen = centres(df, segment, cols)
    cen_b = cen.select(segment, *[F.col(c).alias("c_" + c) for c in cols])
    sq = sum(((F.col(c) - F.col("c_" + c)) ** 2 for c in cols), F.lit(0.0))
    w = df.join(F.broadcast(cen_b), segment).agg(F.sum(sq).alias("w"), F.count(F.lit(1)).alias("n")).first()
    overall = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    rows = cen.collect()
    k, n, inertia = len(rows), w["n"], float(w["w"] or 0.0)
    b = sum(r["size"] * sum((r[c] - overall[c]) ** 2 for c in cols) for r in rows)
    if k < 2 or inertia == 0 or n <= k:
        return None, inertia
    return float((b / (k - 1)) / (inertia / (n - k))), inertia


def silhouette_from_sums(sums: DataFrame, id_col: str, segment_of: DataFrame, segment: str) -> DataFrame:
    """Per-row silhouette from distance sums per (row, segment)."""
    joined = sums.join(segment_of.select(id_col, F.col(segment).cast("string").alias("_own")), id_col)
    per = joined.groupBy(id_col).agg(
        F.max(F.when(F.col("segment") == F.col("_own"), F.col("dist_sum"))).alias("_own_sum"),
        F.max(F.when(F.col("segment") == F.col("_own"), F.col("dist_count"))).alias("_own_cnt"),
        F.min(F.when(F.col("segment") != F.col("_own"), F.col("dist_sum") / F.col("dist_count"))).alias("b"))
    a = F.col("_own_sum") / F.col("_own_cnt")
    alone = F.coalesce(F.col("_own_cnt"), F.lit(0)) == 0
    s = F.when(alone | (F.greatest(a, F.col("b")) == 0), F.lit(0.0)).otherwise(
        (F.col("b") - a) / F.greatest(a, F.col("b")))
    return per.select(id_col, F.coalesce(s, F.lit(0.0)).alias("s"))


def silhouette(df: DataFrame, id_col: str, segment: str, columns: Sequence[str], rows: int,
               sample_rows: int | None = None, seed: int = 42) -> tuple[float | None, int, int]:
    """Mean silhouette (plain Euclidean): (value, rows scored, segments).

    With ``sample_rows`` below the row count, a seeded sample is scored
    against every row, an unbiased estimate of the exact mean.
    """
    segments = df.select(segment).distinct().count()
    if segments < 2:
        return None, 0, segments
    targets = None
    scored = rows
    if sample_rows is not None and sample_rows < rows:
        targets = df.orderBy(seeded_hash(id_col, seed), F.col(id_col)).limit(sample_rows)
        scored = sample_rows
    sums = segment_distance_sums(df, id_col, segment, columns, rows, targets, scored)
    per = silhouette_from_sums(sums, id_col, df, segment)
    value = per.agg(F.avg("s")).first()[0]
    return value, scored, segments


def _as_model(centres: np.ndarray, df: DataFrame, features_col: str) -> KMeansModel:
    """A saveable model with exactly these centres: a fit on the centres alone, each its own cluster."""
    rows = df.sparkSession.createDataFrame([(Vectors.dense(c),) for c in centres], [features_col]).coalesce(1)
    return KMeans(k=max(2, len(centres)), initMode="random", maxIter=0, featuresCol=features_col, predictionCol="segment").fit(rows)


def _first_centres(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++: each further centre is drawn by its squared distance from those before."""
    chosen = [sample[rng.integers(len(sample))]]
    far = ((sample - chosen[0]) ** 2).sum(axis=1)
    while len(chosen) < k and far.sum() > 0:
        chosen.append(sample[rng.choice(len(sample), p=far / far.sum())])
        far = np.minimum(far, ((sample - chosen[-1]) ** 2).sum(axis=1))
    return np.array(chosen)


def kmeans_best_of(df: DataFrame, features_col: str, ks: Sequence[int], starts: int, seed: int = 42,
                   max_iter: int = 50, tolerance: float = 1e-4) -> dict[int, KMeansModel]:
    """For each k the best of ``starts`` k-means fits by inertia; the models write to ``segment``.

    All fits move on together, so a round is one pass over the rows whatever the number of
    fits.  A fit ends when no centre moves by more than ``tolerance``.  First centres are drawn from a
    seeded sample of rows, all later work uses every row.  Fewer distinct rows than k give fewer segments.
    """
    points = df.select(vector_to_array(features_col).alias("x"))
    drawn = points.orderBy(F.xxhash64(F.lit(seed), "x")).limit(START_ROWS).collect()
    if not drawn:
        raise ValueError("k-means needs at least one row")
    sample = np.array([r.x for r in drawn])
    fits = [(k, _first_centres(sample, k, np.random.default_rng([seed, k, start]))) for k in ks for start in range(starts)]
    centres, inertia = [c for _, c in fits], np.full(len(fits), np.inf)
    active = list(range(len(fits)))
    for step in range(max_iter + 1):
        sums = _assigned_sums(points, [centres[i] for i in active])
        moving = []
        for i, (cost, count, total) in zip(active, sums, strict=True):
            inertia[i] = cost
            moved = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres[i])
            if step < max_iter and ((moved - centres[i]) ** 2).sum(axis=1).max() > tolerance ** 2:
                centres[i] = moved
                moving.append(i)
        active = moving
        if not active:
            break
    best = {k: min((i for i, (of, _) in enumerate(fits) if of == k), key=lambda i: (inertia[i], i)) for k in ks}
    return {k: _as_model(centres[i], df, features_col) for k, i in best.items()}


def _assigned_sums(points: DataFrame, centres: list[np.ndarray]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """(inertia, rows per centre, their sum per centre) of each set of centres, from one pass over the rows."""
    dimensions = centres[0].shape[1]
    ends = np.cumsum([len(c) for c in centres])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((ends[-1], dimensions + 2))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, dimensions)
            for i in range(0, len(rows), CHUNK_ROWS):
                x = rows[i:i + CHUNK_ROWS]
                squares = (x * x).sum(axis=1)
                for c, end in zip(centres, ends, strict=True):
                    gain = (c * c).sum(axis=1) - 2.0 * (x @ c.T)
                    nearest = gain.argmin(axis=1)
                    weights = [*x.T, np.ones(len(x)), np.maximum(squares + gain[np.arange(len(x)), nearest], 0.0)]
                    for column, w in enumerate(weights):
                        totals[end - len(c):end, column] += np.bincount(nearest, w, len(c))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ends[-1])), *map(pa.array, totals.T)], names=["centre", *names])

    names = [f"t{i}" for i in range(dimensions + 2)]
    found = points.mapInArrow(partial, "centre long, " + ", ".join(f"{n} double" for n in names))
    rows = found.groupBy("centre").agg(*[F.sum(n).alias(n) for n in names]).orderBy("centre").toArrow()
    table = np.stack([rows.column(n).to_numpy() for n in names], axis=1)
    return [(part[:, -1].sum(), part[:, -2], part[:, :-2]) for part in np.split(table, ends[:-1])]


def explained_ratios(vals: np.ndarray) -> list[float]:
    total = float(vals.sum())
    return [float(v / total) if total > 0 else 0.0 for v in vals]


def components_to_keep(ratios: Sequence[float], threshold: float = 0.90) -> int:
    cum = 0.0
    for i, r in enumerate(ratios):
        cum += r
        if cum > threshold:
            return i + 1
    return len(ratios)


def ward_groups(centres: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Group number of each centre after Ward merges: the pair whose union adds least inertia joins first."""
    centres, sizes = centres.astype(float), sizes.astype(float)
    group = np.arange(len(sizes))
    alive = list(range(len(sizes)))
    while len(alive) > k:
        c, n = centres[alive], sizes[alive]
        added = n[:, None] * n / (n[:, None] + n) * ((c[:, None] - c) ** 2).sum(-1)
        np.fill_diagonal(added, np.inf)
        a, b = (alive[i] for i in np.unravel_index(added.argmin(), added.shape))
        centres[a] = (sizes[a] * centres[a] + sizes[b] * centres[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        group[group == b] = a
        alive.remove(b)
    return np.searchsorted(np.sort(alive), group)
