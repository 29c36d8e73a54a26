"""Exact, repeatable splits, folds and SMOTE oversampling.

Membership comes from a seeded hash of the key, so it does not depend on how
the data is partitioned; sizes are exact because rows are ranked by that hash
within their class with the distributed ranking helper (no row is ever
gathered into one task).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountscope.operators.blocks import k_nearest
from accountscope.operators.ranking import prefix_sums


def _hash(key: str, seed: int, salt: int = 0):
    return F.xxhash64(F.lit(seed), F.lit(salt), F.col(key))


def rank_within(df: DataFrame, key: str, strata: str | None, seed: int, out: str = "_rank") -> DataFrame:
    """0-based rank of each row within its stratum in seeded-hash order."""
    tmp = df.select("*", _hash(key, seed).alias("_h"), F.lit(1).alias("_one"))
    parts = [strata] if strata else []
    ranked = prefix_sums(tmp, parts, ["_h", key], ["_one"])
    return ranked.withColumnRenamed("_one_below", out).drop("_h", "_one")


def test_quotas(class_counts: dict, fraction: float) -> dict:
    """Per-class test sizes: sum is ceil(fraction * n), each within one of fraction * n_c."""
    n = sum(class_counts.values())
    total = math.ceil(fraction * n - 1e-9)
    base = {c: math.floor(fraction * k) for c, k in class_counts.items()}
    rest = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-(fraction * class_counts[c] - base[c]), str(c)))
    for c in order[:max(0, rest)]:
        base[c] += 1
    return base


def split(df: DataFrame, key: str, strata: str | None, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` = 'test' for the first ``quota`` rows of each stratum in hash order."""
    if strata:
        counts = {r[strata]: r["count"] for r in df.groupBy(strata).count().collect()}
    else:
        counts = {None: df.count()}
    quotas = test_quotas(counts, fraction)
    ranked = rank_within(df, key, strata, seed)
    if strata:
        quota = F.create_map(*[x for c, q in quotas.items() if c is not None for x in (F.lit(c), F.lit(q))])
        limit = F.coalesce(F.element_at(quota, F.col(strata)), F.lit(0)) if quotas else F.lit(0)
    else:
        limit = F.lit(quotas[None])
    return ranked.withColumn("split", F.when(F.col("_rank") < limit, "test").otherwise("train")).drop("_rank")


def assign_folds(df: DataFrame, key: str, strata: str | None, folds: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..folds-1; per stratum the fold sizes differ by at most one."""
    ranked = rank_within(df, key, strata, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(folds)).cast("int")).drop("_rank")


class TooFewMinorityRows(ValueError):
    pass


def _unit(seed: int, *cols) -> F.Column:
    """Repeatable uniform value in [0, 1) from a hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def smote(
    df: DataFrame, key: str, label: str, features: list[str], minority: int | None = 1, k: int = 5, seed: int = 42,
) -> DataFrame:
    """Adds synthetic minority rows until both classes have equal counts.

    ``minority`` names the class to add to; None takes the smaller one.  Fewer than two
    rows of that class raise an error, as there is nothing to interpolate between.

    Each synthetic row is x + u (y - x) for a real minority row x, one of its
    k nearest minority rows y (Euclidean, unscaled) and one u in [0, 1] for
    all features.  The deficit is spread evenly: every minority row makes
    floor(d / m) or ceil(d / m) rows.  Output: the input rows with
    ``synthetic`` false plus the new rows (key NULL, ``synthetic`` true).
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    if minority is None:
        minority = min((0, 1), key=lambda c: counts.get(c, 0))
    m = counts.get(minority, 0)
    if m < 2:
        raise TooFewMinorityRows(f"SMOTE needs at least two minority rows, found {m}")
    majority = max((v for c, v in counts.items() if c != minority), default=0)
    real = df.select(key, F.col(label), *[F.col(c).cast("double").alias(c) for c in features]).withColumn(
        "synthetic", F.lit(False))
    deficit = majority - m
    if deficit <= 0:
        return real
    minority_rows = real.where(F.col(label) == minority).drop("synthetic")
    nn = k_nearest(minority_rows, key, features, k)
    neigh = nn.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("rank", "neighbour_id"))).alias("nb"))
    q, rem = divmod(deficit, m)
    ranked = rank_within(minority_rows.select(key), key, None, seed, "_r")
    per_row = ranked.withColumn("_make", F.lit(q) + F.when(F.col("_r") < rem, 1).otherwise(0)).where(F.col("_make") > 0)
    jobs = per_row.join(neigh, key).select(
        F.col(key).alias("_x"), F.explode(F.sequence(F.lit(1), F.col("_make"))).alias("_j"), "nb")
    pick = F.floor(_unit(seed + 1, F.col("_x"), F.col("_j")) * F.size("nb")).cast("int")
    jobs = jobs.select("_x", "_j", F.element_at("nb", pick + 1)["neighbour_id"].alias("_y"),
                       _unit(seed + 2, F.col("_x"), F.col("_j")).alias("_u"))
    # One array per row instead of many columns keeps the joins and their generated code small.
    values = F.array(*[F.col(c).cast("double") for c in features])
    starts, ends = (minority_rows.select(F.col(key).alias(name), values.alias(f"{name}_values")) for name in ("_x", "_y"))
    between = F.zip_with("_x_values", "_y_values", lambda x, y: x + F.col("_u") * (y - x))
    made = jobs.join(starts, "_x").join(ends, "_y").select(between.alias("_values")).select(
        F.lit(None).cast(dict(df.dtypes)[key]).alias(key), F.lit(minority).cast(dict(df.dtypes)[label]).alias(label),
        *[F.col("_values")[i].alias(c) for i, c in enumerate(features)], F.lit(True).alias("synthetic"))
    return real.unionByName(made)
