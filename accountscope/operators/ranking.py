"""Distributed ranks, prefix sums, order statistics, top-k and seeded samples.

Global ranks are the classic trap on Spark: a window without ``partitionBy``
moves every row into one task.  Everything here instead

1. counts rows per distinct value (partial aggregation, so a value held by a
   third of all rows costs one row),
2. range-partitions the distinct values so each task sorts a balanced slice,
3. takes running sums inside each slice and adds the totals of the slices
   before it (a table with one row per slice and group, bounded by the
   partition count, so it is safe to broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountscope.config import run_path

PID = "_slice"


def _num_slices(df: DataFrame, num_slices: int | None) -> int:
    if num_slices:
        return num_slices
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def prefix_sums(
    df: DataFrame,
    part_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Adds ``<w>_below``: the sum of ``w`` over rows of the same group that sort
    strictly before the row (by ``order_cols``; rows must be unique per group
    and order value).  Groups are ``part_cols``; they should be few (columns,
    classes), since the slice-offset table has one row per slice and group.

    The slices are written once, because Spark would choose other boundaries each
    time a plan reads them, and the totals would then belong to other slices.
    """
    part_cols, order_cols, weight_cols = list(part_cols), list(order_cols), list(weight_cols)
    n = _num_slices(df, num_slices)
    path = run_path(df.sparkSession, "prefix_sums")
    df.repartitionByRange(n, *part_cols, *order_cols).withColumn(PID, F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    ordering = [F.col(c).asc_nulls_first() for c in order_cols]
    w_in = (
        Window.partitionBy(PID, *part_cols)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = ranged.select(
        "*", *[F.coalesce(F.sum(w).over(w_in), F.lit(0)).alias(f"_in_{w}") for w in weight_cols]
    )
    totals = ranged.groupBy(PID, *part_cols).agg(*[F.sum(w).alias(f"_tot_{w}") for w in weight_cols])
    w_off = Window.partitionBy(*part_cols).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PID, *part_cols,
        *[F.coalesce(F.sum(f"_tot_{w}").over(w_off), F.lit(0)).alias(f"_off_{w}") for w in weight_cols],
    )
    joined = within.join(F.broadcast(offsets), on=[PID, *part_cols], how="inner")
    out = [F.col(c) for c in df.columns] + [
        (F.col(f"_off_{w}") + F.col(f"_in_{w}")).alias(f"{w}_below") for w in weight_cols
    ]
    return joined.select(*out)


def value_counts_with_rank(
    df: DataFrame, value_col: str, part_cols: Sequence[str] = (), num_slices: int | None = None
) -> DataFrame:
    """One row per group and distinct non-null value: ``cnt``, ``cnt_below`` and ``n``."""
    part_cols = list(part_cols)
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*part_cols, value_col)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranked = prefix_sums(counts, part_cols, [value_col], ["cnt"], num_slices)
    sizes = counts.groupBy(*part_cols).agg(F.sum("cnt").alias("n"))
    if part_cols:
        return ranked.join(F.broadcast(sizes), on=part_cols, how="inner")
    return ranked.crossJoin(F.broadcast(sizes))


def average_rank_fraction(
    df: DataFrame, value_col: str, out_col: str, part_cols: Sequence[str] = (),
    num_slices: int | None = None,
) -> DataFrame:
    """Adds ``out_col`` = (values below + (equal values + 1) / 2) / non-null count.

    That is the average rank divided by the count, as in a percentile rank
    where ties share their mean position.  NULL values get NULL.
    """
    part_cols = list(part_cols)
    ranks = value_counts_with_rank(df, value_col, part_cols, num_slices).select(
        *part_cols, value_col,
        ((F.col("cnt_below") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)) / F.col("n")).alias(out_col),
    )
    return df.join(ranks, on=[*part_cols, value_col], how="left")


def average_rank_fractions(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Adds the rank fractions of several columns (value column -> new column) in one pass.

    All values are ranked together, each column on its own, and come back by ``key``,
    which must be unique.
    """
    long = to_long(df, [key], list(columns))
    ranked = average_rank_fraction(long, "value", "fraction", ["column_name"])
    wide = ranked.groupBy(F.col(key).alias("_key")).agg(
        *[F.max(F.when(F.col("column_name") == value, F.col("fraction"))).alias(out) for value, out in columns.items()]
    )
    return df.join(wide, df[key].eqNullSafe(wide["_key"]), "left").drop("_key")


def average_rank(df: DataFrame, value_col: str, out_col: str, num_slices: int | None = None) -> DataFrame:
    """Adds the 1-based average rank (ties share the mean rank) of ``value_col``."""
    ranks = value_counts_with_rank(df, value_col, (), num_slices).select(
        value_col, (F.col("cnt_below") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)).alias(out_col)
    )
    return df.join(ranks, on=[value_col], how="left")


def to_long(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str],
            name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivot ``value_cols`` (cast to double) into (ids..., name, value) rows."""
    casted = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in value_cols])
    return casted.unpivot(list(id_cols), list(value_cols), name_col, value_col)


def _quantiles_by_prefix(
    long: DataFrame, parts: list[str], probs: Sequence[float], num_slices: int | None
) -> DataFrame:
    """Exact quantiles from a full distributed ranking of the distinct values."""
    ranked = value_counts_with_rank(long, "value", parts, num_slices)
    aggs: list[Column] = [F.first("n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(1.0) + F.lit(float(p)) * (F.col("n") - F.lit(1))
        lo, hi = F.floor(pos), F.ceil(pos)

        def covers(r: Column) -> Column:
            return (F.col("cnt_below") < r) & (r <= F.col("cnt_below") + F.col("cnt"))

        aggs += [
            F.max(F.when(covers(lo), F.col("value"))).alias(f"_lo_{i}"),
            F.max(F.when(covers(hi), F.col("value"))).alias(f"_hi_{i}"),
            F.first(pos - lo).alias(f"_fr_{i}"),
        ]
    picked = ranked.groupBy(*parts).agg(*aggs)
    out = [*[F.col(c) for c in parts], F.col("n")]
    for i in range(len(probs)):
        lo_v, hi_v, fr = F.col(f"_lo_{i}"), F.col(f"_hi_{i}"), F.col(f"_fr_{i}")
        out.append((lo_v + fr * (hi_v - lo_v)).alias(f"q_{i}"))
    return picked.select(*out)


def _pick_distributed(counted: DataFrame, bounds: DataFrame, parts: list[str]) -> dict[tuple, dict]:
    below = counted.where(F.col("v").isNull()).select(*parts, "pi", F.col("cnt").alias("below"))
    band = counted.where(F.col("v").isNotNull())
    w = Window.partitionBy(*parts, "pi").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        band.join(below, on=[*parts, "pi"], how="left")
        .join(F.broadcast(bounds.select(*parts, "pi", "r_lo", "r_hi", "frac", "n")), on=[*parts, "pi"])
        .withColumn("before", F.coalesce(F.col("below"), F.lit(0)) + F.coalesce(F.sum("cnt").over(w), F.lit(0)))
    )

    def covers(r: str) -> Column:
        return (F.col("before") < F.col(r)) & (F.col(r) <= F.col("before") + F.col("cnt"))

    picked = placed.groupBy(*parts, "pi").agg(
        F.max(F.when(covers("r_lo"), F.col("v"))).alias("lo_v"),
        F.max(F.when(covers("r_hi"), F.col("v"))).alias("hi_v"),
        F.first("frac").alias("frac"), F.first("n").alias("n"),
    )
    results: dict[tuple, dict] = {}
    for r in picked.collect():
        if r["lo_v"] is None or r["hi_v"] is None:
            continue
        slot = results.setdefault(tuple(r[c] for c in parts), {"n": r["n"]})
        slot[r["pi"]] = r["lo_v"] + r["frac"] * (r["hi_v"] - r["lo_v"])
    return results


def exact_quantiles(
    df: DataFrame,
    value_cols: Sequence[str],
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = 20000,
    num_slices: int | None = None,
) -> DataFrame:
    """Exact, linearly interpolated quantiles of several columns, per group.

    The p-quantile of n sorted values sits at position 1 + p (n - 1).  Output:
    one row per group and column with ``n`` and one column ``q_<i>`` per
    probability (NULL when the column has no value).

    Two aggregate passes, nothing unbounded in any task:

    1. a mergeable quantile sketch (``percentile_approx``) brackets each target
       rank within a band of about 6 n / ``accuracy`` ranks;
    2. one aggregate counts the values below each band and the distinct values
       inside it; a window over each (small) band finds the exact values.

    A band that misses its target (only possible if the sketch is off by more
    than its bound) is recomputed with a full distributed ranking.  The result
    has one row per group and column and is returned as a small local table.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    parts = [*group_cols, "column_name"]
    cached = not df.is_cached
    if cached:
        df = df.persist()
    try:
        return _exact_quantiles(spark, df, value_cols, probs, group_cols, parts, accuracy, num_slices)
    finally:
        if cached:
            df.unpersist()


def _exact_quantiles(spark, df, value_cols, probs, group_cols, parts, accuracy, num_slices) -> DataFrame:
    long = to_long(df, group_cols, value_cols).where(F.col("value").isNotNull())
    # Sketch each target at a ladder of offsets; once n is known, the band is
    # cut at the narrowest offset that still spans the sketch's rank error
    # plus the neighbouring rank needed for interpolation.
    ladder = sorted({3.0 / accuracy, 0.0005, 0.002, 0.01, 0.05, 0.2, 1.0})
    sketch_probs: list[float] = []
    for p in probs:
        for m in ladder:
            sketch_probs += [max(0.0, p - m), min(1.0, p + m)]
    sketch = long.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", sketch_probs, accuracy).alias("b"),
    )
    bounds_rows = []
    for r in sketch.collect():
        n = r["n"]
        need = 3.0 + 3.0 * n / accuracy
        j = next((j for j, m in enumerate(ladder) if m * n >= need), len(ladder) - 1)
        for i, p in enumerate(probs):
            pos = 1.0 + p * (n - 1)
            base = 2 * (i * len(ladder) + j)
            bounds_rows.append((*[r[c] for c in parts], i, float(r["b"][base]), float(r["b"][base + 1]),
                                int(n), int(pos // 1), int(-(-pos // 1)), float(pos - pos // 1)))
    part_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in long.schema.fields if f.name in parts)
    bschema = f"{part_schema}, pi int, lo double, hi double, n long, r_lo long, r_hi long, frac double"
    results: dict[tuple, dict] = {}
    if bounds_rows:
        bounds = spark.createDataFrame(bounds_rows, bschema)
        tagged = long.join(F.broadcast(bounds), on=parts, how="inner").where(F.col("value") <= F.col("hi"))
        inband = F.col("value") >= F.col("lo")
        counted = tagged.groupBy(*parts, "pi", F.when(inband, F.col("value")).alias("v")).agg(
            F.count(F.lit(1)).alias("cnt")
        )
        results = _pick_distributed(counted, bounds, parts)
    expected = {tuple(b[: len(parts)]) for b in bounds_rows}
    missing = [k for k in expected if len(results.get(k, {})) < len(probs) + 1]
    if missing:
        keys = spark.createDataFrame([tuple(k) for k in missing], part_schema)
        fixed = _quantiles_by_prefix(long.join(F.broadcast(keys), on=parts, how="inner"), parts, probs, num_slices)
        for r in fixed.collect():
            key = tuple(r[c] for c in parts)
            results[key] = {"n": r["n"], **{i: r[f"q_{i}"] for i in range(len(probs))}}
    group_values = [()]
    if group_cols:
        group_values = [tuple(r) for r in df.select(*group_cols).distinct().collect()]
    rows = []
    for g in group_values:
        for c in value_cols:
            slot = results.get((*g, c), {})
            rows.append((*g, c, int(slot.get("n", 0)), *[slot.get(i) for i in range(len(probs))]))
    gschema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in group_cols)
    schema = ", ".join(x for x in [gschema, "column_name string, n long",
                                   ", ".join(f"q_{i} double" for i in range(len(probs)))] if x)
    return spark.createDataFrame(rows, schema)


def exact_medians(df: DataFrame, value_cols: Sequence[str], num_slices: int | None = None) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values for an even count).

    Returns a small dict (one value per column) to the driver: the fitted
    state of an imputer.
    """
    if not value_cols:
        return {}
    rows = exact_quantiles(df, value_cols, [0.5], num_slices=num_slices).collect()
    return {r["column_name"]: r["q_0"] for r in rows}


def approx_medians(df: DataFrame, value_cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median per column from a mergeable quantile sketch.

    With ``accuracy`` a, the returned value's rank is within n / a of n / 2.
    One pass, bounded memory per task, one row per column.
    """
    aggs = []
    for c in value_cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{c}"), F.percentile_approx(x, 0.5, accuracy).alias(f"m__{c}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `n__{c}`, `m__{c}`" for c in value_cols)
    return wide.selectExpr(f"stack({len(value_cols)}, {stack}) as (column_name, n, approx_median)")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top k and only k rows per task reach the final merge.
    """
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def seeded_hash(key: ColumnOrName, seed: int) -> Column:
    """A repeatable pseudo-random 64-bit value per key, independent of partitioning."""
    key = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(seed), key)


ColumnOrName = Column | str


def seeded_sample(df: DataFrame, key_col: str, size: int, seed: int = 42) -> DataFrame:
    """``size`` rows without replacement (all when fewer), equally likely, fixed by the seed."""
    return df.orderBy(seeded_hash(key_col, seed), F.col(key_col)).limit(size)
