"""Drift of measures between a baseline and later periods, as a population stability index.

Each measure is cut into ten bins at the exact deciles of its baseline values, with an
eleventh bin for missing values.  The index compares the shares of the bins: 0 for equal
shares, above 0.2 for a change that models should be retrained for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountscope.operators.ranking import to_long, value_counts_with_rank

BINS = 10
#: Smaller shares count as this, so that an empty bin does not make the index infinite.
LEAST_SHARE = 0.0001


def lowest_reaching(long: DataFrame, parts: int = BINS) -> DataFrame:
    """(column_name, cuts): the smallest value that i of ``parts`` of the column's values do not exceed, for i from 1 to parts - 1.

    Values are ranked in range-partitioned slices, so a column of any size needs no single task.
    """
    ranked = value_counts_with_rank(long, "value", ["column_name"])
    reached = (F.col("cnt_below") + F.col("cnt")) * parts
    return ranked.groupBy("column_name").agg(F.array(*[F.min(F.when(reached >= F.col("n") * i, F.col("value"))) for i in range(1, parts)]).alias("cuts"))


def stability_index(rows: DataFrame, period: str, baseline: str, measures: Sequence[str]) -> DataFrame:
    """(period, measure, rows, psi) for each period but ``baseline`` and each measure.

    Without baseline rows the index is null.  A measure without baseline values has all its
    later values in the first bin.
    """
    long = to_long(rows, [period], measures)
    cuts = lowest_reaching(long.where(F.col(period) == baseline))
    placed = long.join(F.broadcast(cuts), "column_name", "left").select(
        period, "column_name",
        F.when(F.col("value").isNull(), BINS).otherwise(F.coalesce(F.size(F.filter("cuts", lambda c: c < F.col("value"))), F.lit(0))).alias("bin"),
    )
    counted = placed.groupBy(period, "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.array(*[F.count_if(F.col("bin") == i) for i in range(BINS + 1)]).alias("bins")
    )
    counted = counted.select("*", F.transform("bins", lambda n: F.greatest(n / F.col("rows"), F.lit(LEAST_SHARE))).alias("shares"))
    before = counted.where(F.col(period) == baseline).select("column_name", F.col("shares").alias("baseline_shares"))
    moved = F.zip_with("baseline_shares", "shares", lambda b, c: (c - b) * F.ln(c / b))
    return counted.where(F.col(period) != baseline).join(F.broadcast(before), "column_name", "left").select(
        period, F.col("column_name").alias("measure"), "rows", F.aggregate(moved, F.lit(0.0), lambda total, part: total + part).alias("psi")
    )
