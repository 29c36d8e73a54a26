"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountscope.config import run_path


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): each linked node with the smallest node it can reach.

    Every round links the neighbours of a node to the smallest of them, first those
    above the node, then those below, until each component is a star.  The number of
    edges never grows, and rounds are written to the shared folder, so lineage stays
    short and a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = run_path(spark, "components")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())

    pairs = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()
    pairs, before, step = written(pairs, "0"), None, 0
    while (now := state(pairs)) != before:
        before, step = now, step + 1
        pairs = written(_to_lowest_below(_to_lowest_above(pairs)), str(step))
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _to_lowest_above(pairs: DataFrame) -> DataFrame:
    """Links each node's higher neighbours to the lowest node around it."""
    lowest = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    linked = pairs.join(lowest, pairs["low"] == lowest["node"], "left")
    return linked.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _to_lowest_below(pairs: DataFrame) -> DataFrame:
    """Links each node and its lower neighbours to the lowest of them."""
    lowest = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))
    linked = pairs.join(lowest, pairs["high"] == lowest["node"]).select(
        F.explode(F.array("high", "low")).alias("high"), F.col("lowest").alias("low")
    )
    return linked.where("high != low").distinct()
