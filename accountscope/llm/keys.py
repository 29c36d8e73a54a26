"""Filters by large key sets that never shuffle the texts of rows they can rule out.

Keys are hashed into a fixed number of buckets.  The distinct buckets are at most
``KEY_BUCKETS`` integers, so they can be broadcast at any input size, and rows in
other buckets are decided at once.  Only rows in a shared bucket need an exact join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BUCKETS = 1 << 20


def key_bucket(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS)).cast("int")


def _buckets(keys: DataFrame, columns: list[str]) -> DataFrame:
    return F.broadcast(keys.select(key_bucket(*[F.col(c) for c in columns]).alias("_bucket")).distinct())


def maybe_in(rows: DataFrame, key: list[Column], keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose key may be among ``keys``: all that are, and a few that share a bucket."""
    buckets = _buckets(keys, columns)
    return rows.join(buckets, key_bucket(*key) == buckets["_bucket"], "left_semi")


def not_in_buckets(rows: DataFrame, key: list[Column], keys: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that ``maybe_in`` leaves out; none of them is among ``keys``."""
    buckets = _buckets(keys, columns)
    return rows.join(buckets, key_bucket(*key) == buckets["_bucket"], "left_anti")


def not_in(rows: DataFrame, key: list[Column], keys: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose key is not among ``keys``; null matches null."""
    other = keys.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(columns)])
    same = reduce(Column.__and__, [k.eqNullSafe(other[f"_key{i}"]) for i, k in enumerate(key)])
    exact = maybe_in(rows, key, keys, columns).join(other, same, "left_anti")
    return not_in_buckets(rows, key, keys, columns).unionByName(exact)
