"""Row de-duplication, key checks and missing-value repair.

"First" always means file order, captured at the scan as ``_ord`` (see
``sources.star_schema``).  Spark's ``dropDuplicates([key])`` keeps an
arbitrary row, so it is never used where the first row matters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountscope.functions.exprs import finite_or_null
from accountscope.operators.ranking import exact_medians
from accountscope.sources.star_schema import ORDER_COL

# Identifiers that never reach a model: personal names, raw dates, city-level location.
IDENTIFIER_COLUMNS = ["CSM_Name", "Contract_Start_Date", "Contract_End_Date", "City", "ISO2"]


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ORDER_COL]


def dedup_rows(df: DataFrame, keep_order: bool = False) -> DataFrame:
    """Remove rows equal in every column (NULLs compare equal).

    With ``keep_order`` the surviving row keeps the smallest ``_ord`` of its
    copies, so file-order logic downstream still sees the first occurrence.
    The grouping key is the whole row, so one customer's many rows spread over
    many hash partitions and a hot customer does not create a hot task.
    """
    cols = data_columns(df)
    if keep_order and ORDER_COL in df.columns:
        return df.groupBy(*cols).agg(F.min(ORDER_COL).alias(ORDER_COL))
    return df.select(*cols).dropDuplicates()


def first_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep the first row per key in file order; rows may disagree, the first wins.

    Planned as one aggregate of ``min(struct(_ord, row))``: each task reduces
    its rows to one per key before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if ORDER_COL not in df.columns:
        raise ValueError("first_per_key needs the file-order column; read with with_order=True")
    rest = [c for c in data_columns(df) if c not in keys]
    packed = F.min(F.struct(F.col(ORDER_COL).alias("o"), F.struct(*rest).alias("r"))).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_first.r.{c}").alias(c) for c in rest],
                      F.col("_first.o").alias(ORDER_COL))


def dropped_row_count(before: DataFrame, after: DataFrame) -> int:
    return before.count() - after.count()


def customer_rows(accounts: DataFrame, key: str = "Customer_ID") -> DataFrame:
    """One row per customer: exact copies removed, then the first row per key.

    Removing exact copies first cannot change the result, because the first
    row of a key is always the first occurrence of its own copies; the single
    aggregate below therefore does both steps.
    """
    return first_per_key(accounts, key)


def drop_null_keys(df: DataFrame, key: str = "Customer_ID") -> DataFrame:
    return df.where(F.col(key).isNotNull())


def clean_activity(df: DataFrame, key: str = "Customer_ID", keep_order: bool = False) -> DataFrame:
    """Activity facts lose exact replays and rows without a customer."""
    return dedup_rows(drop_null_keys(df, key), keep_order=keep_order)


def drop_identifiers(df: DataFrame, columns: Sequence[str] = IDENTIFIER_COLUMNS) -> DataFrame:
    return df.drop(*[c for c in columns if c in df.columns])


@dataclass
class MedianImputer:
    """Fills NULLs in numeric columns with the column's exact median.

    ``fit`` learns one median per column with a distributed order statistic
    (no value list is gathered anywhere); ``transform`` is a single projection
    that can be applied to any frame with those columns.  Integer columns are
    cast to double first, so a median ending in .5 is kept.
    """

    columns: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "MedianImputer":
        self.medians = exact_medians(df, self.columns)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        exprs = []
        for c in df.columns:
            if c in self.columns:
                m = self.medians.get(c)
                x = F.col(c).cast("double")
                exprs.append((F.coalesce(x, F.lit(m)) if m is not None else x).alias(c))
            else:
                exprs.append(F.col(c))
        return df.select(*exprs)


UNKNOWN = "Unknown"


@dataclass
class ModeImputer:
    """Fills NULLs in categorical columns with the most frequent value.

    Ties go to the lowest value in binary string order; a column without any
    value is filled with ``Unknown``.  Values are compared exactly.
    """

    columns: list[str]
    modes: dict[str, str] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "ModeImputer":
        if not self.columns:
            return self
        long = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v"))
                                for c in self.columns])).alias("kv")
        ).select("kv.k", "kv.v").where(F.col("v").isNotNull())
        counts = long.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("k").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v"))).alias("b"))
        found = {r["k"]: r["b"]["v"] for r in best.collect()}
        self.modes = {c: found.get(c, UNKNOWN) for c in self.columns}
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[
            F.coalesce(F.col(c), F.lit(self.modes[c])).alias(c) if c in self.modes else F.col(c)
            for c in df.columns
        ])


def make_non_finite_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cols = set(columns)
    return df.select(*[finite_or_null(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def repair_non_finite(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, MedianImputer]:
    """Turn NaN and infinities into NULL, then fill every NULL with the column median."""
    cleaned = make_non_finite_null(df, columns)
    imputer = MedianImputer(list(columns)).fit(cleaned)
    return imputer.transform(cleaned), imputer
