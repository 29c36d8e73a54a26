"""Categorical encoding: plan, label codes, one-hot indicators and safe column names.

Columns with 3 to 12 distinct values (NULL counted as one) become one 0/1
column per level except the lowest in binary string order; the others get
zero-based codes in sorted order.  Values are never trimmed or case-folded,
so ' Gold', 'gold' and 'Gold' are three levels.  The fitted vocabularies are
kept on the encoder, long ones in a written table, so scoring applies exactly the training encoding.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.operators.ranking import prefix_sums

ONE_HOT_MIN, ONE_HOT_MAX = 3, 12
#: Columns with more distinct values keep their codes in a table and get them by a join.
LISTED_LEVELS = 1000


def encoding_plan(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """distinct_values (NULL counted once) and method per categorical column."""
    aggs = []
    for c in columns:
        aggs.append((F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("int").alias(c))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, distinct_values)")
    method = F.when(F.col("distinct_values").between(ONE_HOT_MIN, ONE_HOT_MAX), "one_hot").otherwise("label")
    return long.select("column_name", F.col("distinct_values").cast("int").alias("distinct_values"), method.alias("method"))


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, customers) for every distinct value of each column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("kv")).select("kv.column_name", "kv.value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("customers"))


def label_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Zero-based code of each distinct value in binary string order, per column.

    Ranks are distributed, so a column with millions of distinct values does
    not have to fit in one task.
    """
    distinct = level_counts(df, columns).where(F.col("value").isNotNull()).select(
        "column_name", "value", F.lit(1).alias("one"))
    ranked = prefix_sums(distinct, ["column_name"], ["value"], ["one"])
    return ranked.select("column_name", "value", F.col("one_below").cast("int").alias("code"))


def one_hot_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Levels of each one-hot column with the dropped flag and customer count."""
    counts = level_counts(df, columns).where(F.col("value").isNotNull())
    lowest = Window.partitionBy("column_name").orderBy("value")
    return counts.select(
        "column_name", F.col("value").alias("level"),
        (F.row_number().over(lowest) == 1).alias("dropped"), F.col("customers").cast("long").alias("customers"))


# Characters removed outright, then every other run of non-word characters becomes '_'.
_STRIP = r"[\[\]<>]"
_NON_WORD = r"\W+"


def clean_name(raw: str) -> str:
    return re.sub(_NON_WORD, "_", re.sub(_STRIP, "", raw)).strip("_")


def sanitise_names(names: DataFrame, raw_col: str = "raw_name") -> DataFrame:
    """clean_name per raw name; the names are those of columns, so they are few."""
    clean = sanitise_local([r[0] for r in names.select(raw_col).distinct().collect()])
    return names.sparkSession.createDataFrame(sorted(clean.items()), f"`{raw_col}` string, clean_name string")


def sanitise_local(raw_names: Sequence[str]) -> dict[str, str]:
    """Safe names, distinct ignoring case.

    Of names that clash, the first in raw-name order stays as it is.  Later ones get the
    next of the suffixes _2, _3 that no other name has.
    """
    ordered = sorted(raw_names)
    taken = {clean_name(raw).lower() for raw in ordered}
    out: dict[str, str] = {}
    seen: dict[str, int] = {}
    for raw in ordered:
        clean = clean_name(raw)
        n = seen.get(clean.lower(), 0) + 1
        name = clean
        while n > 1 and (name := f"{clean}_{n}").lower() in taken:
            n += 1
        seen[clean.lower()] = n
        taken.add(name.lower())
        out[raw] = name
    return out


@dataclass
class CategoricalEncoder:
    """Fitted one-hot / label encoding of categorical columns (after mode fill).

    Values that were not there when it was fitted get no code and no indicator.
    """

    columns: list[str]
    listed_levels: int = LISTED_LEVELS
    methods: dict[str, str] = field(default_factory=dict)
    one_hot: dict[str, list[str]] = field(default_factory=dict)
    codes: dict[str, dict[str, int]] = field(default_factory=dict)
    #: Folder of the table (column_name, value, code) for each column with many values.
    tables: dict[str, str] = field(default_factory=dict)
    names: dict[str, str] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "CategoricalEncoder":
        plan = encoding_plan(df, self.columns).collect()
        self.methods = {r["column_name"]: r["method"] for r in plan}
        oh = [c for c in self.columns if self.methods[c] == "one_hot"]
        many = [r["column_name"] for r in plan if r["method"] == "label" and r["distinct_values"] > self.listed_levels]
        few = [c for c in self.columns if self.methods[c] == "label" and c not in many]
        if oh:
            for r in one_hot_levels(df, oh).where(~F.col("dropped")).orderBy("column_name", "level").collect():
                self.one_hot.setdefault(r["column_name"], []).append(r["level"])
        if few:
            for r in label_codes(df, few).collect():
                self.codes.setdefault(r["column_name"], {})[r["value"]] = r["code"]
        for c in many:
            self.tables[c] = run_path(df.sparkSession, "label_codes")
            label_codes(df, [c]).write.parquet(self.tables[c])
        raw = [f"{c}_{lvl}" for c, lvls in self.one_hot.items() for lvl in lvls]
        self.names = sanitise_local(raw)
        return self

    def output_columns(self) -> list[str]:
        out = []
        for c in self.columns:
            if self.methods.get(c) == "label":
                out.append(c)
            for lvl in self.one_hot.get(c, []):
                out.append(self.names[f"{c}_{lvl}"])
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        exprs, joined = [], df
        for i, c in enumerate(df.columns):
            if c not in self.columns:
                exprs.append(F.col(c))
                continue
            if c in self.tables:
                value, code = f"_value_{i}", f"_code_{i}"
                codes = df.sparkSession.read.parquet(self.tables[c]).select(F.col("value").alias(value), F.col("code").alias(code))
                joined = joined.join(codes, F.col(c).cast("string") == F.col(value), "left")
                exprs.append(F.col(code).alias(c))
            elif self.methods.get(c) == "label":
                mapping = self.codes.get(c, {})
                m = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))]) if mapping else None
                exprs.append((F.element_at(m, F.col(c)) if m is not None else F.lit(None)).cast("int").alias(c))
            for lvl in self.one_hot.get(c, []):
                exprs.append((F.col(c) == F.lit(lvl)).cast("int").alias(self.names[f"{c}_{lvl}"]))
        return joined.select(*exprs)
