"""Readers for the CRM tables.

Tables are Parquet (a file or a folder of part files) named after the table.
Each reader applies the declared schema and fails when the stored type of a
column differs.  ``with_order=True`` adds ``_ord``, the row's position in file
order: a struct of the file path and the row index inside that file, so that
"first row" means the same thing however Spark splits the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountscope.sources.schemas import SCHEMAS

ORDER_COL = "_ord"


class SchemaMismatch(ValueError):
    pass


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if "://" in root or os.path.exists(candidate):
        return candidate
    return f"{root}/{name}"


_CHECKED: set[tuple[str, str, float]] = set()


def _check_stored_schema(spark: SparkSession, path: str, name: str) -> None:
    stamp = os.path.getmtime(path) if os.path.exists(path) else 0.0
    if (path, name, stamp) in _CHECKED:
        return
    _check_stored_schema_now(spark, path, name)
    _CHECKED.add((path, name, stamp))


def _check_stored_schema_now(spark: SparkSession, path: str, name: str) -> None:
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in SCHEMAS[name].fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing from {path}")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is stored as {stored[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )


def read_table(
    spark: SparkSession, root: str, name: str, with_order: bool = False, check: bool = True
) -> DataFrame:
    """Read one table under its declared schema."""
    path = table_path(root, name)
    if check:
        _check_stored_schema(spark, path, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if with_order:
        df = df.withColumn(
            ORDER_COL,
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ),
        )
    return df


def require_table(root: str, name: str) -> None:
    path = table_path(root, name)
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(f"required table {name} not found at {path}")


def read_star_schema(spark: SparkSession, root: str, with_order: bool = False) -> dict[str, DataFrame]:
    """The seven star-schema tables by name; fails when accounts is absent."""
    require_table(root, "accounts")
    names = [
        "accounts", "billing_transactions", "usage_snapshots", "engagement_log",
        "geographies", "industries", "products",
    ]
    return {n: read_table(spark, root, n, with_order=with_order) for n in names}
