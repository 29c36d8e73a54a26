"""Shared inputs of the jobs: ordered tables, customer rows and stand-in scores."""

from __future__ import annotations

import logging
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountscope.functions.exprs import (
    revenue_at_risk,
    stand_in_churn_probability,
    stand_in_forecast,
)
from accountscope.operators.cleaning import customer_rows
from accountscope.sources.star_schema import ORDER_COL, read_table

log = logging.getLogger("accountscope")

CUSTOMER_TABLES = ["accounts", "billing_transactions", "usage_snapshots", "engagement_log",
                   "geographies", "industries", "products"]

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what a job returns, kept beside the jobs as ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def table(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    return read_table(spark, root, name, with_order=ordered)


def data_version(spark: SparkSession, root: str) -> tuple:
    """Names the present content of the customer tables, so that results kept for them can be told apart."""
    files = [table(spark, root, name).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
             for name in CUSTOMER_TABLES]
    found = reduce(DataFrame.unionByName, files).distinct().agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38)")))
    return spark.sparkContext.applicationId, root, *found.first()


def customers(spark: SparkSession, root: str, *columns: str, keep_order: bool = False) -> DataFrame:
    """Accounts cut to the first row per Customer_ID in file order; ``columns`` names those to read."""
    accounts = table(spark, root, "accounts", ordered=True)
    if columns:
        accounts = accounts.select(*dict.fromkeys(["Customer_ID", *columns]), ORDER_COL)
    rows = customer_rows(accounts)
    if columns:
        rows = rows.select(*columns, ORDER_COL)
    return rows if keep_order else rows.drop(ORDER_COL)


def with_stand_in_scores(df: DataFrame) -> DataFrame:
    """Closed-form scores used when no fitted model is supplied.

    churn_probability = 1 - Renewal_Probability, forecast = ACV_USD / 4, and the
    revenue at risk they imply.  They let every downstream operator be run and
    checked without training a model first.
    """
    p, f = stand_in_churn_probability(), stand_in_forecast()
    return df.select(
        "*", p.alias("churn_probability"), f.alias("forecast"), revenue_at_risk(f, p).alias("revenue_at_risk_usd")
    )


def scored_customers(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Stand-in scores per customer, with the account columns they use and ``columns``."""
    return with_stand_in_scores(customers(spark, root, "Customer_ID", "Renewal_Probability", "ACV_USD", *columns))


def numeric_account_columns(df: DataFrame) -> list[str]:
    skip = {"Customer_ID", "Churn"}
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() in ("long", "integer", "double") and f.name not in skip]
