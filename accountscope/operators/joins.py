"""Joins of the customer table with its aggregates and dimensions.

Aggregates are built to one row per customer before they are joined, so the
joins never multiply rows and never see the raw, skewed activity facts.
Dimensions are cut to one row per key first; Spark broadcasts them while they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountscope.operators.cleaning import first_per_key
from accountscope.sources.schemas import DIMENSION_KEYS
from accountscope.sources.star_schema import ORDER_COL

KEY = "Customer_ID"

def join_fact_aggregates(customers: DataFrame, aggregates: Sequence[DataFrame], key: str = KEY) -> DataFrame:
    """Left-join customer-grain aggregates; ids without a customer row are dropped."""
    out = customers
    for agg in aggregates:
        out = out.join(agg, on=key, how="left")
    return out


def first_dimension_rows(dim: DataFrame, key: str) -> DataFrame:
    """One row per dimension key: the first in file order."""
    return first_per_key(dim.where(F.col(key).isNotNull()), key).drop(ORDER_COL)


def join_dimensions(
    customers: DataFrame,
    dims: dict[str, DataFrame],
    keys: dict[str, str] = DIMENSION_KEYS,
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Attach each dimension's attributes by its key, one output row per customer row.

    A dimension column whose name is already on the customer side is dropped
    from the dimension (the fact wins a clash).
    """
    out = customers
    for name, dim in dims.items():
        key = keys[name]
        one = first_dimension_rows(dim, key)
        clash = [c for c in one.columns if c != key and (c in out.columns or c in drop_columns)]
        out = out.join(one.drop(*clash), on=key, how="left")
    return out


class GrainCheckError(RuntimeError):
    """A join would change the one-row-per-customer grain."""


def require_unique(df: DataFrame, key: str) -> None:
    """Fails if a key has several rows, as after a join that changed the grain."""
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).orderBy(key).limit(5).collect()
    if repeated:
        raise GrainCheckError(f"grain check failed: {key} values with several rows: {', '.join(str(r[key]) for r in repeated)}")


def grain_checked_join(left: DataFrame, right: DataFrame, key: str, select: Sequence[str] | None = None) -> DataFrame:
    """Left join that refuses to run when a key used by ``left`` has several ``right`` rows.

    The check counts right rows per key (partial aggregation) and a semi join
    against the keys on the left; only the number of offending keys reaches
    the driver.
    """
    used = left.select(key).where(F.col(key).isNotNull()).distinct()
    repeated = right.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    bad = repeated.join(used, on=key, how="left_semi")
    sample = bad.orderBy(key).limit(5).collect()
    if sample:
        keys = ", ".join(str(r[key]) for r in sample)
        raise GrainCheckError(f"grain check failed: {key} values with several rows on the right side: {keys}")
    right_cols = [key] + [c for c in (select or right.columns) if c != key]
    return left.join(right.select(*right_cols), on=key, how="left")


# Raw, human-readable account and dimension attributes for profiles and briefings.
CONTEXT_ACCOUNT_COLUMNS = [
    "Account_Tier", "Company_Size", "Contract_Type", "Tenure_Months", "Health_Score", "ACV_USD",
    "Lifetime_Revenue_USD", "Support_Tickets", "CSAT_Score", "NPS_Score", "Renewal_Probability",
]
CONTEXT_DIMENSION_COLUMNS = {
    "industries": ["Industry", "Business_Model"],
    "geographies": ["Country", "Continent", "Market_Tier"],
    "products": ["SKU", "Plan_Type", "Module", "Support_Level"],
}


def business_context(customers: DataFrame, dims: dict[str, DataFrame], key: str = KEY) -> DataFrame:
    """Eleven account and nine dimension attributes as stored: not imputed, not encoded."""
    base = customers.select(key, "Geo_ID", "Industry_ID", "Product_ID", *CONTEXT_ACCOUNT_COLUMNS)
    cut = {
        name: dims[name].select(DIMENSION_KEYS[name], *cols, *( [ORDER_COL] if ORDER_COL in dims[name].columns else []))
        for name, cols in CONTEXT_DIMENSION_COLUMNS.items()
    }
    joined = join_dimensions(base, cut)
    order = [key, *CONTEXT_ACCOUNT_COLUMNS,
             "Industry", "Business_Model", "Country", "Continent", "Market_Tier",
             "SKU", "Plan_Type", "Module", "Support_Level"]
    return joined.select(*order)
