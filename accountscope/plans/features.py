"""The customer feature table and the numeric modelling table.

``customer_feature_table`` rolls the star schema up to one row per customer,
joins the dimensions, cleans and imputes, and derives the ratio features;
``modelling_table`` encodes it into the all-numeric table the models train
on.  Both are written to Parquet below the shared folder and read back, so
later jobs start from a short lineage, and the fitted imputers and encoder
are returned with them.  Within one Spark application each is built once per
state of the input tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.operators.cleaning import MedianImputer, ModeImputer, drop_identifiers, make_non_finite_null
from accountscope.operators.derived import DERIVED_COLUMNS, add_ratio_features, tenure_features
from accountscope.operators.encoding import CategoricalEncoder
from accountscope.operators.joins import join_dimensions, join_fact_aggregates
from accountscope.plans.common import customers, data_version, log
from accountscope.plans.prep import dimensions, fact_aggregates

KEY = "Customer_ID"
LABEL = "Churn"
TARGET = "Next_Quarter_Revenue_USD"

# Counts that reveal how long a customer stayed active; withheld from the churn model.
LEAKING_ACTIVITY_COUNTS = ["txn_count", "txn_renewal_count", "active_quarters", "usage_months_observed"]


@dataclass
class FeatureTable:
    df: DataFrame
    path: str
    numeric: list[str]
    categorical: list[str]
    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)


@dataclass
class ModellingTable:
    df: DataFrame
    path: str
    features: FeatureTable
    encoder: CategoricalEncoder

    def columns(self) -> list[str]:
        return self.df.columns


_BUILT: dict[tuple, object] = {}


def customer_feature_table(spark: SparkSession, data_dir: str) -> FeatureTable:
    key = (*data_version(spark, data_dir), "features")
    if key in _BUILT:
        return _BUILT[key]
    cust = customers(spark, data_dir)
    joined = join_fact_aggregates(cust, fact_aggregates(spark, data_dir))
    joined = join_dimensions(joined, dimensions(spark, data_dir))
    dated = tenure_features(joined, keep=True)
    base = drop_identifiers(dated)
    numeric = [f.name for f in base.schema.fields
               if f.dataType.typeName() in ("long", "integer", "double") and f.name not in (KEY, LABEL, TARGET)]
    categorical = [f.name for f in base.schema.fields if f.dataType.typeName() == "string"]
    staged = base.persist()
    med = MedianImputer([c for c in numeric if c not in DERIVED_COLUMNS[:4]]).fit(staged)
    mode = ModeImputer(categorical).fit(staged)
    filled = mode.transform(med.transform(staged))
    derived = add_ratio_features(filled)
    repair_cols = [c for c in derived.columns if c not in (KEY, LABEL, TARGET) and c not in categorical]
    repaired_in = make_non_finite_null(derived, repair_cols).persist()
    med2 = MedianImputer(repair_cols).fit(repaired_in)
    final = med2.transform(repaired_in)
    path = run_path(spark, "customer_features")
    final.write.parquet(path)
    staged.unpersist()
    repaired_in.unpersist()
    log.info("customer feature table written to %s", path)
    table = FeatureTable(spark.read.parquet(path), path, repair_cols, categorical,
                         {**med.medians, **med2.medians}, mode.modes)
    _BUILT[key] = table
    return table


def modelling_table(spark: SparkSession, data_dir: str) -> ModellingTable:
    key = (*data_version(spark, data_dir), "modelling")
    if key in _BUILT:
        return _BUILT[key]
    feats = customer_feature_table(spark, data_dir)
    encoder = CategoricalEncoder(list(feats.categorical)).fit(feats.df)
    encoded = encoder.transform(feats.df)
    encoded = encoded.select(*[F.col(c).cast("double").alias(c) if c not in (KEY, LABEL) else F.col(c)
                               for c in encoded.columns])
    path = run_path(spark, "modelling_table")
    encoded.write.parquet(path)
    log.info("modelling table written to %s", path)
    table = ModellingTable(spark.read.parquet(path), path, feats, encoder)
    _BUILT[key] = table
    return table


def churn_features(columns: list[str], withhold_activity_counts: bool = True) -> list[str]:
    """The churn model's ordered feature list: no key, labels, segment tags or leaking counts."""
    skip = {KEY, LABEL, TARGET}
    if withhold_activity_counts:
        skip |= set(LEAKING_ACTIVITY_COUNTS)
    return [c for c in columns if c not in skip and not c.startswith("Cluster_Label")]


def revenue_features(columns: list[str]) -> list[str]:
    """The revenue model's ordered feature list: no key, labels or segment tags."""
    return [c for c in columns if c not in (KEY, LABEL, TARGET) and not c.startswith("Cluster_Label")]


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned, imputed row per customer with aggregates, dimensions and ratio features."""
    return customer_feature_table(spark, data_dir).df


def build_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-numeric modelling table the three models train on."""
    return modelling_table(spark, data_dir).df


def feature_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered feature list of each model, as saved beside the fitted models."""
    cols = modelling_table(spark, data_dir).df.columns
    rows = [("churn", i, c) for i, c in enumerate(churn_features(cols))]
    rows += [("revenue", i, c) for i, c in enumerate(revenue_features(cols))]
    from accountscope.plans.segments import SEGMENT_FEATURES

    rows += [("segmentation", i, c) for i, c in enumerate(SEGMENT_FEATURES)]
    return spark.createDataFrame(rows, "model string, position int, feature string")
