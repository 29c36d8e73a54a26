"""Encoding, splitting and balancing jobs of the modelling stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.operators import encoding as enc
from accountscope.operators.cleaning import MedianImputer, ModeImputer
from accountscope.operators.sampling import assign_folds as assign_folds_op, smote as smote_op, split
from accountscope.plans.common import customers, log
from accountscope.plans.features import KEY, LABEL, churn_features, modelling_table
from accountscope.sources.schemas import ACCOUNT_CATEGORICALS


def _filled_categoricals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, str]]:
    cust = customers(spark, data_dir, KEY, *ACCOUNT_CATEGORICALS).persist()
    plan = {r["column_name"]: r["method"] for r in enc.encoding_plan(cust, ACCOUNT_CATEGORICALS).collect()}
    filled = ModeImputer(list(ACCOUNT_CATEGORICALS)).fit(cust).transform(cust)
    return filled, plan


def encoding_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot or label encoding per categorical account column, from its distinct count."""
    return enc.encoding_plan(customers(spark, data_dir, *ACCOUNT_CATEGORICALS), ACCOUNT_CATEGORICALS)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based codes of the label-encoded columns' values in binary string order."""
    filled, plan = _filled_categoricals(spark, data_dir)
    cols = [c for c in ACCOUNT_CATEGORICALS if plan[c] == "label"]
    if not cols:
        return spark.createDataFrame([], "column_name string, value string, code int")
    return enc.label_codes(filled, cols)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of the one-hot columns: which one is dropped and how many customers hold each."""
    filled, plan = _filled_categoricals(spark, data_dir)
    cols = [c for c in ACCOUNT_CATEGORICALS if plan[c] == "one_hot"]
    if not cols:
        return spark.createDataFrame([], "column_name string, level string, dropped boolean, customers bigint")
    return enc.one_hot_levels(filled, cols)


def sanitise_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe, case-insensitively distinct names for the generated indicator columns."""
    levels = one_hot_encode(spark, data_dir).where(~F.col("dropped"))
    names = levels.select(F.concat(F.col("column_name"), F.lit("_"), F.col("level")).alias("raw_name"))
    return enc.sanitise_names(names)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """80/20 train/test assignment that keeps the churn class shares."""
    return split(customers(spark, data_dir, KEY, LABEL), KEY, LABEL, 0.2, seed).select(KEY, "split")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Unstratified 80/20 train/test assignment for the revenue model."""
    return split(customers(spark, data_dir, KEY), KEY, None, 0.2, seed).select(KEY, "split")


def assign_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Five cross-validation folds, stratified by churn class."""
    return assign_folds_op(customers(spark, data_dir, KEY, LABEL), KEY, LABEL, 5, seed).select(KEY, "fold")


SMOTE_FEATURES = ["Health_Score", "Feature_Adoption_Pct", "Payment_Delay_Days", "Support_Tickets", "ACV_USD"]


def smote(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Customer rows plus synthetic churners until the classes are equal."""
    cust = customers(spark, data_dir, KEY, LABEL, *SMOTE_FEATURES)
    filled = MedianImputer(SMOTE_FEATURES).fit(cust).transform(cust)
    return smote_op(filled, KEY, LABEL, SMOTE_FEATURES, 1, 5, seed)


def balanced_training_split(spark: SparkSession, data_dir: str, features: list[str] | None = None,
                            seed: int = 42) -> tuple[DataFrame, DataFrame, list[str]]:
    """(balanced train, untouched test, features) from the modelling table, both written to Parquet."""
    table = modelling_table(spark, data_dir)
    feats = features or churn_features(table.df.columns)
    labelled = split(table.df.select(KEY, LABEL, *feats), KEY, LABEL, 0.2, seed)
    test = labelled.where(F.col("split") == "test").drop("split").withColumn("synthetic", F.lit(False))
    train_real = labelled.where(F.col("split") == "train").drop("split")
    train = smote_op(train_real, KEY, LABEL, feats, None, 5, seed)
    root = run_path(spark, "training_split")
    train.hint("rebalance").write.parquet(f"{root}/train")
    test.hint("rebalance").write.parquet(f"{root}/test")
    log.info("train and test tables written to %s", root)
    return spark.read.parquet(f"{root}/train"), spark.read.parquet(f"{root}/test"), feats


def build_training_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Rows per split and class: real customers and synthetic minority rows."""
    train, test, _ = balanced_training_split(spark, data_dir, seed=seed)
    both = train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    return both.groupBy("split", F.col(LABEL).cast("int").alias("churn")).agg(
        F.count_if(~F.col("synthetic")).alias("original_rows"), F.count_if(F.col("synthetic")).alias("synthetic_rows"))
