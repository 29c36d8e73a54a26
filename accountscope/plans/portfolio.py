"""Portfolio jobs on scored customers: exposure, bands, percentiles, rankings and checks.

Without fitted models these jobs use the closed-form stand-in scores
(churn probability = 1 - Renewal_Probability, forecast = ACV_USD / 4), which
makes every result reproducible and checkable; ``plans.fusion_jobs`` runs the
same operators on model scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.functions.exprs import risk_level as risk_level_expr
from accountscope.operators import fusion
from accountscope.operators.joins import require_unique
from accountscope.operators.ranking import seeded_sample as seeded_sample_op
from accountscope.plans.common import customers, log, scored_customers

KEY = "Customer_ID"


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability, forecast and expected revenue lost per customer."""
    return scored_customers(spark, data_dir).select(KEY, "churn_probability", "forecast", "revenue_at_risk_usd")


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """High / Medium / Low risk band of each customer's churn probability."""
    return scored_customers(spark, data_dir).select(
        KEY, "churn_probability", risk_level_expr("churn_probability").alias("risk_level")
    )


def engagement_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-adoption percentile and its High / Moderate / Low band."""
    cust = customers(spark, data_dir, KEY, "Feature_Adoption_Pct")
    return fusion.add_engagement_level(cust).select(KEY, "adoption_percentile", "engagement_level")


def percentile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk, revenue-potential and priority percentile scores across the portfolio."""
    scored = scored_customers(spark, data_dir).select(KEY, "churn_probability", "forecast", "revenue_at_risk_usd")
    return fusion.add_percentile_scores(scored).select(KEY, "risk_score", "revenue_potential_score", "priority_score")


def priority_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customers with the most revenue at risk."""
    return fusion.priority_accounts(scored_customers(spark, data_dir))


def fusion_summary(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Flat per-customer fusion table, grain-checked and written as a summary table."""
    summary = fusion.fusion_summary(scored_customers(spark, data_dir, "Feature_Adoption_Pct", "Cluster_Label"))
    if write:
        path = run_path(spark, "fusion_summary")
        summary.write.parquet(path)
        summary = spark.read.parquet(path)
        log.info("fusion summary written to %s", path)
    require_unique(summary, KEY)
    return summary


def fusion_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grain, completeness, exposure totals and high-risk concentration of the portfolio."""
    return fusion.fusion_quality(scored_customers(spark, data_dir, "Cluster_Label", "Health_Score"))


def risk_health_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of churn probability with the CRM health score."""
    return fusion.spearman(scored_customers(spark, data_dir, "Health_Score"), "churn_probability", "Health_Score")


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, exposure and mean churn probability per risk band and overall."""
    return fusion.portfolio_kpis(scored_customers(spark, data_dir))


def seeded_sample(spark: SparkSession, data_dir: str, size: int = 500, seed: int = 42) -> DataFrame:
    """A repeatable sample of up to 500 customers, every customer equally likely."""
    return seeded_sample_op(customers(spark, data_dir, KEY), KEY, size, seed)

