"""Derived per-customer features: dates, usage intensity, support and revenue ratios.

All are projections over one row per customer.  The only global input is the
latest contract end, a one-row aggregate joined back as a broadcast scalar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountscope.functions.exprs import clip_lower, log_compress, parse_iso_date, safe_div

KEY = "Customer_ID"


def tenure_features(customers: DataFrame, key: str = KEY, keep: bool = False) -> DataFrame:
    """Contract length, tenure and days to contract end, from the latest contract end in the data."""
    dated = customers.withColumn("_start", parse_iso_date("Contract_Start_Date")).withColumn(
        "_end", parse_iso_date("Contract_End_Date")
    )
    ref = dated.agg(F.max("_end").alias("_ref"))
    with_ref = dated.crossJoin(F.broadcast(ref))
    feats = [
        F.datediff("_end", "_start").cast("int").alias("contract_duration_days"),
        F.datediff("_ref", "_start").cast("int").alias("tenure_days"),
        F.datediff("_end", "_ref").cast("int").alias("days_to_contract_end"),
        (F.col("Tenure_Months").cast("double") / F.lit(12.0)).alias("tenure_years"),
    ]
    if keep:
        return with_ref.select(*[c for c in customers.columns], *feats)
    return with_ref.select(key, *feats)


def usage_intensity_exprs() -> list:
    return [
        (safe_div("usage_mean_sessions_total", "usage_mean_mau") * F.col("usage_mean_session_minutes")).alias(
            "usage_intensity_score"
        ),
        safe_div("usage_mean_dau", "usage_mean_mau").alias("dau_mau_ratio"),
        safe_div("usage_mean_automations", "usage_mean_mau").alias("automation_density"),
        safe_div("Support_Tickets", "usage_mean_mau").alias("support_dependency_score"),
        safe_div("usage_mean_errors", "usage_mean_sessions_total").alias("error_rate_per_session"),
        safe_div("usage_mean_api_calls", "Licenses_Purchased").alias("api_calls_per_license"),
        safe_div("Daily_Active_Users", "Licenses_Purchased").alias("active_user_per_license"),
    ]


def engagement_ratio_exprs() -> list:
    return [
        safe_div(F.coalesce(F.col("eng_event_count"), F.lit(0)), "Tenure_Months").alias("events_per_tenure_month"),
        safe_div("Support_Tickets", "Tenure_Months").alias("tickets_per_tenure_month"),
        safe_div("Escalated_Tickets", "Support_Tickets").alias("escalated_ticket_ratio"),
        (F.col("eng_positive_sentiment_rate") - F.col("eng_negative_sentiment_rate")).alias(
            "engagement_quality_score"
        ),
    ]


def revenue_ratio_exprs() -> list:
    monthly = safe_div("Lifetime_Revenue_USD", "Tenure_Months")
    return [
        monthly.alias("avg_monthly_revenue_usd"),
        safe_div("ACV_USD", "Licenses_Purchased").alias("revenue_per_license_usd"),
        safe_div("Add_On_Revenue_USD", "ACV_USD").alias("addon_revenue_share"),
        safe_div(F.lit(1.0), F.lit(1.0) + clip_lower("Payment_Delay_Days", 0.0)).alias("payment_reliability_score"),
        (monthly * F.col("Tenure_Months").cast("double")).alias("clv_approximation_usd"),
    ]


DERIVED_COLUMNS = [
    "contract_duration_days", "tenure_days", "days_to_contract_end", "tenure_years",
    "usage_intensity_score", "dau_mau_ratio", "automation_density", "support_dependency_score",
    "error_rate_per_session", "api_calls_per_license", "active_user_per_license",
    "events_per_tenure_month", "tickets_per_tenure_month", "escalated_ticket_ratio",
    "engagement_quality_score", "avg_monthly_revenue_usd", "revenue_per_license_usd",
    "addon_revenue_share", "payment_reliability_score", "clv_approximation_usd",
]


def add_ratio_features(df: DataFrame) -> DataFrame:
    """Append the usage, engagement and revenue ratios to a joined customer table."""
    return df.select("*", *usage_intensity_exprs(), *engagement_ratio_exprs(), *revenue_ratio_exprs())


# Segmentation inputs compressed with log1p before scaling.
LOG_SCALED_FEATURES = [
    "usage_mean_mau", "usage_intensity_score", "events_per_tenure_month",
    "support_dependency_score", "avg_monthly_revenue_usd",
]


def log_compress_columns(df: DataFrame, columns: list[str], prefix: str = "log_") -> DataFrame:
    return df.select("*", *[log_compress(c).alias(prefix + c) for c in columns])
