"""Customer-grain roll-ups of the three activity facts.

Each function expects activity rows that have already lost exact replays and
NULL customer ids (``cleaning.clean_activity``) and returns one row per
customer.  All aggregates are algebraic (count, sum, avg, max, count_if), so
Spark combines them map-side and a customer holding a large share of the rows
costs no more than any other in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountscope.functions.exprs import (
    count_if_equal,
    is_valid_quarter,
    quarter_key,
    rate_of,
    safe_div,
)
from accountscope.sources.star_schema import ORDER_COL

KEY = "Customer_ID"


def transaction_features(txn: DataFrame, key: str = KEY) -> DataFrame:
    """Counts, sums, means, max and rates of billing rows per customer."""
    return txn.groupBy(key).agg(
        F.count("Transaction_ID").alias("txn_count"),
        count_if_equal("Transaction_Type", "Renewal").alias("txn_renewal_count"),
        F.coalesce(F.sum("Net_Revenue_USD"), F.lit(0.0)).alias("txn_total_revenue_usd"),
        F.avg("Net_Revenue_USD").alias("txn_mean_revenue_usd"),
        F.coalesce(F.sum("Total_Billed_USD"), F.lit(0.0)).alias("txn_total_billed_usd"),
        F.coalesce(F.sum("Add_On_Revenue_USD"), F.lit(0.0)).alias("txn_addon_revenue_usd"),
        F.avg("Discount_Pct").alias("txn_mean_discount_pct"),
        F.avg("Payment_Delay_Days").alias("txn_mean_payment_delay_days"),
        F.max("Payment_Delay_Days").alias("txn_max_payment_delay_days"),
        rate_of("Auto_Renewal", "Yes").alias("txn_auto_renewal_rate"),
        (F.lit(1.0) - rate_of("Payment_Status", "Paid")).alias("txn_failed_payment_rate"),
    )


def quarantined_quarters(txn: DataFrame) -> DataFrame:
    """Rows whose Fiscal_Quarter is NULL or malformed; they are left out of quarterly sums."""
    return txn.where(~is_valid_quarter("Fiscal_Quarter"))


def customer_quarter_revenue(txn: DataFrame, key: str = KEY) -> DataFrame:
    """Net revenue per customer and valid quarter; quarters without rows are absent."""
    valid = txn.where(is_valid_quarter("Fiscal_Quarter"))
    return valid.groupBy(key, "Fiscal_Quarter").agg(
        F.coalesce(F.sum("Net_Revenue_USD"), F.lit(0.0)).alias("net_revenue_usd")
    ).withColumn("quarter_key", quarter_key("Fiscal_Quarter")).select(
        key, "Fiscal_Quarter", "quarter_key", "net_revenue_usd"
    )


def quarterly_revenue_profile(quarterly: DataFrame, key: str = KEY) -> DataFrame:
    """Level, spread, extremes, latest value and growth of each customer's quarterly sums."""
    prof = quarterly.groupBy(key).agg(
        F.avg("net_revenue_usd").alias("quarterly_revenue_mean"),
        F.stddev_samp("net_revenue_usd").alias("quarterly_revenue_std"),
        F.max("net_revenue_usd").alias("quarterly_revenue_max"),
        F.min("net_revenue_usd").alias("quarterly_revenue_min"),
        F.max_by("net_revenue_usd", "quarter_key").alias("quarterly_revenue_last"),
        F.count(F.lit(1)).alias("active_quarters"),
    )
    return prof.withColumn(
        "quarterly_revenue_growth_ratio",
        safe_div("quarterly_revenue_last", "quarterly_revenue_mean"),
    )


# Usage output columns and the snapshot column each one averages.
USAGE_MEANS = [
    ("usage_mean_dau", "Daily_Active_Users"),
    ("usage_mean_mau", "Monthly_Active_Users"),
    ("usage_mean_feature_adoption_pct", "Feature_Adoption_Pct"),
    ("usage_mean_api_calls", "API_Calls_Monthly"),
    ("usage_mean_license_utilization_pct", "License_Utilization_Pct"),
    ("usage_mean_sessions_total", "Sessions_Total"),
    ("usage_mean_session_minutes", "Avg_Session_Min"),
    ("usage_mean_mobile_sessions_pct", "Mobile_Sessions_Pct"),
    ("usage_mean_integrations_active", "Integrations_Active"),
    ("usage_mean_automations", "Automations_Triggered"),
    ("usage_mean_reports", "Reports_Generated"),
    ("usage_mean_storage_gb", "Storage_Used_GB"),
    ("usage_mean_errors", "Errors_Logged"),
    ("usage_mean_uptime_pct", "Uptime_Pct"),
]


def usage_features(usage: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct months observed and fourteen means per customer."""
    return usage.groupBy(key).agg(
        F.count_distinct("Snapshot_Month").alias("usage_months_observed"),
        *[F.avg(src).alias(out) for out, src in USAGE_MEANS],
    )


def usage_trend(usage: DataFrame, recent_rows: int = 3, key: str = KEY) -> DataFrame:
    """Mean MAU over each customer's last ``recent_rows`` rows and its ratio to the overall mean.

    Rows are ordered by Snapshot_Month as text with NULL months last, ties in
    file order (``_ord``, kept by ``dedup_rows(keep_order=True)``).  The filter
    on ``row_number() <= 3`` lets Spark plan a partial WindowGroupLimit before
    the shuffle, so a customer with millions of snapshots sends only three rows
    per task to the window.
    """
    order = [F.col("Snapshot_Month").desc_nulls_first()]
    if ORDER_COL in usage.columns:
        order.append(F.col(ORDER_COL).desc())
    w = Window.partitionBy(key).orderBy(*order)
    recent = (
        usage.select(key, "Snapshot_Month", "Monthly_Active_Users", *([ORDER_COL] if ORDER_COL in usage.columns else []))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= recent_rows)
        .groupBy(key)
        .agg(F.avg("Monthly_Active_Users").alias("usage_recent_mau"))
    )
    overall = usage.groupBy(key).agg(F.avg("Monthly_Active_Users").alias("_mean_mau"))
    return recent.join(overall, key).select(
        key, "usage_recent_mau", safe_div("usage_recent_mau", "_mean_mau").alias("usage_trend_ratio")
    )


ENGAGEMENT_RATES = [
    ("eng_negative_sentiment_rate", "Sentiment", "Negative"),
    ("eng_positive_sentiment_rate", "Sentiment", "Positive"),
    ("eng_sla_breach_rate", "SLA_Breached", "Yes"),
    ("eng_escalation_rate", "Escalated_To_Manager", "Yes"),
    ("eng_follow_up_rate", "Follow_Up_Required", "Yes"),
    ("eng_unresolved_rate", "Resolution_Status", "Open"),
]


def engagement_features(events: DataFrame, key: str = KEY) -> DataFrame:
    """Event count, two means, six exact-match rates over all rows, distinct event types."""
    return events.groupBy(key).agg(
        F.count("Engagement_Event_ID").alias("eng_event_count"),
        F.avg("Score").alias("eng_mean_score"),
        F.avg("Resolution_Days").alias("eng_mean_resolution_days"),
        *[rate_of(c, v).alias(out) for out, c, v in ENGAGEMENT_RATES],
        F.count_distinct("Event_Type").alias("eng_distinct_event_types"),
    )


def revenue_by_quarter(txn: DataFrame) -> DataFrame:
    """Portfolio net revenue per valid fiscal quarter, in time order."""
    valid = txn.where(is_valid_quarter("Fiscal_Quarter"))
    return (
        valid.groupBy("Fiscal_Quarter")
        .agg(
            F.coalesce(F.sum("Net_Revenue_USD"), F.lit(0.0)).alias("total_net_revenue_usd"),
            F.avg("Net_Revenue_USD").alias("mean_net_revenue_usd"),
            F.count("Net_Revenue_USD").alias("transactions"),
        )
        .withColumn("quarter_key", quarter_key("Fiscal_Quarter"))
        .select("Fiscal_Quarter", "quarter_key", "total_net_revenue_usd", "mean_net_revenue_usd", "transactions")
        .orderBy("quarter_key")
    )
