"""Jobs of the feature stage: reading, cleaning, roll-ups, joins and ratios.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
table per CRM table, and returns a DataFrame.  They are the building blocks of
``features.build_customer_features`` exposed one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.functions.exprs import is_valid_quarter, log_compress as log1p_clipped, quarter_key as quarter_key_expr, safe_div
from accountscope.operators import aggregates as agg
from accountscope.operators.cleaning import (
    MedianImputer,
    ModeImputer,
    clean_activity,
    data_columns,
    dedup_rows as dedup_rows_op,
    drop_identifiers as drop_identifiers_op,
    drop_null_keys as drop_null_keys_op,
    first_per_key,
    make_non_finite_null,
)
from accountscope.operators.derived import (
    engagement_ratio_exprs,
    revenue_ratio_exprs,
    tenure_features as tenure_features_op,
    usage_intensity_exprs,
)
from accountscope.operators.joins import (
    business_context as business_context_op,
    first_dimension_rows,
    grain_checked_join as grain_checked_join_op,
    join_dimensions as join_dimensions_op,
    join_fact_aggregates as join_fact_aggregates_op,
)
from accountscope.operators.ranking import approx_medians
from accountscope.plans.common import customers, log, numeric_account_columns, table
from accountscope.sources.schemas import ACCOUNT_CATEGORICALS, SCHEMAS, STAR_TABLES
from accountscope.sources.star_schema import ORDER_COL, read_star_schema

KEY = "Customer_ID"


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seven tables under declared schemas, write typed copies, and report their quality.

    The copies are Parquet below the shared folder; the report is computed
    from them, one row per table: rows read, rows with a NULL key, exact
    repeats beyond the first copy and (for accounts and dimensions) keys used
    by more than one row.
    """
    tables = read_star_schema(spark, data_dir)
    out_root = run_path(spark, "typed_tables")
    reports = []
    for name, df in tables.items():
        target = f"{out_root}/{name}"
        df.write.mode("errorifexists").parquet(target)
        typed = spark.read.schema(SCHEMAS[name]).parquet(target)
        key = STAR_TABLES[name]
        base = typed.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col(key).isNull()).alias("null_key_rows"),
        )
        distinct_rows = typed.dropDuplicates().agg(F.count(F.lit(1)).alias("_distinct"))
        if name in ("billing_transactions", "usage_snapshots", "engagement_log"):
            keys = spark.range(1).select(F.lit(0).cast("long").alias("repeated_keys"))
        else:
            keys = (
                typed.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("repeated_keys"))
            )
        reports.append(
            base.crossJoin(distinct_rows).crossJoin(keys).select(
                F.lit(name).alias("table_name"),
                "rows_read",
                "null_key_rows",
                (F.col("rows_read") - F.col("_distinct")).alias("repeated_rows"),
                "repeated_keys",
            )
        )
    log.info("typed copies written to %s", out_root)
    report = reduce(DataFrame.unionByName, reports)
    rows = report.collect()  # one per table
    for row in rows:
        log.info("%s: %d rows, %d exact repeats", row.table_name, row.rows_read, row.repeated_rows)
    return spark.createDataFrame(rows, report.schema)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing rows without exact replays (all twelve columns compared, NULLs equal)."""
    return dedup_rows_op(table(spark, data_dir, "billing_transactions"))


def dedup_keep_first(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """The first account row per Customer_ID in file order, all columns unchanged."""
    accounts = table(spark, data_dir, "accounts", ordered=True)
    first = first_per_key(accounts, KEY)
    if report:
        dropped = accounts.count() - first.count()
        log.info("dedup_keep_first: %d account rows dropped", dropped)
    return first.select(*[c for c in SCHEMAS["accounts"].names])


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement events that name a customer; repeated rows stay."""
    return drop_null_keys_op(table(spark, data_dir, "engagement_log"))


def drop_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows without CSM name and contract dates."""
    return drop_identifiers_op(customers(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric account columns with NULLs filled by the exact column median."""
    cust = customers(spark, data_dir)
    cols = numeric_account_columns(cust)
    imputer = MedianImputer(cols).fit(cust)
    log.info("fitted medians: %s", imputer.medians)
    return imputer.transform(cust.select(KEY, "Churn", *cols))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical account columns with NULLs filled by the most frequent value."""
    cust = customers(spark, data_dir, KEY, *ACCOUNT_CATEGORICALS)
    imputer = ModeImputer(list(ACCOUNT_CATEGORICALS)).fit(cust)
    log.info("fitted modes: %s", imputer.modes)
    return imputer.transform(cust)


def repair_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three account ratios with undefined values made missing and median-filled."""
    cust = customers(spark, data_dir)
    ratios = cust.select(
        KEY,
        safe_div("ACV_USD", "Licenses_Purchased").alias("revenue_per_license_usd"),
        safe_div("Lifetime_Revenue_USD", "Tenure_Months").alias("avg_monthly_revenue_usd"),
        safe_div("Escalated_Tickets", "Support_Tickets").alias("escalated_ticket_ratio"),
    )
    cols = ["revenue_per_license_usd", "avg_monthly_revenue_usd", "escalated_ticket_ratio"]
    cleaned = make_non_finite_null(ratios, cols)
    return MedianImputer(cols).fit(cleaned).transform(cleaned)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows read back from a table in the shared folder, so that later steps don't make them again."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_activity(table(spark, data_dir, "billing_transactions"))


def usage(spark: SparkSession, data_dir: str, keep_order: bool = False) -> DataFrame:
    return clean_activity(table(spark, data_dir, "usage_snapshots", ordered=keep_order), keep_order=keep_order)


def engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_activity(table(spark, data_dir, "engagement_log"))


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, sums, means and rates of billing rows per customer."""
    return agg.transaction_features(billing(spark, data_dir))


def customer_quarter_revenue(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """Net revenue per customer and valid fiscal quarter; malformed labels quarantined."""
    txn = billing(spark, data_dir)
    if report:
        log.info("customer_quarter_revenue: %d rows quarantined for their quarter label",
                 agg.quarantined_quarters(txn).count())
    return agg.customer_quarter_revenue(txn)


def quarterly_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std, extremes, latest and growth of each customer's quarterly revenue."""
    return agg.quarterly_revenue_profile(agg.customer_quarter_revenue(billing(spark, data_dir)))


def usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct months and fourteen usage means per customer."""
    return agg.usage_features(usage(spark, data_dir))


def usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean MAU of each customer's last three snapshot rows and its ratio to the overall mean."""
    return agg.usage_trend(usage(spark, data_dir, keep_order=True))


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, means and exact-match outcome rates of engagement events per customer."""
    return agg.engagement_features(engagement(spark, data_dir))


def fact_aggregates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The four customer-grain aggregates in output order.

    Billing and usage feed several aggregates each, so their cleaned rows are written once.
    """
    txn = written(billing(spark, data_dir), "billing")
    use = written(usage(spark, data_dir, keep_order=True), "usage")
    return [
        agg.transaction_features(txn),
        agg.quarterly_revenue_profile(agg.customer_quarter_revenue(txn)),
        agg.usage_features(use.drop(ORDER_COL)).join(agg.usage_trend(use), KEY, "left"),
        agg.engagement_features(engagement(spark, data_dir)),
    ]


def join_fact_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row with its billing, quarterly, usage and engagement aggregates."""
    ids = customers(spark, data_dir, KEY)
    return join_fact_aggregates_op(ids, fact_aggregates(spark, data_dir))


def dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: table(spark, data_dir, n, ordered=True) for n in ("geographies", "industries", "products")}


def join_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer row with geography, industry and product attributes, without fan-out."""
    cust = customers(spark, data_dir, KEY, "Geo_ID", "Industry_ID", "Product_ID")
    joined = join_dimensions_op(cust, dimensions(spark, data_dir))
    return joined.drop("Geo_ID", "Industry_ID", "Product_ID")


def business_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw account and dimension attributes for profiles and briefings."""
    return business_context_op(customers(spark, data_dir), dimensions(spark, data_dir))


def grain_checked_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with the first stored row of their geography; fails if the join would multiply customers."""
    cust = customers(spark, data_dir, KEY, "Geo_ID")
    geo = first_dimension_rows(table(spark, data_dir, "geographies", ordered=True), "Geo_ID")
    return grain_checked_join_op(cust, geo, "Geo_ID", ["Country", "Market_Tier"]).select(
        KEY, "Geo_ID", "Country", "Market_Tier"
    )


def quarter_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fiscal quarter labels with their integer key and a validity flag."""
    labels = table(spark, data_dir, "billing_transactions").select("Fiscal_Quarter").where(
        F.col("Fiscal_Quarter").isNotNull()
    ).distinct()
    return labels.select(
        "Fiscal_Quarter",
        quarter_key_expr("Fiscal_Quarter").alias("quarter_key"),
        is_valid_quarter("Fiscal_Quarter").alias("is_valid"),
    )


def tenure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract length, tenure and days to contract end, from the latest contract end."""
    return tenure_features_op(customers(spark, data_dir))


def usage_intensity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage intensity ratios from mean monthly usage and licence counts."""
    cust = customers(spark, data_dir, KEY, "Support_Tickets", "Licenses_Purchased", "Daily_Active_Users")
    joined = cust.join(agg.usage_features(usage(spark, data_dir)), KEY, "left")
    return joined.select(KEY, *usage_intensity_exprs())


def engagement_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and tickets per tenure month, escalation share and net sentiment."""
    cust = customers(spark, data_dir, KEY, "Tenure_Months", "Support_Tickets", "Escalated_Tickets")
    joined = cust.join(agg.engagement_features(engagement(spark, data_dir)), KEY, "left")
    return joined.select(KEY, *engagement_ratio_exprs())


def revenue_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, revenue per licence, add-on share, payment reliability, lifetime value."""
    return customers(spark, data_dir).select(KEY, *revenue_ratio_exprs())


def log_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """log(1 + x) of two skewed segmentation inputs, negatives clipped to zero."""
    cust = customers(spark, data_dir, KEY, "Lifetime_Revenue_USD", "Tenure_Months")
    mau = usage(spark, data_dir).groupBy(KEY).agg(F.avg("Monthly_Active_Users").alias("usage_mean_mau"))
    joined = cust.join(mau, KEY, "left")
    return joined.select(
        KEY,
        log1p_clipped("usage_mean_mau").alias("log_usage_mean_mau"),
        log1p_clipped(safe_div("Lifetime_Revenue_USD", "Tenure_Months")).alias("log_avg_monthly_revenue_usd"),
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based medians of every numeric account column, for very large tables."""
    cust = customers(spark, data_dir)
    return approx_medians(cust, numeric_account_columns(cust))
