"""Jobs that watch the inputs of trained models and build their training tables without later knowledge."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.functions.exprs import quarter_key
from accountscope.operators.aggregates import USAGE_MEANS
from accountscope.operators.cleaning import dedup_rows
from accountscope.operators.drift import stability_index
from accountscope.plans.common import log, table

MONTH_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"
#: A larger stability index calls for retraining.
RETRAIN_INDEX = 0.2
BASELINE_YEAR = "2022"

PREDICTION_DATES = [date(2023 + month // 12, month % 12 + 1, 1) for month in range(1, 20, 3)]
#: Features look back so many whole quarters before the quarter of the prediction date.
WINDOW_QUARTERS = 4


def written(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """The rows, read back from a new folder of the job."""
    path = run_path(spark, job)
    rows.write.parquet(path)
    log.info("%s written to %s", job, path)
    return spark.read.parquet(path)


def monitor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability index of each usage measure per month against the baseline year, and whether it calls for retraining."""
    usage = dedup_rows(table(spark, data_dir, "usage_snapshots")).where(F.col("Snapshot_Month").rlike(MONTH_PATTERN))
    year = F.substring("Snapshot_Month", 1, 4)
    period = F.when(year == BASELINE_YEAR, BASELINE_YEAR).when(year > BASELINE_YEAR, F.col("Snapshot_Month"))
    rows = usage.withColumn("snapshot_month", period).where(F.col("snapshot_month").isNotNull())
    index = stability_index(rows, "snapshot_month", BASELINE_YEAR, [measure for _, measure in USAGE_MEANS])
    return written(spark, index.select(
        "snapshot_month", "measure", F.col("rows").alias("month_rows"), "psi", (F.col("psi") > RETRAIN_INDEX).alias("retrain")), "drift_report")


def _quarter_number(year: Column, quarter: Column) -> Column:
    """Counts quarters, so that neighbours differ by one."""
    return year.cast("int") * 4 + quarter.cast("int")


def windows(spark: SparkSession, data_dir: str, dates: list[date], revenue: dict[str, Column]) -> DataFrame:
    """Each distinct customer at each prediction date: activity loaded before it, and what ``revenue`` sums up.

    Activity covers the four quarters before the date's own.  Each fact row is read once and counts for the
    dates whose window holds it; facts are summed up per customer and date before they meet the customers.
    The columns in ``revenue`` aggregate billing rows of the window (``seen``) and of the quarter after the
    date's own (not ``seen``), whenever loaded; ``back`` says how many quarters before the own one a row lies.
    """
    moments = spark.createDataFrame([(d, d.year * 4 + (d.month + 2) // 3) for d in dates], "prediction_date date, own_quarter int")

    def in_windows(name: str, quarter: Column, *columns: str) -> DataFrame:
        """The distinct rows once for each date that they count for, as feature or as label."""
        rows = dedup_rows(table(spark, data_dir, name).where(F.col("Customer_ID").isNotNull()))
        rows = rows.select("Customer_ID", "Loaded_At", quarter.alias("quarter"), *columns).where(F.col("quarter").isNotNull())
        back = F.col("own_quarter") - F.col("quarter")
        seen = back.between(1, WINDOW_QUARTERS) & (F.col("Loaded_At") < F.col("prediction_date"))
        placed = rows.join(F.broadcast(moments), seen | (back == -1))
        return placed.select("Customer_ID", "prediction_date", "Loaded_At", back.alias("back"), seen.alias("seen"), *columns).groupBy("prediction_date", "Customer_ID")

    key = quarter_key("Fiscal_Quarter")
    month = F.when(F.col("Snapshot_Month").rlike(MONTH_PATTERN), F.col("Snapshot_Month"))
    seen = F.col("seen")
    billed = in_windows("billing_transactions", _quarter_number(F.floor(key / 100), key % 100), "Net_Revenue_USD").agg(
        F.count_if(seen).alias("transactions"), *[total.alias(name) for name, total in revenue.items()])
    used = in_windows("usage_snapshots", _quarter_number(F.substring(month, 1, 4), F.ceil(F.substring(month, 6, 2).cast("int") / 3)),
                      "Monthly_Active_Users").agg(F.avg(F.when(seen, F.col("Monthly_Active_Users"))).alias("mean_monthly_active_users"))
    engaged = in_windows("engagement_log", _quarter_number(F.year("Logged_At"), F.quarter("Logged_At"))).agg(
        F.count_if(seen).alias("engagement_events"))

    rows = table(spark, data_dir, "accounts").select("Customer_ID").distinct().crossJoin(F.broadcast(moments.select("prediction_date")))
    for facts in (billed, used, engaged):
        rows = rows.join(facts, ["prediction_date", "Customer_ID"], "left")
    return rows.fillna(0, ["transactions", "engagement_events", *revenue])


def build_window_features(spark: SparkSession, data_dir: str, dates: list[date] = PREDICTION_DATES) -> DataFrame:
    """Features of each customer at each prediction date, from what was loaded before it, and the revenue to predict.

    Features cover the four quarters before the date's own.  The label is the revenue of the
    quarter after it, whenever loaded.
    """

    def cents(rows: Column) -> Column:
        return F.round(F.sum(F.when(rows, F.col("Net_Revenue_USD"))) * 100) / 100

    found = windows(spark, data_dir, dates, {"revenue_usd": cents(F.col("seen")), "next_quarter_revenue_usd": cents(~F.col("seen"))})
    return written(spark, found.select(
        "prediction_date", "Customer_ID", "revenue_usd", "transactions", "mean_monthly_active_users", "engagement_events",
        "next_quarter_revenue_usd"), "window_features")
