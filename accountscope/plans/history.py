"""Jobs that follow customers through time: yearly revenue movements and activity totals after each load."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.functions.exprs import quarter_key, safe_div
from accountscope.operators.cleaning import dedup_rows
from accountscope.plans.common import log, table

#: Revenue of four quarters below this counts as none.
LEAST_REVENUE = 0.01

FACT_TABLES = ["billing_transactions", "usage_snapshots", "engagement_log"]
TOTALS = {"transactions": "bigint", "revenue_usd": "double", "usage_months": "bigint", "users_total": "double",
          "users_known": "bigint", "engagement_events": "bigint"}
TOTALS_SCHEMA = "Customer_ID bigint, load_month string, " + ", ".join(f"{name} {kind}" for name, kind in TOTALS.items())


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How revenue of the year up to each quarter came about from the year before: won, grown, shrunk and lost customers.

    Rows are summed up per customer and quarter first; each sum then counts for the eight
    quarters whose two years hold it.  Quarters without two full years before their end are left out.
    """
    billing = table(spark, data_dir, "billing_transactions")
    key = quarter_key("Fiscal_Quarter")
    billing = billing.where(F.col("Customer_ID").isNotNull() & key.isNotNull())
    number = F.floor(key / 100) * 4 + key % 100
    quarters = billing.select("Fiscal_Quarter", number.alias("quarter")).distinct()
    earliest = quarters.agg(F.min("quarter").alias("earliest"))
    quarters = quarters.join(F.broadcast(earliest), F.col("quarter") >= F.col("earliest") + 7).drop("earliest")

    sums = dedup_rows(billing).groupBy("Customer_ID", number.alias("billed")).agg(F.sum("Net_Revenue_USD").alias("revenue"))
    placed = sums.withColumn("quarter", F.explode(F.sequence("billed", F.col("billed") + 7))).join(quarters, "quarter")
    recent = F.col("quarter") - F.col("billed") < 4

    def year(part: Column) -> Column:
        total = F.sum(F.when(part, F.col("revenue")))
        return F.when(total >= LEAST_REVENUE, total).otherwise(0.0)

    moved = placed.groupBy("Fiscal_Quarter", "Customer_ID").agg(year(recent).alias("now"), year(~recent).alias("before"))
    now, before = F.col("now"), F.col("before")
    stayed = (now > 0) & (before > 0)

    def total(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0.0))

    bridge = moved.groupBy("Fiscal_Quarter").agg(
        F.sum(before).alias("opening_usd"), total(now, before == 0).alias("new_usd"),
        total(now - before, stayed & (now > before)).alias("expansion_usd"), total(before - now, stayed & (now < before)).alias("contraction_usd"),
        total(before, now == 0).alias("lost_usd"), F.sum(now).alias("closing_usd"),
        F.count_if(before > 0).alias("opening_customers"), F.count_if((before > 0) & (now == 0)).alias("lost_customers"))
    return bridge.select(
        "*", safe_div(F.col("closing_usd") - F.col("new_usd"), "opening_usd").alias("net_retention"),
        safe_div(F.col("opening_usd") - F.col("contraction_usd") - F.col("lost_usd"), "opening_usd").alias("gross_retention"))


def _month_after(month: str) -> date:
    year, number = int(month[:4]), int(month[5:])
    return date(year + number // 12, number % 12 + 1, 1)


def _stored_loads(spark: SparkSession, store: str) -> list:
    """(last_month, totals, months) of each finished load: its newest month and where its two tables are."""
    try:
        return spark.read.schema("last_month string, totals string, months string").json(f"{store}/loads").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def add_activity(spark: SparkSession, data_dir: str, store: str, through: str | None = None) -> None:
    """Adds to ``store`` the totals after each month loaded since the last one in it, up to month ``through`` (yyyy-MM).

    Only rows of those months are read, so call it when a month is complete.  Each changed
    customer's totals continue from the latest stored ones.  Files of a load count once it is listed as
    finished: one that broke off leaves no trace in the totals, and one that is run again finds nothing new.
    """
    loads = _stored_loads(spark, store)
    last = max((load["last_month"] for load in loads), default=None)
    keys = ["Customer_ID", "load_month"]

    def new_rows(name: str, *columns: str) -> DataFrame:
        rows = table(spark, data_dir, name).where(F.col("Customer_ID").isNotNull())
        if last is not None:
            rows = rows.where(F.col("Loaded_At") >= F.lit(_month_after(last)))
        if through is not None:
            rows = rows.where(F.col("Loaded_At") < F.lit(_month_after(through)))
        return dedup_rows(rows).select("Customer_ID", F.date_format("Loaded_At", "yyyy-MM").alias("load_month"), *columns)

    load = uuid.uuid4().hex
    months_path, totals_path = f"{store}/months/{load}", f"{store}/totals/{load}"
    used = new_rows("usage_snapshots", "Snapshot_Month", "Monthly_Active_Users").groupBy(*keys, "Snapshot_Month").agg(
        F.sum("Monthly_Active_Users").alias("users_total"), F.count("Monthly_Active_Users").alias("users_known"))
    first = F.min("load_month").over(Window.partitionBy("Customer_ID", "Snapshot_Month")) == F.col("load_month")
    used = used.withColumn("is_new", first & F.col("Snapshot_Month").isNotNull())
    if loads:
        known = spark.read.parquet(*[done["months"] for done in loads]).where("is_new").select("Customer_ID", "Snapshot_Month", F.lit(True).alias("known"))
        used = used.join(known, ["Customer_ID", "Snapshot_Month"], "left").withColumn("is_new", F.col("is_new") & F.col("known").isNull()).drop("known")
    used.write.parquet(months_path)

    changes = [
        new_rows("billing_transactions", "Net_Revenue_USD").groupBy(*keys).agg(
            F.count(F.lit(1)).alias("transactions"), F.sum("Net_Revenue_USD").alias("revenue_usd")),
        spark.read.parquet(months_path).groupBy(*keys).agg(
            F.count_if("is_new").alias("usage_months"), F.sum("users_total").alias("users_total"), F.sum("users_known").alias("users_known")),
        new_rows("engagement_log").groupBy(*keys).agg(F.count(F.lit(1)).alias("engagement_events")),
    ]
    change = changes[0].unionByName(changes[1], True).unionByName(changes[2], True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in TOTALS])
    so_far = Window.partitionBy("Customer_ID").orderBy("load_month")
    running = change.select(*keys, *[F.sum(name).over(so_far).alias(name) for name in TOTALS])
    if loads:
        latest = _stored_totals(spark, loads).groupBy("Customer_ID").agg(F.max_by(F.struct(*TOTALS), "load_month").alias("before"))
        running = running.join(latest, "Customer_ID", "left").select(
            *keys, *[(F.col(name) + F.coalesce(f"before.{name}", F.lit(0))).alias(name) for name in TOTALS])
    running.select(*keys, *[F.col(name).cast(kind).alias(name) for name, kind in TOTALS.items()]).write.parquet(totals_path)

    newest = spark.read.schema(TOTALS_SCHEMA).parquet(totals_path).agg(F.max("load_month")).first()[0]
    if newest is not None:
        spark.createDataFrame([(newest, totals_path, months_path)], "last_month string, totals string, months string").write.mode("append").json(f"{store}/loads")
        log.info("activity totals up to %s added to %s", newest, store)


def _stored_totals(spark: SparkSession, loads: list) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(*[load["totals"] for load in loads])


def activity_history(spark: SparkSession, store: str) -> DataFrame:
    """Each customer's stored totals after every month that brought new rows; the latest are marked as current."""
    later = F.lead("load_month").over(Window.partitionBy("Customer_ID").orderBy("load_month"))
    return _stored_totals(spark, _stored_loads(spark, store)).select(
        "Customer_ID", "load_month", "transactions", "revenue_usd", "usage_months",
        safe_div("users_total", "users_known").alias("mean_monthly_active_users"), "engagement_events", later.isNull().alias("is_current"))


def refresh_customer_activity(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Activity totals of each customer after every load month, kept current from newly loaded rows alone.

    ``store`` is the folder that keeps the totals from run to run.  Without it a new one is
    filled in two steps: the months before the newest, then the newest month on top of them.
    """
    if store is None:
        store = run_path(spark, "customer_activity")
        newest = [table(spark, data_dir, name).agg(F.date_format(F.add_months(F.max("Loaded_At"), -1), "yyyy-MM")).first()[0] for name in FACT_TABLES]
        add_activity(spark, data_dir, store, max((month for month in newest if month), default=None))
    add_activity(spark, data_dir, store)
    return activity_history(spark, store)
