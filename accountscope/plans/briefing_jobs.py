"""Briefing jobs: prompts, rendered documents and the audit of quoted dollar figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.functions.text import currency_amounts, grounded_figures
from accountscope.operators import briefings as br
from accountscope.plans.common import log, table


def briefings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "briefings")


def extract_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dollar amounts quoted in each briefing's body, ascending."""
    return briefings_table(spark, data_dir).select("Briefing_ID", currency_amounts(F.col("Body")).alias("amounts"))


def profile_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number a briefing may quote: its profile's numbers with period restatements."""
    return briefings_table(spark, data_dir).select(
        "Briefing_ID", grounded_figures(F.col("Profile_Json")).alias("figures"))


def audit_briefings(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Per briefing: amounts quoted, traced to the profile, and those needing review."""
    audited = br.audit(briefings_table(spark, data_dir))
    if write:
        path = run_path(spark, "briefing_audit")
        audited.write.parquet(path)
        log.info("audit records written to %s", path)
        return spark.read.parquet(path)
    return audited


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Briefings audited, fully traceable, figures quoted and flagged, truncated bodies."""
    b = briefings_table(spark, data_dir)
    return br.audit_summary(br.audit(b), b)


def briefing_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generator prompt for each briefed account, embedding its nested profile."""
    return br.briefing_prompts(briefings_table(spark, data_dir)).select("Briefing_ID", "Customer_ID", "prompt")


def _exposure(profile: F.Column) -> F.Column:
    return F.get_json_object(profile, "$.revenue_forecast.revenue_at_risk_usd").try_cast("double")


def briefing_documents(spark: SparkSession, data_dir: str, accounts: int = 5) -> DataFrame:
    """One markdown document for the top accounts by revenue at risk, latest briefing each."""
    b = briefings_table(spark, data_dir)
    latest = Window.partitionBy("Customer_ID").orderBy(F.col("Generated_At").desc(), F.col("Briefing_ID").desc())
    newest = b.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).withColumn(
        "_rar", _exposure(F.col("Profile_Json")))
    top = newest.orderBy(F.col("_rar").desc_nulls_last(), F.col("Customer_ID")).limit(accounts)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("_rar").desc_nulls_last(), F.col("Customer_ID"))))
    sections = br.render_sections(ranked)
    header = F.format_string("# Priority account briefings\n\nCombined revenue at risk: $%s\n\n",
                             F.format_number(F.coalesce(F.sum("_rar"), F.lit(0.0)), 2))
    total = ranked.agg(header.alias("header"))
    body = sections.agg(F.concat_ws("\n\n", F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "section"))), lambda s: s["section"])).alias("body"))
    return total.crossJoin(body).select(F.concat("header", "body").alias("document"))
