"""Plan checks: no Python in the feature plans and no whole-table windows over activity rows."""

import re

from accountscope.plans import diagnostics, prep


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_usage_trend_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(prep.usage_trend(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_feature_plans_stay_in_the_jvm(spark, sf001):
    for job in (prep.join_fact_aggregates, prep.transaction_features, prep.usage_features, prep.engagement_features):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_needed_account_columns_are_read(spark, sf001):
    read = re.search(r"ReadSchema: struct<([^>]*)>", diagnostics.class_balance(spark, sf001)._jdf.queryExecution().toString())
    columns = {c.split(":")[0] for c in read[1].split(",")}
    assert {c for c in columns if not c.startswith("_")} == {"Customer_ID", "Churn"}  # besides the row's place in its file
