"""Past revenue forecasts on small built tables."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from accountscope.plans.backtest import backtest_revenue_model, revenue_forecasts
from accountscope.sources.schemas import SCHEMAS


@pytest.fixture
def write(spark, tmp_path):
    def tables(name, customers, bills):
        rows = {"accounts": [{"Customer_ID": c, "Churn": 0} for c in customers], "usage_snapshots": [], "engagement_log": [],
                "billing_transactions": [{"Customer_ID": c, "Fiscal_Quarter": q, "Net_Revenue_USD": v, "Loaded_At": at} for c, q, v, at in bills]}
        for kind, values in rows.items():
            filled = [[v.get(f.name) for f in SCHEMAS[kind]] for v in values]
            spark.createDataFrame(filled, SCHEMAS[kind]).write.parquet(f"{tmp_path}/{name}/{kind}.parquet")
        return f"{tmp_path}/{name}"

    return tables


def test_forecasts_know_only_the_past(spark, write):
    rng = random.Random(4)
    # Customers whose revenue grows by a tenth each quarter, which the simple forecast misses.
    bills = [(c, f"Q{n % 4 + 1}-{2022 + n // 4}", 100.0 * c * 1.1 ** n + rng.random(), datetime(2022 + n // 4, n % 4 * 3 + 1, 1) + timedelta(days=95))
             for c in range(1, 31) for n in range(12)]
    bills = [*bills, *bills[:20]]  # loaded twice
    found = {r.prediction_date: r for r in backtest_revenue_model(spark, write("growing", [*range(1, 31), 1, 2], bills)).collect()}
    assert sorted(found) == [date(2023, 8, 1), date(2023, 11, 1), date(2024, 2, 1), date(2024, 5, 1), date(2024, 8, 1)]
    first = found[date(2023, 8, 1)]
    assert first.customers == 30 and first.actual_usd == pytest.approx(sum(v for _, q, v, _ in bills[:360] if q == "Q4-2023"))
    assert all(r.model_mae < r.baseline_mae and r.model_rmse < r.baseline_rmse for r in found.values())
    # Rows loaded on a date or later change no forecast of that date, whatever quarter they are for.
    day = datetime(2024, 2, 1)
    late = [(c, q, 1e5 * c, day) for c in (1, 2, 31) for q in ("Q1-2022", "Q2-2023", "Q3-2023", "Q4-2023", "Q2-2024")]

    def forecasts(name, rows):
        kept = revenue_forecasts(spark, write(name, range(1, 32), rows)).where(F.col("prediction_date") <= F.lit(day.date()))
        return {(r.prediction_date, r.Customer_ID): (r.forecast, r.simple_forecast) for r in kept.collect()}

    before, after = forecasts("before", bills), forecasts("after", bills + late)
    assert len(before) == 93 and before.keys() == after.keys()
    assert max(abs(a - b) for k in before for a, b in zip(before[k], after[k])) < 0.01


def test_tables_without_rows(spark, write):
    assert backtest_revenue_model(spark, write("empty", [], [])).count() == 0
    idle = backtest_revenue_model(spark, write("idle", [1, 2], [])).collect()
    assert len(idle) == 5 and all((r.customers, r.forecast_usd, r.model_mae, r.baseline_mae) == (2, 0.0, 0.0, 0.0) for r in idle)
