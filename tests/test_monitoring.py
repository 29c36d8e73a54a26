"""Drift and window features on small built tables."""

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from accountscope.operators.drift import stability_index
from accountscope.plans.monitoring import build_window_features
from accountscope.sources.schemas import SCHEMAS


def plain_index(before, after):
    known = sorted(v for v in before if v is not None)
    cuts = [next(v for n, v in enumerate(known, 1) if 10 * n >= i * len(known)) for i in range(1, 10)] if known else []

    def shares(values):
        bins = [10 if v is None else sum(c < v for c in cuts) for v in values]
        return [max(bins.count(b) / len(bins), 0.0001) for b in range(11)]

    return sum((c - b) * math.log(c / b) for b, c in zip(shares(before), shares(after), strict=True))


def test_index_equals_plain_version(spark):
    rng = random.Random(3)
    draws = {
        "same": lambda p: rng.choice([1.0, 2.0, None]), "moved": lambda p: rng.gauss(int(p), 1), "missing": lambda p: None,
        "later": lambda p: None if p == "0" else 5.0, "gone": lambda p: 5.0 if p == "0" else None, "few": lambda p: rng.choice([None] * 40 + [7.0]),
    }
    rows = [(p, *[draw(p) for draw in draws.values()]) for p in "0" * 137 + "1" * 60 + "2"]
    table = spark.createDataFrame(rows, "period string, " + ", ".join(f"{m} double" for m in draws))
    found = {(r.period, r.measure): (r.rows, r.psi) for r in stability_index(table, "period", "0", list(draws)).collect()}
    assert len(found) == 2 * len(draws)
    for (period, measure), (n, psi) in found.items():
        column = list(draws).index(measure) + 1
        before, after = ([r[column] for r in rows if r[0] == p] for p in ("0", period))
        assert n == len(after) and psi >= 0 and math.isclose(psi, plain_index(before, after), abs_tol=1e-12)
    alone = stability_index(table.where("period != '0'"), "period", "0", ["same"]).collect()
    assert len(alone) == 2 and all(r.psi is None for r in alone)
    assert stability_index(table.where("false"), "period", "0", ["same"]).count() == 0


@pytest.fixture
def facts(spark, tmp_path):
    """Writes tables of customer 1 with the given (quarter, month, revenue, users, loaded) rows."""

    def write(name, rows):
        def table(kind, values):
            schema = SCHEMAS[kind]
            filled = [[v.get(f.name) for f in schema] for v in values]
            spark.createDataFrame(filled, schema).write.parquet(f"{tmp_path}/{name}/{kind}.parquet")

        table("accounts", [{"Customer_ID": 1, "Churn": 0}, {"Customer_ID": 1, "Churn": 0}, {"Customer_ID": 2, "Churn": 0}])
        table("billing_transactions", [{"Customer_ID": 1, "Fiscal_Quarter": q, "Net_Revenue_USD": v, "Loaded_At": at} for q, _, v, _, at in rows])
        table("usage_snapshots", [{"Customer_ID": 1, "Snapshot_Month": m, "Monthly_Active_Users": u, "Loaded_At": at} for _, m, _, u, at in rows])
        table("engagement_log", [{"Customer_ID": 1, "Logged_At": at, "Loaded_At": at} for *_, at in rows])
        found = build_window_features(spark, f"{tmp_path}/{name}").orderBy("Customer_ID", "prediction_date").collect()
        return {(r.Customer_ID, str(r.prediction_date)): tuple(r)[2:] for r in found}

    return write


def test_window_features(facts):
    rows = [
        ("Q1-2022", "2022-01", 100.0, 10.0, datetime(2022, 2, 1)), ("Q1-2022", "2022-01", 100.0, 10.0, datetime(2022, 2, 1)),  # an exact repeat
        ("Q4-2022", "2022-12", 20.005, None, datetime(2023, 1, 31, 23, 59)), ("Q4-2021", "2021-12", 1e6, 1e6, datetime(2021, 12, 1)),
        ("Q1-2023", "2023-01", 7.0, 30.0, datetime(2023, 1, 31)), ("Q2-2023", "2023-04", 3.0, 4.0, datetime(2025, 1, 1)),
        ("q4-2022", "2022-13", 1e6, 1e6, datetime(2022, 12, 1)), (None, None, 1e6, 1e6, datetime(2022, 12, 2)),
    ]
    found = facts("first", rows)
    assert len(found) == 14 and found[2, "2023-02-01"] == (0.0, 0, None, 0, 0.0)
    assert found[1, "2023-02-01"] == (pytest.approx(120.0, abs=0.011), 2, 10.0, 3, 3.0)
    # Rows loaded on or after a date never change its features.
    late = facts("second", [*rows, ("Q3-2022", "2022-07", 50.0, 99.0, datetime(2023, 2, 1)), ("Q3-2022", "2022-08", 50.0, 99.0, datetime(2023, 6, 1))])
    assert late[1, "2023-02-01"] == found[1, "2023-02-01"]
    assert late[1, "2023-05-01"][1] == found[1, "2023-05-01"][1] + 1 and late[1, "2023-08-01"][1] == found[1, "2023-08-01"][1] + 2
