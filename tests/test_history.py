"""Activity totals that grow load by load, on small built tables."""

from datetime import datetime

import pytest

from accountscope.plans.history import activity_history, add_activity, refresh_customer_activity, revenue_bridge
from accountscope.sources.schemas import SCHEMAS


@pytest.fixture
def write(spark, tmp_path):
    def tables(name, **rows):
        for kind in ("billing_transactions", "usage_snapshots", "engagement_log"):
            schema = SCHEMAS[kind]
            filled = [[row.get(f.name) for f in schema] for row in rows.get(kind, [])]
            spark.createDataFrame(filled, schema).write.parquet(f"{tmp_path}/{name}/{kind}.parquet")
        return f"{tmp_path}/{name}"

    return tables


def usage(customer, month, users, *loaded):
    return {"Customer_ID": customer, "Snapshot_Month": month, "Monthly_Active_Users": users, "Loaded_At": datetime(*loaded)}


def bill(customer, value, *loaded, quarter=None):
    return {"Customer_ID": customer, "Net_Revenue_USD": value, "Fiscal_Quarter": quarter, "Loaded_At": datetime(*loaded)}


def test_loads_build_on_stored_totals(spark, tmp_path, write):
    early = {"usage_snapshots": [usage(1, "2023-01", 10.0, 2023, 1, 31, 23, 59), usage(1, "2023-01", 10.0, 2023, 1, 31, 23, 59), usage(2, None, None, 2023, 1, 5)],
             "billing_transactions": [bill(1, 5.0, 2023, 2, 1), bill(None, 9.0, 2023, 2, 1), bill(3, None, 2023, 1, 1)]}
    # Late rows describe an early month again; customer 4 comes with them.
    late = {"usage_snapshots": [usage(1, "2023-01", 30.0, 2023, 12, 31), usage(1, "2022-12", None, 2024, 1, 1)],
            "billing_transactions": [bill(1, -2.0, 2024, 1, 2), bill(4, 1.0, 2023, 12, 2)], "engagement_log": [{"Customer_ID": 4, "Loaded_At": datetime(2024, 1, 3)}]}
    data = write("all", **{kind: early.get(kind, []) + late.get(kind, []) for kind in late})
    want = {
        (1, "2023-01"): (0, 0.0, 1, 10.0, 0, False), (1, "2023-02"): (1, 5.0, 1, 10.0, 0, False), (1, "2023-12"): (1, 5.0, 1, 20.0, 0, False),
        (1, "2024-01"): (2, 3.0, 2, 20.0, 0, True), (2, "2023-01"): (0, 0.0, 0, None, 0, True), (3, "2023-01"): (1, 0.0, 0, None, 0, True),
        (4, "2023-12"): (1, 1.0, 0, None, 0, False), (4, "2024-01"): (1, 1.0, 0, None, 1, True),
    }

    def found(rows):
        rows = rows.collect()
        assert len(rows) == len({tuple(r)[:2] for r in rows})
        return {tuple(r)[:2]: tuple(r)[2:] for r in rows}

    assert found(refresh_customer_activity(spark, data)) == want
    once, monthly = f"{tmp_path}/once", f"{tmp_path}/monthly"
    add_activity(spark, data, once)
    assert found(activity_history(spark, once)) == want
    for month in ("2023-01", "2023-02", "2023-12", "2023-12", "2024-01"):
        add_activity(spark, data, monthly, month)
        if month == "2023-02":  # the table of early rows alone, which are not read again, gives the same totals
            assert found(activity_history(spark, monthly)) == found(refresh_customer_activity(spark, write("early", **early)))
    assert found(activity_history(spark, monthly)) == want
    # Rows of stored months are not read again: a run over tables without them adds nothing and loses nothing.
    assert found(refresh_customer_activity(spark, write("none"), monthly)) == want
    assert refresh_customer_activity(spark, f"{tmp_path}/none").count() == 0


def test_revenue_bridge_adds_up(spark, write):
    def year(customer, value, *quarters):
        return [bill(customer, value, 2024, 1, 1, quarter=q) for q in quarters]

    data = write("bridge", billing_transactions=[
        *year(1, 10.0, "Q1-2022", "Q1-2023"), *year(1, 5.0, "Q4-2023"), *year(2, 7.0, "Q2-2022"), *year(3, 4.0, "Q3-2023"), *year(4, 9.0, "Q4-2022"),
        *year(4, 3.0, "Q2-2023"), *year(5, 2.0, "Q1-2022"), *year(5, -2.0, "Q2-2022"), *year(6, 1e6, "q4-2023", "Q4-2023 ", "Q5-2023"), *year(None, 1e6, "Q4-2023"), *year(7, None, "Q1-2024")])
    rows = {r.Fiscal_Quarter: r for r in revenue_bridge(spark, data).collect()}
    assert set(rows) == {"Q4-2023", "Q1-2024"}
    assert tuple(rows["Q4-2023"])[1:] == (26.0, 4.0, 5.0, 6.0, 7.0, 22.0, 3, 1, pytest.approx(18 / 26), pytest.approx(13 / 26))
    for r in rows.values():
        assert r.opening_usd + r.new_usd + r.expansion_usd - r.contraction_usd - r.lost_usd == pytest.approx(r.closing_usd)
    assert revenue_bridge(spark, write("nothing")).count() == 0
