"""Operator tests on small rows built here, including odd values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from accountscope.operators import evaluation as ev
from accountscope.operators import segmentation as sg
from accountscope.operators.aggregates import customer_quarter_revenue, quarterly_revenue_profile
from accountscope.operators.derived import revenue_ratio_exprs
from accountscope.operators.encoding import sanitise_local, sanitise_names
from accountscope.operators.joins import GrainCheckError, grain_checked_join
from accountscope.operators.blocks import k_nearest
from accountscope.operators.ranking import average_rank_fraction, exact_quantiles
from accountscope.operators.sampling import assign_folds, smote, split


def test_percentile_example(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([10, 20, 20, 40])] + [(9, None)], "k int, v double")
    got = {r["k"]: r["p"] for r in average_rank_fraction(df, "v", "p").collect()}
    assert [got[i] * 100 for i in range(4)] == [25.0, 62.5, 62.5, 100.0]
    assert got[9] is None


def test_exact_quantiles_against_numpy(spark):
    rng = np.random.default_rng(1)
    vals = np.round(rng.normal(size=301), 2)
    vals[:40] = 0.0
    df = spark.createDataFrame([(float(v), float(v) * 2) for v in vals], "a double, b double")
    q = exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75]).collect()
    got = {r["column_name"]: (r["q_0"], r["q_1"], r["q_2"]) for r in q}
    for c, arr in (("a", vals), ("b", vals * 2)):
        want = np.quantile(arr, [0.25, 0.5, 0.75])
        assert np.allclose(got[c], want)


def test_quarterly_profile_example(spark):
    rows = [(1, "Q4-2022", 100.0), (1, "Q1-2023", 300.0), (1, "2023-Q2", 999.0), (2, "Q1-2024", None)]
    txn = spark.createDataFrame(rows, "Customer_ID long, Fiscal_Quarter string, Net_Revenue_USD double")
    prof = {r["Customer_ID"]: r for r in quarterly_revenue_profile(customer_quarter_revenue(txn)).collect()}
    p = prof[1]
    assert p["quarterly_revenue_mean"] == 200.0 and round(p["quarterly_revenue_std"], 4) == 141.4214
    assert p["quarterly_revenue_last"] == 300.0 and p["quarterly_revenue_growth_ratio"] == 1.5
    assert prof[2]["quarterly_revenue_growth_ratio"] is None


def test_payment_reliability(spark):
    df = spark.createDataFrame([(-3.0,), (0.0,), (4.0,), (None,)], "Payment_Delay_Days double").select(
        F.lit(1.0).alias("Lifetime_Revenue_USD"), F.lit(1).alias("Tenure_Months"), F.lit(1.0).alias("ACV_USD"),
        F.lit(1).alias("Licenses_Purchased"), F.lit(1.0).alias("Add_On_Revenue_USD"), "Payment_Delay_Days")
    got = [r["payment_reliability_score"] for r in df.select(*revenue_ratio_exprs()).collect()]
    assert got == [1.0, 1.0, 0.2, None]


def test_roc_auc_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    assert ev.roc_auc_value(df) == 0.875


def test_classification_metrics_example(spark):
    rows = [(1, 1)] * 59 + [(0, 1)] * 20 + [(1, 0)] * 54 + [(0, 0)] * 867
    df = spark.createDataFrame(rows, "label int, predicted int")
    got = {r["class_label"]: r for r in ev.classification_metrics(df).collect()}
    assert round(got["1"]["precision"], 6) == 0.746835 and round(got["1"]["recall"], 6) == 0.522124
    assert round(got["1"]["f1"], 6) == 0.614583 and got["accuracy"]["precision"] == 0.926


def test_segment_scores_examples(spark):
    df = spark.createDataFrame([(1, "a", 0.0), (2, "a", 2.0), (3, "b", 10.0), (4, "b", 12.0)], "id int, seg string, x double")
    value, _, k = sg.silhouette(df, "id", "seg", ["x"], 4)
    assert k == 2 and math.isclose(value, 79 / 99)
    assert math.isclose(sg.davies_bouldin(df, "seg", ["x"]), 0.2)
    ch, inertia = sg.calinski_harabasz(df, "seg", ["x"])
    assert math.isclose(ch, 50.0) and math.isclose(inertia, 4.0)


def test_silhouette_against_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(60, 3))
    seg = rng.integers(0, 3, 60)
    df = spark.createDataFrame([(i, str(int(seg[i])), *map(float, pts[i])) for i in range(60)],
                               "id int, seg string, a double, b double, c double")
    value, _, _ = sg.silhouette(df, "id", "seg", ["a", "b", "c"], 60)
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(60):
        own = (seg == seg[i]) & (np.arange(60) != i)
        if own.sum() == 0:
            s.append(0.0)
            continue
        a = d[i, own].mean()
        b = min(d[i, seg == t].mean() for t in set(seg) if t != seg[i])
        s.append((b - a) / max(a, b))
    assert math.isclose(value, float(np.mean(s)), rel_tol=1e-9)


def test_silhouette_of_many_rows(spark):
    rng = np.random.default_rng(5)
    seg = rng.integers(0, 2, 30_000)
    x = rng.normal(size=len(seg)) + seg
    df = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(x)), "seg": np.where(seg == 1, "Startup (<50)", "Enterprise (1000+)"), "x": x}))
    value, _, _ = sg.silhouette(df, "id", "seg", ["x"], len(x))

    def mean_distance(own: np.ndarray, other: np.ndarray, left_out: int) -> np.ndarray:
        """From sums over the sorted values below and above each value."""
        ordered = np.sort(other)
        below, sums = np.searchsorted(ordered, own), np.concatenate([[0.0], np.cumsum(ordered)])
        total = own * below - sums[below] + sums[-1] - sums[below] - own * (len(other) - below)
        return total / (len(other) - left_out)

    expected = []
    for own, other in ((x[seg == 0], x[seg == 1]), (x[seg == 1], x[seg == 0])):
        a, b = mean_distance(own, own, 1), mean_distance(own, other, 0)
        expected += ((b - a) / np.maximum(a, b)).tolist()
    assert math.isclose(value, np.mean(expected), rel_tol=1e-6)
    estimate, scored, _ = sg.silhouette(df, "id", "seg", ["x"], len(x), 10_000)
    assert scored == 10_000 and math.isclose(estimate, value, abs_tol=0.02)


def test_k_nearest_against_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(40, 2))
    df = spark.createDataFrame([(i, *map(float, pts[i])) for i in range(40)], "id long, x double, y double")
    nn = k_nearest(df, "id", ["x", "y"], 5).collect()
    got = {}
    for r in nn:
        got.setdefault(r["id"], []).append((r["rank"], r["neighbour_id"]))
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    for i in range(40):
        want = list(np.argsort(d[i], kind="stable")[:5])
        assert [n for _, n in sorted(got[i])] == want


def test_smote_balances_and_interpolates(spark):
    rows = [(i, 1 if i < 6 else 0, float(i), float(i % 3)) for i in range(30)]
    df = spark.createDataFrame(rows, "Customer_ID long, Churn int, a double, b double")
    out = smote(df, "Customer_ID", "Churn", ["a", "b"], k=5, seed=7)
    counts = {r["Churn"]: r["count"] for r in out.groupBy("Churn").count().collect()}
    assert counts[0] == counts[1] == 24
    synth = out.where("synthetic").collect()
    assert len(synth) == 18 and all(r["Customer_ID"] is None for r in synth)
    assert all(0.0 <= r["a"] <= 5.0 for r in synth)


def test_smote_needs_two_minority_rows(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (2, 0, 2.0), (3, 0, 3.0)], "Customer_ID long, Churn int, a double")
    with pytest.raises(ValueError):
        smote(df, "Customer_ID", "Churn", ["a"])


def test_smote_fails_on_one_minority_row_even_if_balanced(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (2, 0, 2.0)], "Customer_ID long, Churn int, a double")
    with pytest.raises(ValueError):
        smote(df, "Customer_ID", "Churn", ["a"])


def test_smote_can_add_to_the_smaller_class(spark):
    df = spark.createDataFrame([(i, int(i > 2), float(i)) for i in range(12)], "Customer_ID long, Churn int, a double")
    made = smote(df, "Customer_ID", "Churn", ["a"], minority=None).where("synthetic").collect()
    assert [r["Churn"] for r in made] == [0] * 6 and all(0 <= r["a"] <= 2 for r in made)


def test_split_and_folds_sizes(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(1, 201)]
    df = spark.createDataFrame(rows, "Customer_ID long, Churn int")
    s = split(df, "Customer_ID", "Churn", 0.2, 42)
    test = s.where(F.col("split") == "test")
    assert test.count() == 40
    per = {r["Churn"]: r["count"] for r in test.groupBy("Churn").count().collect()}
    assert abs(per[1] - 0.2 * 22) <= 1 and abs(per[0] - 0.2 * 178) <= 1
    again = split(df.repartition(5), "Customer_ID", "Churn", 0.2, 42)
    assert sorted(r[0] for r in test.select("Customer_ID").collect()) == sorted(
        r[0] for r in again.where(F.col("split") == "test").select("Customer_ID").collect())
    folds = assign_folds(df, "Customer_ID", "Churn", 5, 42)
    sizes = folds.groupBy("Churn", "fold").count().collect()
    for c in (0, 1):
        v = [r["count"] for r in sizes if r["Churn"] == c]
        assert max(v) - min(v) <= 1


def test_sanitise_names(spark):
    names = spark.createDataFrame([("Company_Size_Startup (<50)",), ("Continent_Asia_Pacific",),
                                   ("Continent_asia pacific",)], "raw_name string")
    got = {r["raw_name"]: r["clean_name"] for r in sanitise_names(names).collect()}
    assert got["Company_Size_Startup (<50)"] == "Company_Size_Startup_50"
    assert {got["Continent_Asia_Pacific"], got["Continent_asia pacific"]} == {"Continent_Asia_Pacific", "Continent_asia_pacific_2"}
    local = sanitise_local(["Continent_Asia_Pacific", "Continent_asia pacific"])
    assert local["Continent_asia pacific"] == "Continent_asia_pacific_2"


def test_ward_merges_the_pairs_that_add_least_inertia():
    centres = np.array([[0.0], [30.0], [1.0], [12.0], [10.0]])
    groups = sg.ward_groups(centres, np.ones(5), 3)
    assert groups[0] == groups[2] and groups[3] == groups[4] and len({*groups.tolist()}) == 3
    # Sizes count: two big groups one apart cost more to merge than two single rows two apart.
    heavy = sg.ward_groups(np.array([[0.0], [1.0], [10.0], [12.0]]), np.array([100, 100, 1, 1]), 3)
    assert heavy[2] == heavy[3] and heavy[0] != heavy[1]


def test_grain_check_fails_only_for_repeated_keys_in_use(spark):
    customers = spark.createDataFrame([(1, 5), (2, None), (3, 8)], "Customer_ID long, Geo_ID long")
    unused = spark.createDataFrame([(5, "A"), (6, "B"), (6, "C")], "Geo_ID long, Country string")
    got = {r["Customer_ID"]: r["Country"] for r in grain_checked_join(customers, unused, "Geo_ID").collect()}
    assert got == {1: "A", 2: None, 3: None}
    with pytest.raises(GrainCheckError, match="grain check"):
        grain_checked_join(customers, unused.unionByName(unused), "Geo_ID")


def test_kmeans_fits_share_their_passes(spark, monkeypatch):
    rng = np.random.default_rng(1)
    clouds = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0], [10.0, 10.0]])
    points = np.repeat(clouds, 50, axis=0) + rng.normal(scale=0.1, size=(200, 2))
    df = spark.createDataFrame([(Vectors.dense(p),) for p in points], ["x"]).persist()
    passes, plain = [], sg._assigned_sums
    monkeypatch.setattr(sg, "_assigned_sums", lambda rows, centres: passes.append(len(centres)) or plain(rows, centres))
    models = sg.kmeans_best_of(df, "x", [2, 4], 6)
    assert passes[0] == 12 and len(passes) <= 51
    assert len(models[2].clusterCenters()) == 2
    means = sorted(tuple(points[i:i + 50].mean(axis=0)) for i in range(0, 200, 50))
    assert np.allclose(sorted(map(tuple, models[4].clusterCenters())), means)
    assert models[4].transform(df).groupBy("segment").count().where("count = 50").count() == 4
    same = spark.createDataFrame([(Vectors.dense([1.0, 2.0]),)] * 3, ["x"])
    assert np.array_equal(sg.kmeans_best_of(same, "x", [3], 2)[3].clusterCenters(), [[1.0, 2.0]])
