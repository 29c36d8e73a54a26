"""Model fits on small built rows, and the table of their metrics."""

import json
import math
import random
from types import SimpleNamespace

import pytest

from accountscope.operators.evaluation import cheapest_threshold, roc_auc_value, threshold_outcome
from accountscope.plans import modelling, training
from accountscope.plans.features import LEAKING_ACTIVITY_COUNTS


def test_prepared_folds_score_like_whole_pipelines(spark):
    rng = random.Random(3)
    rows = [(i, int(i % 4 == 0), rng.gauss(i % 4 == 0, 1), rng.random(), rng.random()) for i in range(120)]
    table = spark.createDataFrame(rows, "Customer_ID long, Churn int, a double, b double, c double").repartition(8)
    names, params = ["a", "b", "c"], {"maxIter": 2, "maxDepth": 2}
    prepared = training.balanced_folds(table, names, 2)
    assert [valid.count() for _, valid in prepared] == [60, 60]
    for fit_rows, valid in prepared:
        assert fit_rows.groupBy("Churn").count().select("count").distinct().count() == 1
        assert fit_rows.rdd.getNumPartitions() == 1
        assert not {r[0] for r in fit_rows.select("Customer_ID").collect()} & {r[0] for r in valid.select("Customer_ID").collect()}
    folder = prepared[0][0].inputFiles()[0].rsplit("/", 2)[0]
    balanced, others = spark.read.parquet(f"{folder}/balanced0"), spark.read.parquet(f"{folder}/all").where("fold = 0")
    whole = training.churn_scores(training.fit_classifier(balanced, names, params), others)
    assert training.cross_validated_auc(prepared, params)[0][1] == roc_auc_value(whole)


def test_search_draws_from_the_given_space(spark, monkeypatch):
    # Invented rows and scores: a setting is as good as it has trees.
    rows = spark.createDataFrame([(i, i % 2, float(i), False) for i in range(12)],
                                 f"{training.KEY} long, {training.LABEL} int, {training.TARGET} double, synthetic boolean")
    monkeypatch.setattr(training, "modelling_table", lambda *_: SimpleNamespace(df=rows))
    monkeypatch.setattr(training, "balanced_training_split", lambda *_: (rows, rows, None))
    monkeypatch.setattr(training, "balanced_folds", lambda *_: [])
    monkeypatch.setattr(training, "cross_validated_auc", lambda _, params, *__: [(0, params["maxIter"] / 1000, 1)])
    monkeypatch.setattr(training, "cross_validated_r2", lambda _, __, params, *___: [params["maxIter"] / 1000])
    found = training.random_search(spark, "", settings=12, space={"maxIter": [200, 800], "maxDepth": [3]}).collect()
    assert {json.loads(r.params)["maxIter"] for r in found} == {200, 800} and len(found) == 24
    assert {r.best for r in found if json.loads(r.params)["maxIter"] == 800} == {True}


@pytest.fixture
def small_churn_tables(spark, monkeypatch):
    """Invented customers in place of the modelling table; the activity counts give churn away."""
    rng = random.Random(6)
    rows = [(i, int(i % 4 == 0), 1.0, *[rng.random() - (i % 4 == 0) for _ in LEAKING_ACTIVITY_COUNTS], rng.random()) for i in range(100)]
    table = spark.createDataFrame(rows, f"{training.KEY} long, {training.LABEL} int, {training.TARGET} double, "
                                  + ", ".join(f"{c} double" for c in [*LEAKING_ACTIVITY_COUNTS, "other"]))
    for module in (training, modelling):
        monkeypatch.setattr(module, "modelling_table", lambda *_: SimpleNamespace(df=table))
    monkeypatch.setattr(training, "data_version", lambda *_: ("small", id(table)))
    monkeypatch.setattr(training, "CHURN_PARAMS", {"maxIter": 2, "maxDepth": 2})
    monkeypatch.setattr(training, "BASELINE_PARAMS", {"maxIter": 2, "maxDepth": 2})
    return table


def test_ablation_measures_the_withheld_counts(spark, small_churn_tables):
    found = {(r.variant, r.metric): r.value for r in training.leakage_ablation(spark, "").collect()}
    assert found["included", "cv_roc_auc_mean"] > 0.9 > found["withheld", "cv_roc_auc_mean"]
    inputs = {withhold: training.churn_model(spark, "", withhold).fitted.stages[0].getInputCols() for withhold in (True, False)}
    assert inputs == {True: ["other"], False: [*LEAKING_ACTIVITY_COUNTS, "other"]}
    assert training.classifier_baseline(spark, "").count() == 1


def test_threshold_costs_least_on_train_and_ignores_test(spark, small_churn_tables):
    found = {(r.policy, r.split): r for r in training.tune_churn_threshold(spark, "").collect()}
    assert len(found) == 4 and found["tuned", "train"].cost <= found["default", "train"].cost
    assert found["tuned", "test"].threshold == found["tuned", "train"].threshold != 0.5 == found["default", "test"].threshold
    for split, customers in (("train", 80), ("test", 20)):
        assert {(found[p, split].customers, found[p, split].churners) for p in ("default", "tuned")} == {(customers, customers // 4)}


def test_calibrated_probabilities_equal_churn_rates(spark, small_churn_tables):
    found = {(r.version, r.split, r.probability_bin): r for r in training.calibrate_churn_model(spark, "").collect()}
    for version in ("raw", "calibrated"):
        for split, customers in (("train", 80), ("test", 20)):
            bins = [r for r in found.values() if (r.version, r.split) == (version, split)]
            assert (sum(r.customers for r in bins), sum(r.churners for r in bins)) == (customers, customers // 4)
            assert all(r.probability_bin == min(int(10 * r.mean_probability + 1e-9), 9) for r in bins)
    assert all(math.isclose(r.mean_probability, r.churners / r.customers, abs_tol=1e-9)
               for (version, split, _), r in found.items() if (version, split) == ("calibrated", "train"))


def test_cheapest_threshold_equals_a_full_search(spark):
    rng = random.Random(2)
    for cost in (0.0, 0.5, 10.0):
        rows = [(int(rng.random() < 0.2), round(rng.random(), 1)) for _ in range(60)]
        table = spark.createDataFrame(rows, "label int, score double")

        def total(threshold):
            return sum(s >= threshold for _, s in rows) + cost * sum(y == 1 and s < threshold for y, s in rows)

        found = cheapest_threshold(table, cost)
        assert total(found) == min(total(t) for t in [*(s for _, s in rows), 2.0])
        outcome = threshold_outcome(table, found, cost).first()
        assert outcome.cost == total(found) and (outcome.precision is None) == (outcome.flagged == 0)
    assert cheapest_threshold(table.where("false"), 10.0) == math.inf
