"""Fits that do not need each other run at the same time: each waits here until all have begun."""

from threading import Barrier
from types import SimpleNamespace

from pyspark.sql import functions as F

from accountscope.plans import training

WAIT_S = 20


def test_regression_folds_are_fitted_together(spark, monkeypatch):
    begun = Barrier(3)
    monkeypatch.setattr(training, "fit_regressor", lambda *_: begun.wait(WAIT_S))
    monkeypatch.setattr(training, "_forecasts", lambda model, rows: rows)
    monkeypatch.setattr(training.ev, "regression_metrics", lambda rows: SimpleNamespace(first=lambda: {"r2": 0.5}))
    folded = spark.range(6).withColumn("fold", F.col("id") % 3)
    assert training.cross_validated_r2(folded, ["id"], {}, 3, 42) == [0.5, 0.5, 0.5]


def test_the_three_models_are_fitted_together(spark, monkeypatch):
    begun = Barrier(3)

    def fit(result):
        return lambda *_: (begun.wait(WAIT_S), result)[1]

    monkeypatch.setattr(training, "modelling_table", lambda *_: None)
    monkeypatch.setattr(training, "churn_model", fit("churn"))
    monkeypatch.setattr(training, "revenue_model", fit(SimpleNamespace(model="revenue")))
    monkeypatch.setattr(training, "segmentation_run", fit("segmentation"))
    assert training.saved_models(spark, "made-up folder") == ("churn", "revenue", "segmentation")
