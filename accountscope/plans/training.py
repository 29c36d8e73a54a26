"""Model training jobs: churn classifier, revenue regressor, search, ablation and scoring.

Models are MLlib gradient-boosted trees on a ``VectorAssembler`` of the
feature contract.  Balancing (SMOTE) happens inside each fit on training
rows only; validation and test rows are never resampled.  Fitted models are
saved with their ordered feature list and reloaded before scoring.  Tree
budgets are parameters: every boosting round is a Spark job, so defaults
are kept modest.
"""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import GBTRegressor, IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.operators import evaluation as ev
from accountscope.operators.attribution import attributions, strongest
from accountscope.operators.ranking import seeded_sample
from accountscope.operators.sampling import assign_folds, smote, split
from accountscope.plans.common import data_version, log
from accountscope.plans.features import KEY, LABEL, TARGET, churn_features, modelling_table, revenue_features
from accountscope.plans.modelling import balanced_training_split
from accountscope.plans.segments import SegmentationRun, segmentation_run

CHURN_PARAMS = {"maxIter": 20, "maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 0.8}
# The untuned yardstick: 100 trees of depth 3, learning rate 0.1.
BASELINE_PARAMS = {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1, "subsamplingRate": 1.0}
REVENUE_CANDIDATES = {
    "tuned": {"maxIter": 40, "maxDepth": 5, "stepSize": 0.1, "subsamplingRate": 0.8},
    "fixed": {"maxIter": 30, "maxDepth": 4, "stepSize": 0.1, "subsamplingRate": 1.0},
    "default": {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "subsamplingRate": 1.0},
}
# Few trees, so that a search ends soon on small tables; give ``random_search`` a wider space for a full tuning.
SEARCH_SPACE = {
    "maxIter": [5, 10, 20], "maxDepth": [2, 3, 4, 5], "stepSize": [0.05, 0.1, 0.2],
    "subsamplingRate": [0.7, 0.85, 1.0], "minInstancesPerNode": [1, 5, 10],
    "featureSubsetStrategy": ["all", "sqrt", "0.5"], "minInfoGain": [0.0, 0.01],
}


#: Settings of the random search that are fitted at the same time.
SEARCH_PARALLELISM = 8


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


def _pipeline(features: list[str], estimator) -> Pipeline:
    return Pipeline(stages=[_assembler(features), estimator])


def _churn_trees(params: dict, seed: int) -> GBTClassifier:
    return GBTClassifier(labelCol=LABEL, featuresCol="features", seed=seed, **params)


def fit_classifier(train: DataFrame, features: list[str], params: dict, seed: int = 42) -> PipelineModel:
    return _pipeline(features, _churn_trees(params, seed)).fit(train)


def fit_regressor(train: DataFrame, features: list[str], params: dict, seed: int = 42) -> PipelineModel:
    est = GBTRegressor(labelCol=TARGET, featuresCol="features", seed=seed, **params)
    return _pipeline(features, est).fit(train)


def churn_scores(model: Model, df: DataFrame) -> DataFrame:
    out = model.transform(df).select(KEY, F.col(LABEL).alias("label"),
                                     vector_to_array("probability")[1].alias("score"))
    return ev.with_prediction(out)


def holdout_metrics(scored: DataFrame) -> dict[str, float]:
    auc = ev.roc_auc_value(scored)
    rows = {r["class_label"]: r for r in ev.classification_metrics(scored).collect()}
    return {"holdout_roc_auc": auc, "holdout_precision": rows["1"]["precision"],
            "holdout_recall": rows["1"]["recall"], "holdout_f1": rows["1"]["f1"],
            "holdout_accuracy": rows["accuracy"]["precision"]}


def balanced_folds(train_real: DataFrame, features: list[str], folds: int = 5,
                   seed: int = 42) -> list[tuple[DataFrame, DataFrame]]:
    """(rows to fit, rows to validate) per fold: key, label and the vector of features.

    Only rows to fit are balanced by SMOTE.  Both tables are written, so that any number of settings can be
    tried on them.  Boosting runs a job for each level of each tree, so they are written in few, full
    partitions: a small table then costs one task a job.
    """
    spark, path = train_real.sparkSession, run_path(train_real.sparkSession, "folds")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.hint("rebalance").write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    folded = written(assign_folds(train_real, KEY, LABEL, folds, seed), "all")

    def prepared(f: int) -> tuple[DataFrame, DataFrame]:
        balanced = written(smote(folded.where(F.col("fold") != f).drop("fold"), KEY, LABEL, features, 1, 5, seed), f"balanced{f}")
        fit_rows, valid = (_assembler(features).transform(rows).select(KEY, LABEL, "features") for rows in (balanced, folded.where(F.col("fold") == f)))
        return written(fit_rows, f"fit{f}"), written(valid, f"valid{f}")

    return [prepared(f) for f in range(folds)]


def out_of_fold_scores(prepared: list[tuple[DataFrame, DataFrame]], params: dict, seed: int = 42, parallelism: int = 5) -> list[DataFrame]:
    """Scores of each fold's validation rows by a model that never saw them, for folds from ``balanced_folds``."""

    def one(fold: tuple[DataFrame, DataFrame]) -> DataFrame:
        return churn_scores(_churn_trees(params, seed).fit(fold[0]), fold[1])

    with ThreadPoolExecutor(parallelism) as pool:
        return list(pool.map(one, prepared))


def fold_aucs(scored: list[DataFrame]) -> list[tuple[int, float, int]]:
    """(fold, AUC, validation rows) for scores from ``out_of_fold_scores``."""
    return [(f, ev.roc_auc_value(rows), rows.count()) for f, rows in enumerate(scored)]


def cross_validated_auc(prepared: list[tuple[DataFrame, DataFrame]], params: dict, seed: int = 42,
                        parallelism: int = 5) -> list[tuple[int, float, int]]:
    return fold_aucs(out_of_fold_scores(prepared, params, seed, parallelism))


@dataclass(frozen=True)
class SavedModel:
    """A fitted model, where it was saved, its ordered features and the rows it was fitted and is tested on."""

    path: str
    fitted: PipelineModel
    features: list[str]
    train: DataFrame
    test: DataFrame

    def reload(self) -> PipelineModel:
        return PipelineModel.load(f"{self.path}/model")


_RUNS: dict[tuple, object] = {}


def _once(key: tuple, make: Callable[[], object]) -> object:
    """Results are kept for one application and one state of the input tables."""
    if key not in _RUNS:
        _RUNS[key] = make()
    return _RUNS[key]


def _save(spark: SparkSession, job: str, fitted: PipelineModel, features: list[str]) -> str:
    path = run_path(spark, job)
    fitted.save(f"{path}/model")
    spark.createDataFrame([(json.dumps(features),)], "features string").write.json(f"{path}/features")
    log.info("%s saved to %s", job, path)
    return path


def churn_model(spark: SparkSession, data_dir: str, withhold: bool = True) -> SavedModel:
    """The churn classifier, fitted on the balanced training rows."""

    def make() -> SavedModel:
        feats = churn_features(modelling_table(spark, data_dir).df.columns, withhold_activity_counts=withhold)
        train, test, _ = balanced_training_split(spark, data_dir, feats)
        fitted = fit_classifier(train, feats, CHURN_PARAMS)
        return SavedModel(_save(spark, "churn_model", fitted, feats), fitted, feats, train, test)

    return _once((data_version(spark, data_dir), "churn model", withhold), make)


@dataclass(frozen=True)
class ChurnScores:
    metrics: dict
    folds: list
    out_of_fold: DataFrame
    holdout: DataFrame


def _churn_run(spark: SparkSession, data_dir: str, withhold: bool = True) -> ChurnScores:
    """Hold-out metrics and cross-validation of the churn model."""

    def make() -> ChurnScores:
        model = churn_model(spark, data_dir, withhold)
        path = run_path(spark, "churn_scores")

        def written(rows: DataFrame, name: str) -> DataFrame:
            rows.hint("rebalance").write.parquet(f"{path}/{name}")
            return spark.read.parquet(f"{path}/{name}")

        holdout = written(churn_scores(model.reload(), model.test), "holdout")
        metrics = holdout_metrics(holdout)
        real = model.train.where(~F.col("synthetic")).drop("synthetic")
        scored = out_of_fold_scores(balanced_folds(real, model.features), CHURN_PARAMS)
        out_of_fold = written(reduce(DataFrame.unionByName, [rows.withColumn("fold", F.lit(f)) for f, rows in enumerate(scored)]), "out_of_fold")
        folds = fold_aucs([out_of_fold.where(F.col("fold") == f) for f in range(len(scored))])
        aucs = [a for _, a, _ in folds if a is not None]
        metrics["cv_roc_auc_mean"] = float(np.mean(aucs)) if aucs else None
        metrics["cv_roc_auc_std"] = float(np.std(aucs)) if aucs else None
        log.info("churn model: %s", metrics)
        return ChurnScores(metrics, folds, out_of_fold, holdout)

    return _once((data_version(spark, data_dir), "churn scores", withhold), make)


def _metric_frame(spark: SparkSession, metrics: dict, order: list[str]) -> DataFrame:
    """The metrics as a table, which is also written to the shared folder."""
    table = spark.createDataFrame([(m, None if metrics.get(m) is None else float(metrics[m])) for m in order],
                                  "metric string, value double")
    path = run_path(spark, "model_metrics")
    table.write.parquet(path)
    log.info("model metrics written to %s", path)
    return table


CHURN_METRICS = ["holdout_roc_auc", "holdout_precision", "holdout_recall", "holdout_f1", "holdout_accuracy",
                 "cv_roc_auc_mean", "cv_roc_auc_std"]


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn classifier on the balanced split: hold-out metrics and 5-fold cross-validated AUC."""
    return _metric_frame(spark, _churn_run(spark, data_dir).metrics, CHURN_METRICS)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold AUC and validation rows of the churn model, balancing refitted in each fold."""
    folds = _churn_run(spark, data_dir).folds
    return spark.createDataFrame([(f, a, n) for f, a, n in folds], "fold int, roc_auc double, validation_rows bigint")


def classifier_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out AUC of an untuned boosted-tree classifier on the same split and all features."""
    table = modelling_table(spark, data_dir)
    feats = churn_features(table.df.columns)
    train, test, _ = balanced_training_split(spark, data_dir, feats)
    model = fit_classifier(train, feats, BASELINE_PARAMS)
    auc = ev.roc_auc_value(churn_scores(model, test))
    return _metric_frame(spark, {"baseline_holdout_roc_auc": auc}, ["baseline_holdout_roc_auc"])


def tune_churn_threshold(spark: SparkSession, data_dir: str, missed_cost: float = 10.0) -> DataFrame:
    """Outcome of flagging customers from the default churn probability and from the cheapest one, on train and test.

    A flagged customer costs one outreach and a churner who is not flagged ``missed_cost`` of them.
    The threshold is chosen on out-of-fold scores of the training customers alone and saved with the model.
    """
    scores = _churn_run(spark, data_dir)
    thresholds = {"default": 0.5, "tuned": ev.cheapest_threshold(scores.out_of_fold, missed_cost)}
    path = f"{churn_model(spark, data_dir).path}/threshold/{uuid.uuid4().hex}"
    spark.createDataFrame([(thresholds["tuned"], missed_cost)], "threshold double, missed_cost double").write.json(path)
    log.info("churn threshold written to %s", path)
    found = [ev.threshold_outcome(rows, threshold, missed_cost).select(F.lit(policy).alias("policy"), F.lit(split_name).alias("split"), "*")
             for policy, threshold in thresholds.items()
             for split_name, rows in (("train", scores.out_of_fold), ("test", scores.holdout))]
    return reduce(DataFrame.unionByName, found)


def calibrate_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How churn probabilities agree with actual churn, before and after their correction, on train and test.

    The model learns from balanced classes, so its probabilities are too high for real customers.  The
    correction is the best never-decreasing function of them, fitted on out-of-fold scores of the
    training customers alone, and is saved with the model.
    """
    scores = _churn_run(spark, data_dir)
    path = f"{churn_model(spark, data_dir).path}/calibration/{uuid.uuid4().hex}"
    IsotonicRegression(featuresCol="score", labelCol="label").fit(scores.out_of_fold).save(path)
    log.info("churn calibration written to %s", path)
    both = reduce(DataFrame.unionByName, [rows.select("label", "score", F.lit(name).alias("split"))
                                          for name, rows in (("train", scores.out_of_fold), ("test", scores.holdout))])
    corrected = IsotonicRegressionModel.load(path).setPredictionCol("calibrated").transform(both)
    versions = F.array(*[F.struct(F.lit(name).alias("version"), F.col(c).alias("probability"))
                         for name, c in (("raw", "score"), ("calibrated", "calibrated"))])
    return ev.reliability(corrected.select("label", "split", F.inline(versions)), ["version", "split"], "probability")


def leakage_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn metrics without and with the four activity counts, same split and setting."""
    rows = []
    for variant, withhold in (("withheld", True), ("included", False)):
        m = _churn_run(spark, data_dir, withhold).metrics
        rows += [(variant, k, m.get(k)) for k in ("holdout_roc_auc", "holdout_f1", "holdout_recall", "cv_roc_auc_mean")]
    return spark.createDataFrame(rows, "variant string, metric string, value double")


def random_search(spark: SparkSession, data_dir: str, settings: int = 20, folds: int = 3, seed: int = 42,
                  space: dict[str, list] = SEARCH_SPACE) -> DataFrame:
    """Score sampled boosted-tree settings by 3-fold cross-validation for churn (AUC) and revenue (R2).

    ``space`` lists the values to draw from for each parameter of the trees; ``maxIter`` is their number.
    """
    rng = random.Random(seed)
    grid = [{k: rng.choice(v) for k, v in space.items()} for _ in range(settings)]
    table = modelling_table(spark, data_dir)
    cfeats = churn_features(table.df.columns)
    train, _, _ = balanced_training_split(spark, data_dir, cfeats)
    prepared = balanced_folds(train.where(~F.col("synthetic")).drop("synthetic"), cfeats, folds, seed)
    rfeats = revenue_features(table.df.columns)
    rtrain = split(table.df.where(F.col(TARGET).isNotNull()), KEY, None, 0.2, seed).where(
        F.col("split") == "train").drop("split")
    rfold = assign_folds(rtrain, KEY, None, folds, seed).hint("rebalance").persist()

    def score(i: int) -> list[tuple]:
        aucs = [a for _, a, _ in cross_validated_auc(prepared, grid[i], seed, 1) if a is not None]
        r2s = cross_validated_r2(rfold, rfeats, grid[i], folds, seed, 1)
        return [(name, i, json.dumps(grid[i]), float(np.mean(found)) if found else None)
                for name, found in (("churn", aucs), ("revenue", r2s))]

    with ThreadPoolExecutor(SEARCH_PARALLELISM) as pool:
        rows = [row for pair in pool.map(score, range(settings)) for row in pair]
    rfold.unpersist()
    out = spark.createDataFrame(rows, "model string, candidate int, params string, cv_score double")
    best = out.groupBy("model").agg(F.max("cv_score").alias("_best"))
    return out.join(best, "model").withColumn("best", F.col("cv_score") == F.col("_best")).drop("_best")


def cross_validated_r2(folded: DataFrame, features: list[str], params: dict, folds: int, seed: int, parallelism: int = 5) -> list[float]:

    def one(f: int) -> float | None:
        model = fit_regressor(folded.where(F.col("fold") != f), features, params, seed)
        return ev.regression_metrics(_forecasts(model, folded.where(F.col("fold") == f))).first()["r2"]

    with ThreadPoolExecutor(parallelism) as pool:
        return [r for r in pool.map(one, range(folds)) if r is not None]


def _forecasts(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select(F.col(TARGET).alias("actual"), F.col("prediction").alias("predicted"))


@dataclass(frozen=True)
class RevenueChoice:
    model: SavedModel
    kept: str
    candidates: dict


def revenue_model(spark: SparkSession, data_dir: str, seed: int = 42) -> RevenueChoice:
    """The next-quarter revenue regressor with the lowest hold-out RMSE of three candidates."""

    def make() -> RevenueChoice:
        table = modelling_table(spark, data_dir)
        feats = revenue_features(table.df.columns)
        labelled = split(table.df.where(F.col(TARGET).isNotNull()).select(KEY, TARGET, *feats), KEY, None, 0.2, seed)
        path = run_path(spark, "revenue_split")
        labelled.hint("rebalance").write.parquet(path)
        train, test = (spark.read.parquet(path).where(F.col("split") == part).drop("split") for part in ("train", "test"))
        with ThreadPoolExecutor(len(REVENUE_CANDIDATES)) as pool:
            fits = pool.map(lambda p: fit_regressor(train, feats, p, seed), REVENUE_CANDIDATES.values())
            models = dict(zip(REVENUE_CANDIDATES, fits, strict=True))
        scores = {name: ev.regression_metrics(_forecasts(model, test), p=len(feats)).first().asDict()
                  for name, model in models.items()}
        kept = min(scores, key=lambda name: scores[name]["rmse"])
        log.info("revenue candidates %s; kept %s", scores, kept)
        saved = SavedModel(_save(spark, "revenue_model", models[kept], feats), models[kept], feats, train, test)
        rows = [(name, metric, None if value is None else float(value), name == kept)
                for name, found in scores.items() for metric, value in found.items()]
        spark.createDataFrame(rows, "candidate string, metric string, value double, kept boolean").write.parquet(
            f"{saved.path}/candidates")
        return RevenueChoice(saved, kept, scores)

    return _once((data_version(spark, data_dir), "revenue model", seed), make)


def train_revenue_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Hold-out errors and 5-fold R2 of the kept next-quarter revenue model."""
    choice = revenue_model(spark, data_dir, seed)
    folded = assign_folds(choice.model.train, KEY, None, 5, seed).hint("rebalance").persist()
    r2s = cross_validated_r2(folded, choice.model.features, REVENUE_CANDIDATES[choice.kept], 5, seed)
    folded.unpersist()
    metrics = choice.candidates[choice.kept] | {
        "cv_r2_mean": float(np.mean(r2s)) if r2s else None, "cv_r2_std": float(np.std(r2s)) if r2s else None}
    return _metric_frame(spark, metrics, ["rmse", "mae", "r2", "adjusted_r2", "cv_r2_mean", "cv_r2_std"])


def regressor_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """The fifteen largest impurity importances of the kept revenue model."""
    model = revenue_model(spark, data_dir).model
    importances = model.fitted.stages[-1].featureImportances.toArray()
    ranked = sorted(zip(model.features, importances), key=lambda t: (-t[1], t[0]))[:top]
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature of the churn model adds to a customer's log-odds of leaving."""
    rows = modelling_table(spark, data_dir).df
    drivers = attributions(churn_model(spark, data_dir).reload(), rows, KEY)
    return drivers.select(KEY, F.inline("drivers"))


def shap_importance(spark: SparkSession, data_dir: str, sample_rows: int = 500, seed: int = 42) -> DataFrame:
    """Mean absolute attribution per feature over a seeded sample of test customers."""
    model = churn_model(spark, data_dir)
    chosen = seeded_sample(model.test, KEY, sample_rows, seed).select(KEY)
    drivers = attributions(model.reload(), model.test.join(chosen, KEY), KEY)
    return drivers.select(F.inline("drivers")).groupBy("feature").agg(
        F.avg(F.abs("attribution")).alias("mean_absolute_attribution"), F.count(F.lit(1)).alias("customers"))


def top_churn_drivers(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The five features that move each customer's churn score most, strongest first."""
    rows = modelling_table(spark, data_dir).df
    drivers = attributions(churn_model(spark, data_dir).reload(), rows, KEY)
    return drivers.select(KEY, strongest("drivers", top).alias("top_churn_drivers"))


def _all_scores(rows: DataFrame, churn: PipelineModel, revenue: PipelineModel, segmentation: PipelineModel) -> DataFrame:
    """Three models one after another on the same rows, without a join."""
    given = rows.columns
    scored = churn.transform(rows).select(*given, vector_to_array("probability")[1].alias("churn_probability"))
    scored = revenue.transform(scored).select(
        *given, "churn_probability", F.col("prediction").alias("predicted_next_quarter_revenue_usd"))
    return segmentation.transform(scored).select(
        KEY, "churn_probability", "predicted_next_quarter_revenue_usd", F.col("segment").cast("int"))


def saved_models(spark: SparkSession, data_dir: str) -> tuple[SavedModel, SavedModel, SegmentationRun]:
    """The churn, revenue and segmentation models, fitted at the same time: each runs many short jobs that leave cores idle."""
    modelling_table(spark, data_dir)
    with ThreadPoolExecutor(3) as pool:
        churn, revenue, segmentation = (pool.submit(fit, spark, data_dir) for fit in (churn_model, revenue_model, segmentation_run))
        return churn.result(), revenue.result().model, segmentation.result()


def score_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability, next-quarter forecast and segment per customer from the three saved models."""
    churn, revenue, segmentation = saved_models(spark, data_dir)
    return _all_scores(modelling_table(spark, data_dir).df, churn.reload(), revenue.reload(), PipelineModel.load(f"{segmentation.path}/model"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the scores of each fitted model with those of its saved and reloaded copy."""
    churn, revenue, segmentation = saved_models(spark, data_dir)
    fitted = _all_scores(modelling_table(spark, data_dir).df, churn.fitted, revenue.fitted, segmentation.fitted)
    both = fitted.alias("a").join(score_all_models(spark, data_dir).alias("b"), KEY)
    outputs = {"churn": ("churn_probability", churn.path), "segmentation": ("segment", segmentation.path),
               "revenue": ("predicted_next_quarter_revenue_usd", revenue.path)}
    gaps = both.agg(*[F.max(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}"))).cast("double").alias(name)
                      for name, (c, _) in outputs.items()])
    return gaps.unpivot([], list(outputs), "model", "max_abs_difference").select(
        "model", F.element_at(F.create_map(*[F.lit(v) for name, (_, path) in outputs.items() for v in (name, path)]),
                              F.col("model")).alias("path"),
        "max_abs_difference", (F.col("max_abs_difference") == 0).alias("identical"))
