"""Segmentation jobs: scaling, components, cluster-quality scores, segment profiles and k-means.

Quality scores (silhouette, Davies-Bouldin, Calinski-Harabasz) are computed
for a given segmentation: the CRM's Company_Size for the checkable jobs, the
k-means clusters inside ``train_segmentation_model``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountscope.config import run_path
from accountscope.functions.exprs import log_compress, safe_div
from accountscope.operators import segmentation as sg
from accountscope.operators.density import density_clusters
from accountscope.operators.mixture import Mixture, fit_mixture
from accountscope.plans.common import customers, data_version, log

KEY = "Customer_ID"
SEGMENT_INPUTS = ["ACV_USD", "Health_Score", "Feature_Adoption_Pct", "Tenure_Months", "NPS_Score"]
SEGMENT_FEATURES = ["log_acv", "Health_Score", "Feature_Adoption_Pct", "Tenure_Months", "NPS_Score"]
Z_NAMES = ["z_log_acv", "z_health", "z_adoption", "z_tenure", "z_nps"]


def segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = customers(spark, data_dir, KEY, "Company_Size", "Churn", *SEGMENT_INPUTS)
    complete = cust.where(F.col("Company_Size").isNotNull())
    for c in SEGMENT_INPUTS:
        complete = complete.where(F.col(c).isNotNull())
    return complete.select(KEY, "Company_Size", "Churn", log_compress("ACV_USD").alias("log_acv"),
                           *[F.col(c).cast("double").alias(c) for c in SEGMENT_FEATURES[1:]])


def scaled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = segment_rows(spark, data_dir).persist()
    scaled, _ = sg.standardise(rows, SEGMENT_FEATURES, Z_NAMES)
    return scaled


def standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the five segmentation features."""
    return scaled_rows(spark, data_dir).select(KEY, *Z_NAMES)


def pca_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained-variance ratio per principal component and which are kept (over 90%)."""
    vals, _ = sg.principal_components(scaled_rows(spark, data_dir), Z_NAMES)
    ratios = sg.explained_ratios(vals)
    keep = sg.components_to_keep(ratios)
    cum, rows = 0.0, []
    for i, r in enumerate(ratios):
        cum += r
        rows.append((i + 1, r, cum, i < keep))
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double, cumulative_ratio double, kept boolean")


def _scored_size(df: DataFrame) -> int:
    return df.count()


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the Company_Size segmentation."""
    rows = scaled_rows(spark, data_dir).persist()
    n = _scored_size(rows)
    value, _, k = sg.silhouette(rows, KEY, "Company_Size", Z_NAMES, n)
    return spark.createDataFrame([(value, k)], "silhouette double, segments int")


def silhouette_estimate(spark: SparkSession, data_dir: str, sample_rows: int = 10000, seed: int = 42) -> DataFrame:
    """Silhouette estimated from a seeded sample of rows scored against all rows."""
    rows = scaled_rows(spark, data_dir).persist()
    n = _scored_size(rows)
    value, scored, k = sg.silhouette(rows, KEY, "Company_Size", Z_NAMES, n, sample_rows, seed)
    return spark.createDataFrame([(value, scored, k)], "silhouette double, sampled_rows bigint, segments int")


def davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin index of the Company_Size segmentation."""
    value = sg.davies_bouldin(scaled_rows(spark, data_dir), "Company_Size", Z_NAMES)
    return spark.createDataFrame([(value,)], "davies_bouldin double")


def calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calinski-Harabasz score and inertia of the Company_Size segmentation."""
    value, inertia = sg.calinski_harabasz(scaled_rows(spark, data_dir), "Company_Size", Z_NAMES)
    return spark.createDataFrame([(value, inertia)], "calinski_harabasz double, inertia double")


def _monthly_revenue():
    return safe_div("Lifetime_Revenue_USD", "Tenure_Months")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, churn rate and mean inputs per CRM segment."""
    cust = customers(spark, data_dir, "Churn", "Cluster_Label", "Lifetime_Revenue_USD", *SEGMENT_INPUTS)
    return profile_segments(cust.where(F.col("Cluster_Label").isNotNull()), "Cluster_Label")


def profile_segments(rows: DataFrame, segment: str) -> DataFrame:
    """Size, churn rate and mean inputs of each value of ``segment``."""
    return rows.groupBy(F.col(segment).alias("segment")).agg(
        F.count(F.lit(1)).alias("size"), F.avg("Churn").alias("churn_rate"),
        F.avg("Health_Score").alias("mean_health"), F.avg("Feature_Adoption_Pct").alias("mean_adoption"),
        F.avg("Tenure_Months").alias("mean_tenure_months"), F.avg("NPS_Score").alias("mean_nps"),
        F.avg(_monthly_revenue()).alias("mean_monthly_revenue_usd"))


SEGMENT_NAMES = {
    "loyal": "Loyal High-Value Accounts",
    "disengaged": "Disengaged At-Risk Accounts",
    "growth": "Growth-Potential Accounts",
    "value_risk": "High-Value At-Risk Accounts",
    "steady": "Cost-Sensitive Steady Accounts",
}


def name_segments(profiles: DataFrame, segment: str, revenue: str, adoption: str, churn: str) -> DataFrame:
    """Business name per segment from its measures against the median segment."""
    med = profiles.agg(F.median(revenue).alias("_mr"), F.median(adoption).alias("_ma"), F.median(churn).alias("_mc"))
    j = profiles.crossJoin(F.broadcast(med))
    valuable = F.coalesce(F.col(revenue) >= F.col("_mr"), F.lit(False))
    engaged = F.coalesce(F.col(adoption) >= F.col("_ma"), F.lit(False))
    risky = F.coalesce(F.col(churn) >= F.col("_mc"), F.lit(False))
    name = (F.when(engaged & valuable & ~risky, SEGMENT_NAMES["loyal"])
            .when(~engaged & risky, SEGMENT_NAMES["disengaged"])
            .when(engaged & ~valuable, SEGMENT_NAMES["growth"])
            .when(valuable & risky, SEGMENT_NAMES["value_risk"])
            .otherwise(SEGMENT_NAMES["steady"]))
    return j.select(F.col(segment).alias("segment"), name.alias("segment_name"))


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of five business names per CRM segment."""
    prof = cluster_profiles(spark, data_dir)
    return name_segments(prof, "segment", "mean_monthly_revenue_usd", "mean_adoption", "churn_rate")


def model_segment_profiles(spark: SparkSession, data_dir: str, scores: DataFrame) -> DataFrame:
    """Statistics and business name of each segment that the model gave out."""
    measures = customers(spark, data_dir, KEY, "Churn", "Lifetime_Revenue_USD", *SEGMENT_INPUTS)
    profiles = profile_segments(scores.select(KEY, "segment").join(measures, KEY), "segment")
    names = name_segments(profiles, "segment", "mean_monthly_revenue_usd", "mean_adoption", "churn_rate")
    return profiles.join(names, "segment")


MINMAX_FEATURES = ["Health_Score", "Feature_Adoption_Pct", "Tenure_Months", "NPS_Score", "ACV_USD"]


def cluster_profile_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment means of five features scaled to 0..1 across segments."""
    cust = customers(spark, data_dir).where(F.col("Cluster_Label").isNotNull())
    means = cust.groupBy(F.col("Cluster_Label").alias("segment")).agg(
        *[F.avg(c).alias(c) for c in MINMAX_FEATURES])
    long = means.unpivot(["segment"], MINMAX_FEATURES, "feature", "segment_mean")
    w = Window.partitionBy("feature")
    lo, hi = F.min("segment_mean").over(w), F.max("segment_mean").over(w)
    return long.select("segment", "feature", "segment_mean",
                       F.when(hi != lo, (F.col("segment_mean") - lo) / (hi - lo)).alias("scaled"))


KMEANS_STARTS = 20


@dataclass(frozen=True)
class ReducedCustomers:
    """Customers with all segmentation inputs on their principal components."""

    rows: DataFrame
    stages: PipelineModel
    components: list[str]


def reduced_customers(spark: SparkSession, data_dir: str) -> ReducedCustomers:
    """Compresses, standardises and rotates the inputs; keeps the fewest components over 90% of variance."""
    inputs = customers(spark, data_dir, KEY, *SEGMENT_INPUTS).dropna().persist()
    scaled = Pipeline(stages=[
        SQLTransformer(statement="SELECT *, log1p(greatest(ACV_USD, 0D)) AS log_acv FROM __THIS__"),
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="segment_inputs"),
        StandardScaler(inputCol="segment_inputs", outputCol="segment_scaled", withMean=True),
    ]).fit(inputs)
    ready = scaled.transform(inputs)
    rotation = PCA(k=len(SEGMENT_FEATURES), inputCol="segment_scaled", outputCol="components")
    keep = sg.components_to_keep(rotation.fit(ready).explainedVariance.toArray())
    stages = PipelineModel([*scaled.stages, rotation.setK(keep).fit(ready)])
    names = [f"pc{i + 1}" for i in range(keep)]
    values = vector_to_array("components")
    rows = stages.transform(inputs).select(KEY, "components", *[values[i].alias(n) for i, n in enumerate(names)])
    return ReducedCustomers(rows.persist(), stages, names)


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 4, starts: int = KMEANS_STARTS,
                    seed: int = 42) -> DataFrame:
    """k-means segment per customer on the reduced features, best of several starts."""
    rows = reduced_customers(spark, data_dir).rows
    model = sg.kmeans_best_of(rows, "components", [k], starts, seed)[k]
    return model.transform(rows).select(KEY, F.col("segment").cast("int"))


@dataclass(frozen=True)
class SegmentationRun:
    path: str
    fitted: PipelineModel
    scores: list[tuple]


_RUNS: dict[tuple, SegmentationRun] = {}


def segmentation_run(spark: SparkSession, data_dir: str, k_values: range = range(2, 11),
                     starts: int = KMEANS_STARTS, seed: int = 42) -> SegmentationRun:
    """Fits k-means for each k, saves the one with the best silhouette over all rows with its input stages."""
    key = (data_version(spark, data_dir), k_values, starts, seed)
    if key in _RUNS:
        return _RUNS[key]
    reduced = reduced_customers(spark, data_dir)
    silhouette_of = ClusteringEvaluator(featuresCol="components", predictionCol="segment")
    scores, best = [], None
    for k, model in sg.kmeans_best_of(reduced.rows, "components", k_values, starts, seed).items():
        labelled = model.transform(reduced.rows).persist()
        value = silhouette_of.evaluate(labelled)
        index = sg.davies_bouldin(labelled, "segment", reduced.components)
        scores.append((k, value, index, *sg.calinski_harabasz(labelled, "segment", reduced.components)))
        labelled.unpersist()
        if best is None or value > best[0]:
            best = (value, k, model)
    fitted = PipelineModel([*reduced.stages.stages, best[2]])
    path = run_path(spark, "segmentation_model")
    fitted.save(f"{path}/model")
    log.info("segmentation model (k=%d) saved to %s", best[1], path)
    run = SegmentationRun(path, fitted, [(*row, row[0] == best[1]) for row in scores])
    _RUNS[key] = run
    return run


def train_segmentation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of k-means for 2 to 10 segments; the chosen model is saved.

    The silhouette is the one on squared distances, which takes a single pass over all customers.
    """
    return spark.createDataFrame(
        segmentation_run(spark, data_dir).scores,
        "k int, silhouette double, davies_bouldin double, calinski_harabasz double, inertia double, chosen boolean")


def segment_projection(spark: SparkSession, data_dir: str, k: int = 4, starts: int = KMEANS_STARTS,
                       seed: int = 42) -> DataFrame:
    """First two principal-component coordinates per customer with its k-means segment."""
    reduced = reduced_customers(spark, data_dir)
    model = sg.kmeans_best_of(reduced.rows, "components", [k], starts, seed)[k]
    y = F.col("pc2") if len(reduced.components) > 1 else F.lit(0.0)
    return model.transform(reduced.rows).select(KEY, F.col("pc1").alias("x"), y.alias("y"), F.col("segment").cast("int"))


def ward_crosscheck(spark: SparkSession, data_dir: str, small_groups: int = 200, seed: int = 42) -> DataFrame:
    """Compares the chosen k-means segments with a Ward partition into as many segments.

    Ward needs every pair, so k-means first sums customers up in a few hundred small groups;
    the merges then run on the centres and sizes of those groups.
    """
    k, *kmeans_scores = next(row[:3] for row in segmentation_run(spark, data_dir).scores if row[-1])
    reduced = reduced_customers(spark, data_dir)
    labelled = sg.kmeans_best_of(reduced.rows, "components", [small_groups], 1, seed)[small_groups].transform(reduced.rows).persist()
    found = sg.centres(labelled, "segment", reduced.components).collect()
    groups = sg.ward_groups(np.array([[r[c] for c in reduced.components] for r in found]),
                            np.array([r["size"] for r in found]), k)
    merged = F.create_map(*[F.lit(int(v)) for r, g in zip(found, groups) for v in (r["segment"], g)])
    ward = labelled.withColumn("segment", F.element_at(merged, F.col("segment"))).persist()
    silhouette_of = ClusteringEvaluator(featuresCol="components", predictionCol="segment")
    rows = [("kmeans", k, *kmeans_scores),
            ("ward", k, silhouette_of.evaluate(ward), sg.davies_bouldin(ward, "segment", reduced.components))]
    labelled.unpersist()
    ward.unpersist()
    return spark.createDataFrame(rows, "method string, segments int, silhouette double, davies_bouldin double")


#: Neighbourhood radii to compare, on the components of standardised features, and the points that make a place dense.
DENSITY_RADII = [0.5, 0.75, 1.0, 1.25, 1.5, 2.0]
DENSITY_RADIUS = 1.0
DENSITY_POINTS = 10


def dbscan(spark: SparkSession, data_dir: str, radius: float = DENSITY_RADIUS, min_points: int = DENSITY_POINTS) -> DataFrame:
    """Density cluster of each customer on the reduced features: noise is -1; core customers have enough near others."""
    reduced = reduced_customers(spark, data_dir)
    found = density_clusters(reduced.rows, KEY, reduced.components, [radius], min_points)
    return found.select(KEY, "cluster", "core")


def dbscan_sweep(spark: SparkSession, data_dir: str, radii: list[float] = DENSITY_RADII, min_points: int = DENSITY_POINTS,
                 sample_rows: int = 10_000) -> DataFrame:
    """Clusters and noise of density clustering per radius, with the silhouette of the customers that are not noise.

    The silhouette needs two clusters and is left out once half of the customers are noise.  Beyond
    ``sample_rows`` customers it is estimated from so many.  ``best`` marks the radius where it is highest.
    """
    reduced = reduced_customers(spark, data_dir)
    found = density_clusters(reduced.rows, KEY, reduced.components, radii, min_points).persist()
    sizes = found.groupBy("radius").agg(
        F.count_distinct(F.when(F.col("cluster") >= 0, F.col("cluster"))).alias("clusters"),
        F.count_if(F.col("cluster") < 0).alias("noise"), F.count(F.lit(1)).alias("customers")).orderBy("radius").collect()
    rows = []
    for r in sizes:
        value = None
        if r.clusters >= 2 and 2 * r.noise < r.customers:
            grouped = found.where((F.col("radius") == r.radius) & (F.col("cluster") >= 0)).join(reduced.rows, KEY)
            value, _, _ = sg.silhouette(grouped, KEY, "cluster", reduced.components, r.customers - r.noise, sample_rows)
        rows.append((r.radius, r.clusters, r.noise / r.customers, value))
    found.unpersist()
    top = max((value for *_, value in rows if value is not None), default=None)
    return spark.createDataFrame([(*row, row[-1] is not None and row[-1] == top) for row in rows],
                                 "radius double, clusters int, noise_share double, silhouette double, best boolean")


MIXTURE_SIZES = range(2, 11)


@dataclass(frozen=True)
class SoftSegmentation:
    """A fitted mixture with the scaling and rotation of its inputs."""

    means: list[float]
    scales: list[float]
    vectors: list[list[float]]
    weights: list[float]
    centres: list[list[float]]
    covariances: list[list[list[float]]]

    def score(self, rows: DataFrame) -> DataFrame:
        """(Customer_ID, segment, confidence, memberships) of customers with the columns of ``segment_rows``."""
        means, scales, vectors = map(np.array, (self.means, self.scales, self.vectors))
        mixture = Mixture(*map(np.array, (self.weights, self.centres, self.covariances)))

        def memberships(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inputs = np.stack([column.to_numpy() for column in batch.columns[1:]], axis=1)
                shares, _ = mixture.memberships((inputs - means) * scales @ vectors)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(shares.argmax(axis=1), pa.int32()), pa.array(shares.max(axis=1)), pa.array(list(shares), pa.list_(pa.float64()))],
                    names=[KEY, "segment", "confidence", "memberships"])

        return rows.select(KEY, *SEGMENT_FEATURES).mapInArrow(
            memberships, f"{KEY} bigint, segment int, confidence double, memberships array<double>")

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> SoftSegmentation:
        return SoftSegmentation(**json.loads(spark.read.text(path).first()[0]))


def fit_soft_segments(rows: DataFrame, seed: int = 42) -> SoftSegmentation:
    """Scales the segmentation features, keeps the fewest components over 90% of variance and fits a mixture to them."""
    scaled, fitted = sg.standardise(rows, SEGMENT_FEATURES, Z_NAMES)
    values, vectors = sg.principal_components(scaled, Z_NAMES)
    keep = sg.components_to_keep(sg.explained_ratios(values))
    reduced = sg.project(scaled, Z_NAMES, vectors, keep).select(KEY, *[f"pc{i + 1}" for i in range(keep)]).persist()
    mixture = fit_mixture(reduced, KEY, reduced.columns[1:], MIXTURE_SIZES, seed)
    reduced.unpersist()
    stats = [fitted[c] for c in SEGMENT_FEATURES]
    return SoftSegmentation([m for m, _ in stats], [1 / s if s else 0.0 for _, s in stats], vectors[:, :keep].tolist(),
                            mixture.weights.tolist(), mixture.centres.tolist(), mixture.covariances.tolist())


def soft_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's probability of belonging to each segment of a fitted mixture, which is saved for scoring new customers."""
    rows = segment_rows(spark, data_dir)
    if rows.isEmpty():
        return spark.createDataFrame([], f"{KEY} bigint, segment int, confidence double, memberships array<double>")
    path = run_path(spark, "soft_segments")
    fit_soft_segments(rows).save(spark, path)
    log.info("soft segmentation saved to %s", path)
    return SoftSegmentation.load(spark, path).score(rows)
