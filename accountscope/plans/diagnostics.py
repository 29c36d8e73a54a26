"""Evaluation and exploratory jobs: the numbers behind the charts and model reports.

Model-quality metrics here score the closed-form stand-ins so the results are
exact and reproducible; the training jobs call the same operators on the
fitted models' predictions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountscope.functions.exprs import SQRT_2PI, finite_or_null, safe_div
from accountscope.operators import evaluation as ev
from accountscope.operators.aggregates import revenue_by_quarter as revenue_by_quarter_op
from accountscope.operators.cleaning import dedup_rows
from accountscope.operators.ranking import exact_quantiles, to_long
from accountscope.plans.common import customers, numeric_account_columns, table
from accountscope.sources.schemas import SCHEMAS, STAR_TABLES

KEY = "Customer_ID"


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows with a stand-in churn score, label and prediction at 0.5."""
    cust = customers(spark, data_dir, KEY, "Churn", "Renewal_Probability").where(F.col("Renewal_Probability").isNotNull())
    scored = cust.select(KEY, F.col("Churn").alias("label"), (F.lit(1.0) - F.col("Renewal_Probability")).alias("score"))
    return ev.with_prediction(scored)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted churn at threshold 0.5, all four cells."""
    return ev.confusion_matrix(churn_scores(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support, averages and accuracy at threshold 0.5."""
    return ev.classification_metrics(churn_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the churn score with class counts."""
    return ev.roc_auc(churn_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive rates at every distinct threshold."""
    return ev.roc_curve(churn_scores(spark, data_dir))


def revenue_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    cust = customers(spark, data_dir, KEY, "ACV_USD", "Next_Quarter_Revenue_USD").where(
        F.col("ACV_USD").isNotNull() & F.col("Next_Quarter_Revenue_USD").isNotNull())
    return cust.select(KEY, F.col("Next_Quarter_Revenue_USD").alias("actual"),
                       (F.col("ACV_USD") / F.lit(4.0)).alias("predicted"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, R2 and adjusted R2 of the next-quarter revenue forecast."""
    return ev.regression_metrics(revenue_forecasts(spark, data_dir), p=1)


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, forecast, residual and mean residual per customer."""
    return ev.residuals(revenue_forecasts(spark, data_dir), KEY, "actual", "predicted")


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal quantile plot data of the forecast residuals with a fitted line."""
    res = ev.residuals(revenue_forecasts(spark, data_dir), KEY, "actual", "predicted")
    return ev.normal_qq(res, "residual")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, distinct customers, missing cells and repeated keys per CRM table."""
    parts = []
    for name, key in STAR_TABLES.items():
        df = table(spark, data_dir, name)
        cols = SCHEMAS[name].names
        missing = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in cols])
        is_dim = name in ("geographies", "industries", "products")
        is_activity = name in ("billing_transactions", "usage_snapshots", "engagement_log")
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.lit(None).cast("long") if is_dim else F.count_distinct(KEY)).alias("distinct_customers"),
            missing.alias("missing_cells"),
            F.count_distinct(key).alias("_dk"),
            F.count_if(F.col(key).isNull()).alias("_nk"),
        )
        parts.append(agg.select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(cols)).alias("columns"),
            F.col("distinct_customers").cast("long").alias("distinct_customers"),
            F.col("missing_cells").cast("long").alias("missing_cells"),
            (F.lit(None).cast("long") if is_activity else (F.col("rows") - F.col("_dk") - F.col("_nk"))).alias("repeated_keys"),
        ))
    return reduce(DataFrame.unionByName, parts)


DESCRIBE_COLUMNS = ["ACV_USD", "Lifetime_Revenue_USD", "Health_Score", "Tenure_Months",
                    "Feature_Adoption_Pct", "Payment_Delay_Days", "NPS_Score"]


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the main numeric account columns."""
    cust = customers(spark, data_dir, *DESCRIBE_COLUMNS).persist()
    long = to_long(cust, [], DESCRIBE_COLUMNS)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(cust, DESCRIBE_COLUMNS, [0.25, 0.5, 0.75])
    names = spark.createDataFrame([(c,) for c in DESCRIBE_COLUMNS], "column_name string")
    out = names.join(stats, "column_name", "left").join(q, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
        finite_or_null("std").alias("std"), "min",
        F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"), "max")
    return out


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, churners, retained, churn rate and retained per churner."""
    c = customers(spark, data_dir, "Churn").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("Churn") == 1).alias("churners"),
        F.count_if(F.col("Churn") == 0).alias("retained"))
    return c.select("customers", "churners", "retained",
                    safe_div("churners", "customers").alias("churn_rate"),
                    safe_div("retained", "churners").alias("retained_per_churner"))


def histogram(df: DataFrame, value: str, bins: int = 40) -> DataFrame:
    """Equal-width bins from min to max; the last bin includes the maximum."""
    vals = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("x"))
    rng = vals.agg(F.min("x").alias("mn"), F.max("x").alias("mx"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
    rng = rng.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    edges = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng)).select(
        "bin", (F.col("lo") + F.col("bin") * width).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("upper"))
    guess = F.least(F.greatest(F.floor((F.col("x") - F.col("lo")) / width), F.lit(0)), F.lit(bins - 1)).cast("int")

    def lower_of(b):
        return F.col("lo") + b * width

    b0 = guess
    b1 = F.when((b0 > 0) & (F.col("x") < lower_of(b0)), b0 - 1).otherwise(b0)
    b2 = F.when((b1 < bins - 1) & (F.col("x") >= lower_of(b1 + 1)), b1 + 1).otherwise(b1)
    counts = vals.crossJoin(F.broadcast(rng)).select(b2.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin equal-width histogram of account health scores."""
    return histogram(customers(spark, data_dir, "Health_Score"), "Health_Score", 40)


def density_curve(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of health scores on a 200-point grid, Scott's bandwidth.

    One pass: every row adds its kernel value at each grid point to one of
    ``points`` sums, so the work is n x points with partial aggregation and
    no join.
    """
    vals = customers(spark, data_dir, "Health_Score").where(F.col("Health_Score").isNotNull()).select(
        F.col("Health_Score").cast("double").alias("v")).persist()
    st = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
                  F.min("v").alias("mn"), F.max("v").alias("mx")).first()
    schema = "point int, x double, density double"
    if st["n"] is None or st["n"] < 2 or st["mn"] == st["mx"] or not st["sd"]:
        vals.unpersist()
        return spark.createDataFrame([], schema)
    n, sd, mn, mx = st["n"], st["sd"], st["mn"], st["mx"]
    h = sd * n ** (-0.2)
    grid = [mn + (mx - mn) * j / (points - 1) for j in range(points)]
    sums = vals.agg(*[F.sum(F.exp(-F.pow((F.lit(x) - F.col("v")) / F.lit(h), 2) / F.lit(2.0))).alias(f"d{j}")
                      for j, x in enumerate(grid)])
    scale = 1.0 / (n * h * SQRT_2PI)
    stack = ", ".join(f"{j}, CAST({grid[j]!r} AS DOUBLE), d{j} * {scale!r}" for j in range(points))
    out = sums.selectExpr(f"stack({points}, {stack}) as (point, x, density)")
    return out.select(F.col("point").cast("int"), "x", "density")


GROUP_FEATURES = ["Health_Score", "Feature_Adoption_Pct", "Payment_Delay_Days", "Support_Tickets"]


def churn_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of key measures for churners and retained customers."""
    cust = customers(spark, data_dir, "Churn", *GROUP_FEATURES).persist()
    q = exact_quantiles(cust, GROUP_FEATURES, [0.25, 0.5, 0.75], group_cols=["Churn"]).where(F.col("n") > 0)
    long = to_long(cust, ["Churn"], GROUP_FEATURES).where(F.col("value").isNotNull())
    means = long.groupBy("Churn", "column_name").agg(F.avg("value").alias("mean"))
    stats = q.join(means, ["Churn", "column_name"]).select(
        "Churn", "column_name", "mean", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    whiskers = long.join(F.broadcast(stats), ["Churn", "column_name"]).groupBy("Churn", "column_name").agg(
        F.min(F.when(F.col("value") >= F.col("q1") - 1.5 * iqr, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("q3") + 1.5 * iqr, F.col("value"))).alias("upper_whisker"))
    return stats.join(whiskers, ["Churn", "column_name"]).select(
        F.col("Churn").cast("int").alias("churn"), F.col("column_name").alias("feature"),
        "mean", "q1", "median", "q3", "lower_whisker", "upper_whisker")


CORRELATION_COLUMNS = ["Health_Score", "Feature_Adoption_Pct", "Payment_Delay_Days", "Support_Tickets",
                       "ACV_USD", "NPS_Score", "Churn"]


def _pair_corr(a: str, b: str):
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    both = x.isNotNull() & y.isNotNull()
    return F.when(F.count_if(both) >= 2, finite_or_null(F.corr(F.when(both, x), F.when(both, y))))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the main account measures."""
    cust = customers(spark, data_dir, *CORRELATION_COLUMNS)
    cols = CORRELATION_COLUMNS
    pairs = [(a, b) for a in cols for b in cols]
    wide = cust.agg(*[_pair_corr(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)])
    stack = ", ".join(f"'{a}', '{b}', c{i}" for i, (a, b) in enumerate(pairs))
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (feature_a, feature_b, correlation)")


def target_correlations(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """The fifteen numeric account columns most correlated with churn."""
    cust = customers(spark, data_dir)
    cols = numeric_account_columns(cust)
    wide = cust.agg(*[_pair_corr(c, "Churn").alias(f"c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(cols))
    long = wide.selectExpr(f"stack({len(cols)}, {stack}) as (feature, correlation)").where(F.col("correlation").isNotNull())
    ranked = long.orderBy(F.abs("correlation").desc(), F.col("feature")).limit(top)
    w = Window.orderBy(F.abs("correlation").desc(), F.col("feature"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "correlation")


def revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio net revenue per fiscal quarter, in time order."""
    return revenue_by_quarter_op(dedup_rows(table(spark, data_dir, "billing_transactions")))
