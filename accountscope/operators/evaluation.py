"""Model evaluation over scored tables: classification and regression metrics, ROC.

Inputs are any DataFrame with a label and a score (or an actual and a
prediction).  Every metric is one aggregate or a distributed rank, so scoring
tables of any size evaluate without gathering rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountscope.functions.exprs import finite_or_null, normal_quantile, safe_div
from accountscope.operators.ranking import prefix_sums


def with_prediction(df: DataFrame, score: str = "score", threshold: float = 0.5, out: str = "predicted") -> DataFrame:
    return df.withColumn(out, (F.col(score) >= F.lit(threshold)).cast("int"))


def confusion_matrix(df: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Counts of every (label, predicted) cell of {0, 1} x {0, 1}, zero when empty."""
    spark = df.sparkSession
    cells = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, predicted int")
    counts = df.groupBy(F.col(label).cast("int").alias("label"), F.col(predicted).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows_count")
    )
    return cells.join(counts, ["label", "predicted"], "left").select(
        "label", "predicted", F.coalesce("rows_count", F.lit(0)).cast("long").alias("rows_count")
    )


def classification_metrics(df: DataFrame, label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro, weighted and accuracy rows.

    An undefined ratio is 0, as in the usual classification report.
    """
    y, p = F.col(label).cast("int"), F.col(predicted).cast("int")
    c = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def ratio(a, b):
        return F.coalesce(safe_div(a, b), F.lit(0.0))

    def f1(pr, rc):
        return F.coalesce(safe_div(F.lit(2.0) * pr * rc, pr + rc), F.lit(0.0))

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = s1 + s0
    f1_1, f1_0 = f1(p1, r1), f1(p0, r0)
    acc = ratio(tp + tn, total)
    w = c.select(
        p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1"), s1.alias("s1"),
        p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"), s0.alias("s0"),
        acc.alias("acc"), total.alias("n"),
    )

    def wt(a, b):
        return ratio(F.col(a) * F.col("s1") + F.col(b) * F.col("s0"), F.col("n"))

    def row(name, prec, rec, f, sup):
        return F.struct(F.lit(name).alias("class_label"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        sup.cast("long").alias("support"))

    c2 = F.col
    rows = F.array(
        row("0", c2("p0"), c2("r0"), c2("f0"), c2("s0")),
        row("1", c2("p1"), c2("r1"), c2("f1"), c2("s1")),
        row("macro avg", (c2("p0") + c2("p1")) / 2, (c2("r0") + c2("r1")) / 2, (c2("f0") + c2("f1")) / 2, c2("n")),
        row("weighted avg", wt("p1", "p0"), wt("r1", "r0"), wt("f1", "f0"), c2("n")),
        row("accuracy", c2("acc"), c2("acc"), c2("acc"), c2("n")),
    )
    return w.select(F.explode(rows).alias("r")).select("r.*")


def _class_counts_by_score(df: DataFrame, label: str, score: str) -> DataFrame:
    y = F.col(label).cast("int")
    return df.where(F.col(score).isNotNull()).groupBy(F.col(score).alias("s")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y != 1).alias("neg")
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact AUC (ties count half) from class counts per distinct score."""
    counts = prefix_sums(_class_counts_by_score(df, label, score), [], ["s"], ["neg"])
    return counts.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))).alias("_u"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
    ).select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
    )


def roc_auc_value(df: DataFrame, label: str = "label", score: str = "score") -> float | None:
    return roc_auc(df, label, score).first()["roc_auc"]


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """True and false positive rates at each distinct threshold, plus the (0, 0) start."""
    counts = prefix_sums(_class_counts_by_score(df, label, score), [], ["s"], ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    joined = counts.crossJoin(F.broadcast(totals))
    pts = joined.select(
        F.col("s").cast("double").alias("threshold"),
        safe_div(F.col("P") - F.col("pos_below"), "P").alias("tpr"),
        safe_div(F.col("N") - F.col("neg_below"), "N").alias("fpr"),
    )
    start = totals.select(
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
    )
    return start.unionByName(pts)


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted", p: int = 1) -> DataFrame:
    """RMSE, MAE, R2 and adjusted R2 in one aggregate."""
    err = F.col(actual) - F.col(predicted)
    m = df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"), F.var_pop(actual).alias("_var"),
    )
    r2 = F.when(F.col("_var") * F.col("n") != 0, F.lit(1.0) - F.col("sse") / (F.col("_var") * F.col("n")))
    adj = F.when(F.col("n") > F.lit(p + 1),
                 F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (F.col("n") - 1) / (F.col("n") - F.lit(p + 1)))
    return m.select("n", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2")).withColumn("adjusted_r2", adj)


def residuals(df: DataFrame, key: str, actual: str, predicted: str) -> DataFrame:
    """Actual, prediction and residual per row, with the mean residual on every row."""
    base = df.select(key, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).withColumn(
        "residual", F.col("actual") - F.col("predicted")
    )
    mean = base.agg(F.avg("residual").alias("mean_residual"))
    return base.crossJoin(F.broadcast(mean))


def normal_qq(df: DataFrame, value: str = "residual") -> DataFrame:
    """Ordered values against normal quantiles at Filliben positions, with a least-squares line."""
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = prefix_sums(counts, [], ["v"], ["cnt"])
    n = counts.agg(F.sum("cnt").alias("n"))
    pos = ranked.crossJoin(F.broadcast(n)).select(
        "v", "n", F.explode(F.sequence(F.col("cnt_below") + 1, F.col("cnt_below") + F.col("cnt"))).alias("position")
    )
    mn = F.pow(F.lit(0.5), F.lit(1.0) / F.col("n"))
    m = (
        F.when(F.col("position") == F.col("n"), mn)
        .when(F.col("position") == 1, F.lit(1.0) - mn)
        .otherwise((F.col("position") - F.lit(0.3175)) / (F.col("n") + F.lit(0.365)))
    )
    pts = pos.select(F.col("position").cast("long").alias("position"),
                     normal_quantile(m).alias("theoretical"), F.col("v").alias("ordered_residual"))
    line = pts.agg(F.regr_slope("ordered_residual", "theoretical").alias("slope"),
                   F.regr_intercept("ordered_residual", "theoretical").alias("intercept"))
    return pts.crossJoin(F.broadcast(line))


def pearson(x, y):
    """Pearson correlation that is NULL (not NaN) for a constant column or fewer than two pairs."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull() if isinstance(x, str) else None
    c = F.corr(x, y)
    n = F.count_if(both) if both is not None else F.lit(2)
    return F.when(n >= 2, finite_or_null(c))


def cheapest_threshold(df: DataFrame, missed_cost: float, label: str = "label", score: str = "score") -> float:
    """The score from which flagging rows costs least: one per flagged row, ``missed_cost`` per row of class 1 below it.

    Every distinct score is tried, and flagging nothing, by running sums over the sorted scores.
    Of equally cheap thresholds the highest wins, which flags fewest.  Without rows it is infinite.
    """
    counts = df.groupBy(F.col(score).alias("threshold")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("positive"))
    below = prefix_sums(counts, [], ["threshold"], ["n", "positive"])
    total, positive = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("positive"), F.lit(0))).first()
    cost = total - F.col("n_below") + missed_cost * F.col("positive_below")
    best = below.agg(F.min(F.struct(cost.alias("cost"), (-F.col("threshold")).alias("order"))).alias("best"), F.max("threshold").alias("top")).first()
    if best["best"] is None:
        return math.inf
    flag_none = missed_cost * positive
    return math.nextafter(best["top"], math.inf) if flag_none <= best["best"]["cost"] else -best["best"]["order"]


def threshold_outcome(df: DataFrame, threshold: float, missed_cost: float, label: str = "label", score: str = "score") -> DataFrame:
    """One row: what flagging the rows that score at least ``threshold`` catches, misses and costs."""
    flagged, churned = F.col(score) >= threshold, F.col(label) == 1
    counts = df.agg(F.count(F.lit(1)).alias("customers"), F.count_if(churned).alias("churners"), F.count_if(flagged).alias("flagged"),
                    F.count_if(churned & ~flagged).alias("missed_churners"))
    caught = F.col("churners") - F.col("missed_churners")
    return counts.select(
        F.lit(threshold).alias("threshold"), "*", safe_div(caught, "flagged").alias("precision"), safe_div(caught, "churners").alias("recall"),
        (F.col("flagged") + missed_cost * F.col("missed_churners")).alias("cost"))


def reliability(df: DataFrame, by: list[str], probability: str, label: str = "label") -> DataFrame:
    """Rows, rows of class 1 and mean probability in each tenth of the range of probabilities, which includes 1 in the last."""
    tenth = F.least(F.floor(10 * F.col(probability)), F.lit(9)).cast("int")
    return df.groupBy(*by, tenth.alias("probability_bin")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col(label) == 1).alias("churners"), F.avg(probability).alias("mean_probability"))
