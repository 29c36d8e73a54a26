"""How well revenue could have been forecast in the past, with only what was known then."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountscope.plans.monitoring import PREDICTION_DATES, WINDOW_QUARTERS, windows, written

#: Errors beyond so many standard errors of the plain fit count linearly, so that single large bills pull a forecast less.
#: Lower values forecast the typical customer better and the total worse.
LARGE_ERROR = 2.0
REWEIGHTINGS = 4
REVENUE_BACK = [f"revenue_back_{n}" for n in range(1, WINDOW_QUARTERS + 1)]
FEATURES = [*REVENUE_BACK, "transactions", "mean_monthly_active_users", "engagement_events"]


def _months_between(earlier: date, later: date) -> int:
    return (later.year - earlier.year) * 12 + later.month - earlier.month


def robust_line(rows: DataFrame, label: str) -> LinearRegressionModel:
    """A linear fit on the column ``features`` that large errors pull less; each step is one pass over the rows."""
    line = LinearRegression(labelCol=label, solver="normal", regParam=1e-6)
    model = line.fit(rows)
    limit = LARGE_ERROR * model.summary.rootMeanSquaredError
    for _ in range(REWEIGHTINGS if limit > 0 else 0):
        error = F.abs(F.col("prediction") - F.col(label))
        weighted = model.transform(rows).withColumn("weight", F.when(error > limit, limit / error).otherwise(1.0)).drop("prediction")
        model = line.copy().setWeightCol("weight").fit(weighted)
    return model


def revenue_forecasts(spark: SparkSession, data_dir: str, dates: list[date] = PREDICTION_DATES) -> DataFrame:
    """Forecast, simple forecast and actual revenue of the quarter after each date's own, per customer and date.

    ``dates`` are three months apart.  The model of a date learns from windows that ended at least six months
    before it, so that the quarter they predict was over, and counts of that quarter only the
    revenue loaded before the date.  The first two dates have no such windows and get no forecast.
    The simple forecast is a fourth of the revenue of the window's four quarters.
    """
    later, revenue = dates[2:], F.col("Net_Revenue_USD")
    sums = {name: F.sum(F.when(F.col("seen") & (F.col("back") == n), revenue)) for n, name in enumerate(REVENUE_BACK, 1)}
    sums |= {f"known_{n}": F.sum(F.when(~F.col("seen") & (F.col("Loaded_At") < F.lit(d)), revenue)) for n, d in enumerate(later)}
    sums["actual"] = F.sum(F.when(~F.col("seen"), revenue))
    found = windows(spark, data_dir, dates, sums).fillna(0.0, ["mean_monthly_active_users"])
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(written(spark, found, "revenue_windows"))

    def forecast(number: int, day: date) -> DataFrame:
        past = [d for d in dates if _months_between(d, day) >= 6]
        model = robust_line(rows.where(F.col("prediction_date").isin(past)), f"known_{number}")
        return model.transform(rows.where(F.col("prediction_date") == F.lit(day)))

    if rows.isEmpty():
        found = rows.withColumn("prediction", F.lit(0.0))
    else:
        found = reduce(DataFrame.unionByName, [forecast(n, d) for n, d in enumerate(later)])
    simple = sum((F.col(name) for name in REVENUE_BACK), F.lit(0.0)) / WINDOW_QUARTERS
    return written(spark, found.select("prediction_date", "Customer_ID", F.greatest("prediction", F.lit(0.0)).alias("forecast"),
                                       simple.alias("simple_forecast"), "actual"), "revenue_forecasts")


def backtest_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of a newly trained revenue model and of a simple forecast at each of five past dates."""
    errors = {"model": F.col("forecast") - F.col("actual"), "baseline": F.col("simple_forecast") - F.col("actual")}
    return revenue_forecasts(spark, data_dir).groupBy("prediction_date").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("actual").alias("actual_usd"), F.sum("forecast").alias("forecast_usd"),
        *[F.avg(F.abs(error)).alias(f"{name}_mae") for name, error in errors.items()],
        *[F.sqrt(F.avg(error * error)).alias(f"{name}_rmse") for name, error in errors.items()])
