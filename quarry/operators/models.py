"""Models over readings, built with Spark ML (distributed fitting, small driver-side results).

* temp_regression: ordinary least squares of temp on the gas, humidity and
  activity measures, solved from the normal equations (one aggregation pass);
* hot_reading_classifier: logistic regression of "temp above 26.0" on the
  other measures, scored on readings held out by a hash of message_id;
* reading_clusters: k-means regimes over standardised measure profiles;
* temp_forecast: next-hour average temperature per sensor from lagged
  hourly averages, with a held-out comparison against "same as last hour".

Fitting and scoring read their rows many times, so what they read is stored
first; readings are usually decoded from messages, which costs far more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.timecols import utc_hour
from quarry.operators.telemetry import is_hot
from quarry.session import cut_lineage

REGRESSION_TERMS = ["co", "humidity", "lpg", "smoke", "light", "motion"]


def _features(readings: DataFrame, cols: list[str]) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    numeric = readings.select(
        "*", *[F.col(c).cast("double").alias(f"_x_{c}") for c in cols]
    )
    return VectorAssembler(inputCols=[f"_x_{c}" for c in cols], outputCol="features").transform(numeric)


def temp_regression(readings: DataFrame) -> DataFrame:
    """One row per term (intercept first) with its OLS coefficient."""
    from pyspark.ml.regression import LinearRegression

    data = _features(readings, REGRESSION_TERMS).select("features", F.col("temp").alias("label"))
    model = LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                             standardization=False).fit(data)
    rows = [("intercept", float(model.intercept))] + [
        (t, float(c)) for t, c in zip(REGRESSION_TERMS, model.coefficients.toArray())
    ]
    return readings.sparkSession.createDataFrame(rows, "term string, coef double")


def _holdout(message_id: str = "message_id", percent: int = 20):
    """Deterministic held-out split: about ``percent``% of message ids."""
    return F.pmod(F.xxhash64(F.col(message_id)), F.lit(100)) < F.lit(percent)


def hot_reading_classifier(readings: DataFrame, threshold: float = 26.0) -> DataFrame:
    """Logistic model of hot readings; returns coefficients and held-out metrics as (kind, name, value)."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    cols = ["co", "humidity", "lpg", "smoke", "light", "motion"]
    stored = cut_lineage(readings.select("message_id", *cols, is_hot("temp", threshold).cast("double").alias("label")))
    data = _features(stored, cols).select("message_id", "features", "label")
    train, test = data.where(~_holdout()), data.where(_holdout())
    model = LogisticRegression(maxIter=100, regParam=0.0, standardization=True).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("base_rate"),
        F.count(F.lit(1)).alias("held_out"),
    ).first()
    rows = [("coef", "intercept", float(model.intercept))]
    rows += [("coef", c, float(v)) for c, v in zip(cols, model.coefficients.toArray())]
    rows += [("metric", "auc", float(auc)), ("metric", "accuracy", float(stats["accuracy"])),
             ("metric", "base_rate", float(stats["base_rate"])), ("metric", "held_out", float(stats["held_out"]))]
    return readings.sparkSession.createDataFrame(rows, "kind string, name string, value double")


def reading_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster id per reading over standardised (co, humidity, lpg, smoke, temp) profiles."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    cols = ["co", "humidity", "lpg", "smoke", "temp"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    data = cut_lineage(readings.select("message_id", "sensor", "event_ts", *cols))
    model = pipeline.fit(data)
    return model.transform(data).select("message_id", "sensor", "event_ts", *cols,
                                        F.col("cluster").cast("int").alias("cluster"))


def hourly_series(readings: DataFrame, lags: int = 3) -> DataFrame:
    """Per sensor and event hour: mean temp, with the previous ``lags`` hours' means (null when absent)."""
    hourly = readings.groupBy("sensor", utc_hour(F.col("event_ts")).alias("hour")).agg(
        F.avg("temp").alias("temp_avg")
    )
    w = Window.partitionBy("sensor").orderBy("hour")
    out = hourly
    for i in range(1, lags + 1):
        prev_hour = F.lag("hour", i).over(w)
        same_gap = (F.unix_seconds("hour") - F.unix_seconds(prev_hour)) == F.lit(3600 * i)
        out = out.withColumn(f"lag{i}", F.when(same_gap, F.lag("temp_avg", i).over(w)))
    return out


def temp_forecast(readings: DataFrame, lags: int = 3, holdout_hours: int = 48) -> DataFrame:
    """Forecast of each sensor's next-hour mean temp from its last ``lags`` hourly means.

    A linear model is fitted on all sensors' complete lag rows except the last
    ``holdout_hours``; its held-out error is reported next to the error of
    repeating the last hour.  Returns one row per sensor: forecast_hour (the
    hour after its last), forecast_temp, and the model's held-out MAE and the
    naive MAE (the same for every row).  When no row is older than the held-out
    hours, the model is fitted on all rows and both errors are null.
    """
    from pyspark.ml.regression import LinearRegression

    series = cut_lineage(hourly_series(readings, lags))
    cols = [f"lag{i}" for i in range(1, lags + 1)]
    complete = series.dropna(subset=cols)
    end = complete.agg(F.max("hour")).first()[0]
    if end is None:
        return readings.sparkSession.createDataFrame(
            [], "sensor string, forecast_hour timestamp, forecast_temp double, model_mae double, naive_mae double")
    cutoff = F.lit(end) - F.make_dt_interval(hours=F.lit(holdout_hours))
    data = _features(complete, cols).withColumnRenamed("temp_avg", "label")
    train, test = data.where(F.col("hour") <= cutoff), data.where(F.col("hour") > cutoff)
    model = LinearRegression(solver="normal", regParam=0.0).fit(data if train.isEmpty() else train)
    held_out = test.where(F.lit(not train.isEmpty()))
    errors = model.transform(held_out).agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.col("lag1") - F.col("label"))).alias("naive_mae"),
    ).first()
    # Features for the next hour: the latest hours shifted by one.
    last = series.withColumn("_rn", F.row_number().over(Window.partitionBy("sensor").orderBy(F.desc("hour"))))
    nxt = last.where(F.col("_rn") == 1).select(
        "sensor", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        F.col("temp_avg").alias("lag1"), *[F.col(f"lag{i}").alias(f"lag{i + 1}") for i in range(1, lags)],
    )
    nxt = nxt.select("sensor", "forecast_hour", *[F.coalesce(F.col(c), F.col("lag1")).alias(c) for c in cols])
    pred = model.transform(_features(nxt, cols))
    return pred.select(
        "sensor", "forecast_hour", F.col("prediction").alias("forecast_temp"),
        F.lit(errors["model_mae"]).cast("double").alias("model_mae"),
        F.lit(errors["naive_mae"]).cast("double").alias("naive_mae"),
    )
