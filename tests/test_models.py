"""Models: exact OLS against numpy, held-out quality for the classifier and forecast, cluster laws."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import models
from quarry.runs import telemetry as R


def test_regression_matches_exact_least_squares(spark, sf001):
    rows = R.dedupe_messages(spark, sf001).select("co", "humidity", "lpg", "smoke", "light", "motion", "temp").collect()
    x = np.array([[1.0, r.co, r.humidity, r.lpg, r.smoke, float(r.light), float(r.motion)] for r in rows])
    y = np.array([r.temp for r in rows])
    exact = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.term: r.coef for r in R.temp_regression(spark, sf001).collect()}
    names = ["intercept", "co", "humidity", "lpg", "smoke", "light", "motion"]
    for name, want in zip(names, exact):
        assert math.isclose(got[name], want, rel_tol=1e-6, abs_tol=1e-9), (name, got[name], want)


def test_classifier_reports_held_out_metrics(spark, sf001):
    out = {(r.kind, r.name): r.value for r in R.hot_reading_classifier(spark, sf001).collect()}
    n = R.dedupe_messages(spark, sf001).count()
    assert 0.1 * n < out[("metric", "held_out")] < 0.3 * n
    assert 0.0 <= out[("metric", "auc")] <= 1.0
    assert out[("metric", "accuracy")] >= 1.0 - out[("metric", "base_rate")] - 0.02


def test_clusters_beat_one_cluster(spark, sf001):
    df = R.reading_clusters(spark, sf001)
    rows = df.collect()
    assert len(rows) == R.dedupe_messages(spark, sf001).count()
    cols = ["co", "humidity", "lpg", "smoke", "temp"]
    x = np.array([[r[c] for c in cols] for r in rows])
    z = (x - x.mean(0)) / x.std(0)
    labels = np.array([r.cluster for r in rows])
    within = sum(((z[labels == k] - z[labels == k].mean(0)) ** 2).sum() for k in set(labels))
    assert len(set(labels)) >= 2 and within < ((z - z.mean(0)) ** 2).sum()


def test_forecast_one_row_per_sensor(spark, sf001):
    f = R.temp_forecast(spark, sf001).collect()
    sensors = {r.sensor for r in R.dedupe_messages(spark, sf001).select("sensor").distinct().collect()}
    assert {r.sensor for r in f} <= sensors and len(f) == len({r.sensor for r in f})
    assert all(math.isfinite(r.forecast_temp) for r in f)
    assert math.isfinite(f[0].model_mae) and math.isfinite(f[0].naive_mae)


@pytest.mark.parametrize("fit", [models.temp_forecast, models.reading_clusters, models.hot_reading_classifier])
def test_readings_are_read_once(spark, fit):
    """Each reading passes through this function when it is read; how often it does is counted."""
    read = spark.sparkContext.accumulator(0)

    def count(temp):
        read.add(1)
        return temp

    start = datetime(2024, 6, 3)
    rows = [(i, f"s{i % 3}", start + timedelta(minutes=20 * i), *(float(i * k % 11) for k in (2, 3, 5, 7)), i % 2 == 0, i % 5 == 0, 20.0 + i * 7 % 13) for i in range(600)]
    readings = spark.createDataFrame(rows, "message_id long, sensor string, event_ts timestamp, co double, humidity double, lpg double, smoke double, light boolean, motion boolean, temp double")
    assert fit(readings.withColumn("temp", F.udf(count, "double")("temp"))).collect()
    assert read.value == 600
