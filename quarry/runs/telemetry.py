"""Queries over the broker message log (``sensor_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import messages as M
from quarry.operators.clocks import correct_device_clocks as _correct_clocks
from quarry.operators.silences import silent_sensors_timeline as _silent_timeline
from quarry.operators import sequences as S
from quarry.operators import telemetry as T
from quarry.plans import quarantine as Q
from quarry.plans.archive import archive_readings as _archive
from quarry.session import cut_lineage, new_work_dir, pin_utc
from quarry.sources.tables import read_table

MESSAGES = "sensor_messages"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, MESSAGES)


def _readings(spark: SparkSession, data_dir: str, keep_ordering_key: bool = False) -> DataFrame:
    return M.dedupe_readings(_messages(spark, data_dir), keep_ordering_key)


def _shared_readings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Readings (only ``cols``) written once to the checkpoint dir, for queries that read them in several branches.

    Without it each branch would scan and decode the messages again; with it
    they read the checkpoint, which also survives the loss of an executor.
    """
    return cut_lineage(_readings(spark, data_dir).select(*cols))


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid deliveries decoded into typed readings (redeliveries kept)."""
    return M.decode_readings(_messages(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose payload is not a valid reading, with the failed rule."""
    return M.message_rejects(_messages(spark, data_dir))


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per message id: the readings every other telemetry query starts from."""
    return _readings(spark, data_dir).select(
        "message_id", "first_seq", "deliveries", "publish_ts", "sensor", "timestamp", "event_ts",
        "co", "humidity", "light", "lpg", "motion", "smoke", "temp",
    )


def minute_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temp and count per minute of publish time: the batch form of the monitor's aggregate."""
    return T.tumbling_averages(_readings(spark, data_dir), "publish_ts", 60)


def payload_time_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temp and count per minute of the readings' own time."""
    return T.tumbling_averages(_readings(spark, data_dir), "event_ts", 60)


def overall_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.overall_temperature(_readings(spark, data_dir))


def sensor_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.sensor_window_averages(_readings(spark, data_dir))


def sliding_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.sliding_averages(_readings(spark, data_dir), "publish_ts", 300, 60)


def hourly_sensor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hourly_sensor_rollup(_readings(spark, data_dir))


def sensor_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.sensor_day_rollup(_readings(spark, data_dir))


def top_hot_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.top_hot_sensors(_readings(spark, data_dir))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.delivery_lag(_readings(spark, data_dir))


def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.sensor_inventory(_readings(spark, data_dir, keep_ordering_key=True))


def telemetry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.telemetry_quality_report(M.check_messages(_messages(spark, data_dir)))


def labelled_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor's per-minute window records with the window start as UTC text."""
    return T.labelled_window_averages(_readings(spark, data_dir))


def reject_reasons_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many deliveries fail each payload rule, per hour of publish time."""
    return T.reject_reasons_by_hour(M.check_messages(_messages(spark, data_dir)))


def latest_sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.latest_sensor_state(_readings(spark, data_dir))


def sensor_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.sensor_zscore_anomalies(_shared_readings(spark, data_dir, "message_id", "sensor", "event_ts", "temp"))


def above_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.above_window_average(
        _shared_readings(spark, data_dir, "message_id", "sensor", "event_ts", "publish_ts", "temp"))


def approx_distinct_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_distinct_sensors(_readings(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_lag_quantiles(_readings(spark, data_dir))


def approx_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_temp_quantiles(_readings(spark, data_dir))


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings tagged with one processing instant for the run (pinned to 2024-07-01 00:00:00 UTC)."""
    clock = F.lit("2024-07-01 00:00:00Z").cast("timestamp")
    return T.stamp_processing_time(_readings(spark, data_dir), clock)


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.reading_deltas(_shared_readings(spark, data_dir, "message_id", "sensor", "event_ts", "temp"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.reading_gaps(_shared_readings(spark, data_dir, "message_id", "sensor", "event_ts"))


def sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sensor_sessions(_shared_readings(spark, data_dir, "message_id", "sensor", "event_ts", "temp"))


def hot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hot_streaks(_shared_readings(spark, data_dir, "message_id", "sensor", "event_ts", "temp"))


def motion_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.motion_onsets(_shared_readings(spark, data_dir, "message_id", "sensor", "event_ts", "motion"))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.moving_average(_readings(spark, data_dir))


def hourly_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_grid_fill(_shared_readings(spark, data_dir, "message_id", "sensor", "publish_ts", "temp"))


def late_readings(spark: SparkSession, data_dir: str, rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Readings an event-time window would drop as late (more than 300 s behind the running max)."""
    lo, hi, n = read_table(spark, data_dir, MESSAGES).agg(
        F.min("delivery_seq"), F.max("delivery_seq"), F.count(F.lit(1))).first()
    width = None if not n else max(1, -(-(hi - lo + 1) // max(1, -(-n // rows_per_chunk))))
    return S.late_readings(
        _shared_readings(spark, data_dir, "message_id", "first_seq", "sensor", "event_ts", "timestamp"), seq_width=width)


def archive_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings into a day-partitioned table and return it read back."""
    work = new_work_dir(spark, "archive")
    return _archive(spark, _messages(spark, data_dir), f"{work}/readings", f"{work}/quarantine")


def temp_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS coefficients of temp on co, humidity, lpg, smoke, light and motion over all readings."""
    from quarry.operators.models import temp_regression as fit

    return fit(_readings(spark, data_dir))


def hot_reading_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of hot readings with held-out AUC and accuracy."""
    from quarry.operators.models import hot_reading_classifier as fit

    return fit(_readings(spark, data_dir))


def reading_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means operating regimes over standardised measure profiles, one cluster id per reading."""
    from quarry.operators.models import reading_clusters as fit

    return fit(_readings(spark, data_dir))


def temp_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour mean temperature per sensor from its lagged hourly means."""
    from quarry.operators.models import temp_forecast as fit

    return fit(_readings(spark, data_dir))


def silent_sensors_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sensors were silent for over an hour at the same time, and from when to when."""
    return _silent_timeline(_readings(spark, data_dir))


def correct_device_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings on the broker's clock, each sensor moved by its median delay."""
    return _correct_clocks(_shared_readings(spark, data_dir, "message_id", "sensor", "event_ts", "publish_ts"))


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings recovered from refused messages that are only loosely typed or carry further keys."""
    work = new_work_dir(spark, "quarantine")
    tables = Q.QuarantinePaths(f"{work}/waiting", f"{work}/repaired")
    Q.fill_quarantine(_messages(spark, data_dir), tables)
    return Q.repair_quarantine(spark, tables)
