"""Telemetry queries against their expected-result SQL on the sf0.01 tables and the odd-rows copy."""

import pytest

from quarry.runs import telemetry as R
from quarry.runs import telemetry_sql as Q
from tests.oracle import assert_same

CASES = [
    ("decode_readings", (), ()),
    ("message_rejects", ("delivery_seq", "message_id", "publish_ts", "ordering_key"), ()),
    ("dedupe_messages", (), ()),
    ("minute_averages", (), ()),
    ("payload_time_averages", (), ()),
    ("overall_temperature", (), ()),
    ("sensor_window_averages", (), ()),
    ("sliding_window_averages", (), ()),
    ("hourly_sensor_rollup", (), ()),
    ("sensor_day_rollup", (), ()),
    ("top_hot_sensors", (), ()),
    ("delivery_lag", (), ()),
    ("sensor_inventory", (), ()),
    ("telemetry_quality_report", (), ()),
    ("latest_sensor_state", (), ()),
    ("sensor_zscore_anomalies", (), ()),
    ("above_window_average", (), ()),
    ("reading_deltas", (), ()),
    ("reading_gaps", (), ()),
    ("sensor_sessions", (), ()),
    ("hot_streaks", (), ()),
    ("motion_onsets", (), ()),
    ("moving_average", (), ()),
    ("hourly_grid_fill", (), ()),
    ("late_readings", (), ()),
    ("stamp_processing_time", (), ()),
    ("labelled_window_averages", (), ()),
    ("silent_sensors_timeline", (), ()),
    ("correct_device_clocks", (), ()),
]


def test_reject_reasons_partition_the_rejects(spark, sf001):
    by_hour = R.reject_reasons_by_hour(spark, sf001)
    total = by_hour.agg({"deliveries": "sum"}).first()[0]
    assert total == R.message_rejects(spark, sf001).count()
    assert by_hour.where("messages > deliveries").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,cols,ignore", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, request, folder, name, cols, ignore):
    data_dir = request.getfixturevalue(folder)
    df = getattr(R, name)(spark, data_dir)
    sql = getattr(Q, f"{name.upper()}_SQL")
    assert_same(df, data_dir, sql, cols=list(cols) or None, ignore=ignore)
