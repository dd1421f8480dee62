"""Physical plans on plain table scans: JVM-side expressions, pruned scans, pushed filters, partial aggregation."""

from quarry.operators import csv_readings as C
from quarry.operators import messages as M
from quarry.operators import sequences as S
from quarry.operators import telemetry as T


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _messages(spark, sf001):
    return spark.read.parquet(f"{sf001}/sensor_messages.parquet")


def test_reading_queries_run_without_python(spark, sf001):
    readings = M.dedupe_readings(_messages(spark, sf001))
    for df in (T.tumbling_averages(readings), M.decode_readings(_messages(spark, sf001)), T.sensor_day_rollup(readings),
               T.latest_sensor_state(readings), S.moving_average(readings), T.sliding_averages(readings),
               S.sensor_sessions(readings)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(T.tumbling_averages(M.dedupe_readings(_messages(spark, sf001))))
    schema = [ln for ln in plan.split("\n") if "ReadSchema" in ln][0].split("ReadSchema:")[1]
    assert "ordering_key" not in schema and "payload" in schema


def test_sensor_filter_reaches_the_scan(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/sensor_csv.parquet")
    plan = _plan(C.type_readings(C.filter_lines(lines, "0a:7c:31:00:be:ef")))
    pushed = " ".join(ln for ln in plan.split("\n") if "PushedFilters" in ln)
    assert "EqualTo(sensor,0a:7c:31:00:be:ef)" in pushed and "GreaterThan(line_no,1)" in pushed


def test_window_aggregates_reduce_before_the_shuffle(spark, sf001):
    plan = _plan(T.tumbling_averages(M.dedupe_readings(_messages(spark, sf001))))
    assert "partial_avg" in plan and "partial_count" in plan


def test_a_payload_is_decoded_in_one_call(spark, sf001):
    for df in (M.decode_readings(_messages(spark, sf001)), M.check_messages(_messages(spark, sf001)).where("error is null").select("temp")):
        generated = [ln for ln in _plan(df).split("\n") if "Generate explode" in ln]
        assert sum(ln.count("try_variant_get") for ln in generated) == 1
    assert _plan(M.decode_readings(_messages(spark, sf001))).count("try_variant_get") == 1
