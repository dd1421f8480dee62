"""Repair and report of refused messages, and streams into named tables that hold history."""

import datetime as dt
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.plans import quarantine as Q
from quarry.plans.telemetry_csv import MonitorTables, backfill_from_csv
from quarry.schemas import MESSAGE, READING_KEYS
from quarry.sources.tables import read_named_table, table_location
from quarry.streaming import monitor as MON
from quarry.streaming.named_tables import append_batch
from quarry.streaming.sources import read_message_stream

GOOD = {"sensor": "a", "timestamp": 1717372801000, "co": 0.1, "humidity": 50, "light": True, "lpg": 0.1, "motion": False, "smoke": 0.2, "temp": 27.5}


def _pairs(payload):
    """Key-value pairs of a payload that is exactly one JSON object, else None."""
    def refuse(text):
        raise ValueError(text)

    try:
        value = json.loads(payload.decode("utf-8"), parse_constant=refuse, object_pairs_hook=lambda pairs: ("object", pairs))
    except ValueError:
        return None
    return value[1] if isinstance(value, tuple) else None


def _code(payload):
    try:
        payload.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    pairs = _pairs(payload)
    if pairs is None:
        return "bad_json"
    if sorted(k for k, _ in pairs) != sorted(READING_KEYS):
        return "wrong_keys"
    return "null_value" if any(v is None for _, v in pairs) else "wrong_value"


def _number(v):
    if isinstance(v, str):
        return float(v) if re.fullmatch(r"\s*[+-]?(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?\s*", v) else None
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _repaired(payload):
    pairs = _pairs(payload) or []
    if sorted(k for k, _ in pairs if k in READING_KEYS) != sorted(READING_KEYS):
        return None
    given = dict(pairs)
    out = {k: v if isinstance(v := given[k], bool) else v.lower() in ("yes", "true", "t", "1") if isinstance(v, str) else None for k in ("light", "motion")}
    out |= {k: _number(given[k]) for k in ("co", "humidity", "lpg", "smoke", "temp")}
    out["sensor"] = given["sensor"] if isinstance(given["sensor"], str) else None
    out["timestamp"] = given["timestamp"] if type(given["timestamp"]) is int else None
    return None if None in out.values() else tuple(out[k] for k in READING_KEYS)


def _odd_messages(spark):
    text = json.dumps(GOOD)  # payloads broken on purpose, made up for this test
    odd = [GOOD | {"battery": {"left": [1, None]}}, GOOD | {"temp": " 2_7.5e0 "}, GOOD | {"temp": "abc"}, GOOD | {"light": "Yes", "motion": "no", "co": "1", "x": 1},
           GOOD | {"timestamp": "1717372801000"}, GOOD | {"timestamp": 1.5}, GOOD | {"sensor": 5}, GOOD | {"light": 1}, GOOD | {"lpg": None}, GOOD | {"smoke": []}, [GOOD], "x"]
    texts = [*map(json.dumps, odd), text[:-1] + ', "temp": 1}', text[:-1] + ', "more": 1, "more": 2}', text[:-1], text.replace("27.5", "NaN"), text.replace('"', "'"), text + "}", ""]
    payloads = [t.encode() for t in texts] + [b"\xff" + text.encode(), text.encode()]
    at = dt.datetime(2024, 6, 3, 10, 59, 59)
    rows = [(i, i // 2, at + dt.timedelta(seconds=i // 2), None, p) for i, p in enumerate(p for p in payloads for _ in range(2))]
    return spark.createDataFrame(rows, MESSAGE)


def _rejects(spark, messages):
    from quarry.operators.messages import message_rejects

    return messages.join(message_rejects(messages).select("delivery_seq"), "delivery_seq", "left_semi")


@pytest.mark.parametrize("source", ["made up", "sf001", "odd"])
def test_each_refused_message_is_repaired_or_waits(spark, request, tmp_path, source):
    messages = _odd_messages(spark) if source == "made up" else spark.read.parquet(f"{request.getfixturevalue(source)}/sensor_messages.parquet")
    refused = _rejects(spark, messages).collect()
    assert {r.hour.isoformat() + r.reason: r.rejects for r in Q.quarantine_report(_rejects(spark, messages)).collect()} == Counter(
        r.publish_ts.replace(minute=0, second=0, microsecond=0).isoformat() + _code(bytes(r.payload)) for r in refused)
    want = {r.message_id: _repaired(bytes(r.payload)) for r in refused}
    out = Q.QuarantinePaths(f"{tmp_path}/waiting", f"{tmp_path}/repaired")
    Q.fill_quarantine(messages, out)
    for _ in range(2):  # the second run finds nothing more to repair
        got = Q.repair_quarantine(spark, out).collect()
        assert {r.message_id: tuple(r[k] for k in READING_KEYS) for r in got} == {k: v for k, v in want.items() if v}
        waiting = Q.BatchSnapshots(out.waiting).read(spark).collect()
        assert Counter(r.message_id for r in waiting) == Counter(k for k, v in want.items() if not v)
        assert len(got) + len(waiting) == len(want)


def test_named_tables_keep_their_history(spark, tmp_path, sf001):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS history LOCATION '{tmp_path}/database'")
    lines = spark.read.parquet(f"{sf001}/sensor_csv.parquet")
    tables = MonitorTables("history.hot", "history.windows", named=True)
    for _ in range(2):  # a second backfill replaces the first
        before = Counter(map(tuple, backfill_from_csv(spark, lines, tables).collect()))
    hot = Counter(map(tuple, read_named_table(spark, tables.raw).collect()))
    messages = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    messages.orderBy("delivery_seq").coalesce(1).write.parquet(f"{tmp_path}/in")
    alone = MON.MonitorPaths(*(f"{tmp_path}/{name}" for name in ("raw", "agg", "bad", "checks")))
    beside = MON.MonitorPaths(tables.raw, tables.agg, f"{tmp_path}/bad2", f"{tmp_path}/checks2", named=True)
    new = MON.MonitorPaths("history.new_hot", "history.new_windows", f"{tmp_path}/bad3", f"{tmp_path}/checks3", named=True)
    for paths in (alone, beside, beside, new):  # the repeated one restarts without new input
        MON.run_to_end(MON.start_monitor(read_message_stream(spark, f"{tmp_path}/in"), paths, available_now=True))
    for history, folder, table, fresh in ((hot, alone.raw, beside.raw, new.raw), (before, alone.agg, beside.agg, new.agg)):
        added = Counter(map(tuple, spark.read.parquet(folder).collect()))
        assert added and Counter(map(tuple, read_named_table(spark, table).collect())) == history + added
        assert Counter(map(tuple, read_named_table(spark, fresh).collect())) == added


def test_a_repeated_batch_adds_only_what_is_missing(spark, tmp_path):
    import glob
    import os

    spark.sql(f"CREATE DATABASE IF NOT EXISTS batches LOCATION '{tmp_path}/database'")
    spark.sql("CREATE TABLE IF NOT EXISTS batches.numbers (n BIGINT) USING parquet")
    rows = spark.range(1000).withColumnRenamed("id", "n")
    append_batch(rows, "batches.numbers", ["n"], "stream-0")
    folder = table_location(spark, "batches.numbers").removeprefix("file:")
    os.remove(sorted(glob.glob(f"{folder}/stream-0-*.parquet"))[3])  # as if the job had died before this file arrived
    assert read_named_table(spark, "batches.numbers").count() < 1000
    append_batch(rows.repartition(3, F.rand(1)), "batches.numbers", ["n"], "stream-0")
    append_batch(rows.limit(10), "batches.numbers", ["n"], "stream-1")
    assert sorted(r.n for r in read_named_table(spark, "batches.numbers").collect()) == sorted([*range(1000), *range(10)])
    assert not glob.glob(f"{folder}/_arriving*")
