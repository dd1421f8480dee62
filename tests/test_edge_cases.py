"""Boundary cases: payload rules, number and flag text, thresholds, windows, late data, restarts, CSV files."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from quarry.functions import decimal_text_to_double, epoch_millis_from_seconds_text, truthy_flag
from quarry.operators import messages as M
from quarry.operators import telemetry as T
from quarry.session import new_work_dir
from quarry.sources.csv_exports import read_csv_lines
from quarry.streaming import monitor as MON
from quarry.streaming import upserts as U
from quarry.streaming.sources import read_message_stream

EPOCH = dt.datetime(2024, 6, 3)
# A made-up reading used to build test payloads.
GOOD = {"sensor": "aa:bb", "timestamp": 1717372801517, "co": 0.0049, "humidity": 51.0, "light": False,
        "lpg": 0.0076, "motion": False, "smoke": 0.02, "temp": 20.5}
MESSAGE_DDL = "delivery_seq long, message_id long, publish_ts timestamp, ordering_key string, payload binary"


def _payloads(spark, texts):
    rows = [(i, i, EPOCH, None, bytearray(t if isinstance(t, bytes) else t.encode())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGE_DDL)


def test_payload_rules(spark):
    reordered = json.dumps(dict(reversed(list({**GOOD, "temp": 21}.items()))), indent=2) + "\n"
    seconds = json.dumps({**GOOD, "timestamp": 1717372801})
    invalid = [
        json.dumps({k: v for k, v in GOOD.items() if k != "co"}),
        json.dumps({**GOOD, "battery": 3}),
        json.dumps({**GOOD, "co": None}),
        json.dumps({**GOOD, "temp": "27.5"}),
        json.dumps(GOOD).replace("20.5", "NaN"),
        json.dumps(GOOD).replace('"', "'"),
        json.dumps(GOOD)[:-4],
        b"\xff" + json.dumps(GOOD).encode(),
        json.dumps(GOOD) + " {}",
        json.dumps(GOOD)[:-1] + ', "temp": 1}',
        json.dumps({**GOOD, "light": "yes"}),
        json.dumps({**GOOD, "timestamp": 1.5}),
        json.dumps([GOOD]),
    ]
    df = _payloads(spark, [json.dumps(GOOD), reordered, seconds] + invalid)
    ok = {r.delivery_seq: r for r in M.decode_readings(df).collect()}
    assert sorted(ok) == [0, 1, 2]
    assert ok[1].temp == 21.0 and ok[2].timestamp == 1717372801
    assert ok[0].event_ts == dt.datetime(2024, 6, 3, 0, 0, 1, 517000)
    rejects = {r.delivery_seq for r in M.message_rejects(df).collect()}
    assert rejects == set(range(3, 3 + len(invalid)))


def test_number_and_flag_text(spark):
    df = spark.createDataFrame([("1.5945120943859746E9",), ("0.0005",), ("0.0015",), ("0.0025",)], "s string")
    assert [r.ms for r in df.select(epoch_millis_from_seconds_text("s").alias("ms")).collect()] == [
        1594512094386, 0, 2, 2]
    words = ["TRUE", "Yes", "t", "1", "y", "on", " true", "0", ""]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    assert [r.f for r in df.select(truthy_flag("s").alias("f")).collect()] == [True] * 4 + [False] * 5
    nums = [" 12.5 ", "1_0", "1__0", "abc", "", "NaN", "inf", "1d", "-.5e1"]
    df = spark.createDataFrame([(w,) for w in nums], "s string")
    assert [r.d for r in df.select(decimal_text_to_double("s").alias("d")).collect()] == [
        12.5, 10.0, None, None, None, None, None, None, -5.0]


def test_hot_threshold_is_strict_and_ignores_nan(spark):
    df = spark.createDataFrame([(26.0,), (26.0000001,), (float("nan"),)], "temp double")
    assert [r.temp for r in df.where(T.is_hot()).collect()] == [26.0000001]


def test_empty_input_average_is_zero(spark):
    empty = spark.createDataFrame([], "temp double")
    assert [tuple(r) for r in T.overall_temperature(empty).collect()] == [(0.0, 0)]


def test_tumbling_window_edges(spark):
    rows = [(EPOCH + dt.timedelta(seconds=s), t) for s, t in [(0, 20.0), (59.999, 30.0), (60, 10.0), (180, 40.0)]]
    df = spark.createDataFrame(rows, "publish_ts timestamp, temp double")
    got = {(r.window_start - EPOCH).seconds: (r.avg_temp, r.readings) for r in T.tumbling_averages(df).collect()}
    assert got == {0: (25.0, 2), 60: (10.0, 1), 180: (40.0, 1)}


def _write_batch(spark, folder, index, rows):
    """One Parquet file per micro-batch, with increasing modification times."""
    df = spark.createDataFrame(rows, MESSAGE_DDL)
    tmp = f"{folder}-parts/{index}"
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = next(n for n in os.listdir(tmp) if n.startswith("part-") and n.endswith(".parquet"))
    dest = os.path.join(folder, f"batch-{index:03d}.parquet")
    os.replace(os.path.join(tmp, part), dest)
    stamp = 1_700_000_000 + index
    os.utime(dest, (stamp, stamp))


def _message(seq, seconds, temp, message_id=None):
    payload = json.dumps({**GOOD, "timestamp": int((EPOCH + dt.timedelta(seconds=seconds)).timestamp() * 1000),
                          "temp": temp}).encode()
    return (seq, seq if message_id is None else message_id, EPOCH + dt.timedelta(seconds=seconds), "aa:bb",
            bytearray(payload))


def test_late_row_is_dropped_from_windows_but_kept_hot_and_restart_adds_nothing(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    work = new_work_dir(spark, "t-monitor")
    paths = MON.MonitorPaths(f"{work}/raw", f"{work}/agg", f"{work}/bad", f"{work}/ckpt")
    for i, (s, temp) in enumerate([(10, 30.0), (130, 21.0), (200, 22.0), (20, 31.0)]):
        _write_batch(spark, str(src), i, [_message(i, s, temp)])
    stream = read_message_stream(spark, str(src), max_files_per_trigger=1)
    MON.run_to_end(MON.start_monitor(stream, paths, available_now=True))
    agg = {(r.timestamp - EPOCH).seconds: r["count"] for r in spark.read.parquet(paths.agg).collect()}
    assert agg == {0: 1}
    raw = sorted(r.temp for r in spark.read.parquet(paths.raw).collect())
    assert raw == [30.0, 31.0]
    MON.run_to_end(MON.start_monitor(read_message_stream(spark, str(src), max_files_per_trigger=1), paths,
                                     available_now=True))
    assert spark.read.parquet(paths.agg).count() == 1 and spark.read.parquet(paths.raw).count() == 2


def test_unique_messages_keep_the_first_delivery_within_one_batch(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    # Made-up deliveries: message 7 delivered three times, twice inside the first batch, once later.
    _write_batch(spark, str(src), 0, [_message(5, 10, 20.0, 7), _message(3, 10, 20.0, 7), _message(4, 11, 20.0, 8)])
    _write_batch(spark, str(src), 1, [_message(9, 10, 20.0, 7), _message(10, 300, 20.0, 9)])
    work = new_work_dir(spark, "t-unique")
    U.start_unique_messages(read_message_stream(spark, str(src), max_files_per_trigger=1), f"{work}/t",
                            f"{work}/s", f"{work}/c", available_now=True).awaitTermination()
    got = {r.message_id: r.first_seq for r in U.read_unique_messages(spark, f"{work}/t").collect()}
    assert got == {7: 3, 8: 4, 9: 10}


def test_csv_lines_keep_positions_quotes_and_short_lines(spark, tmp_path):
    root = tmp_path / "exports"
    (root / "a").mkdir(parents=True)
    # Made-up export file: a header, a quoted field with a comma, an empty quoted field, a short line.
    (root / "a" / "one.csv").write_text(
        "ts,device,co,humidity,light,lpg,motion,smoke,temp\n"
        '1717372801.5,"x,y", 0.1 ,50,"",0.2,true,0.3,20\n'
        "1717372802.5,z\n", encoding="utf-8")
    (root / "two.csv").write_text("ts,device\n1,w,1,2,3,4,5,6,7\n", encoding="utf-8")
    rows = {(r.source_file, r.line_no): r for r in read_csv_lines(spark, str(root)).collect()}
    assert set(rows) == {("a/one.csv", 1), ("a/one.csv", 2), ("a/one.csv", 3), ("two.csv", 1), ("two.csv", 2)}
    r = rows[("a/one.csv", 2)]
    assert (r.sensor, r.co, r.light, r.temp) == ("x,y", " 0.1 ", "", "20")
    assert rows[("a/one.csv", 3)].co is None and rows[("a/one.csv", 3)].sensor == "z"


def test_window_label_is_utc_text(spark):
    from quarry.functions import window_label

    df = spark.createDataFrame([(dt.datetime(2020, 7, 12, 0, 1, 0),)], "w timestamp")
    assert df.select(window_label("w").alias("t")).first().t == "2020-07-12T00:01:00"


def test_csv_lines_as_a_stream(spark, tmp_path):
    from quarry.operators.csv_readings import type_readings
    from quarry.sources.csv_exports import read_csv_lines_stream

    root = tmp_path / "drop"
    root.mkdir()
    # Made-up export file with one good and one bad data line.
    (root / "f.csv").write_text("ts,device,co,humidity,light,lpg,motion,smoke,temp\n"
                                "1717372801.5,s1,0.1,50,yes,0.2,0,0.3,27\n"
                                "bad,s1,0.1,50,yes,0.2,0,0.3,27\n", encoding="utf-8")
    q = (type_readings(read_csv_lines_stream(spark, str(root))).writeStream.format("memory")
         .queryName("csv_stream_test").trigger(availableNow=True).start())
    q.awaitTermination()
    rows = spark.sql("SELECT * FROM csv_stream_test").collect()
    assert [(r.line_no, r.timestamp, r.light, r.motion) for r in rows] == [(2, 1717372801500, True, False)]


def test_latest_state_survives_restart_and_ignores_older_readings(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()

    def msg(seq, mid, sensor, seconds, temp):
        payload = json.dumps({**GOOD, "sensor": sensor, "temp": temp,
                              "timestamp": int((EPOCH + dt.timedelta(seconds=seconds)).timestamp() * 1000)})
        return (seq, mid, EPOCH + dt.timedelta(seconds=seq), sensor, bytearray(payload.encode()))

    work = new_work_dir(spark, "t-latest")
    _write_batch(spark, str(src), 0, [msg(1, 1, "a", 100, 20.0), msg(2, 2, "b", 50, 21.0)])
    U.start_latest_sensor_state(read_message_stream(spark, str(src), max_files_per_trigger=1), f"{work}/t",
                                f"{work}/c", available_now=True).awaitTermination()
    # After a restart: an older late reading of a, a repeated delivery of message 1, a newer reading of b.
    _write_batch(spark, str(src), 1, [msg(3, 4, "a", 90, 30.0), msg(4, 1, "a", 100, 20.0), msg(5, 3, "b", 60, 22.0)])
    U.start_latest_sensor_state(read_message_stream(spark, str(src), max_files_per_trigger=1), f"{work}/t",
                                f"{work}/c", available_now=True).awaitTermination()
    got = {r.sensor: (r.message_id, r.temp) for r in U.read_latest_sensor_state(spark, f"{work}/t").collect()}
    assert got == {"a": (1, 20.0), "b": (3, 22.0)}
    batch = spark.read.parquet(str(src))
    expected = {r.sensor: (r.message_id, r.temp) for r in T.latest_sensor_state(M.dedupe_readings(batch)).collect()}
    assert got == expected


def test_kafka_records_map_to_messages(spark):
    from quarry.streaming.sources import from_kafka

    # Made-up Kafka records: one with a message_id header, one without.
    rows = [(b"k1", json.dumps(GOOD).encode(), "t", 0, 5, EPOCH, [("message_id", (42).to_bytes(8, "big"))]),
            (None, json.dumps(GOOD).encode(), "t", 1, 6, EPOCH, [])]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, headers array<struct<key:string,value:binary>>")
    out = from_kafka(df).collect()
    assert out[0].message_id == 42 and out[0].ordering_key == "k1" and out[1].ordering_key is None
    assert M.decode_readings(from_kafka(df)).count() == 2


def test_snapshots_keep_only_recent_versions_of_this_run(spark, tmp_path):
    from quarry.streaming.snapshots import BatchSnapshots

    snaps = BatchSnapshots(str(tmp_path / "table"))
    for b in range(5):
        snaps.commit(spark.createDataFrame([(b,)], "v long"), b)
    kept = sorted(os.listdir(tmp_path / "table" / "snapshots"))
    assert [k for k in kept if k.startswith("batch=")] == ["batch=3", "batch=4"]
    assert snaps.read(spark).first().v == 4 and snaps.read(spark, before=4).first().v == 3


def test_encode_then_decode_is_the_identity(spark):
    import random

    from quarry.functions import decode_payload, encode_reading, payload_error

    rng = random.Random(11)
    doubles = [0.0, -0.0, 5e-324, 1.7976931348623157e308, 1e-05, 18.799999237060547, 26.0, 26.000000000000004,
               -273.15, 123456789.12345679]
    # Made-up sensor names exercising JSON escaping.
    names = ["aa:bb:cc", 'quote"inside', "back\\slash", "tab\tand\nnewline", "ctrl\u0001char", "Ωμέγα", " padded "]
    rows = []
    for i in range(300):
        pick = [rng.choice(doubles) if rng.random() < 0.3 else rng.uniform(-1e6, 1e6) for _ in range(5)]
        rows.append((rng.choice(names), rng.randint(-2**62, 2**62), pick[0], pick[1], rng.random() < 0.5, pick[2],
                     rng.random() < 0.5, pick[3], pick[4]))
    ddl = ("sensor string, timestamp long, co double, humidity double, light boolean, lpg double, motion boolean, "
           "smoke double, temp double")
    df = spark.createDataFrame(rows, ddl)
    enc = df.select("*", encode_reading().alias("payload"))
    out = enc.select(payload_error("payload").alias("e"), decode_payload("payload").alias("d"), *df.columns).collect()
    assert all(r.e is None for r in out)
    for r in out:
        d = r.d.asDict()
        for c in df.columns:
            assert d[c] == r[c], (c, d[c], r[c])


def test_csv_line_numbers_survive_many_splits(spark, tmp_path):
    root = tmp_path / "big"
    root.mkdir()
    # Made-up export: a header and 3,000 numbered data lines, read in ~4 KB splits.
    body = "ts,device,co,humidity,light,lpg,motion,smoke,temp\n" + "".join(
        f"{1717372800 + i}.5,dev{i},0.1,50,yes,0.2,0,0.3,{i}\n" for i in range(3000))
    (root / "f.csv").write_text(body, encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(str(root)).rdd.getNumPartitions() > 10
        rows = read_csv_lines(spark, str(root)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 3001
    assert all(r.line_no == 1 for r in rows if r.ts == "ts")
    assert all(r.line_no == int(r.temp) + 2 for r in rows if r.ts != "ts")
