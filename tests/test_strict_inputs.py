"""Inputs that are almost valid must neither pass nor stop a job.  All payloads and bodies are made up for the tests."""

from datetime import datetime

from quarry.operators.messages import check_messages, decode_readings
from quarry.operators.pages import check_fetches
from quarry.plans.archive import archive_readings, read_quarantine

GOOD = '{"sensor":"aa:bb:cc:dd:ee:ff","timestamp":1717372801000,"co":0.1,"humidity":50.0,"light":true,"lpg":0.1,"motion":false,"smoke":0.1,"temp":20.5}'
SCHEMA = "delivery_seq long, message_id long, publish_ts timestamp, ordering_key string, payload binary"


def messages(spark, *payloads):
    return spark.createDataFrame([(i, i, datetime(2024, 6, 3, 12), None, bytearray(p.encode())) for i, p in enumerate(payloads)], SCHEMA)


def test_extreme_payloads(spark):
    late = GOOD.replace("1717372801000", "1717372801000000000")
    got = check_messages(messages(spark, GOOD, late, GOOD.replace("20.5", "1e400"), GOOD.replace("20.5", '"hot"'))).orderBy("message_id").collect()
    assert [r.error for r in got] == [None, None, "number out of range", "wrong type: temp"]
    assert got[0].event_ts is not None and got[1].event_ts is None


def test_archive_rerun_replaces_the_day_in_both_tables(spark, tmp_path):
    table, quarantine = str(tmp_path / "readings"), str(tmp_path / "rejects")
    bad = GOOD.replace("true", '"maybe"')
    counts = []
    for payloads in ((GOOD, bad), (GOOD, GOOD), (bad,)):
        archived = archive_readings(spark, messages(spark, *payloads), table, quarantine)
        counts.append((archived.count(), read_quarantine(spark, quarantine).count()))
    assert counts == [(1, 1), (2, 0), (0, 1)]


def test_a_page_body_is_one_object(spark):
    bodies = ['{"results":[]}', ' {"results":[1]}\n', '{"results":[]}}', '{"results":[]}{"results":[]}', '{"results":[]},{"results":[]}', '{"results":[1]} junk }', '{"results":[1]}] junk }', '[{"results":[]}]']
    pages = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "fetch_id long, status_code int, body string")
    assert [r.usable for r in check_fetches(pages).orderBy("fetch_id").collect()] == [True, True] + [False] * 6


def test_payloads_are_parsed_once(spark):
    """A filter on valid payloads must not write the parse out again for each of its uses."""
    decoded = decode_readings(messages(spark, GOOD, "{}", GOOD.replace("20.5", "1e400"), GOOD.replace("20.5", "null")))
    assert decoded._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1
    assert [r.message_id for r in decoded.collect()] == [0]
