"""Fetch runs, schema drift and the latest known catalog, against plain Python."""

import datetime as dt
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import pages as P
from quarry.operators.drift import schema_drift
from quarry.plans import catalog_jobs as J
from quarry.plans.fetch_run import FetchPaths, fetch_run
from quarry.runs import pages as RP
from quarry.session import new_work_dir
from quarry.sources.paged_api import is_usable
from tests.oracle import norm
from tests.test_pages_and_jobs import _conforms, _expected_chosen

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}
DECLARED = {"", "id", "name", "status", "species", "type", "gender", "image", "url", "created", "episode", "episode[]",
            "origin", "origin.name", "origin.url", "location", "location.name", "location.url"}


def values(value, path="", top=True):
    yield path, KINDS[type(value)]
    if isinstance(value, dict):
        for key, below in value.items():
            yield from values(below, key if top else f"{path}.{key}", False)
    if isinstance(value, list):
        for below in value:
            yield from values(below, f"{path}[]", False)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_schema_drift_equals_a_recursive_walk(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [r.asDict() for r in spark.read.parquet(f"{data_dir}/api_pages.parquet").collect()]
    want = Counter()
    for (run_id, _), (_, records) in _expected_chosen(rows).items():
        for record in records:
            want.update({(run_id, *found) for found in values(record)})
    got = {(r.run_id, r.path, r.json_type): (r.records, r.declared) for r in RP.schema_drift_report(spark, data_dir).collect()}
    assert got == {key: (n, key[1] in DECLARED) for key, n in want.items()}


def test_schema_drift_of_deep_and_odd_keys(spark):
    records = ['{"a.b": {"c": [[1, {"q\\"x": null}], []]}, "": {"": 1}, "\\u00e9": true}', '[[2.5], "x"]', '"text"', '{"a.b": 1, "a": {"b": 2}}', "null"]
    df = spark.createDataFrame([(1, 1, i, r) for i, r in enumerate(records)], "run_id long, page long, pos int, record string")
    got = {(r.path, r.json_type): r.records for r in schema_drift(df.withColumn("element", F.parse_json("record"))).collect()}
    assert got == Counter(found for r in records for found in set(values(json.loads(r))))
    assert schema_drift(df.where("pos > 9").withColumn("element", F.parse_json("record"))).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_known_catalog_equals_a_loop_over_runs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [r.asDict() for r in spark.read.parquet(f"{data_dir}/api_pages.parquet").collect()]
    newest = {}
    for (run_id, page), (_, records) in sorted(_expected_chosen(rows).items(), key=lambda x: x[0]):
        newest[page] = run_id, records
    want, unfit = {}, Counter()
    for run_id, page, pos, record in sorted(((run, page, i, r) for page, (run, records) in newest.items() for i, r in enumerate(records)), key=lambda x: x[:3]):
        text = record.get("created") if _conforms(record) else None
        try:
            assert re.fullmatch(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?Z?", text or "", re.ASCII)
            created = dt.datetime.fromisoformat(text.rstrip("Z")).isoformat()
        except (AssertionError, ValueError):
            unfit[run_id, page, pos] += 1
            continue
        want[record["id"]] = run_id, page, record["name"], record.get("type"), tuple(record["episode"]), record["origin"]["url"], created
    latest = max(r["run_id"] for r in rows)
    out = J.LoadPaths(f"{new_work_dir(spark, 'latest')}/table", f"{new_work_dir(spark, 'latest')}/quarantine")
    for _ in range(2):
        table = J.latest_known_catalog(spark, spark.read.parquet(f"{data_dir}/api_pages.parquet"), out).collect()
        assert {r.id: (r.run_id, r.page, r.name, r.type, tuple(r.episode), r.origin.url, norm(r.created)) for r in table} == want
        assert len(table) == len(want) and all(r.in_latest_run == (r.run_id == latest) for r in table)
    assert Counter((r.run_id, r.page, r.pos) for r in spark.read.parquet(out.quarantine).collect()) == unfit


def test_a_newer_run_changes_only_the_pages_that_it_got(spark, tmp_path):
    def body(*ids):
        place = {"name": "x", "url": ""}
        texts = dict.fromkeys(["name", "status", "species", "gender", "image", "url"], "x")
        return json.dumps({"results": [texts | {"id": i, "origin": place, "location": place, "episode": [], "created": "2020-01-01T00:00:00Z"} for i in ids]})

    at = dt.datetime(2024, 1, 1)
    log = [(1, 1, 1, at, 200, body(1, 2)), (2, 1, 2, at, 200, body(3)), (3, 1, 3, at, 200, body(4, 2)),
           (4, 2, 1, at, 500, body(9)), (5, 2, 2, at, 200, '{"results": []}'), (6, 2, 3, at, 200, body(4) + "}")]
    pages = spark.createDataFrame(log, "fetch_id long, run_id long, page long, fetched_at timestamp, status_code int, body string")
    table = J.latest_known_catalog(spark, pages, J.LoadPaths(f"{tmp_path}/table", f"{tmp_path}/quarantine")).collect()
    assert {(r.id, r.run_id, r.page, r.in_latest_run) for r in table} == {(1, 1, 1, False), (2, 1, 3, False), (4, 1, 3, False)}


# Made-up replies by page: each list is what the server answers in turn; its last reply stays.
REPLIES = {
    1: [(200, '{"results": [1, 2]}'), (500, None)],
    2: [(502, '{"results": [1]}'), (200, '{"results": [1]'), (200, '{"results": [{"id": 1, "id": 2}]}')],
    3: [(200, '{"results": null}')],
    4: [(200, '{"results": []}}'), (200, None), (429, None), (200, '{"results": []}')],
    5: [(200, '{"results": [], "results": {}}'), (200, '{"results": 1, "results": [5]}')],
}


def test_fetch_run_asks_until_a_reply_is_usable(spark, tmp_path):
    def connect():
        asked = Counter()

        def get(url):
            address, page = url.split("=")
            assert address == "https://api.test/character?page"
            asked[page] += 1
            return REPLIES[int(page)][min(asked[page], len(REPLIES[int(page)])) - 1]

        return get

    out = FetchPaths(f"{tmp_path}/log", f"{tmp_path}/missing")
    pages = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (5,), (None,)], "page long")
    log = fetch_run(pages, "https://api.test/character?page=", 20240624, out, connect=connect, pause_seconds=0, partitions=3)
    rows = sorted(log.collect(), key=lambda r: (r.page, r.fetch_id))
    assert Counter(r.page for r in rows) == {1: 1, 2: 3, 3: 4, 4: 4, 5: 2}
    assert [(r.status_code, r.body) for r in rows if r.page == 2] == REPLIES[2]
    assert len({r.fetch_id for r in rows}) == len(rows) and {r.run_id for r in rows} == {20240624}
    assert all(a.fetched_at < b.fetched_at for a, b in zip(rows, rows[1:]) if a.page == b.page)
    assert {(r.page, r.results_count) for r in P.collect_pages(log).collect()} == {(1, 2), (2, 1), (4, 0), (5, 1)}
    assert [tuple(r) for r in spark.read.parquet(out.missing_pages).collect()] == [(20240624, 3, 4)]


def test_both_rules_for_usable_replies_agree(spark):
    bodies = [b for replies in REPLIES.values() for _, b in replies if b] + [
        "", "[]", "null", '{"results": [NaN]}', "{'results': []}", '{"results": [1]} x', ' {"results": [1]}\n', '{"results": [01]}', '{"results": ["\t"]}', '{"results": [1e999]}', '{"Results": []}']
    rows = [(i, 1, i, dt.datetime(2024, 1, 1), 200, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "fetch_id long, run_id long, page long, fetched_at timestamp, status_code int, body string")
    assert {r.body: r.usable for r in P.check_fetches(df).collect()} == {b: is_usable(200, b) for b in bodies}
