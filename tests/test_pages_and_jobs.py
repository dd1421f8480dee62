"""Page selection, flattening, conforming and the extract/load jobs, against brute force in Python."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import catalog as C
from quarry.operators import pages as P
from quarry.plans import catalog_jobs as J
from quarry.plans import catalog_merge as MG
from quarry.plans.archive import archive_readings, read_archive
from quarry.runs import catalog as RC
from quarry.runs import pages as RP
from quarry.session import new_work_dir
from quarry.sources.avro import read_avro, write_avro
from tests.oracle import norm


def _strict(body):
    def no_const(x):
        raise ValueError(x)

    return json.loads(body, parse_constant=no_const)


def _usable(row):
    if row["status_code"] != 200 or row["body"] is None:
        return None
    try:
        doc = _strict(row["body"])
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
        return None
    return doc["results"]


def _expected_chosen(rows):
    best = {}
    for r in rows:
        res = _usable(r)
        if res is None:
            continue
        k = (r["run_id"], r["page"])
        if k not in best or (r["fetched_at"], r["fetch_id"]) > (best[k][0]["fetched_at"], best[k][0]["fetch_id"]):
            best[k] = (r, res)
    return best


def _conforms(e):
    def s(v):
        return isinstance(v, str)

    if not isinstance(e, dict):
        return False
    i = e.get("id")
    if not (isinstance(i, int) and not isinstance(i, bool) and -(2**31) <= i < 2**31):
        return False
    if not all(s(e.get(f)) for f in ["name", "status", "species", "gender", "image", "url", "created"]):
        return False
    if "type" in e and e["type"] is not None and not s(e["type"]):
        return False
    for p in ["origin", "location"]:
        v = e.get(p)
        if not (isinstance(v, dict) and s(v.get("name")) and s(v.get("url"))):
            return False
    ep = e.get("episode")
    return isinstance(ep, list) and all(s(x) for x in ep)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_collect_flatten_conform_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = [r.asDict() for r in spark.read.parquet(f"{data_dir}/api_pages.parquet").collect()]
    chosen = _expected_chosen(rows)
    got = {(r["run_id"], r["page"]): (r["fetch_id"], r["results_count"]) for r in RP.collect_pages(spark, data_dir).collect()}
    assert got == {k: (v[0]["fetch_id"], len(v[1])) for k, v in chosen.items()}

    flat = {(r["run_id"], r["page"], r["pos"]): json.loads(r["record"]) for r in RP.flatten_pages(spark, data_dir).collect()}
    expected_flat = {(k[0], k[1], i): e for k, (_, res) in chosen.items() for i, e in enumerate(res)}
    assert flat == expected_flat

    accepted = {(r["run_id"], r["page"], r["pos"]): r for r in RP.conform_characters(spark, data_dir).collect()}
    rejected = {(r["run_id"], r["page"], r["pos"]) for r in RP.character_rejects(spark, data_dir).collect()}
    assert set(accepted) == {k for k, e in expected_flat.items() if _conforms(e)}
    assert rejected == {k for k, e in expected_flat.items() if not _conforms(e)}
    for k, r in accepted.items():
        e = expected_flat[k]
        assert r["name"] == e["name"] and r["episode"] == e["episode"] and r["type"] == e.get("type")
        assert (r["origin"]["name"], r["origin"]["url"]) == (e["origin"]["name"], e["origin"]["url"])


def test_conform_edge_cases(spark):
    # Made-up records for the test: one valid, the rest each break one rule.
    base = {"id": 7, "name": "A", "status": "Alive", "species": "Human", "type": None, "gender": "x",
            "origin": {"name": "o", "url": ""}, "location": {"name": "l", "url": "u", "extra": 1},
            "image": "i", "episode": [], "url": "u", "created": "2017-11-04T18:48:46.250Z", "undeclared": 5}
    variants = [base, {**base, "name": None}, {**base, "origin": {"name": "o", "url": None}},
                {**base, "episode": ["a", None]}, {**base, "id": "7"}, {**base, "id": 2**31},
                {k: v for k, v in base.items() if k != "gender"}, {k: v for k, v in base.items() if k != "type"}, 5]
    body = json.dumps({"info": {}, "results": variants})
    pages = spark.createDataFrame([(1, 1, 1, dt.datetime(2024, 6, 3), 200, body)],
                                  "fetch_id long, run_id long, page long, fetched_at timestamp, status_code int, body string")
    flat = P.flatten_pages_variant(P.collect_pages(pages))
    ok = sorted(r["pos"] for r in P.conform_characters(flat).collect())
    bad = sorted(r["pos"] for r in P.character_rejects(flat).collect())
    assert ok == [0, 7] and bad == [1, 2, 3, 4, 5, 6, 8]
    row = P.conform_characters(flat).where("pos = 0").first()
    assert row["location"].asDict() == {"name": "l", "url": "u"} and row["type"] is None


def test_unusable_fetches_are_skipped(spark):
    # Made-up fetches: a 500, a truncated body, a body without results, and a usable empty page.
    rows = [(1, 1, 1, dt.datetime(2024, 6, 3, 0, 0, 1), 500, None),
            (2, 1, 1, dt.datetime(2024, 6, 3, 0, 0, 2), 200, '{"results": [{"id": 1'),
            (3, 1, 2, dt.datetime(2024, 6, 3, 0, 0, 3), 200, '{"error": "x"}'),
            (4, 1, 3, dt.datetime(2024, 6, 3, 0, 0, 4), 200, '{"results": []}')]
    pages = spark.createDataFrame(rows, "fetch_id long, run_id long, page long, fetched_at timestamp, "
                                        "status_code int, body string")
    assert [(r.page, r.results_count) for r in P.collect_pages(pages).collect()] == [(3, 0)]
    assert P.flatten_pages(P.collect_pages(pages)).count() == 0
    report = {r.page: (r.attempts, r.failed, r.usable) for r in P.page_fetch_report(pages).collect()}
    assert report == {1: (2, 2, False), 2: (1, 1, False), 3: (1, 0, True)}
    assert sorted((r.page, r.attempted) for r in P.pages_to_refetch(pages).collect()) == [(1, True), (2, True)]


def test_extract_job_is_the_conformed_run_and_reruns_cleanly(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/api_pages.parquet")
    run = RP.latest_run(pages)
    work = new_work_dir(spark, "t-extract")
    out = J.ExtractPaths(f"{work}/x", f"{work}/q", f"{work}/m")
    first = Counter(tuple(norm(v) for v in r) for r in J.extract_catalog(spark, pages, run, out).collect())
    again = Counter(tuple(norm(v) for v in r) for r in J.extract_catalog(spark, pages, run, out).collect())
    conformed = P.conform_characters(P.flatten_pages_variant(P.collect_pages(pages))).where(F.col("run_id") == run)
    expected = Counter(tuple(norm(v) for v in r) for r in conformed.drop("run_id").collect())
    assert first == expected == again
    table = J.load_catalog(spark, out.extract, J.LoadPaths(f"{work}/t", f"{work}/tq"))
    assert table.count() + spark.read.parquet(f"{work}/tq").count() == sum(expected.values())


def test_stage_scan_and_load_twice(spark, sf001):
    landing = spark.read.parquet(f"{sf001}/character_landing.parquet")
    work = new_work_dir(spark, "t-load")
    staged = J.stage_characters_avro(landing, 20240624, f"{work}/x")
    src = landing.where("run_id = 20240624").drop("run_id", "landed_at").withColumn("id", F.col("id").cast("int"))
    assert Counter(tuple(norm(v) for v in r) for r in staged.collect()) == Counter(
        tuple(norm(v) for v in r) for r in src.select(*staged.columns).collect())
    write_avro(landing, f"{work}/all")
    back = read_avro(spark, f"{work}/all")
    assert back.schema.simpleString() == landing.schema.simpleString().replace("not null", "")
    assert Counter(tuple(norm(v) for v in r) for r in back.collect()) == Counter(
        tuple(norm(v) for v in r) for r in landing.collect())
    paths = J.LoadPaths(f"{work}/table", f"{work}/q")
    J.stage_characters_avro(landing, 20240610, f"{work}/x10")
    J.load_catalog(spark, f"{work}/x10", paths)
    once = Counter(tuple(norm(v) for v in r) for r in J.load_catalog(spark, f"{work}/x", paths).collect())
    twice = Counter(tuple(norm(v) for v in r) for r in J.load_catalog(spark, f"{work}/x", paths).collect())
    assert once == twice
    good = C.to_table_rows(src).where("created_ok").drop("created_ok")
    assert sum(once.values()) == good.count()


def test_cast_examples(spark):
    texts = ["2019-03-05T07:08:09.120Z", "2019-07-14 09:21:33", "2018-02-30T10:00:00.000Z", "", "words", "1554447689"]
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1, t) for t in texts],
                               "run_id long, landed_at timestamp, id long, created string")
    got = [r.created_ts for r in C.cast_character_table(df).collect()]
    assert got == [dt.datetime(2019, 3, 5, 7, 8, 9, 120000), dt.datetime(2019, 7, 14, 9, 21, 33), None, None, None, None]


def test_incremental_merge_equals_one_shot_and_resumes(spark, sf001):
    landing = spark.read.parquet(f"{sf001}/character_landing.parquet")
    expected = Counter(tuple(norm(v) for v in r) for r in C.current_catalog(landing).collect())
    target = new_work_dir(spark, "t-merge")
    MG.merge_character_updates(spark, landing, target, until_run=20240610)
    resumed = MG.merge_character_updates(spark, landing, target)
    cols = C.current_catalog(landing).columns
    assert Counter(tuple(norm(v) for v in r) for r in resumed.select(*cols).collect()) == expected
    MG.apply_run(spark, landing, 20240624, target)
    again = MG.merge_character_updates(spark, landing, target)
    assert Counter(tuple(norm(v) for v in r) for r in again.select(*cols).collect()) == expected


def test_history_and_change_log_match_brute_force(spark, sf001):
    landing = spark.read.parquet(f"{sf001}/character_landing.parquet")
    recs = {}
    for r in C.dedupe_landing_records(landing).collect():
        recs[(r.run_id, r.id)] = tuple(norm(r[c]) for c in C.RECORD_FIELDS)
    runs = sorted({k[0] for k in recs})
    ids = {k[1] for k in recs}
    hist = set()
    for i in ids:
        j = 0
        while j < len(runs):
            if (runs[j], i) not in recs:
                j += 1
                continue
            k = j
            while k + 1 < len(runs) and recs.get((runs[k + 1], i)) == recs[(runs[j], i)]:
                k += 1
            hist.add((i, runs[j], runs[k + 1] if k + 1 < len(runs) else None))
            j = k + 1
    got = {(r.id, r.valid_from, r.valid_to) for r in RC.character_history(spark, sf001).collect()}
    assert got == hist
    log = set()
    for n, r in enumerate(runs):
        p = runs[n - 1] if n else None
        for i in ids:
            a, b = recs.get((r, i)), recs.get((p, i)) if p else None
            if a and not b:
                log.add((r, i, "insert"))
            elif b and not a:
                log.add((r, i, "delete"))
            elif a and b and a != b:
                log.add((r, i, "update"))
    got = {(r.run_id, r.id, r.change) for r in RC.character_change_log(spark, sf001).collect()}
    assert got == log


def test_name_variants_law(spark):
    # Made-up names: case, spacing and compatibility forms of one name, and an unrelated name.
    names = ["Rick  Sanchez", "rick sanchez", "RICK\tSANCHEZ ", "Ｒｉｃｋ Sanchez", "Morty"]
    cat = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id long, name string")
    rows = C.name_variants(cat).collect()
    assert len(rows) == 1 and rows[0].ids == 4 and rows[0].norm_name == "rick sanchez"
    assert rows[0].names == sorted(names[:4])


def test_archive_rewrites_only_touched_days(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    work = new_work_dir(spark, "t-archive")
    full = archive_readings(spark, messages, f"{work}/t", f"{work}/q")
    n_all = full.count()
    day = full.agg(F.min("day")).first()[0]
    one_day = messages.where(F.to_date("publish_ts") == F.lit(day)).limit(5)
    archive_readings(spark, one_day, f"{work}/t", f"{work}/q")
    after = read_archive(spark, f"{work}/t")
    assert read_archive(spark, f"{work}/t", day).count() <= 5
    others = full.where(F.col("day") != F.lit(day)).count()
    assert after.where(F.col("day") != F.lit(day)).count() == others
    assert n_all > others
    archive_readings(spark, messages, f"{work}/t", f"{work}/q")
    assert read_archive(spark, f"{work}/t").count() == n_all


def test_load_registers_the_table(spark, sf001):
    landing = spark.read.parquet(f"{sf001}/character_landing.parquet")
    work = new_work_dir(spark, "t-register")
    J.stage_characters_avro(landing, 20240617, f"{work}/x")
    paths = J.LoadPaths(f"{work}/table", f"{work}/q")
    first = J.load_catalog(spark, f"{work}/x", paths, table_name="quarry_test_characters").count()
    again = J.load_catalog(spark, f"{work}/x", paths, table_name="quarry_test_characters").count()
    assert first == again == spark.table("quarry_test_characters").count() > 0
