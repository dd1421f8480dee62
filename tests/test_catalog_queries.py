"""Catalog queries against expected-result SQL, brute-force computations and graph laws."""

import math
from collections import defaultdict

import pytest

from quarry.operators.graph import centrality
from quarry.runs import catalog as R
from quarry.runs import catalog_sql as Q
from tests.oracle import assert_same

CASES = [
    "dedupe_landing_records",
    "episode_appearances",
    "episode_cast_sizes",
    "top_episodes_by_cast",
    "species_status_counts",
    "origin_counts",
    "character_co_appearances",
    "landing_run_summary",
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_expected_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(R, name)(spark, data_dir)
    cols = None
    if name == "dedupe_landing_records":
        cols = [c for c in df.columns if c not in ("landed_at",)]
    assert_same(df, data_dir, getattr(Q, f"{name.upper()}_SQL"), cols=cols)


def _adjacency(rows):
    by_episode = defaultdict(set)
    for r in rows:
        by_episode[r["episode"]].add(r["id"])
    return by_episode


def test_components_match_union_find(spark, sf001):
    app = R.episode_appearances(spark, sf001).collect()
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for r in app:
        parent.setdefault(r["id"], r["id"])
    for ids in _adjacency(app).values():
        ids = sorted(ids)
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for i in parent:
        groups[find(i)].append(i)
    expected = {i: min(g) for g in groups.values() for i in g}
    got = {r["id"]: r["component"] for r in R.co_appearance_components(spark, sf001).collect()}
    assert got == expected


def test_centrality_sends_no_table_through_the_driver(spark):
    appearances = spark.createDataFrame([(i, e) for i in range(40) for e in (f"e{i % 7}", f"e{i % 4}", "all")], "id long, episode string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")
    try:
        assert abs(sum(r.score for r in centrality(appearances).collect()) - 1) < 1e-4
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_centrality_is_the_fixed_point(spark, sf001):
    app = R.episode_appearances(spark, sf001).collect()
    weights = defaultdict(lambda: defaultdict(int))
    for ids in _adjacency(app).values():
        for a in ids:
            for b in ids:
                if a != b:
                    weights[a][b] += 1
    nodes = sorted(weights)
    n = len(nodes)
    total = {j: sum(weights[j].values()) for j in nodes}
    r = {i: 1.0 / n for i in nodes}
    for _ in range(500):
        r = {i: 0.15 / n + 0.85 * sum(r[j] * w / total[j] for j, w in weights[i].items()) for i in nodes}
    got = {row["id"]: row["score"] for row in R.character_centrality(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert all(math.isclose(got[i], r[i], rel_tol=1e-3) for i in nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)


@pytest.mark.parametrize("heavy_cast", [1, 5, 30, 1000])
def test_co_appearances_any_heavy_threshold(spark, sf001, heavy_cast):
    from quarry.operators.graph import co_appearances

    app = R.episode_appearances(spark, sf001)
    assert_same(co_appearances(app, heavy_cast=heavy_cast, block_size=7), sf001, Q.CHARACTER_CO_APPEARANCES_SQL)
