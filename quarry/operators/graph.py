"""Co-appearance graph of the catalog: pairs, connected components and random-walk centrality.

Characters are linked through the episodes they share.  Components and
centrality are computed on the bipartite (episode, character) graph, so the
character-to-character edges - quadratic in a large cast - are never built:
one step of propagation is "character -> episode" then "episode -> character",
each a join plus a partial aggregation.  Centrality joins tables that lie
partitioned by the joined column, so that no step passes through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.components import link_components
from quarry.session import cut_lineage

CHECKPOINT_EVERY = 4


def connected_components(appearances: DataFrame) -> DataFrame:
    """(id, component): component is the smallest id reachable through shared episodes.

    Ids and episodes are the nodes of one graph; episodes get numbers above all ids.
    """
    episode = F.shiftrightunsigned(F.xxhash64("episode"), 2).bitwiseOR(F.lit(1 << 62))
    edges = appearances.select(F.col("id").cast("long").alias("a"), episode.alias("b"))
    found = link_components(edges)
    return appearances.select("id").distinct().join(found, "id").select("id", F.col("component").cast(appearances.schema["id"].dataType).alias("component"))


def _block_pairs(members: DataFrame, group: list[str], block_size: int) -> DataFrame:
    """All pairs (id_a < id_b) of ids sharing a group, with no task holding more than two blocks.

    ``members`` has the ``group`` columns and ``id``.  Each group is cut into
    blocks of ``block_size`` by a hash of id; pairs come from (group, block,
    block) keys.
    """
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2)
    sized = members.join(sizes.select(*group, F.ceil(F.col("_c") / F.lit(block_size)).cast("int").alias("_k")),
                         group)
    sized = sized.withColumn("_p", F.pmod(F.xxhash64("id"), F.col("_k")).cast("int"))
    low = sized.select(*group, "id", "_p", F.explode(F.sequence(F.col("_p"), F.col("_k") - 1)).alias("_q"))
    high = sized.select(*group, F.col("id").alias("id2"), F.col("_p").alias("_q"),
                        F.explode(F.sequence(F.lit(0), F.col("_p"))).alias("_p"))
    return low.join(high, [*group, "_p", "_q"]).where(
        (F.col("_p") < F.col("_q")) | (F.col("id") < F.col("id2"))
    ).select(*group, F.least("id", "id2").alias("id_a"), F.greatest("id", "id2").alias("id_b"))


def co_appearances(appearances: DataFrame, min_shared: int = 2, heavy_cast: int = 1000,
                   block_size: int = 512) -> DataFrame:
    """Pairs (id_a < id_b) sharing at least ``min_shared`` distinct episodes, with the shared count.

    Output-sensitive and exact.  Episodes with at most ``heavy_cast`` members
    are "light": their pairs are listed directly, which costs at most
    ``heavy_cast`` times the number of appearances.  Larger casts are "heavy"
    and never have their pairs listed: each id keeps the sorted list of heavy
    episodes it is in, a light pair adds the size of its two lists'
    intersection, and pairs that share only heavy episodes come from each
    id's pairs of heavy episodes - every pair produced there shares at least
    two episodes, so that step produces only result pairs.
    """
    edges = appearances.select("episode", "id").distinct()
    sizes = edges.groupBy("episode").agg(F.count(F.lit(1)).alias("c"))
    sized = edges.join(sizes, "episode")
    light = sized.where((F.col("c") >= 2) & (F.col("c") <= heavy_cast)).select("episode", "id")
    heavy = sized.where(F.col("c") > heavy_cast).select("episode", "id")

    light_pairs = _block_pairs(light, ["episode"], block_size).groupBy("id_a", "id_b").agg(
        F.count(F.lit(1)).alias("light_shared")
    )
    heavy_sets = heavy.groupBy("id").agg(F.array_sort(F.collect_list("episode")).alias("hs"))
    hs_a = heavy_sets.select(F.col("id").alias("id_a"), F.col("hs").alias("hs_a"))
    hs_b = heavy_sets.select(F.col("id").alias("id_b"), F.col("hs").alias("hs_b"))
    both_heavy = F.coalesce(F.size(F.array_intersect("hs_a", "hs_b")), F.lit(0))

    via_light = (light_pairs.join(hs_a, "id_a", "left").join(hs_b, "id_b", "left")
                 .select("id_a", "id_b", (F.col("light_shared") + both_heavy).alias("shared")))

    n = F.size("hs")
    episode_pairs = F.filter(
        F.flatten(F.transform(F.sequence(F.lit(0), n - 1),
                              lambda i: F.transform(F.sequence(F.lit(0), n - 1),
                                                    lambda j: F.struct(F.col("hs")[i].alias("h1"),
                                                                       F.col("hs")[j].alias("h2"))))),
        lambda p: p["h1"] < p["h2"],
    )
    per_heavy_pair = heavy_sets.where(n >= 2).select("id", F.explode(episode_pairs).alias("hp")).select(
        F.col("hp.h1").alias("h1"), F.col("hp.h2").alias("h2"), "id"
    )
    heavy_only = (
        _block_pairs(per_heavy_pair, ["h1", "h2"], block_size).select("id_a", "id_b").distinct()
        .join(light_pairs.select("id_a", "id_b"), ["id_a", "id_b"], "left_anti")
        .join(hs_a, "id_a").join(hs_b, "id_b")
        .select("id_a", "id_b", F.size(F.array_intersect("hs_a", "hs_b")).alias("shared"))
    )
    return via_light.unionByName(heavy_only).where(F.col("shared") >= min_shared).select(
        "id_a", "id_b", F.col("shared").cast("long").alias("shared")
    )


def centrality(appearances: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """Weighted PageRank on the co-appearance graph (w = shared episodes), via per-episode sums.

    With x_j = r_j / W_j and S_e the sum of x over episode e's cast,
    sum_j w_ij x_j = sum_{e of i} S_e - deg_i x_i, so each iteration is two
    aggregations over the bipartite edges.  The walk starts from
    (1 - d) / N + d * W_i / sum(W), the teleport mixed with the stationary
    distribution of the plain weighted walk, which is close to the fixed
    point; it iterates until the largest relative change of a score is below
    ``tol``.

    The edges are kept twice, partitioned by id and by episode, so an iteration
    shuffles only sums.  Broadcasting the scores instead would send a table of
    all characters to the driver in every iteration.
    """
    edges = appearances.select("episode", "id").distinct()
    sizes = edges.groupBy("episode").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= 2)
    linked = edges.join(sizes.hint("shuffle_hash"), "episode")
    nodes = linked.groupBy("id").agg(
        F.count(F.lit(1)).alias("deg"), F.sum(F.col("c") - 1).alias("w")
    )
    linked = cut_lineage(linked.select("episode", "id"))
    nodes = cut_lineage(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("score"))
    total_w = nodes.agg(F.sum("w")).first()[0]
    start = F.lit((1 - damping) / n) + F.lit(damping) * F.col("w") / F.lit(float(total_w))
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_id, by_episode = (linked.repartition(partitions, key).persist() for key in ("id", "episode"))
    scores = nodes.select("id", "deg", "w", start.alias("r"))
    step, cached = 0, []
    while True:
        x = scores.select("id", (F.col("r") / F.col("w")).alias("x"))
        per_episode = by_id.join(x.hint("shuffle_hash"), "id").groupBy("episode").agg(F.sum("x").alias("s"))
        y = by_episode.join(per_episode.hint("shuffle_hash"), "episode").groupBy("id").agg(F.sum("s").alias("y"))
        nxt = scores.join(y.hint("shuffle_hash"), "id").select(
            "id", "deg", "w",
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.col("y") - F.col("deg") * F.col("r") / F.col("w")))
            .alias("r"),
            F.col("r").alias("r_old"),
        )
        step += 1
        nxt = cut_lineage(nxt) if step % CHECKPOINT_EVERY == 0 else nxt.cache()
        cached.append(nxt)
        change = nxt.agg(F.max(F.abs(F.col("r") - F.col("r_old")) / F.col("r_old"))).first()[0]
        scores = nxt.select("id", "deg", "w", "r")
        if change is None or change < tol or not math.isfinite(change):
            result = cut_lineage(scores.select("id", F.col("r").alias("score")))
            for old in [by_id, by_episode, *cached]:
                old.unpersist()
            return result
        if step % CHECKPOINT_EVERY == 0:
            while len(cached) > 1:
                cached.pop(0).unpersist()
