"""Merkle manifest of a dataset: one digest for all documents, and a proof for each.

The tree is worked through in the order of its nodes, as in time-forward
processing: each node's digest waits in a priority queue until its parent is
next.  Between bands of four levels the queue is a shuffle that sorts by node
and spills to disk; within a band a heap holds the digests of one block of
8**4 neighbours at a time.  Then the bands are worked through in reverse, and
each node hands the digests beside its path on to its children, so that every
leaf receives its proof.  No task holds more than one block and its proofs.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import ascii_lower
from quarry.session import cut_lineage

FANOUT, BAND_LEVELS = 8, 4
BLOCK = FANOUT**BAND_LEVELS
OUTPUT_ROWS = 5_000
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _leaf(fields: list[Column]) -> Column:
    """Digest of the values, each preceded by its byte count; ``-`` stands for a null."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def leaves(docs: DataFrame) -> DataFrame:
    """doc_id, tree, ``digest`` of each document and ``tampered``, the digest of what a check is given.

    For a third of the documents (by the CRC-32 of doc_id) that is a text with A-Z in lower case.
    ``tree`` orders the languages: null first, then by their bytes.
    """
    fields = {name: F.col(name) for name in FIELDS}
    changed = fields | {"text": ascii_lower(F.col("text"))}
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    original = _leaf(list(fields.values()))
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), original.alias("digest"),
        F.when(third, _leaf(list(changed.values()))).alias("tampered"))


def number_in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place`` (from 0) in each tree by these columns, and ``total``, the rows of the tree.

    The rows are sorted over many tasks and stored, so that their places stay
    the same; only counts by task and tree are added up to number them.
    """
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    by = ["tree", *order, "_tie"]
    stored = cut_lineage(tied.repartitionByRange(*by).sortWithinPartitions(*by).drop("_tie")
                         .select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row")))
    counts = stored.groupBy("tree", "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("_n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "_task", (earlier - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("total"))
    return stored.join(counts, ["tree", "_task"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_task", "_row", "_shift")


def _levels(total: int) -> int:
    """Levels of a band above its nodes: all, or as many as a tree of ``total`` nodes still has."""
    levels = 0
    while total > 1 and levels < BAND_LEVELS:
        total, levels = -(-total // FANOUT), levels + 1
    return levels


def _rise(digests: list[str], levels: int) -> list[tuple[tuple[int, int], list[str]]]:
    """Every node above these in order, as its label (level, place) and its children's digests; the last one is the top."""
    queue = [((1, i // FANOUT), i, d) for i, d in enumerate(digests)] if levels else []
    done = []
    while queue:
        label, run = queue[0][0], []
        while queue and queue[0][0] == label:
            run.append(heapq.heappop(queue)[2])
        done.append((label, run))
        level, place = label
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // FANOUT), place, digest("".join(run))))
    return done


def _proofs(block: list[tuple]) -> list[str]:
    """The proof of each node of a block (tree, block, place, total, digest, proof of the block's top, ...)."""
    done = _rise([row[4] for row in block], _levels(block[0][3]))
    proofs = {done[-1][0] if done else (0, 0): block[0][5]}
    for (level, place), run in reversed(done):
        rest = proofs[level, place]
        for i in range(len(run)):
            proofs[level - 1, place * FANOUT + i] = f"{''.join(run[:i])} {''.join(run[i + 1 :])}\n{rest}"
    return [proofs[0, i] for i in range(len(block))]


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    for line in proof.splitlines():
        left, right = line.split(" ")
        leaf = digest(left + leaf + right)
    return leaf


def _by_block(nodes: DataFrame, work: Callable[[list[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """``work`` on the rows of each block in order.  The first columns of ``nodes`` are tree, block and place."""
    names = [field.split(" ")[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, out = (row for batch in batches for row in zip(*(batch[c].tolist() for c in batch))), []
        for _, block in groupby(rows, key=lambda row: row[:2]):
            out += work(list(block))
            if len(out) >= OUTPUT_ROWS:
                yield pd.DataFrame(out, columns=names)
                out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInPandas(run, schema)


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).cast("long").alias("block")


def _climb(nodes: DataFrame) -> DataFrame:
    """The nodes one band up: tree, place, total, digest."""

    def tops(block: list[tuple]) -> Iterator[tuple]:
        tree, place, _, total, _ = block[0]
        done = _rise([row[4] for row in block], _levels(total))
        yield tree, place, -(-total // BLOCK), digest("".join(done[-1][1])) if done else block[0][4]

    return cut_lineage(_by_block(nodes.select("tree", _block(), "place", "total", "digest"), tops, "tree string, place long, total long, digest string"))


def build(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The bands of all trees from the leaves (tree, place, total, digest and others) upwards, and the top of each tree."""
    bands = []
    while True:
        bands.append(nodes)
        nodes = _climb(nodes)
        if (nodes.agg(F.max("total")).first()[0] or 0) <= 1:
            return bands, nodes


def hand_down(bands: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest band, each node with the ``proof`` of its block's top and the ``top`` of its tree; ``tops`` has the proof of each tree's top."""

    def proofs(block: list[tuple]) -> Iterator[tuple]:
        return ((row[0], row[2], proof, row[6]) for row, proof in zip(block, _proofs(block)))

    above = tops.select("tree", F.lit(0).cast("long").alias("block"), "proof", F.col("digest").alias("top"))
    for level, band in reversed(list(enumerate(bands))):
        extra = [c for c in band.columns if c not in ("tree", "place", "total", "digest")]
        nodes = band.select("tree", _block(), "place", "total", "digest", *extra).join(above, ["tree", "block"])
        nodes = nodes.select("tree", "block", "place", "total", "digest", "proof", "top", *extra)
        if level:
            above = _by_block(nodes, proofs, "tree string, block long, proof string, top string")
    return nodes


def manifest(docs: DataFrame) -> DataFrame:
    """For each document its leaf, subroot, root and ``proof``, and the ``folded_root`` that a check of it arrives at.

    Documents are ordered by doc_id (nulls first) under their language, and the
    languages under the root; rows with the same doc_id are ordered by their
    digests.  A null value has a digest of its own, unlike an empty text.
    Columns other than ``FIELDS`` are ignored.  An empty table gives no rows.
    A proof has a line for each level: the digests left of the path, a space, and those right of it.
    """
    numbered = number_in_order(leaves(docs), "doc_id", "digest")
    numbered = numbered.withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas would turn a long column with nulls into floats
    bands, subroots = build(numbered)
    languages = number_in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest"), "language")
    upper, top = build(languages)
    root = (top.first() or {"digest": ""})["digest"]

    def subroot_proofs(block: list[tuple]) -> Iterator[tuple]:
        return ((row[7], row[4], proof) for row, proof in zip(block, _proofs(block)))

    def checked_leaves(block: list[tuple]) -> Iterator[tuple]:
        for (_, _, _, _, leaf, _, subroot, doc_id, tampered), proof in zip(block, _proofs(block)):
            yield doc_id, leaf, subroot, root, proof, fold(tampered or leaf, proof)

    upper_nodes = hand_down(upper, top.withColumn("proof", F.lit("")))
    subroots = _by_block(upper_nodes, subroot_proofs, "tree string, digest string, proof string")
    checked = _by_block(hand_down(bands, subroots), checked_leaves,
                        "doc_id string, leaf string, subroot string, root string, proof string, folded_root string")
    return checked.withColumn("doc_id", F.col("doc_id").cast("long"))
