"""Mix document sources to target weights, in blocks of a fixed number of words.

Each source's documents, laid end to end, are cut into blocks.  The mix is a
list of slots, grouped in output shards; a slot names a source and one of its
blocks.  Which slots of a shard belong to which source is a multinomial draw,
conditioned on each source's total so that the totals meet the targets: the
slots of all sources are numbered through and dealt to the shards by a
pseudorandom permutation.  A second permutation per source and pass maps its
slots to blocks.  Everything follows from hashes of the content, so a rerun
gives the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import WORD, rows_of_files, whole_text
from quarry.session import cut_lineage

ROUNDS = 24
SLOTS_A_CHUNK = 4096


def permuted(index: Column, size: Column, *keys: Column) -> Column:
    """A pseudorandom permutation of 0 .. size-1, by rounds that swap an index with its mirror about a hashed centre or leave it."""
    def swap_or_stay(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(r, *keys), size) - x, size)
        return F.when(F.pmod(F.xxhash64(F.greatest(x, mirror), r, *keys), F.lit(2)) == 0, x).otherwise(mirror)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap_or_stay)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_passes: int) -> DataFrame:
    """One row per source: source_no, source, source_size, target.

    Sources in code point order, null last, take the weights in turn.  A source
    gives at most ``max_passes`` times its size; what it can't give is shared
    out again by weight.  Sorted by size per weight, the sources that reach
    their limit come first, so running sums decide without iteration.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("source_no", F.row_number().over(by_name) - 1)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int")))
    sources = sources.withColumn("most", (F.col("source_size") * max_passes).cast("double"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sources = sources.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    share = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "source_no", "level"))).over(everything)["level"]
    return sources.select("source_no", "source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(share * F.col("weight")).alias("target"))


def plan_slots(targets: DataFrame, block_words: int, shard_slots: int) -> DataFrame:
    """The mix: shard, slot, source_no, block."""
    whole = F.floor(F.col("target") / F.col("source_size"))
    blocks = F.ceil(F.col("source_size") / block_words)
    part = F.round((F.col("target") / F.col("source_size") - whole) * blocks).cast("long")
    counts = targets.where("source_size > 0").select("source_no", blocks.alias("blocks"), (whole * blocks + part).alias("slots")).where("slots > 0")
    numbering = Window.orderBy("source_no")
    counts = counts.withColumn("first", F.sum("slots").over(numbering) - F.col("slots")).withColumn("all", F.sum("slots").over(Window.partitionBy()))
    chunks = counts.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOTS_A_CHUNK))))
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a stated number, as adaptive execution would join these few small rows into one task
    chunks = chunks.repartition(tasks, "source_no", "chunk")
    last = F.least(F.col("slots"), (F.col("chunk") + 1) * SLOTS_A_CHUNK) - 1
    slots = chunks.withColumn("n", F.explode(F.sequence(F.col("chunk") * SLOTS_A_CHUNK, last)))
    place = permuted(F.col("first") + F.col("n"), F.col("all"), F.lit("shards"))
    turn = F.floor(F.col("n") / F.col("blocks"))
    return slots.select(
        F.floor(place / shard_slots).alias("shard"), place.alias("slot"), "source_no",
        permuted(F.col("n") % F.col("blocks"), F.col("blocks"), F.col("source_no"), turn).alias("block"),
    )


def lay_out(sizes: DataFrame) -> DataFrame:
    """Add ``start``: the words of the same source before this document.

    Documents are dealt to chunks by a hash, so a source that holds most
    documents is summed by many tasks; chunk totals then give each chunk's start.
    """
    n = sizes.count()
    sizes = sizes.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(max(1, math.ceil(math.sqrt(n) / 4)))))
    inside = Window.partitionBy("source_no", "chunk").orderBy("doc_id", "text_hash", "row_no")
    totals = sizes.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
    starts = totals.select("source_no", "chunk", (F.sum("words").over(Window.partitionBy("source_no").orderBy("chunk")) - F.col("words")).alias("chunk_start"))
    laid = sizes.withColumn("inside", F.sum("size").over(inside) - F.col("size")).join(starts, ["source_no", "chunk"])
    return laid.withColumn("start", F.col("chunk_start") + F.col("inside")).drop("chunk", "inside", "chunk_start")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, max_passes: int = 2,
                block_words: int = 256, shard_slots: int = 4096) -> DataFrame:
    """How many words of each document the mix takes.

    Returns row_no (as rows_of_files gives it), doc_id, size, source_size, target, taken for every row; a null text
    has size 0, a null source is a source of its own.  ``taken`` counts repeats
    and is at most ``max_passes`` times the size.  Rows that repeat a doc_id are
    documents of their own.
    """
    sizes = cut_lineage(rows_of_files(docs, "doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"), F.xxhash64("text").alias("text_hash")))
    targets = cut_lineage(source_targets(sizes, weights, total_share, max_passes))
    laid = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop("source")
    laid = cut_lineage(lay_out(laid))
    used = plan_slots(targets, block_words, shard_slots).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = laid.where("size > 0").select("row_no", "source_no", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    overlap = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - F.greatest(F.col("start"), F.col("block") * block_words)
    taken = pieces.join(used, ["source_no", "block"]).groupBy("row_no").agg(F.sum(overlap * F.col("times")).alias("taken"))
    return laid.join(taken, "row_no", "left").select("row_no", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def whole_copies(mix: DataFrame) -> DataFrame:
    """row_no of each document as often as the mix takes it whole.

    A share of a document counts as a copy with that probability, by a hash, so
    the words of a source stay near its target.  Documents without words stay out.
    """
    chance = F.pmod(F.xxhash64("doc_id", "size", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(F.col("taken") / F.col("size") + chance).cast("int")
    return mix.where("size > 0").withColumn("copies", copies).where("copies > 0").select("row_no", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
