"""Near-duplicate documents: an exact Jaccard join of word n-gram sets by partition signatures.

Two sets that are similar enough differ in at most k elements.  The elements are
dealt to more than k parts by hash, so some parts of the two sets are equal, and
the hash of an equal part is a signature that both sets have.  Sets are compared
only in bands of nearly equal size, as k follows from the size.  Where k is small
the signatures cover every three of k + 3 parts, which makes them more selective,
and where it is one they are the set itself and the set without each element.

In a large group of near copies, most pairs that share a signature lie just
below the limit.  They are not listed: a task goes through the members of a
signature and gives out only as many pairs as it takes to connect them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.byte_grams import batches_of
from quarry.llm.columns import ascii_lower, rows_of_files, whole_text
from quarry.operators.components import link_components
from quarry.session import cut_lineage

WORDS = re.compile(r"[^\x20\x09-\x0D]+")

#: Up to so many differing elements, signatures cover subsets of parts; beyond, single parts.
SMALL_DIFFERENCE = 4

#: Sets whose equal parts may all be empty are dealt again, up to so many times in all.  With more than SURE_PARTS parts
#: that takes as many differences as parts, each in a part of its own, which happens less than once in 10^7 pairs.
DEALS, SURE_PARTS = 4, 20

#: Texts that a Python worker takes at a time.
BATCH_ROWS = 2000

#: Members of a signature that one task compares with each other or with so many others.
BLOCK = 4096

#: Size of the sketch that rules out most pairs before their sets are compared.
PARITY_BITS = 2048


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle): the distinct hashed ``width``-word shingles of each text, in order of text.  A shorter text is one shingle."""
    words = [WORDS.findall(t) for t in texts]
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.array([x for w in words for x in w], dtype=object)
    if not len(flat):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    hashes, text = pd.util.hash_array(flat, categorize=False), np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    after, owner = np.append(hashes, np.zeros(width - 1, dtype=np.uint64)), np.append(text, np.full(width - 1, -1))
    shingle = np.zeros(len(flat), dtype=np.uint64)
    for i in range(width):  # past the end of a text its place number stands for a word
        shingle = mix(shingle * np.uint64(31) + np.where(owner[i : i + len(flat)] == text, after[i : i + len(flat)], np.uint64(i)))
    whole = (place + width <= lengths[text]) | (place == 0)
    text, shingle = text[whole], shingle[whole]
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.append(True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1]))
    return text[new], shingle[new]


def totals(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Sum of each group's 64-bit values, modulo 2^64."""
    low, high = (np.bincount(group, weights=(v).astype(np.float64), minlength=groups).astype(np.uint64) for v in (values & np.uint64(0xFFFFFFFF), values >> np.uint64(32)))
    return low + (high << np.uint64(32))


def signatures(text: np.ndarray, shingle: np.ndarray, texts: int, similarity: float, deal: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature) of sets given as by shingle_sets."""
    sizes = np.bincount(text, minlength=texts)
    step = math.log(1 / similarity)
    band = np.where(sizes > 0, np.floor(np.log(np.maximum(sizes, 1)) / step + 1e-9), -9).astype(np.int64)
    out, again = [], np.zeros(texts, dtype=bool)
    for down in (0, 1):  # a band is compared with itself and the next, so each set takes part twice
        scheme = band - down
        differ = np.floor(2 * np.exp(step * (scheme + 2)) * (1 - similarity) / (1 + similarity) + 1e-9).astype(np.int64)
        salt = mix(scheme.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(deal << 40))

        whole = totals(mix(shingle), text, texts)
        tiny = (differ <= 1) & (sizes > 0)
        own = np.flatnonzero(tiny[text])
        out += [(np.flatnonzero(tiny), mix(whole + salt)[tiny]), (text[own], mix((whole + salt)[text[own]] - mix(shingle[own])))]

        small = differ <= SMALL_DIFFERENCE
        parts = np.where((sizes > 0) & ~tiny, differ + np.where(small, 3, 2), 0)
        first = np.cumsum(parts) - parts
        dealt = np.flatnonzero(~tiny[text])
        part = first[text[dealt]] + (mix(shingle[dealt] + np.uint64(7 + 1000 * deal)) % parts[text[dealt]].astype(np.uint64)).astype(np.int64)
        content = totals(mix(shingle[dealt] + np.uint64(99)), part, int(parts.sum()))
        owner = np.repeat(np.arange(texts), parts)
        salted = mix(content + salt[owner] + (np.arange(len(owner)) - first[owner]).astype(np.uint64))
        again |= (np.bincount(owner[content == 0], minlength=texts) >= np.where(small, 3, 2)) & (parts <= SURE_PARTS)
        single = ~small[owner] & (content != 0)
        out.append((owner[single], salted[single]))
        for k in range(2, SMALL_DIFFERENCE + 1):
            own = np.flatnonzero((differ == k) & (sizes > 0))
            if len(own):
                place = first[own][:, None] + np.arange(k + 3)
                table, filled = salted[place], content[place] != 0
                for some in map(list, combinations(range(k + 3), 3)):
                    use = filled[:, some].any(axis=1)
                    out.append((own[use], mix(table[use][:, some].sum(axis=1, dtype=np.uint64) + np.uint64(sum(1 << i for i in some)))))
    if deal + 1 < DEALS and again.any():
        out.append(signatures(text[again[text]], shingle[again[text]], texts, similarity, deal + 1))
    return np.concatenate([o for o, _ in out]), np.concatenate([s for _, s in out])


def parities(text: np.ndarray, shingle: np.ndarray, texts: int) -> list[bytes]:
    """Per text, whether an odd number of shingles falls in each of PARITY_BITS bins."""
    bins = text * PARITY_BITS + (mix(shingle + np.uint64(5)) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(bins, minlength=texts * PARITY_BITS).astype(np.uint8) & 1
    return [row.tobytes() for row in np.packbits(odd.reshape(texts, PARITY_BITS), axis=1)]


def connecting_pairs(sketches: np.ndarray, sizes: np.ndarray, component: np.ndarray, percent: int, tries: int) -> tuple[list[tuple[int, int]], bool]:
    """Pairs that connect all components between which a pair may reach the similarity; each component is met by up to ``tries`` pairs.

    A pair may reach it when the bins whose parities differ are at most as many
    as the elements that may.  Members met early in the order given are compared
    with all others, later ones only with those not yet connected.  Also tells
    whether a component was met so often that further pairs may be left out.
    """
    _, component = np.unique(component, return_inverse=True)
    met, reached = np.zeros(component.max() + 1, dtype=np.int64), np.zeros(component.max() + 1, dtype=bool)
    waiting, pairs = np.ones(len(sizes), dtype=bool), []
    for start in range(len(sizes)):
        queue = [start] if waiting[start] and not reached[component[start]] else []
        if queue:
            reached[component[start]] = True
            queue = np.flatnonzero(component == component[start]).tolist()
        while queue:
            one = queue.pop(0)
            waiting[one] = False
            others = np.flatnonzero(waiting & (met[component] < tries) & (component != component[one]))
            differ = np.bitwise_count(sketches[others] ^ sketches[one]).sum(axis=1, dtype=np.int64)
            for other in others[differ * (100 + percent) <= (sizes[others] + sizes[one]) * (100 - percent)].tolist():
                to = component[other]
                if met[to] < tries:
                    met[to] += 1
                    pairs.append((one, other))
                    if not reached[to]:
                        reached[to] = True
                        queue += np.flatnonzero(component == to).tolist()
    return pairs, bool((met >= tries).any())


def candidates(members: DataFrame, percent: int, tries: int) -> DataFrame:
    """(signature, a, b, more): the connecting pairs of each signature's ``members`` (signature, total, digest, component, weight, n_shingles, parity)."""
    blocks = F.ceil(F.col("total") / BLOCK)
    own = F.pmod("digest", blocks)
    # A member of a signature with many is compared with those of its own block and of each other block.
    beside = F.explode(F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(F.least(i, own).alias("low"), F.greatest(i, own).alias("high"))))
    groups = members.withColumn("_block", beside).select("signature", "_block.low", "_block.high", "digest", "component", "weight", "n_shingles", "parity")
    key = ["signature", "low", "high"]

    def connect(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for part in chain(parts, [None]):
            rows = part if left is None else left if part is None else pd.concat([left, part], ignore_index=True)
            if rows is None or not len(rows):
                continue
            cuts = np.flatnonzero(np.append(True, (rows[key].to_numpy()[1:] != rows[key].to_numpy()[:-1]).any(axis=1))).tolist()
            left = rows.iloc[cuts[-1] :]  # its group may go on
            if part is None:
                cuts.append(len(rows))
            sketches = np.frombuffer(b"".join(rows["parity"]), dtype=np.uint64).reshape(len(rows), -1)
            sizes, component, digest, signature = (rows[c].to_numpy() for c in ("n_shingles", "component", "digest", "signature"))
            found = []
            for a, b in zip(cuts, cuts[1:]):
                if (component[a:b] != component[a]).any():
                    pairs, more = connecting_pairs(sketches[a:b], sizes[a:b], component[a:b], percent, tries)
                    found += [(a + i, a + j, more) for i, j in pairs]
            if found:
                one, other, more = np.array(found).T
                yield pd.DataFrame({"signature": signature[one], "a": np.minimum(digest[one], digest[other]), "b": np.maximum(digest[one], digest[other]), "more": more > 0})

    order = groups.repartition(*key).sortWithinPartitions(*key, F.desc("weight"), "digest").drop("weight")
    return order.mapInPandas(connect, "signature long, a long, b long, more boolean")


def verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of digests whose sets reach the similarity."""

    def make(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            every = part["text"].tolist()
            for some in batches_of(every):
                text, shingle = shingle_sets(every[some], width)
                cuts = np.searchsorted(text, np.arange(1, len(every[some])))
                yield pd.DataFrame({"digest": part["digest"].to_numpy()[some], "shingles": np.split(shingle.view(np.int64), cuts)})

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct().join(classes.select("digest", "row_no"), "digest")
    sets = cut_lineage(texts.join(wanted, "row_no").select("digest", "text").mapInPandas(make, "digest long, shingles array<long>"), BATCH_ROWS)
    left, right = (sets.select(F.col("digest").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab")
    common = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Group the rows of ``docs``, a table of Parquet files (it is read several times), by chains of links.

    A-Z are lower-cased.  A document's set holds its distinct ``width``-word
    shingles; with fewer words, the whole text as one; without words (or with a
    null text) it is empty and linked with nothing.  Two rows are linked when
    their sets have a Jaccard similarity of at least ``percent`` hundredths.
    Words and shingles are told apart by 64-bit hashes.

    Rows with equal sets are one class, known by the digest of its set.  The
    classes that share a signature are connected by as few pairs as possible,
    chosen by sketches, and these pairs are then compared exactly.  Where one
    turns out below the limit, the signature's classes are gone through again
    with 64 times as many pairs for each group that is still apart, until none
    that may be linked is left out, so no link between groups is lost.

    Returns row_no, doc_id, n_shingles, component_id (the smallest doc_id in the
    group; a row without links has its own) and group (a number that stands for it; null without words).
    """
    texts = rows_of_files(docs, F.col("doc_id").cast("long").alias("doc_id"), ascii_lower(whole_text()).alias("text"))

    def summarise(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            every = part["text"].tolist()
            for some in batches_of(every):
                text, shingle = shingle_sets(every[some], width)
                n = len(every[some])
                yield part.iloc[some][["row_no", "doc_id"]].assign(n_shingles=np.bincount(text, minlength=n), digest=totals(mix(shingle), text, n).view(np.int64), parity=parities(text, shingle, n))

    def sign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            every = part["text"].tolist()
            for some in batches_of(every):
                text, shingle = shingle_sets(every[some], width)
                digests = totals(mix(shingle), text, len(every[some]))
                once = np.zeros(len(digests), dtype=bool)
                once[np.unique(digests, return_index=True)[1]] = True  # of equal sets nearby, one signs for all
                use = once[text]
                text, signature = signatures(text[use], shingle[use], len(every[some]), percent / 100)
                yield pd.DataFrame({"signature": signature.view(np.int64), "digest": digests[text].view(np.int64)})

    rows = cut_lineage(texts.mapInPandas(summarise, "row_no long, doc_id long, n_shingles long, digest long, parity binary"), BATCH_ROWS)
    classes = cut_lineage(rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("row_no").alias("row_no"), F.min("doc_id").alias("least_id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity")))

    # Without this filter Spark adds one to a single side of the join below, and then signs all texts twice.
    shared = texts.select("text").mapInPandas(sign, "signature long, digest long").where("signature is not null").repartition("signature").distinct()
    # Near copies share many signatures with the same members; one of those is enough.
    held = shared.groupBy("signature").agg(F.count(F.lit(1)).alias("total"), F.bit_xor(F.xxhash64("digest")).alias("all")).where("total > 1")
    held = held.groupBy("total", "all").agg(F.min("signature").alias("signature")).drop("all")
    members = cut_lineage(shared.join(held, "signature"), BATCH_ROWS)
    weights = members.groupBy("digest").agg(F.count(F.lit(1)).alias("weight"))
    known = classes.join(weights, "digest").select("digest", "weight", "n_shingles", "parity")
    links, groups, tries = None, members.select(F.col("digest").alias("id"), F.col("digest").alias("component")).distinct(), 1
    while True:
        placed = members.join(groups, members.digest == groups.id).drop("id").join(known, "digest")
        found = cut_lineage(candidates(placed, percent, tries))
        pairs = found.select("a", "b").distinct()
        true = cut_lineage(verified(pairs, classes, texts, width, percent))
        links = true if links is None else links.unionByName(true)
        linked = link_components(links)
        groups = cut_lineage(known.select(F.col("digest").alias("id")).join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("component")))
        unsettled = found.where("more").join(true, ["a", "b"], "left_anti").select("signature").distinct()
        members = cut_lineage(members.join(unsettled, "signature", "left_semi"))
        if members.isEmpty():
            break
        tries *= 64

    placed = classes.join(groups, classes.digest == groups.id, "left").withColumn("component", F.coalesce("component", "digest"))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    placed = placed.join(least, "component").select("digest", "component", "component_id")
    return rows.join(placed, "digest", "left").select(
        "row_no", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.col("component").alias("group"))


def keep_one(groups: DataFrame) -> DataFrame:
    """row_no of one row of each group, the one with the smallest doc_id, and of every row without words."""
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "row_no")
    first = groups.where("n_shingles > 0").groupBy("group").agg(F.min(rank)["row_no"].alias("row_no"))
    return first.select("row_no").unionByName(groups.where("n_shingles = 0").select("row_no"))
