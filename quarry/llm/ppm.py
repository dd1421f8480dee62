"""Score texts by prediction by partial matching, and by word frequency as a baseline.

Spark counts the byte contexts of the training texts, and keeps them all.  The
n-grams of the texts are listed once per batch of texts, counted, and dealt out
by the two bytes before the last one.  All longer contexts of an n-gram lie in
the same slice, so each slice is a trie of its own, together with the few
contexts of at most one byte.  The scores then go back to the batches.  A byte that a context has
not seen costs an escape to the next shorter context, where the bytes that the
longer one had seen are excluded, so all probabilities add up to one.  Contexts
nest: what a longer context has seen its shorter ones have seen too, so what to
exclude depends only on the context just left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.byte_grams import batches_of, count_grams, distinct, find, packed, sums
from quarry.llm.columns import ascii_lower, rows_of_files, whole_text
from quarry.session import cut_lineage, new_work_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")

#: Texts whose n-grams are listed together have about so many bytes, or fewer if that leaves cores idle.
LISTED_BYTES = 16_000_000

#: N-grams that one trie scores, or more if they share the two bytes before the last.
SLICE_GRAMS = 500_000

#: Words with at least this share of all tokens are sent to every task: at most 200,000.  The others are joined.
COMMON_SHARE = 5e-6


class Trie:
    """Counts of the bytes after each context of up to ``depth`` bytes."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels``: for context lengths 0, 1, ...: packed context and byte, and how often it occurs."""
        self.levels = []
        shorter = None
        for k, (grams, n) in enumerate(levels):
            order = np.argsort(grams)
            grams, n = grams[order], n[order].astype(np.float64)
            contexts, at = np.unique(grams >> np.uint64(8), return_inverse=True)
            total, seen = np.bincount(at, weights=n), np.bincount(at).astype(np.float64)
            below = np.zeros(len(contexts))
            if shorter:  # occurrences, after the next shorter context, of the bytes seen here
                where, there = find(shorter[0], grams & np.uint64((1 << 8 * k) - 1))
                below = np.bincount(at, weights=shorter[1][where] * there, minlength=len(contexts))
            self.levels.append((grams, n, contexts, total, seen, below))
            shorter = (grams, n)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each n-gram after the others."""
        out = np.zeros(len(grams))
        left, lost, gone = np.arange(len(grams)), np.zeros(len(grams)), np.zeros(len(grams))
        for k in range(len(self.levels) - 1, -1, -1):
            keys, n, contexts, total, seen, below = self.levels[k]
            if not len(keys):
                continue
            own = grams[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            context, known = find(contexts, own >> np.uint64(8))
            at, there = find(keys, own)
            new = seen[context] - gone[left]
            usable = known & (new > 0)
            weight = total[context] - lost[left] + new
            hit = usable & there
            miss = usable & ~there
            out[left[hit]] += np.log10(n[at[hit]] / weight[hit])
            out[left[miss]] += np.log10(new[miss] / weight[miss])
            lost[left[known]], gone[left[known]] = below[context[known]], seen[context[known]]
            left = left[~hit]
        out[left] -= np.log10(256 - gone[left])
        return out


def train_trie(texts: DataFrame, depth: int) -> Trie:
    """The trie of all rows of ``texts`` (column text), for small depths: it is held in one place."""
    top = cut_lineage(count_grams(texts.select(F.lit(0).alias("kind"), "text"), depth + 1, lower=True))
    levels = []
    for k in range(depth + 1):
        level = top.groupBy(F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram")).agg(F.sum("n").alias("n")).toPandas()
        levels.append((level["gram"].to_numpy().astype(np.uint64), level["n"].to_numpy()))
    return Trie(levels)


def first_rows(texts: DataFrame, size: int) -> np.ndarray:
    """row_no at which each batch of neighbouring rows with about ``size`` bytes begins, in order."""

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows, sizes = part["row_no"].to_numpy(), part["size"].to_numpy().astype(np.int64)
            if len(rows):
                before = np.cumsum(sizes) - sizes
                new = np.flatnonzero(np.append(True, (rows[1:] >> 40 != rows[:-1] >> 40) | (before[1:] // size != before[:-1] // size)))
                yield pd.DataFrame({"row_no": rows[new], "size": np.add.reduceat(sizes, new)})

    found = texts.select("row_no", F.octet_length("text").alias("size")).mapInPandas(measure, "row_no long, size long").toPandas().sort_values("row_no")
    before = (found["size"].cumsum() - found["size"]).to_numpy() // size
    return found["row_no"].to_numpy()[np.append(True, before[1:] != before[:-1])[: len(found)]]


def score_contexts(texts: DataFrame, depth: int, size: int) -> DataFrame:
    """row_no, score: log10 probability of each text's bytes and its end, by the contexts of the texts that are not held out.

    ``texts`` has row_no, held_out, text; about ``size`` bytes of text are listed together.
    """
    spark = texts.sparkSession
    low = spark.sparkContext.broadcast([level[:2] for level in train_trie(texts.where(~F.col("held_out")), min(depth, 1)).levels])
    starts = spark.sparkContext.broadcast(first_rows(texts, size))

    def batched(part: pd.DataFrame) -> np.ndarray:
        return np.searchsorted(starts.value, part["row_no"].to_numpy(), side="right")

    def list_grams(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The distinct n-grams of each batch, and how often its training texts have them."""
        for part in parts:
            for batch, same in part.groupby(batched(part)):
                every, training, listed = same["text"].tolist(), ~same["held_out"].to_numpy().astype(bool), []
                for some in batches_of(every):
                    grams, begin, end = packed(every[some], depth + 1)
                    counted, inside = (np.zeros(len(grams) + 1, dtype=np.int8) for _ in range(2))
                    for change, use in ((inside, slice(None)), (counted, training[some])):
                        np.add.at(change, begin[use], 1)
                        np.add.at(change, end[use], -1)
                    inside = np.cumsum(inside[:-1]) > 0
                    at, found = distinct(grams[inside])
                    listed.append((found, np.bincount(at, weights=np.cumsum(counted[:-1])[inside], minlength=len(found))))
                at, found = distinct(np.concatenate([g for g, _ in listed]))
                n = np.bincount(at, weights=np.concatenate([n for _, n in listed]), minlength=len(found))
                yield pd.DataFrame({"batch": batch, "gram": found.astype(np.int64), "n": n.astype(np.int64)})

    def rate(grams: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        levels = list(low.value)
        seen, times = grams[n > 0], n[n > 0]
        for k in range(len(levels), depth + 1):
            at, found = distinct(seen & np.uint64((1 << 8 * (k + 1)) - 1))
            levels.append((found, np.bincount(at, weights=times, minlength=len(found))))
        return pd.DataFrame({"gram": grams.view(np.int64), "score": Trie(levels).log10(grams)})

    def rate_slices(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows, most = [], 0, SLICE_GRAMS
        for part in parts:
            held.append(part)
            rows += len(part)
            if rows >= most:
                whole = pd.concat(held)
                last = whole["near"].to_numpy() == whole["near"].iloc[-1]
                if not last.all():
                    yield rate(whole["gram"].to_numpy()[~last].astype(np.uint64), whole["n"].to_numpy()[~last])
                held, rows = [whole[last]], int(last.sum())
                most = max(SLICE_GRAMS, 2 * rows)
        if rows:
            whole = pd.concat(held)
            yield rate(whole["gram"].to_numpy().astype(np.uint64), whole["n"].to_numpy())

    def add_up(same: pd.DataFrame, rated: pd.DataFrame) -> pd.DataFrame:
        rated = rated.sort_values("gram")
        keys, scores, every, out = rated["gram"].to_numpy().astype(np.uint64), rated["score"].to_numpy(), same["text"].tolist(), [np.zeros(0)]
        for some in batches_of(every):
            grams, begin, end = packed(every[some], depth + 1)
            at, found = distinct(grams)
            where, there = find(keys, found)  # what is not there lies between two texts
            out.append(sums(np.where(there, scores[where], 0.0)[at], begin, end))
        return pd.DataFrame({"row_no": same["row_no"].to_numpy(), "score": np.concatenate(out)})

    path = new_work_dir(spark, "contexts")
    texts.select("row_no", "held_out", "text").mapInPandas(list_grams, "batch int, gram long, n long").write.parquet(path)
    listed = spark.read.parquet(path)
    near = F.shiftright("gram", 8).bitwiseAND(0xFFFF).alias("near")
    slices = listed.groupBy("gram").agg(F.sum("n").alias("n")).select(near, "gram", "n").repartition("near").sortWithinPartitions("near")
    rated = listed.select("batch", "gram").join(slices.mapInPandas(rate_slices, "gram long, score double"), "gram")

    def add_batch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(batch=batched(part))

    placed = texts.select("row_no", "text").mapInPandas(add_batch, "row_no long, text string, batch int")
    return placed.groupBy("batch").cogroup(rated.groupBy("batch")).applyInPandas(add_up, "row_no long, score double")


def is_held_out(doc_id: Column) -> Column:
    """One document in ten, by a checksum of its id; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, text): a 64-bit hash of every word, and the text it is from."""
    words = [WORDS.findall(t) for t in texts]
    flat = np.array([w for ws in words for w in ws], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, dtype=np.uint64)
    return hashes.view(np.int64), np.repeat(np.arange(len(texts)), [len(ws) for ws in words])


def count_words(texts: DataFrame) -> DataFrame:
    """word (its hash), c: occurrences over all rows of ``texts``."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            every = part["text"].tolist()
            for some in batches_of(every):
                at, found = distinct(hashed_words(every[some])[0])
                yield pd.DataFrame({"word": found, "c": np.bincount(at, minlength=len(found))})

    return texts.select("text").mapInPandas(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def score_texts(docs: DataFrame, depth: int = 4) -> DataFrame:
    """Train on nine documents in ten and score every row of ``docs``, a table of Parquet files (it is read several times).

    A-Z are lower-cased; a null text is empty and consists of its end alone.
    ``base_score`` adds up log10((c + 0.1) / (N + 0.1 (V + 1))) over the words
    and the end of a text, where c is the token's count among N training tokens
    with V distinct ones.  ``score`` is the trie's log10 probability of the
    text's bytes and its end.  Without training documents both models are
    uniform.  Words are told apart by a 64-bit hash.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    share = docs.sparkSession.sparkContext.broadcast
    texts = rows_of_files(docs, F.col("doc_id").cast("long").alias("doc_id"),
                          is_held_out(F.col("doc_id")).alias("held_out"), ascii_lower(whole_text()).alias("text"))
    training = texts.where(~F.col("held_out"))

    counts = cut_lineage(count_words(training))
    ends, size = texts.agg(F.count_if(~F.col("held_out")), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    by_context = score_contexts(texts, depth, max(1, min(LISTED_BYTES, size // (4 * docs.sparkSession.sparkContext.defaultParallelism))))

    words, distinct_words = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    all_tokens, smoothing = words + ends, 0.1 * (distinct_words + int(ends > 0) + 1)
    top = counts.where(F.col("c") >= max(1, all_tokens * COMMON_SHARE)).toPandas().sort_values("word")
    common = share((top["word"].to_numpy(), top["c"].to_numpy().astype(np.float64)))

    def cost(c: np.ndarray) -> np.ndarray:
        return np.log10((c + 0.1) / (all_tokens + smoothing))

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per text, with everything but its rare words, and one per rare word."""
        keys, c = common.value
        for part in parts:
            every = part["text"].tolist()
            for some in batches_of(every):
                same = part.iloc[some].reset_index(drop=True)
                rows, n = same["row_no"].to_numpy(), len(same)
                hashes, text = hashed_words(every[some])
                where, there = find(keys, hashes)
                base = np.bincount(text[there], weights=cost(c[where[there]]) if len(c) else None, minlength=n) + cost(np.float64(ends))
                yield same[["row_no", "doc_id", "held_out"]].assign(
                    word=rows * 1_000_003, rare=False, n_tokens=np.bincount(text, minlength=n) + 1, n_known=np.bincount(text[there], minlength=n) + int(ends > 0),
                    base_score=base,
                )
                yield pd.DataFrame({"row_no": rows[text[~there]], "doc_id": pd.NA, "held_out": pd.NA, "word": hashes[~there], "rare": True,
                                    "n_tokens": 0, "n_known": 0, "base_score": 0.0}).astype({"doc_id": "Int64", "held_out": "boolean"})

    schema = "row_no long, doc_id long, held_out boolean, word long, rare boolean, n_tokens long, n_known long, base_score double"
    scored = texts.mapInPandas(score, schema).join(counts, "word", "left")
    rare_cost = F.log10((F.coalesce("c", F.lit(0)) + 0.1) / (all_tokens + smoothing))
    scored = scored.withColumn("score", F.lit(0.0)).unionByName(by_context, allowMissingColumns=True)
    return scored.groupBy("row_no").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + (F.col("rare") & F.col("c").isNotNull()).cast("long")).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base_score") + F.when(F.col("rare"), rare_cost).otherwise(0.0)).alias("base_score"), F.sum("score").alias("score"),
    ).drop("row_no")
