"""Quality rules: word and line statistics, and two perplexity bands per language.

Byte n-gram models with modified Kneser-Ney smoothing are counted by Spark over
all documents, for each language its own.  A document is rejected when its
perplexity lies above or below the band of its language: junk is less
predictable than prose, or more.  Every n-gram and every language counts.

* The short model has n-grams of three bytes.  There are only 2**24 of them,
  which bounds it however large the corpus is, so it is sent to every task as
  sorted arrays of packed n-grams.  It tells which letters a language uses.
* The long model stays in Spark tables and is joined to the n-grams of the
  texts, which travel as packed arrays.  It knows whole words, and so it would know any text that it was
  counted on.  Each half of the texts is therefore judged by the other half;
  equal texts lie in the same half.
"""

from __future__ import annotations

import bz2
import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.byte_grams import batches_of, count_grams, distinct, find, packed, sums
from quarry.llm.columns import rows_of_files, whole_text
from quarry.session import cut_lineage, new_work_dir, remove_own_folder, store

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")

#: Bytes of the short model's n-grams.
SHORT = 3

#: Texts whose n-grams are listed together have about so many bytes, or fewer if that leaves cores idle.
LISTED_BYTES = 16_000_000

#: N-grams are counted and rated in slices, one for about so many bytes of text, or more if that leaves cores idle.
SLICE_BYTES = 64_000_000

#: Languages are judged together while their models have at most so many n-grams, which is the most that one can have.
PASS_GRAMS = 1 << 24

#: Texts that a Python worker takes at a time.
BATCH_ROWS = 2000

#: A band drawn from n texts is wider by this number divided by n, since few texts tell little about the others.
FEW_TEXTS = 20.0

#: Median distance from the mean of a normal distribution, in standard deviations.
MEDIAN_DISTANCE = 0.6745


def repeated_window_words(words: list[str]) -> int:
    """Words that lie in a run of three words which occurs more than once."""
    runs = list(zip(words, words[1:], words[2:]))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    repeated = np.fromiter((counts[run] > 1 for run in runs), dtype=bool, count=len(runs))
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[i : i + len(repeated)] |= repeated
    return int(covered.sum())


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated three-word runs."""
    words = WORDS.findall(text)
    lines, seen, repeats = text.split("\n"), set(), 0
    for line in lines:
        if line in seen:
            repeats += WORDS.search(line) is not None
        else:
            seen.add(line)
    return len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), repeats, repeated_window_words(words)


def discounts(n: np.ndarray) -> np.ndarray:
    """What to take off each count: more for 1, 2 and above, from how many n-grams occur 1 to 4 times."""
    times = np.maximum([np.count_nonzero(n == i) for i in range(1, 5)], 1).astype(np.float64)
    y = times[0] / (times[0] + 2 * times[1])
    off = np.array([np.clip(i + 1 - (i + 2) * y * times[i + 1] / times[i], 0.1, i + 0.9) for i in range(3)])
    return off[np.minimum(n, 3) - 1]


def levels_of(grams: np.ndarray, n: np.ndarray, size: int) -> list[tuple[np.ndarray, ...]]:
    """For n-grams of 1..size bytes: sorted grams, their discounted share, sorted contexts, weight of the next shorter level."""
    order = np.argsort(grams)
    grams, n, levels = grams[order], n[order], []
    for k in range(size, 0, -1):
        if k < size:  # how many different bytes stand before the n-gram
            grams, n = np.unique(grams & np.uint64((1 << 8 * k) - 1), return_counts=True)
        off = discounts(n)
        contexts, at = np.unique(grams >> np.uint64(8), return_inverse=True)
        total = np.bincount(at, weights=n)
        levels.append((grams, (n - off) / total[at], contexts, np.bincount(at, weights=off) / total))
    return levels[::-1]


def train(counts: DataFrame, size: int) -> DataFrame:
    """The model of each language (column kind) from its n-grams: one row for each level, its four arrays as bytes."""

    def build(key: tuple[int], counts: pd.DataFrame) -> pd.DataFrame:
        levels = levels_of(counts["gram"].to_numpy().astype(np.uint64), counts["n"].to_numpy(), size)
        rows = [(key[0], k, len(level[0]), *(a.tobytes() for a in level)) for k, level in enumerate(levels, 1)]
        return pd.DataFrame(rows, columns=["kind", "level", "n_grams", *MODEL_ARRAYS])

    schema = "kind long, level int, n_grams long" + "".join(f", {name} binary" for name in MODEL_ARRAYS)
    return cut_lineage(counts.groupBy("kind").applyInPandas(build, schema), BATCH_ROWS)


def load(models: DataFrame) -> dict[int, list[tuple[np.ndarray, ...]]]:
    """The levels of each language's model."""
    loaded: dict[int, list[tuple[np.ndarray, ...]]] = {}
    for row in sorted(models.collect(), key=lambda row: row["level"]):
        loaded.setdefault(row["kind"], []).append(tuple(np.frombuffer(row[name], dtype) for name, dtype in MODEL_ARRAYS.items()))
    return loaded


def passes(models: DataFrame) -> list[list[int]]:
    """The languages, in groups whose models fit into memory together."""
    groups, room = [], 0
    for row in models.groupBy("kind").agg(F.max("n_grams").alias("n")).orderBy("n", "kind").toLocalIterator():
        if row["n"] > room:
            groups.append([])
            room = PASS_GRAMS
        groups[-1].append(row["kind"])
        room -= row["n"]
    return groups


def probabilities(levels: list[tuple[np.ndarray, ...]], grams: np.ndarray) -> np.ndarray:
    """Probability of each n-gram's last byte after the others."""
    p = np.full(len(grams), 1 / 256)
    for k, (keys, values, contexts, rest) in enumerate(levels, 1):
        own = grams & np.uint64((1 << 8 * k) - 1)
        at, there = find(keys, own)
        context, known = find(contexts, own >> np.uint64(8))
        p = np.where(known, rest[context], 1.0) * p + np.where(there, values[at], 0.0)
    return p


def mean_bits(bits: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each text's bits, and the variance of a byte that the difference of the text's halves suggests.

    Neighbouring bytes depend on each other, so their own variance would not tell how far a mean strays.
    """
    total, middle = sums(bits, begin, end), (begin + end) // 2
    late = sums(bits, middle, end)
    apart = (total - late) / np.maximum(middle - begin, 1) - late / (end - middle)
    return total / (end - begin), apart**2 * (end - begin) / 4


def surprises(levels: list[tuple[np.ndarray, ...]], grams: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean negative log2 probability of a byte of each text, and the variance of a byte."""
    at, found = distinct(grams & np.uint64((1 << 8 * SHORT) - 1))
    return mean_bits(-np.log2(probabilities(levels, found))[at], begin, end)


def describe(texts: DataFrame, models: Broadcast) -> DataFrame:
    """row_no, kind, doc_id, n_bytes, surprise and variance by the short model, and the statistics of every text."""

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for kind, same in part.groupby("kind"):
                every = same["text"].tolist()
                for some in batches_of(every):
                    grams, begin, end = packed(every[some], SHORT)
                    surprise, variance = surprises(models.value.get(kind, []), grams, begin, end)
                    counts = np.array([text_statistics(t) for t in every[some]], dtype=np.int64)
                    yield pd.DataFrame({"row_no": same["row_no"].array[some], "kind": kind, "doc_id": same["doc_id"].array[some], "n_bytes": end - begin,
                                        "surprise": surprise, "variance": variance, **dict(zip(STATISTICS, counts.T))})

    schema = "row_no long, kind long, doc_id long, n_bytes long, surprise double, variance double" + "".join(f", {name} long" for name in STATISTICS)
    return texts.select("row_no", "kind", "doc_id", "text").mapInPandas(measure, schema)


def list_grams(texts: DataFrame, size: int, slices: int, wanted: Callable[..., np.ndarray]) -> DataFrame:
    """batch, kind, slice, steps, n: the n-grams of each batch of texts, and how often the wanted texts have them.

    ``steps`` are the differences of the sorted n-grams, which take less room; a slice has those with the same remainder.
    """

    def count(kind: int, every: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for some in batches_of(every):
            grams, begin, end = packed(every[some], size)
            use, (inside, counted) = wanted(kind, grams, begin, end), np.zeros((2, len(grams) + 1), dtype=np.int8)
            for mark, chosen in ((inside, slice(None)), (counted, use)):
                np.add.at(mark, begin[chosen], 1)
                np.add.at(mark, end[chosen], -1)
            inside = np.cumsum(inside[:-1]) > 0
            at, found = distinct(grams[inside])
            yield found, np.bincount(at, weights=np.cumsum(counted[:-1])[inside], minlength=len(found))

    def merge(batch: int, kind: int, lists: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        grams, n = add_up(lists)
        part = (grams % np.uint64(slices)).astype(np.int64)
        rows = [(batch, kind, i, pack(grams[part == i]), n[part == i].tobytes()) for i in np.unique(part).tolist()]
        return pd.DataFrame(rows, columns=["batch", "kind", "slice", "steps", "n"])

    def list_parts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[int, int], list[tuple[np.ndarray, np.ndarray]]] = {}
        for part in parts:
            present = set(part["batch"])
            for key in [key for key in held if key[0] not in present]:  # a batch is from one run of rows, so it has ended
                yield merge(*key, held.pop(key))
            for key, same in part.groupby(["batch", "kind"]):
                held.setdefault(key, []).extend(count(key[1], same["text"].tolist()))
        for key, lists in held.items():
            yield merge(*key, lists)

    return texts.select("batch", "kind", "text").mapInPandas(list_parts, "batch long, kind long, slice long, steps binary, n binary")


def pack(grams: np.ndarray) -> bytes:
    """Sorted n-grams as the differences between them."""
    return np.diff(grams, prepend=np.uint64(0)).tobytes()


def unpack(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, dtype=np.uint64), dtype=np.uint64)


def add_up(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted n-grams and their counts from several lists."""
    grams, at = np.unique(np.concatenate([grams for grams, _ in lists]), return_inverse=True)
    return grams, np.bincount(at, weights=np.concatenate([n for _, n in lists]), minlength=len(grams)).astype(np.int64)


def count_halves(listed: DataFrame) -> DataFrame:
    """kind, gram, n_0, n_1: how often the wanted texts of either half have each n-gram.  Batches with even numbers are the first half."""

    def count(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for kind, same in part.groupby("kind"):
            lists = [(unpack(steps), np.frombuffer(n, dtype=np.int64), batch % 2) for batch, steps, n in zip(same["batch"], same["steps"], same["n"])]
            (grams, n_0), (_, n_1) = (add_up([(grams, n * (half == i)) for grams, n, half in lists]) for i in (0, 1))
            out.append(pd.DataFrame({"kind": kind, "gram": grams.astype(np.int64), "n_0": n_0, "n_1": n_1}))
        return pd.concat(out)

    return listed.groupBy("slice").applyInPandas(count, "kind long, gram long, n_0 long, n_1 long")


def rate_lists(listed: DataFrame, rated: DataFrame, slices: int) -> DataFrame:
    """batch, kind, steps, p: the listed n-grams with their probabilities for texts of the batch's half."""

    def look_up(lists: pd.DataFrame, rated: pd.DataFrame) -> pd.DataFrame:
        out, known = [], dict(iter(rated.groupby("kind")))
        for kind, same in lists.groupby("kind"):
            own = known[kind].sort_values("gram")
            keys, p = own["gram"].to_numpy().astype(np.uint64), (own["p_0"].to_numpy(np.float32), own["p_1"].to_numpy(np.float32))
            out += [(batch, kind, steps, p[batch % 2][np.searchsorted(keys, unpack(steps))].tobytes()) for batch, steps in zip(same["batch"], same["steps"])]
        return pd.DataFrame(out, columns=["batch", "kind", "steps", "p"])

    placed = rated.select(F.pmod("gram", F.lit(slices)).alias("slice"), "kind", "gram", F.col("p_0").cast("float"), F.col("p_1").cast("float"))
    return listed.select("slice", "batch", "kind", "steps").groupBy("slice").cogroup(placed.groupBy("slice")).applyInPandas(
        look_up, "batch long, kind long, steps binary, p binary")


def discounted(n: str) -> Column:
    """What :func:`discounts` takes off a count, from the columns ``n``_1 to ``n``_4: how many n-grams occur so often."""
    times = [F.greatest(F.col(f"{n}_{i}"), F.lit(1)) for i in range(1, 5)]
    y, off = times[0] / (times[0] + 2 * times[1]), F.when(F.col(n) == 0, 0.0)
    for i in range(1, 4):
        share = F.greatest(F.lit(0.1), F.least(F.lit(i - 0.1), i - (i + 1) * y * times[i] / times[i - 1]))
        off = off.when(F.col(n) == i, share) if i < 3 else off.otherwise(share)
    return off


def rate_grams(counts: DataFrame, size: int, folder: str) -> DataFrame:
    """kind, gram, p_0, p_1: probability of each n-gram's last byte after the others, for texts of either half by what the other half has.

    Counts of shorter n-grams are written to ``folder``.
    """
    levels = [counts]
    for k in range(size - 1, 0, -1):  # how many different bytes stand before the n-gram
        before = [F.count_if(F.col(n) > 0).alias(n) for n in ("n_0", "n_1")]
        levels.append(store(levels[-1].groupBy("kind", F.col("gram").bitwiseAND((1 << 8 * k) - 1).alias("gram")).agg(*before), f"{folder}/counts-{k}"))
    context, rated = Window.partitionBy("kind", F.shiftright("gram", 8)), None
    for k, level in enumerate(reversed(levels), 1):
        times = level.groupBy("kind").agg(*[F.count_if(F.col(n) == i).alias(f"{n}_{i}") for n in ("n_0", "n_1") for i in range(1, 5)])
        level = level.join(F.broadcast(times), "kind").select("kind", "gram", "n_0", "n_1", discounted("n_0").alias("off_0"), discounted("n_1").alias("off_1"))
        level = level.select("*", *[F.sum(f"{name}_{i}").over(context).alias(f"{name}_{i}_all") for name in ("n", "off") for i in (0, 1)])
        if rated is None:
            level = level.withColumns({"p_0": F.lit(1 / 256), "p_1": F.lit(1 / 256)})
        else:
            level = level.withColumn("end", F.col("gram").bitwiseAND((1 << 8 * (k - 1)) - 1)).join(rated.withColumnRenamed("gram", "end"), ["kind", "end"])
        rated = level.select("kind", "gram", *[
            F.when(F.col(f"n_{other}_all") > 0, (F.col(f"n_{other}") - F.col(f"off_{other}") + F.col(f"off_{other}_all") * F.col(f"p_{half}")) / F.col(f"n_{other}_all"))
            .otherwise(F.col(f"p_{half}")).alias(f"p_{half}") for half, other in ((0, 1), (1, 0))])
    return rated


def score(texts: DataFrame, models: Broadcast, rated: DataFrame, size: int) -> DataFrame:
    """row_no, kind, n_bytes, and surprise and variance of every text by the short and by the long model.

    ``rated`` has the n-grams of each batch of texts with their probabilities.  The texts travel to them compressed.
    """

    def compress(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = [(*key, same["row_no"].to_numpy().tobytes(), bz2.compress(json.dumps(same["text"].tolist(), ensure_ascii=False).encode()))
                    for key, same in part.groupby(["batch", "kind"])]
            yield pd.DataFrame(rows, columns=["batch", "kind", "rows", "texts"])

    def measure(texts: pd.DataFrame, rated: pd.DataFrame) -> pd.DataFrame:
        out, known = [], dict(iter(rated.groupby("kind")))
        for kind, same in texts.groupby("kind"):
            keys = np.concatenate([unpack(steps) for steps in known[kind]["steps"]])
            order = np.argsort(keys)
            keys, bits = keys[order], -np.log2(np.concatenate([np.frombuffer(p, dtype=np.float32) for p in known[kind]["p"]]).astype(np.float64))[order]
            for rows, every in zip(same["rows"], same["texts"]):
                rows, every = np.frombuffer(rows, dtype=np.int64), json.loads(bz2.decompress(every))
                for some in batches_of(every):
                    grams, begin, end = packed(every[some], size)
                    at, found = distinct(grams)
                    where, there = find(keys, found)  # what is not there lies between two texts
                    measures = *surprises(models.value.get(kind, []), grams, begin, end), *mean_bits(np.where(there, bits[where], 0.0)[at], begin, end)
                    out.append(pd.DataFrame(dict(zip(SCORES, (rows[some], kind, end - begin, *measures)))))
        return pd.concat(out)

    schema = ", ".join(f"{name} {kind}" for name, kind in SCORES.items())
    small = texts.select("batch", "kind", "row_no", "text").mapInPandas(compress, "batch long, kind long, rows binary, texts binary")
    return small.groupBy("batch").cogroup(rated.groupBy("batch")).applyInPandas(measure, schema)


def bands(scores: DataFrame) -> DataFrame:
    """For each language the median surprise of its texts, their variance about it, and the variance of a byte's surprise within a text.

    Texts differ in topic and style however long they are; to this comes the
    error of a mean over few bytes.  What the second does not explain of the
    median distance is the first.

    The result is small enough to broadcast: languages judged together have at
    most PASS_GRAMS n-grams, and a text that passes the base rules has dozens.
    """
    centres = scores.groupBy("kind").agg(
        F.percentile_approx("surprise", 0.5, 10000).alias("centre"), (F.percentile_approx("variance", 0.5, 10000) / MEDIAN_DISTANCE**2).alias("within"),
        ((1 + FEW_TEXTS / F.count("*")) ** 2).alias("unsure"))
    between = ((F.col("surprise") - F.col("centre")) / MEDIAN_DISTANCE) ** 2 - F.col("within") / F.col("n_bytes")
    return scores.join(F.broadcast(centres), "kind").groupBy("kind").agg(
        F.first("centre").alias("centre"), (F.greatest(F.percentile_approx(between, 0.5, 10000), F.lit(0.0)) * F.first("unsure")).alias("between"),
        (F.first("within") * F.first("unsure")).alias("within"))


def is_inside(surprise: np.ndarray | Column, n_bytes: np.ndarray | Column, band: tuple[float | Column, ...], below: float, above: float) -> np.ndarray | Column:
    """Whether texts lie at most ``below`` and ``above`` median distances of texts of their length from the centre."""
    centre, between, within = band
    width = MEDIAN_DISTANCE * (within / n_bytes + between) ** 0.5
    return (surprise - centre >= -below * width) & (surprise - centre <= above * width)


def judge(texts: DataFrame, models: DataFrame, size: int, below: float, above: float) -> DataFrame:
    """Statistics and verdict of texts whose languages' short models fit into memory together."""
    spark = texts.sparkSession
    share = spark.sparkContext.broadcast
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    first_models = share(load(models))
    first = cut_lineage(describe(texts, first_models).withColumn("base_failed", failed), BATCH_ROWS)
    first_bands = {row["kind"]: (row["centre"], row["between"], row["within"]) for row in bands(first.where(~F.col("base_failed"))).collect()}

    def usual(kind: int, grams: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        surprise, _ = surprises(first_models.value[kind], grams, begin, end)
        return is_inside(surprise, end - begin, first_bands.get(kind, (0.0, np.inf, 0.0)), below, above)

    rows, n_bytes = first.agg(F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(1))).first()
    tasks = 4 * spark.sparkContext.defaultParallelism
    batch_rows, slices = max(1, rows * min(LISTED_BYTES, n_bytes // tasks) // n_bytes), max(tasks, n_bytes // SLICE_BYTES) | 1
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    texts = texts.withColumn("batch", 2 * F.floor(F.col("row_no") / (2 * batch_rows)) + half)
    folder = new_work_dir(spark, "grams")
    listed = store(list_grams(texts, size, slices, usual), f"{folder}/listed", BATCH_ROWS)
    counts = store(count_halves(listed), f"{folder}/counts")
    short = counts.groupBy("kind", F.col("gram").bitwiseAND((1 << 8 * SHORT) - 1).alias("gram")).agg(F.sum(F.col("n_0") + F.col("n_1")).alias("n"))
    rated = store(rate_lists(listed, store(rate_grams(counts, size, folder), f"{folder}/rated"), slices), new_work_dir(spark, "rated"))
    second_models = share(load(train(short.where("n > 0"), SHORT)))
    remove_own_folder(spark, folder)  # nothing reads it again, and the texts need the room
    second = score(texts, second_models, rated, size)
    second = cut_lineage(second.join(first.drop("kind", "n_bytes", "surprise", "variance"), "row_no"), BATCH_ROWS)
    usual_texts, kept = second.where(~F.col("base_failed")), ~F.col("base_failed")
    for surprise, variance in (("short_surprise", "short_variance"), ("surprise", "variance")):
        limits = bands(usual_texts.select("kind", "n_bytes", F.col(surprise).alias("surprise"), F.col(variance).alias("variance")))
        second = second.join(F.broadcast(limits.select("kind", *[F.col(c).alias(f"{surprise}_{c}") for c in BAND])), "kind", "left")
        kept = kept & F.coalesce(is_inside(F.col(surprise), F.col("n_bytes"), tuple(F.col(f"{surprise}_{c}") for c in BAND), below, above), F.lit(True))
    return second.select("row_no", "doc_id", *STATISTICS, "base_failed", "surprise", kept.alias("kept"))


def check_quality(docs: DataFrame, size: int = 5, below: float = 7.0, above: float = 8.0) -> DataFrame:
    """Judge every row of ``docs``, a table of Parquet files (it is read several times).

    base_failed: fewer than 50 words, or more than half of them in three-word
    runs that occur again.  kept: neither that nor outside a perplexity band of
    its language, by n-grams of three bytes or by those of ``size`` bytes (at
    most 7).  The short model is counted over all documents first, then both
    without those outside its band, so that junk does not pass for usual text.
    A null text is empty; a null language is one of its own.  A language none
    of whose texts passes the base rules has no band and rejects nothing more.
    Repeated rows are judged one by one, with the same verdict.  An empty table
    gives an empty result.

    Returns row_no (as rows_of_files gives it), doc_id, the statistics,
    base_failed, surprise (bits a byte by the long model; perplexity is 2 to that power), kept.
    """
    texts = rows_of_files(docs, F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("lang").alias("kind"), whole_text().alias("text"))
    models = train(count_grams(texts, SHORT), SHORT)
    groups = passes(models)
    if len(groups) < 2:
        return judge(texts, models, size, below, above)
    return reduce(DataFrame.unionAll, [judge(*(t.where(F.col("kind").isin(group)) for t in (texts, models)), size, below, above) for group in groups])


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MODEL_ARRAYS = {"grams": np.uint64, "shares": np.float64, "contexts": np.uint64, "rest": np.float64}
BAND = ("centre", "between", "within")
SCORES = {"row_no": "long", "kind": "long", "n_bytes": "long", "short_surprise": "double", "short_variance": "double", "surprise": "double", "variance": "double"}
