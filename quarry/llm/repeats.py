"""Windows of consecutive tokens that occur again anywhere in a corpus, for words and for bytes.

Every window contains short grams, and the one with the smallest hash anchors
it, so equal windows have equal anchors.  Neighbouring windows mostly share an
anchor and travel as one stretch.  Pieces of text meet by a core that all their
windows contain: first stretches by their gram, then, only where one gram has
several contents, blocks of neighbouring windows by the text they have in
common, and last the single windows of blocks that still differ.  Equal pieces
of one batch are settled before they are shuffled, so no task gathers a text or
passage that occurs very often.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.columns import rows_of_files, whole_text
from quarry.llm.near_dedup import mix

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
BASE = 0x9E3779B97F4A7C15
BATCH_TOKENS = 1_000_000

Tokens = Callable[[str], np.ndarray]


def word_tokens(text: str) -> np.ndarray:
    """A 64-bit hash of each word."""
    words = WORDS.findall(text)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, dtype=np.uint64)


def byte_tokens(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint64)


class Line:
    """The tokens of some texts end to end, with the hash of any span of them."""

    def __init__(self, tokens: list[np.ndarray]):
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.begin = np.cumsum(self.lengths) - self.lengths
        n = int(self.lengths.sum())
        up = np.cumprod(np.full(n + 1, np.uint64(BASE)), dtype=np.uint64)
        self.down = np.cumprod(np.full(n + 1, np.uint64(pow(BASE, -1, 1 << 64))), dtype=np.uint64)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        if n:
            np.cumsum(mix(np.concatenate(tokens) + np.uint64(1)) * up[:n], dtype=np.uint64, out=self.sums[1:])

    def spans(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin] + (end - begin).astype(np.uint64))


def least_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` keys."""
    out, have = keys, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def unpacked(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first window, windows) of spans packed into one integer each."""
    return spans >> 32, spans & 0xFFFFFFFF


def stretches(line: Line, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text, first window, windows, place of the gram after it, gram hash, content hash) of each stretch of windows with one anchor."""
    n = len(line.sums) - 1
    text = np.repeat(np.arange(len(line.lengths)), line.lengths)
    start = np.flatnonzero(text[: max(n - window + 1, 0)] == text[window - 1 :])
    if not len(start):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4)) + tuple(np.zeros(0, dtype=np.uint64) for _ in range(2))
    places = np.arange(n - gram + 1)
    grams = line.spans(places, places + gram)
    low_half = np.uint64(0xFFFFFFFF)
    keys = (mix(grams) & ~low_half) | places.astype(np.uint64)  # of equal hashes, the first
    anchor = (least_in_windows(keys, window - gram + 1) & low_half).astype(np.int64)
    anchor, text = anchor[start], text[start]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    count = np.diff(np.append(first, len(start)))
    low = start[first]
    content = line.spans(low, low + count - 1 + window)
    return text[first], low - line.begin[text[first]], count, anchor[first] - low, grams[anchor[first]], content


def _lines(part: pd.DataFrame, tokens: Tokens) -> Iterator[tuple[pd.DataFrame, Line]]:
    """The rows of ``part`` in groups of bounded size, each with its tokens."""
    rows, held, total = [], [], 0
    for i, text in enumerate(part["text"]):
        rows.append(i)
        held.append(tokens(text))
        total += len(held[-1])
        if total >= BATCH_TOKENS or i == len(part) - 1:
            yield part.iloc[rows], Line(held)
            rows, held, total = [], [], 0


PIECE = "core long, content long, rank long, row_no long, span long"


def settled(core: np.ndarray, content: np.ndarray, rank: np.ndarray, row_no: np.ndarray, span: np.ndarray, keep_first: bool, **more: np.ndarray) -> pd.DataFrame:
    """Pieces as rows of PIECE, of which equal ones need not meet any more.

    All but the first of equal pieces are repeated for certain.  They get no
    content, and a core of their own that spreads them over all tasks.
    """
    core, content = core.view(np.int64), content.view(np.int64)
    order = np.lexsort((span, row_no, rank, content, core))
    same = (core[order[1:]] == core[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = same
    known = again.copy()
    if not keep_first:
        known[order[:-1]] |= same
    pieces = pd.DataFrame({"core": core, "content": pd.array(content, dtype="Int64"), "rank": rank, "row_no": row_no, "span": span, **more})
    return pd.concat([pieces[~again], repeated_pieces(row_no[known], span[known])])


def repeated_pieces(row_no: np.ndarray, span: np.ndarray) -> pd.DataFrame:
    """Rows of PIECE for windows that are known to be repeated."""
    core = mix(mix(row_no.astype(np.uint64)) + span.astype(np.uint64)).view(np.int64)
    return pd.DataFrame({"core": core, "content": pd.array([pd.NA] * len(core), dtype="Int64"), "rank": 0, "row_no": row_no, "span": span})


def compared(pieces: DataFrame, keep_first: bool) -> DataFrame:
    """The pieces that are repeated, and those that are open: the first of each content where a core has several."""
    group = Window.partitionBy("core")
    order = group.orderBy("content", "rank", "row_no", "span")
    again = F.coalesce(F.lag("content").over(order) == F.col("content"), F.lit(False))
    followed = F.coalesce(F.lead("content").over(order) == F.col("content"), F.lit(False))
    repeated = F.col("content").isNull() | again | (F.lit(not keep_first) & followed)
    several = F.coalesce(F.min("content").over(group) < F.max("content").over(group), F.lit(False))
    return pieces.select("*", repeated.alias("repeated"), (several & ~again).alias("open")).where("repeated or open")


def merged(spans: np.ndarray) -> np.ndarray:
    """Packed runs of one text, with those that touch or overlap made one."""
    low, n = unpacked(np.sort(spans))
    if not len(low):
        return low
    end = np.maximum.accumulate(low + n)
    first = np.flatnonzero(np.append(True, low[1:] > end[:-1]))
    return (low[first] << 32) | (end[np.append(first[1:], len(low)) - 1] - low[first])


def joined(lists: pd.Series) -> np.ndarray:
    return np.concatenate([np.asarray(values, dtype=np.int64) for values in lists])


def known_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    """What is known to be repeated in each text, as few pieces."""
    runs = [merged(np.asarray(spans, dtype=np.int64)) for spans in rows["repeated"]]
    return repeated_pieces(np.repeat(rows["row_no"].to_numpy(), [len(r) for r in runs]), np.concatenate(runs))


def open_pieces(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window, windows) of the open pieces."""
    return np.repeat(np.arange(len(rows)), [len(spans) for spans in rows["open"]]), *unpacked(joined(rows["open"]))


def each_window(low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece, place) of every window of the pieces."""
    piece = np.repeat(np.arange(len(n)), n)
    return piece, np.arange(len(piece)) + (low - (np.cumsum(n) - n))[piece]


def repeated_windows(texts: DataFrame, tokens: Tokens, window: int, gram: int, block: int, keep_first: bool) -> DataFrame:
    """row_no, runs: for each text the runs (packed: first window, windows) of its windows that occur elsewhere too.

    ``texts`` has row_no, doc_id, text.  With ``keep_first`` the earliest
    occurrence, by doc_id, row_no and place, does not count as repeated.
    ``block`` is how many neighbouring windows are compared at once.
    """

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The stretches of each text."""
        for part in parts:
            for rows, line in _lines(part, tokens):
                text, low, n, lead, grams, content = stretches(line, window, gram)
                rank, row_no = rows["rank"].to_numpy()[text], rows["row_no"].to_numpy()[text]
                yield settled(grams, content, rank, row_no, (low << 32) | n, keep_first, lead=pd.array(lead, dtype="Int64"))

    def split(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The blocks of open stretches."""
        for part in parts:
            for rows, line in _lines(part, tokens):
                row_no, rank = rows["row_no"].to_numpy(), rows["rank"].to_numpy()
                yield known_pieces(rows)
                owner, low, n = open_pieces(rows)
                anchor = low + joined(rows["leads"])
                stretch, at = each_window(low, n)
                number = (anchor[stretch] - at) // block
                first = np.flatnonzero(np.append(len(at) > 0, (number[1:] != number[:-1]) | (stretch[1:] != stretch[:-1])))
                size = np.diff(np.append(first, len(at)))
                stretch, at = stretch[first], at[first]
                whose = owner[stretch]
                begin = at + line.begin[whose]
                last = anchor[stretch] + line.begin[whose] - number[first] * block  # where the last window of a whole block starts
                core = line.spans(last, last - block + 1 + window)
                yield settled(core, line.spans(begin, begin + size - 1 + window), rank[whose], row_no[whose], (at << 32) | size, keep_first)

    def single(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The windows of open blocks."""
        for part in parts:
            for rows, line in _lines(part, tokens):
                yield known_pieces(rows)
                owner, low, n = open_pieces(rows)
                piece, at = each_window(low, n)
                whose = owner[piece]
                begin = at + line.begin[whose]
                content = line.spans(begin, begin + window)
                yield settled(content, content, rows["rank"].to_numpy()[whose], rows["row_no"].to_numpy()[whose], (at << 32) | 1, keep_first)

    def with_texts(found: DataFrame, *more: Column) -> DataFrame:
        """Each text with its repeated and its open pieces."""
        spans = [F.collect_list(F.when(F.col(name), F.col("span"))).alias(name) for name in ("repeated", "open")]
        listed = found.groupBy("row_no").agg(*spans, *more)
        return texts.join(listed, "row_no").select(*ranked, *listed.columns[1:])

    ranked = ("row_no", F.coalesce("doc_id", F.lit(-(2**63))).alias("rank"), "text")  # a null doc_id comes first
    found = compared(texts.select(*ranked).mapInPandas(cut, PIECE + ", lead long"), keep_first)
    leads = F.collect_list(F.when(F.col("open"), F.col("lead"))).alias("leads")
    found = compared(with_texts(found, leads).mapInPandas(split, PIECE), keep_first)
    found = compared(with_texts(found).mapInPandas(single, PIECE), keep_first)
    return found.where("repeated").groupBy("row_no").agg(F.collect_list("span").alias("runs"))


def covered(runs: np.ndarray | None, length: int, window: int) -> np.ndarray:
    """Which of ``length`` tokens lie in a window of the packed runs."""
    change = np.zeros(length + 1, dtype=np.int64)
    if runs is not None and len(runs):
        low, n = unpacked(np.asarray(runs, dtype=np.int64))
        np.add.at(change, low, 1)
        np.add.at(change, low + n - 1 + window, -1)
    return np.cumsum(change[:-1]) > 0


def _numbered(docs: DataFrame) -> DataFrame:
    texts = rows_of_files(docs, F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    # a number that can't be null needs no filter before a join, so all joins use one shuffle of the texts
    return texts.withColumn("row_no", F.coalesce("row_no", F.lit(0)))


def cut_repeated_words(docs: DataFrame, window: int = 35, gram: int = 10, block: int = 8) -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words which also occur elsewhere, in the same text included.

    ``docs`` is a table of Parquet files (it is read several times).
    All occurrences go.  A null or empty text, and one with fewer words than a
    window, loses nothing.  Rows that repeat a doc_id are texts of their own.

    Returns doc_id, n_words, n_removed, text: the kept words joined by one space.
    """
    texts = _numbered(docs)
    runs = repeated_windows(texts, word_tokens, window, gram, block, keep_first=False)

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for text, found in zip(part["text"], part["runs"]):
                words = WORDS.findall(text)
                gone = covered(found, len(words), window)
                out.append((len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g)))
            n_words, n_removed, kept = zip(*out) if out else ((), (), ())
            yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_words": n_words, "n_removed": n_removed, "text": kept})

    return texts.join(runs, "row_no", "left").mapInPandas(cut, "doc_id long, n_words long, n_removed long, text string")


def cut_repeated_bytes(docs: DataFrame, window: int = 100, gram: int = 24, block: int = 16) -> DataFrame:
    """Remove every byte that lies in a string of ``window`` bytes which also starts earlier: in a smaller doc_id, or before in the same text.

    ``docs`` is a table of Parquet files (it is read several times).
    Texts are UTF-8 bytes; a null text is empty.  A null doc_id comes first, and
    rows that repeat a doc_id are texts of their own, in the order of the table.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), content: the remaining bytes.
    """
    texts = _numbered(docs)
    runs = repeated_windows(texts, byte_tokens, window, gram, block, keep_first=True)

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for text, found in zip(part["text"], part["runs"]):
                data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
                gone = covered(found, len(data), window)
                out.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), data[~gone].tobytes()))
            n_bytes, n_removed, n_spans, kept = zip(*out) if out else ((), (), (), ())
            yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans, "content": kept})

    return texts.join(runs, "row_no", "left").mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, content binary")
