"""Encode texts with a SentencePiece model and decode them again.

The distinct words of a batch are encoded together with numpy: words of equal
length advance together, hashes of their substrings probe the sorted hashes of
the vocabulary, and vectorised maxima choose the pieces.  Unigram models use the
Viterbi recursion (best score up to each position, with a back pointer to where
its last piece starts).  BPE models define their pieces by merges instead, so
there the maximum over neighbouring pairs chooses the next merge of every word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import whole_text

SPACE = "▁"
#: A space run goes with the word after it: no piece has a space behind another character.
UNIT = re.compile(f"{SPACE}*[^{SPACE}]*")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CACHED_WORDS = 300_000


def _spread(codes: np.ndarray) -> np.ndarray:
    """One well-mixed 64-bit number per code point."""
    x = (codes.astype(np.uint64) + np.uint64(1)) * MULTIPLIER
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class PieceModel:
    """Vocabulary of a SentencePiece model file, with encoding of many words at once."""

    def __init__(self, model_file: str):
        import sentencepiece

        reader = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = reader.get_piece_size()
        self.unknown = reader.unk_id()
        self.bytes = {}
        names, ids = [], []
        for i in range(n):
            if reader.is_byte(i):
                self.bytes[int(reader.id_to_piece(i)[3:5], 16)] = i
            elif not (reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i)):
                names.append(reader.id_to_piece(i))
                ids.append(i)
        self._load(names, np.array(ids), np.array([reader.get_score(i) for i in ids]), merges=self._merges(model_file))

    @staticmethod
    def _merges(model_file: str) -> bool:
        """Whether the trainer settings (field 2) in the file name the BPE type (field 3, value 2)."""
        data, at = open(model_file, "rb").read(), 0

        def number(i: int) -> tuple[int, int]:
            value = shift = 0
            while True:
                value |= (data[i] & 127) << shift
                shift, i = shift + 7, i + 1
                if data[i - 1] < 128:
                    return value, i

        end, inside = len(data), False
        while at < end:
            key, at = number(at)
            if key & 7 == 0:
                value, at = number(at)
                if inside and key >> 3 == 3:
                    return value == 2
            elif key & 7 == 2:
                size, at = number(at)
                if not inside and key >> 3 == 2:
                    inside, end = True, at + size
                else:
                    at += size
            else:
                at += 8 if key & 7 == 1 else 4
        return False

    def _load(self, names: list[str], ids: np.ndarray, scores: np.ndarray, merges: bool) -> None:
        self.merges, self.names = merges, dict(zip(ids.tolist(), names))
        self.longest = max(map(len, names), default=1)
        self.powers = np.cumprod(np.full(self.longest + 2, MULTIPLIER | np.uint64(1)), dtype=np.uint64)
        keys = np.array([self._hash(np.array([[ord(c) for c in name]]))[0] for name in names], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], ids[order], scores[order]
        if len(keys) > 1 and (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces share a hash")

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        """Hash of each row of code points."""
        return (_spread(codes) * self.powers[: codes.shape[1]]).sum(axis=1, dtype=np.uint64)

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position in the vocabulary of each hash, and whether it is there."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes

    def encode_words(self, words: list[str]) -> dict[str, np.ndarray]:
        """Piece ids of each distinct word."""
        groups: dict[int, list[str]] = {}
        for word in words:
            groups.setdefault(len(word), []).append(word)
        out: dict[str, np.ndarray] = {}
        for length, same in groups.items():
            rows = max(1, 2_000_000 // length)
            for i in range(0, len(same), rows):
                part = same[i : i + rows]
                codes = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(part), length)
                starts = self._merge(codes) if self.merges else self._viterbi(codes)
                out.update(zip(part, self._ids(part, codes, starts)))
        return out

    def _viterbi(self, codes: np.ndarray) -> np.ndarray:
        """starts[w, i]: whether a piece of word w starts at i, on its path of greatest total score."""
        rows, length = codes.shape
        mixed = _spread(codes)
        worst = (self.scores.min() if len(self.scores) else 0) - 10
        best, back = np.full((rows, length + 1), -np.inf), np.zeros((rows, length + 1), dtype=np.int64)
        best[:, 0] = 0
        for end in range(1, length + 1):
            for size in range(1, min(self.longest, end) + 1):
                begin = end - size
                at, there = self._probe((mixed[:, begin:end] * self.powers[:size]).sum(axis=1, dtype=np.uint64))
                score = best[:, begin] + np.where(there, self.scores[at], worst if size == 1 else -np.inf)
                better = score > best[:, end]
                best[better, end], back[better, end] = score[better], begin
        starts, at = np.zeros((rows, length), dtype=bool), np.full(rows, length)
        while (open_ := at > 0).any():
            at = np.where(open_, back[np.arange(rows), at], 0)
            starts[np.flatnonzero(open_), at[open_]] = True
        return starts

    def _merge(self, codes: np.ndarray) -> np.ndarray:
        """starts[w, i] after merging, again and again, the neighbours of each word whose joint piece scores best, the leftmost of equals."""
        rows, length = codes.shape
        starts = np.ones((rows, length), dtype=bool)
        if length == 1:
            return starts
        # hash of any span i..j from running sums: the sum of spread codes times powers, rebased to the span's start
        inverse = pow(int(self.powers[0]), -1, 1 << 64)
        down = np.cumprod(np.full(length + 1, np.uint64(inverse)), dtype=np.uint64) * self.powers[0]
        up = np.cumprod(np.full(length + 1, self.powers[0]), dtype=np.uint64)
        sums = np.zeros((rows, length + 1), dtype=np.uint64)
        np.cumsum(_spread(codes) * up[:length], axis=1, dtype=np.uint64, out=sums[:, 1:])

        def score(w: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
            at, there = self._probe((sums[w, end] - sums[w, begin]) * down[begin])
            return np.where(there & (end - begin <= self.longest), self.scores[at], -np.inf)

        after = np.tile(np.arange(1, length + 1), (rows, 1))
        before = np.tile(np.arange(-1, length - 1), (rows, 1))
        w, i = np.divmod(np.arange(rows * (length - 1)), length - 1)
        pair = np.full((rows, length), -np.inf)
        pair[:, :-1] = score(w, i, i + 2).reshape(rows, length - 1)
        live = np.arange(rows)
        while len(live):
            i = pair[live].argmax(axis=1)
            found = pair[live, i] > -np.inf
            live, i = live[found], i[found]
            if not len(live):
                break
            gone = after[live, i]
            end = after[live, gone]
            starts[live, gone], pair[live, gone], after[live, i] = False, -np.inf, end
            inner = end < length
            before[live[inner], end[inner]] = i[inner]
            pair[live, i] = -np.inf
            pair[live[inner], i[inner]] = score(live[inner], i[inner], after[live[inner], end[inner]])
            left = before[live, i]
            some = left >= 0
            pair[live[some], left[some]] = score(live[some], left[some], end[some])
        return starts

    def _ids(self, words: list[str], codes: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        w, begin = np.nonzero(starts)
        end = np.append(begin[1:], 0)
        end[np.append(w[1:] != w[:-1], True)] = codes.shape[1]
        ids = np.full(len(w), self.unknown)
        size = end - begin
        mixed = _spread(codes)
        for n in np.unique(size):
            rows = np.flatnonzero(size == n)
            if n <= self.longest:
                spans = mixed[w[rows][:, None], begin[rows][:, None] + np.arange(n)]
                at, there = self._probe((spans * self.powers[:n]).sum(axis=1, dtype=np.uint64))
                ids[rows[there]] = self.ids[at[there]]
        cuts = np.searchsorted(w, np.arange(1, len(words)))
        whole = np.split(ids, cuts)
        if self.bytes and (ids == self.unknown).any():
            for k in np.unique(w[ids == self.unknown]):
                first = np.searchsorted(w, k)
                whole[k] = np.array([b for i, p in enumerate(whole[k]) for b in (
                    [p] if p != self.unknown else [self.bytes[x] for x in words[k][begin[first + i]].encode("utf-8", "replace")])])
        return iter(whole)

    def encode(self, texts: list[str], cache: dict[str, np.ndarray]) -> list[np.ndarray]:
        """Piece ids of each text.  ``cache`` keeps the ids of words between calls."""
        units = [UNIT.findall(SPACE + text.replace(" ", SPACE))[:-1] if text else [] for text in texts]
        new = {u for words in units for u in words if u not in cache}
        if len(cache) + len(new) > CACHED_WORDS:
            cache.clear()
            new = {u for words in units for u in words}
        cache.update(self.encode_words(list(new)))
        return [np.concatenate([cache[u] for u in words]) if words else np.zeros(0, dtype=np.int64) for words in units]

    def decode(self, ids: np.ndarray) -> str:
        """The text of these pieces."""
        if not hasattr(self, "raw"):
            self.raw = {i: name.replace(SPACE, " ").encode("utf-8", "replace") for i, name in self.names.items()}
            self.raw |= {i: bytes([b]) for b, i in self.bytes.items()} | {self.unknown: " ⁇ ".encode()}
        return b"".join(map(self.raw.get, ids.tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _model(name: str) -> PieceModel:
    return PieceModel(SparkFiles.get(name))


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_pieces, piece_ids and ``exact`` (whether decoding gives the text again) of every row.

    A null or empty text has no pieces.  The model file is sent to the
    executors with the job.  Texts are encoded whole, whatever their length.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, cache = _model(name), {}
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i : i + 500]
                texts = part["text"].tolist()
                ids = model.encode(texts, cache)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].array, "n_pieces": [len(x) for x in ids], "piece_ids": [x.astype(np.int32) for x in ids],
                    "exact": [model.decode(x) == t for x, t in zip(ids, texts)],
                })

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInPandas(encode, "doc_id long, n_pieces long, piece_ids array<int>, exact boolean")
