"""Byte n-grams of many texts at once, packed into integers, and their counts over a whole table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 3_000_000


def batches_of(texts: list[str]) -> Iterator[slice]:
    """Slices with at most BATCH_BYTES characters each, or with one longer text."""
    begin = total = 0
    for i, text in enumerate(texts):
        if total + len(text) > BATCH_BYTES and i > begin:
            yield slice(begin, i)
            begin, total = i, 0
        total += len(text)
    if texts:
        yield slice(begin, len(texts))


def packed(texts: list[str], size: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(grams, begin, end): the ``size``-byte gram that ends at each byte, and where each text's grams lie.

    Each text is followed by a zero byte, which is scored too, and has zero
    bytes before its start.
    """
    pad = b"\0" * (size - 1)
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(pad + pad.join(encoded) + pad, dtype=np.uint8)
    if lower:
        data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    grams = np.zeros(len(data), dtype=np.uint64)
    for i in range(size):
        grams[size - 1 :] |= data[size - 1 - i : len(data) - i].astype(np.uint64) << np.uint64(8 * i)
    lengths = np.array([len(e) for e in encoded], dtype=np.int64)
    begin = np.cumsum(lengths + size - 1) - lengths
    return grams, begin, begin + lengths + 1


def distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(at, found): the distinct values, and for each value its position among them."""
    return pd.factorize(grams)


def sums(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sum of each range begin..end; the ranges are in order, not empty and apart."""
    return np.add.reduceat(np.append(values, 0.0), np.column_stack([begin, end]).ravel())[::2]


def count_grams(docs: DataFrame, size: int, lower: bool = False) -> DataFrame:
    """kind, gram, n over all rows of ``docs`` (kind long, text string without nulls)."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for kind, same in part.groupby("kind"):
                texts = same["text"].tolist()
                for some in batches_of(texts):
                    grams, begin, end = packed(texts[some], size, lower)
                    inside = np.zeros(len(grams) + 1, dtype=np.int8)
                    np.add.at(inside, begin, 1)
                    np.add.at(inside, end, -1)
                    at, found = distinct(grams[np.cumsum(inside[:-1]) > 0])
                    yield pd.DataFrame({"kind": kind, "gram": found.astype(np.int64), "n": np.bincount(at)})

    return docs.select("kind", "text").mapInPandas(count, "kind long, gram long, n long").groupBy("kind", "gram").agg(F.sum("n").alias("n"))


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted value in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted
