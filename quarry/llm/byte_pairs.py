"""Encode texts with a byte-level BPE vocabulary and decode them again.

A text is split by the vocabulary's pattern, and each piece is encoded alone.
Merging pairs by rank takes time that grows with the square of a long piece.
Here the tokens are found from left to right instead: an Aho-Corasick automaton
gives the longest token at each place, and a token that cannot stand beside the
one before it gives way to the next shorter one, or takes that one back.  Two
tokens can stand side by side when merging their joint bytes gives those two
again; that answer is remembered for each pair.  Exactly one row of tokens has
only such neighbours, the one that the merges give.  A place found to lead
nowhere is never tried again, so the time is linear in the piece's length.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.columns import whole_text

#: How texts are split before they are encoded: contractions, letters, digits and other signs with a space before them, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 500_000
CACHED_PAIRS = 1_000_000
BATCH_CHARACTERS = 4_000_000


def _splitter(pattern: str, characters: int) -> re.Pattern:
    """The pattern for Python's own engine, which is faster but knows no Unicode classes: each class becomes its code points below ``characters``."""
    every = "".join(map(chr, range(characters)))
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        runs = [(hit.start(), hit.end() - 1) for hit in regex.finditer(f"{name}+", every)]
        members = "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in runs)
        # inside brackets of the pattern the members stand as they are, elsewhere they need their own
        pattern = re.sub(r"\[[^\]]*\]", lambda hit: hit[0].replace(name, members), pattern).replace(name, f"[{members}]")
    return re.compile(pattern)


class BytePairs(dict):
    """Token ids of every piece looked up so far; a missing piece is encoded."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.finder = ahocorasick.Automaton()
        for token, rank in sorted(self.ranks.items(), key=lambda item: len(item[0])):
            if len(token) == 1 or self._learn(token, rank):
                self.finder.add_word(token.decode("latin-1"), (len(token), rank))
        self.finder.make_automaton()
        self.shorter = {rank: self._shorter(token) for token, rank in self.ranks.items()}
        self.sizes = {rank: len(token) for token, rank in self.ranks.items()}
        self.split_common, self.split_any = _splitter(SPLIT, 1 << 16).findall, _splitter(SPLIT, sys.maxunicode + 1).findall

    def _learn(self, token: bytes, rank: int) -> bool:
        """Remember the last merge that makes the token.  False if its own bytes are merged into something else."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
            if left is not None and right is not None and left < rank > right and self._fit(left, right, rank):
                self.parts[rank] = left, right
                return True
        return False

    def _fit(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether merging the joint bytes leaves a border between the two tokens, up to the merge of rank ``before``.

        Follow the merges backwards.  The tokens that touched the border at one
        time existed until a later merge took them in; had their joint bytes an
        earlier rank than that merge, they would have been merged across the
        border.  Of equal ranks the one further left is merged first.
        """
        until_left = until_right = float("inf") if before is None else before
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < until_left and across <= until_right:
                return False
            if left not in self.parts and right not in self.parts:
                return True
            if right not in self.parts or (left in self.parts and left > right):
                until_left, left = left, self.parts[left][1]
            else:
                until_right, right = right, self.parts[right][0]

    def _shorter(self, token: bytes) -> int | None:
        """The longest token that this one starts with, other than itself."""
        starts = (self.ranks.get(token[:size]) for size in range(len(token) - 1, 0, -1))
        return next((rank for rank in starts if rank is not None and (rank in self.parts or len(self.tokens[rank]) == 1)), None)

    def encode_piece(self, data: bytes) -> tuple[int, ...]:
        """Token ids of the bytes of one piece."""
        whole = self.ranks.get(data)
        if whole is not None and (len(data) == 1 or whole in self.parts):
            return (whole,)
        longest = [0] * len(data)
        for end, (size, rank) in self.finder.iter(data.decode("latin-1")):
            longest[end + 1 - size] = rank  # ends ascend, so the last one found at a place is the longest
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        sizes, shorter, pairs = self.sizes, self.shorter, self.pairs
        dead, row, at, before = bytearray(len(data) + 1), [], 0, None
        while at < len(data):
            token = longest[at]
            while True:
                while token is not None:
                    if not dead[at + sizes[token]]:
                        fits = before is None or pairs.get((before, token))
                        if fits is None:
                            fits = pairs[before, token] = self._fit(before, token)
                        if fits:
                            break
                    token = shorter[token]
                if token is not None:
                    break
                dead[at] = 1
                token = row.pop()
                at -= sizes[token]
                before = row[-1] if row else None
            row.append(token)
            at, before = at + sizes[token], token
        return tuple(row)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self.encode_piece(piece.encode("utf-8", "replace"))
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def split(self, text: str) -> list[str]:
        """The pieces of a text.  Most texts have no character above U+FFFF, and searching without those is faster."""
        common = len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
        return self.split_common(text) if common else self.split_any(text)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        return list(chain.from_iterable(map(self.__getitem__, self.split(text))))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> BytePairs:
    return BytePairs(rank_file)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, token_ids and ``decoded`` (the bytes that the ids decode to) of every row.

    ``rank_file`` holds a token in base64 and its rank on each line.  A null or
    empty text has no tokens.  Repeated rows and ids give a row each, further
    columns are ignored, and texts are encoded whole, whatever their length.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            part = (batch["text"].str.len().cumsum() // BATCH_CHARACTERS).to_numpy()
            for _, rows in batch.groupby(part):
                ids = [vocabulary.encode(text) for text in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "token_ids": [np.array(x, dtype=np.int32) for x in ids],
                                    "decoded": [vocabulary.decode(x) for x in ids]})

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInPandas(encode, "doc_id long, token_ids array<int>, decoded binary")
