"""Byte-level BPE in which texts are encoded in halves that are joined again.

A text is cut into pieces by a pattern and each piece is encoded on its own. Where a piece ends
depends on the characters up to its end and `REACH` more. So of two halves encoded apart, only
the pieces near the seam can change: those are cut anew in a window that grows until its pieces
end where those of the right half do. From there on both halves keep what they have.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after its end that decide where a piece of PATTERN ends.
REACH = 2
#: Characters that are encoded in one go.
LEAF = 8192
_MEMORY = 100_000
_HANDED_ON = 128
_SPLIT = regex.compile(PATTERN)


class _Pieces(dict):
    """Ids of pieces; those of recent ones are remembered."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> tuple:
        if len(self) >= _MEMORY:
            self.clear()
        ids = self[piece] = tuple(self.encode(piece))
        return ids


class Encoder:
    """Encodes and decodes by the ranks of a vocabulary file: a base64 token and its id a line."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(i) for token, i in (line.split() for line in ranks.splitlines() if line)}
        self.tokens = {i: token for token, i in self.ranks.items()}
        self.decimals = {i: str(i) for i in self.tokens}
        self._known = _Pieces(self.ranks)

    def encode(self, text: str, leaf: int = LEAF) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self._known.__getitem__, pieces(text, leaf))), dtype=np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens, joined half by half."""
        if len(ids) > LEAF:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join(map(self.tokens.__getitem__, ids))


def pieces(text: str, leaf: int = LEAF) -> list[str]:
    """The pieces of a text, from those of its halves."""
    if len(text) <= max(leaf, 1):
        return _SPLIT.findall(text)
    half = len(text) // 2
    return join_pieces(pieces(text[:half], leaf), pieces(text[half:], leaf))


def join_pieces(left: list[str], right: list[str]) -> list[str]:
    """The pieces of two texts put together, from the pieces of each."""
    open_end = ""
    while left and len(open_end) < REACH:
        open_end = left.pop() + open_end
    width = 4
    while True:
        window = open_end + "".join(right[:width])
        settled = len(window) - REACH if width < len(right) else len(window)
        ends = {}
        at = len(open_end)
        for i, piece in enumerate(right[:width]):
            ends[at] = i
            at += len(piece)
        at, found = 0, []
        for piece in _SPLIT.findall(window):
            if at in ends and at <= settled:
                return left + found + right[ends[at]:]
            found.append(piece)
            at += len(piece)
        if width >= len(right):
            return left + found
        width *= 4


_encoders: dict[int, Encoder] = {}


def _encoder(ranks: Broadcast) -> Encoder:
    """The encoder of this Python process, made once."""
    key = hash(ranks.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(ranks.value)
    return _encoders[key]


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Send a vocabulary file, about a megabyte that doesn't grow with the data, to all tasks."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, ranks: Broadcast) -> Column:
    """Column of token ids, `array<int>`; null texts count as empty.

    Ids are handed on a few texts at a time, so a task never holds those of a whole batch.
    """

    @F.arrow_udf("array<int>")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks)
        for texts in batches:
            for start in range(0, len(texts), _HANDED_ON):
                some = texts.slice(start, _HANDED_ON).to_pylist()
                yield pa.array([encoder.encode(t) for t in some], pa.list_(pa.int32()))

    return of_texts(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks: Broadcast) -> Column:
    """Column of the bytes that token ids stand for."""

    @F.pandas_udf("binary")
    def of_ids(rows: pd.Series) -> pd.Series:
        encoder = _encoder(ranks)
        return pd.Series([encoder.decode(x.tolist()) for x in rows], dtype=object)

    return of_ids(ids)


def digests(text: Column, ranks: Broadcast) -> Column:
    """Column of `struct<n_tokens, ids_sha256, decoded_sha256>`: the number of a text's ids, and digests
    of the decimal ids joined by spaces and of the bytes that the ids decode to."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoder(ranks)
        found = []
        for one in texts:
            ids = encoder.encode(one).tolist()
            line = " ".join(map(encoder.decimals.__getitem__, ids)).encode()
            found.append((len(ids), hashlib.sha256(line).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
        return pd.DataFrame(found, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return of_texts(F.coalesce(text, F.lit("")))
