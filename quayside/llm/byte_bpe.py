"""Byte-level BPE encoding and decoding against a published rank file.

A text is cut by the split pattern and every piece is merged on its own: the adjacent pair
whose joined bytes have the lowest rank merges first, the leftmost one on ties. A segment
tree over the byte positions of a piece keeps that pair at its root, and a merge updates
only the leaves of the merged pair and of its live neighbours. Pieces of similar length are
merged side by side as rows of one array, so each step costs a few vector operations.

Defined results: NULL and empty texts have no tokens and decode to no bytes; a text is
encoded whole, whatever its length; repeated rows each get their own result; other columns
pass through, whatever their names.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters encoded together, and encoded pieces remembered by a task. Both bound memory only.
CHUNK_CHARS = 500_000
REMEMBERED_PIECES = 150_000
# Rows handed back to Spark together.
ROWS_RETURNED = 1000
# Bytes merged side by side: few enough to stay in a processor's cache.
MERGED_BYTES = 1 << 15

_POSITION_BITS = 40
_NO_PAIR = np.int64(2**62)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 token, blank, rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merger:
    """Merges pieces by rank. Holds the pairs that join to a token, sorted for lookup."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.joined = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)

    def _pair(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Leaf values: rank of the joined pair, then its position, so that a minimum is leftmost."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (right >= 0) & (self.keys[at] == key)
        return np.where(found, self.joined[at] << _POSITION_BITS | position, _NO_PAIR)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif piece:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            step = max(1, MERGED_BYTES // width)
            for start in range(0, len(members), step):
                group = members[start : start + step]
                for i, ids in zip(group, self._merge([pieces[i] for i in group], width)):
                    out[i] = ids
        return out

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        n = len(pieces)
        length = np.fromiter(map(len, pieces), dtype=np.int64, count=n)
        column = np.arange(width + 1)
        # One spare column past the end holds "no neighbour" on both sides.
        ids = np.full((n, width + 1), -1, dtype=np.int64)
        ids[column < length[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.where(column + 1 < length[:, None], column + 1, width)
        before = np.tile(np.where(column > 0, column - 1, width), (n, 1))

        tree = np.full((n, 2 * width), _NO_PAIR, dtype=np.int64)
        tree[:, width : 2 * width - 1] = self._pair(ids[:, : width - 1], ids[:, 1:width], column[: width - 1])
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        # From here on a cell is addressed by its place in the flattened array.
        id_at, after_at, before_at, node_at = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
        live = np.flatnonzero(tree[:, 1] < _NO_PAIR)
        while len(live):
            row, base = live * (width + 1), live * (2 * width)
            root = node_at[base + 1]
            left, merged = root & ((1 << _POSITION_BITS) - 1), root >> _POSITION_BITS
            right = after_at[row + left]
            following, preceding = after_at[row + right], before_at[row + left]
            id_at[row + left], id_at[row + right] = merged, -1
            after_at[row + left], before_at[row + following] = following, left
            node_at[base + width + right] = _NO_PAIR
            node_at[base + width + left] = self._pair(merged, id_at[row + following], left)
            joined = np.flatnonzero(preceding < width)
            node_at[(base + width + preceding)[joined]] = self._pair(
                id_at[row + preceding], merged, preceding
            )[joined]
            preceding = np.where(preceding < width, preceding, left)
            base = np.concatenate((base, base, base))
            node = (width + np.concatenate((right, left, preceding))) >> 1
            for _ in range(width.bit_length() - 1):
                child = base + 2 * node
                node_at[base + node] = np.minimum(node_at[child], node_at[child + 1])
                node >>= 1
            live = live[tree[live, 1] < _NO_PAIR]

        kept = ids[:, :width] >= 0
        flat = ids[:, :width][kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [flat[a:b] for a, b in itertools.pairwise([0, *ends.tolist()])]


def _chunks(texts: list[str], chars: int) -> Iterator[list[str]]:
    chunk: list[str] = []
    size = 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


class Encoder:
    """Encodes texts, remembering the pieces that it has met."""

    def __init__(self, merger: Merger):
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.merger = merger
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        for chunk in _chunks(texts, CHUNK_CHARS):
            if len(self.known) > REMEMBERED_PIECES:
                self.known.clear()
            split = [self.split(text) for text in chunk]
            new = list(set(itertools.chain.from_iterable(split)) - self.known.keys())
            self.known.update(zip(new, self.merger.encode([piece.encode() for piece in new])))
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        return out


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add ``to``: the ids of each whole text, packed as little-endian unsigned 32-bit integers.

    ``ranks`` is a published vocabulary of fixed size, sent once to each executor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Merger(ranks))

    @pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(shared.value)
        for batch in batches:
            yield pd.Series(encoder.encode(batch.tolist()), dtype=object)

    return docs.withColumn(to, ids(F.coalesce(docs[f"`{text}`"].cast("string"), F.lit(""))))


def decoder(ranks: dict[bytes, int]) -> dict[int, bytes]:
    """Token bytes by id."""
    return {rank: piece for piece, rank in ranks.items()}


def decoded(ids: bytes, token: dict[int, bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add ``to``: the bytes that the packed ids stand for."""
    shared = tokens.sparkSession.sparkContext.broadcast(decoder(ranks))

    @pandas_udf("binary")
    def joined(packed: pd.Series) -> pd.Series:
        return pd.Series([decoded(x, shared.value) for x in packed], dtype=object)

    return tokens.withColumn(to, joined(F.coalesce(tokens[f"`{ids}`"], F.lit(b""))))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", to: str = "tokens") -> DataFrame:
    """Add ``to``: a struct of the packed ids of each whole text (ids) and what they decode to (decoded).

    Equal to ``encode`` and then ``decode``, but one Python process for each task does both, so an
    executor needs half the memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast((Merger(ranks), decoder(ranks)))

    @pandas_udf("struct<ids:binary,decoded:binary>")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        merger, token = shared.value
        encoder = Encoder(merger)
        for batch in batches:
            for start in range(0, len(batch), ROWS_RETURNED):
                packed = encoder.encode(batch.iloc[start : start + ROWS_RETURNED].tolist())
                yield pd.DataFrame({"ids": packed, "decoded": [decoded(x, token) for x in packed]}, dtype=object)

    return docs.withColumn(to, both(F.coalesce(docs[f"`{text}`"].cast("string"), F.lit(""))))


def token_count(ids: Column) -> Column:
    """Number of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
