"""Byte-level BPE: token ids of whole texts, and back to bytes."""

from __future__ import annotations

import base64
import hashlib
from array import array

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts

# The split pattern the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces whose ids a task remembers; longer pieces are encoded anew each time.
CACHED_PIECES = 400_000
CACHED_PIECE_BYTES = 64


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Ranks by token from a file with a base64 token and its rank per line."""
    lines = (r.value.split() for r in spark.read.text(path).toLocalIterator())
    return {base64.b64decode(x[0]): int(x[1]) for x in lines if x}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: join the leftmost pair of lowest rank until none is left.

    A segment tree over the byte positions holds, for each live token, the rank
    of its pair with the next one; the root names the pair to join.  A join
    changes three leaves, so a piece of n bytes takes O(n log n) steps.
    """
    get = ranks.get
    whole = get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    size = n - 1  # the last byte starts no pair
    none = 1 << 62
    ends = list(range(1, n + 1))  # end of the live token that starts here
    before = list(range(-1, n - 1))  # start of the live token to the left

    # Leaves hold rank * size + start, so that the leftmost of equal ranks is least.
    tree = [none] * size
    tree += [none if (rank := get(piece[i : i + 2])) is None else rank * size + i for i in range(size)]
    for i in range(size - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b

    def put(start: int, end: int) -> None:
        """Set the leaf at `start` for a pair that ends at `end`; 0 if there is none."""
        rank = get(piece[start:end]) if end else None
        value = none if rank is None else rank * size + start
        i = size + start
        while tree[i] != value:
            tree[i] = value
            if i == 1:
                return
            other = tree[i ^ 1]
            if other < value:
                value = other
            i >>= 1

    while tree[1] != none:
        start = tree[1] % size
        gone = ends[start]
        ends[start] = end = ends[gone]
        if gone < size:
            put(gone, 0)
        if end < n:
            before[end] = start
            put(start, ends[end])
        else:
            put(start, 0)
        if start:
            put(before[start], end)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return ids


class PieceIds(dict):
    """Ids of a piece of text as little-endian 32-bit integers, computed on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        ids = array("I", merge_piece(data, self.ranks)).tobytes()
        if len(data) <= CACHED_PIECE_BYTES:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


RESULT = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("decoded", T.BinaryType()),
    ]
)
DIGESTS = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
)


def round_trip(df: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: list[str] | None = None, digests: bool = False) -> DataFrame:
    """Encode every text, then decode its ids.

    Returns the columns `keep` with n_tokens, ids (little-endian unsigned 32-bit
    integers) and decoded (the bytes the ids stand for); with `digests`, SHA-256
    digests of both instead, so that they need not leave the task.  Null and
    empty texts have no tokens.  Text that looks like a special token is
    ordinary text.  Ranks must cover all 256 single bytes.
    """
    missing = [b for b in range(256) if bytes([b]) not in ranks]
    if missing:
        raise ValueError(f"ranks lack the single bytes {missing[:5]}")

    def build():
        pieces = regex.compile(PATTERN).findall
        ids_of = PieceIds(ranks)
        bytes_of = {v: k for k, v in ranks.items()}

        def one(text: str) -> tuple:
            ids = b"".join(map(ids_of.__getitem__, pieces(text)))
            decoded = b"".join(map(bytes_of.__getitem__, memoryview(ids).cast("I")))
            if digests:
                return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()
            return len(ids) // 4, ids, decoded

        return lambda texts: list(map(one, texts))

    return map_texts(df, text, keep or [], DIGESTS if digests else RESULT, build)
