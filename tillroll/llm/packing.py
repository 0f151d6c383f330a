"""Pack documents into training sequences of one length, in their order."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.byte_level import ByteLevelTokens
from tillroll.llm.storage import fresh_fields, fresh_name

LENGTH = 1024
SEPARATOR = 0
# What a cut costs, in tokens of padding: each sequence, one that ends inside a
# document, and one that ends inside a sentence.
SEQUENCE_COST, SENTENCE_COST, WORD_COST = 1, 1, 12
# Cuts inside sentences are tried at this distance, and short sequences from this length on.
STEP = 32
# Tokens that are packed together; a task holds about this many.
STREAM_TOKENS = 1 << 20


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> list[int]:
    """The cheapest choice of `places` to cut a stream at, its end included.

    `places` rise and the last one is the stream's end; `costs` belong to them.
    No sequence is longer than `length`.  One whose length is a power of two needs
    no padding, any other is padded to `length`.  The best way to a place is the
    least of (cost of an earlier place + its position) over the places within
    reach, which a monotone queue keeps at its head, or comes from a place a power
    of two before.  Some place must lie within every `length` tokens.
    """
    places = np.concatenate(([0], places))
    at = np.full(places[-1] + 1, -1, np.int64)
    at[places] = np.arange(len(places))
    jumps = []
    for size in (1 << k for k in range(length.bit_length()) if STEP <= 1 << k <= length):
        from_place = np.full(len(places), -1, np.int64)
        far = places >= size
        from_place[far] = at[places[far] - size]
        jumps.append(from_place.tolist())
    position, extra = places.tolist(), [0, *costs.tolist()]
    total, back, keys = [0] * len(position), [0] * len(position), [0] * len(position)
    queue = deque([0])
    for j in range(1, len(position)):
        here = position[j]
        while position[queue[0]] < here - length:
            queue.popleft()
        come = queue[0]
        best = keys[come] + length - here
        for jump in jumps:
            i = jump[j]
            if i >= 0 and total[i] < best:
                best, come = total[i], i
        total[j], back[j] = best + extra[j], come
        keys[j] = key = total[j] + here
        while queue and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(position) - 1
    while j:
        cuts.append(position[j])
        j = back[j]
    return cuts[::-1]


def _cut_places(stream: np.ndarray, ends: np.ndarray, closes: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where `stream` may be cut, and what each cut costs.

    `ends` are the ends of documents; `closes` and `opens` tell by id whether a
    token can end a sentence and whether one can begin after it.
    """
    cost = np.full(len(stream) + 1, -1, np.int64)
    cost[len(stream) % STEP :: STEP] = SEQUENCE_COST + WORD_COST
    cost[1:-1][closes[stream[:-1]] & opens[stream[1:]]] = SEQUENCE_COST + SENTENCE_COST
    cost[ends] = SEQUENCE_COST
    cost[0] = -1
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def _sentence_tokens(tokens: ByteLevelTokens) -> tuple[np.ndarray, np.ndarray]:
    size = max([*tokens.ranks.values(), *tokens.special.values(), SEPARATOR]) + 1
    closes, opens = np.zeros(size, bool), np.zeros(size, bool)
    for token, i in tokens.ranks.items():
        closes[i] = b"\n" in token or token.rstrip(b"\"')]").endswith((b".", b"!", b"?"))
        opens[i] = token[:1].isspace()
    return closes, opens


PIECE = [
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
]
DIGEST = T.StructField("ids_crc32", T.LongType())


def pack(
    df: DataFrame, tokens: ByteLevelTokens, text: str = "text", keep: list[str] | None = None, length: int = LENGTH, digests: bool = False
) -> DataFrame:
    """Token ids of all texts, laid end to end into sequences of at most `length`.

    Each text is followed by the id 0.  Texts keep the order of their rows;
    sequences end where padding and broken documents or sentences cost least in
    sum.  `length` is a power of two.  A null text is empty and so has one token.

    One row per piece, a run of a document's ids in one sequence: the columns
    `keep`, start (ids of the document before it), length, ids (little-endian
    unsigned 32-bit integers; with `digests` their CRC-32 as ids_crc32 instead),
    doc_tokens (ids of the whole document), sequence_id and offset (place in the
    sequence).  Where `keep` has one of these names, the new column gets an underscore
    after it.

    Each task packs the rows of its partition; nothing is shuffled.
    """
    if length & (length - 1) or length < STEP:
        raise ValueError(f"length must be a power of two, {STEP} at least")
    keep = keep or []
    made = [DIGEST if f.name == "ids" and digests else f for f in PIECE]
    kept = df.select(*[F.col(f"`{c}`") for c in keep])
    source = df.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(fresh_name(kept, "_text")))
    schema = T.StructType([*kept.schema.fields, *fresh_fields(kept, made)])
    arrow = to_arrow_schema(schema)
    closes, opens = _sentence_tokens(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(special=True)
        sequence = TaskContext.get().partitionId() << 33
        rows, coded, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            stream = np.concatenate(coded).astype("<u4")
            ends = np.cumsum([len(x) for x in coded])
            cuts = np.array(best_cuts(*_cut_places(stream, ends, closes, opens), length))
            edges = np.union1d(cuts, ends)
            starts = np.concatenate(([0], edges[:-1]))
            doc, at = np.searchsorted(ends, starts, "right"), np.searchsorted(cuts, starts, "right")
            first = np.concatenate(([0], ends[:-1]))[doc]
            pieces = [stream[a:b].tobytes() for a, b in zip(starts, edges)]
            values = [
                starts - first, edges - starts, [zlib.crc32(x) for x in pieces] if digests else pieces,
                ends[doc] - first, sequence + at, starts - np.concatenate(([0], cuts))[at],
            ]
            sequence += len(cuts)
            table = pa.Table.from_batches(rows).take(pa.array(doc)) if keep else None
            columns = [table.column(i).combine_chunks() for i in range(len(keep))]
            return pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(v, arrow.field(len(keep) + i).type) for i, v in enumerate(values))], names=arrow.names
            )

        for batch in batches:
            for i, value in enumerate(batch.column(len(keep))):
                ids = np.append(encode(value.as_py()), SEPARATOR)
                rows.append(batch.slice(i, 1).select(list(range(len(keep)))))
                coded.append(ids)
                held += len(ids)
                if held >= STREAM_TOKENS:
                    yield packed()
                    rows, coded, held = [], [], 0
        if coded:
            yield packed()

    return source.mapInArrow(run, schema)
