"""Align the tokens that two tokenizers cut a text into."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.byte_level import ByteLevelTokens
from tillroll.llm.storage import fresh_fields, fresh_name, stored
from tillroll.llm.texts import SLICE_ROWS

# Linked id pairs a task gathers, counted once per document, before it writes a block.
BLOCK_PAIRS = 1 << 21
# Groups with more token pairs than this are counted by distinct ids.
GROUP_PAIRS = 1 << 12


def gallop(keys: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of `keys`, the first place in the rising `ends` that is not less.

    Each search begins at its `start`, doubles its step outward until the key is
    enclosed, then halves the gap.  All keys take their steps together.  The last
    of `ends` must not be less than any key.
    """
    last = len(ends) - 1
    back = ends[start] >= keys
    # ends[low] < key <= ends[high]; -1 stands before the first end.
    low, high = np.where(back, start - 1, start), np.where(back, start, np.minimum(start + 1, last))
    step = 1
    left, right = np.flatnonzero(back), np.flatnonzero(~back)
    while len(left) or len(right):
        left = left[(low[left] >= 0) & (ends[low[left]] >= keys[left])]
        high[left], low[left] = low[left], np.maximum(low[left] - 2 * step, -1)
        right = right[ends[high[right]] < keys[right]]
        low[right], high[right] = high[right], np.minimum(high[right] + 2 * step, last)
        step *= 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = ends[middle] < keys[open_]
        low[open_[below]], high[open_[~below]] = middle[below], middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in `a` and in `b` of the values that both have; both rise and share their last value."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    if not len(a):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found = gallop(a, b, np.arange(len(a)) * len(b) // len(a))
    same = np.flatnonzero(b[found] == a)
    return same, found[same]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, `sizes` long, laid end to end."""
    return np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())


def linked_pairs(a_ids, b_ids, a_ends, b_ends, group_doc, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, a id * span + b id) and how often each is linked.

    Group g holds the a tokens before a_ends[g] and the b tokens before b_ends[g]
    that no earlier group holds.
    """
    a_first, b_first = np.concatenate(([0], a_ends[:-1])), np.concatenate(([0], b_ends[:-1]))
    n_a, n_b = a_ends - a_first, b_ends - b_first
    large = n_a * n_b > GROUP_PAIRS
    small = np.flatnonzero(~large)
    # Each a token of a group meets all b tokens of it.
    a_at = _ranges(a_first[small], n_a[small])
    each = np.repeat(n_b[small], n_a[small])
    b_at = _ranges(np.repeat(b_first[small], n_a[small]), each)
    docs = [np.repeat(np.repeat(group_doc[small], n_a[small]), each)]
    pairs = [np.repeat(a_ids[a_at], each) * span + b_ids[b_at]]
    times = [np.ones(len(b_at), np.int64)]
    for g in np.flatnonzero(large):
        a, a_times = np.unique(a_ids[a_first[g] : a_ends[g]], return_counts=True)
        b, b_times = np.unique(b_ids[b_first[g] : b_ends[g]], return_counts=True)
        docs.append(np.full(len(a) * len(b), group_doc[g]))
        pairs.append((a[:, None] * span + b).ravel())
        times.append((a_times[:, None] * b_times).ravel())
    doc, pair, count = map(np.concatenate, (docs, pairs, times))
    order = np.lexsort((pair, doc))
    doc, pair, count = doc[order], pair[order], count[order]
    first = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1])))) if len(doc) else order
    return doc[first], pair[first], np.add.reduceat(count, first) if len(first) else count


class GroupTexts:
    """Groups written as `a1,a2|b1;a3|b2,b3`."""

    def __init__(self, a_size: int, b_size: int):
        signs = [(a_size, ","), (a_size, "|"), (b_size, ","), (b_size, ";")]
        self.strings = [f"{i}{sign}" for size, sign in signs for i in range(size)]
        self.a_last, self.b_more, self.b_last = a_size, 2 * a_size, 2 * a_size + b_size

    def write(self, a_ids, b_ids, a_ends, b_ends) -> list[str]:
        """Every token with the sign that follows it, groups in order."""
        a_at, b_at = a_ids.copy(), b_ids + self.b_more
        a_at[a_ends - 1] += self.a_last
        b_at[b_ends - 1] += self.b_last - self.b_more
        out = np.empty(len(a_ids) + len(b_ids), np.int64)
        a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        out[np.arange(len(a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_at
        out[np.arange(len(b_ids)) + np.repeat(a_ends, b_sizes)] = b_at
        return list(map(self.strings.__getitem__, out.tolist()))


def read_pieces(spark: SparkSession, path: str) -> bytes:
    """The content of a sentencepiece model file."""
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def piece_bytes(model) -> list[bytes]:
    """The text bytes that each piece of a sentencepiece model stands for."""
    return [
        bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]


def slice_aligner(tokens: ByteLevelTokens, pieces: bytes, digests: bool) -> Callable[[list[str]], tuple]:
    """A function that aligns some texts at once; see `align`.

    It returns n_a, n_b, n_groups, n_links and the groups of each text, and the
    distinct (text number, pair code, times linked).
    """
    import sentencepiece

    encode = tokens.encoder(special=False)
    model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    b_bytes = piece_bytes(model)
    b_lengths, span = np.array([len(x) for x in b_bytes]), len(b_bytes)
    a_lengths = np.zeros(max(tokens.ranks.values()) + 1, np.int64)
    a_lengths[list(tokens.ranks.values())] = [len(x) for x in tokens.ranks]
    written = GroupTexts(len(a_lengths), span)

    def align_texts(texts: list[str]) -> tuple:
        n = len(texts)
        a_docs, b_docs = [], []
        for text, b in zip(texts, model.encode(texts, num_threads=1)):
            whole = " " + text
            # Byte-level tokens always give the text back; pieces may not.
            if not text or b"".join(map(b_bytes.__getitem__, b)) != whole.encode("utf-8", "replace"):
                a, b = [], []
            else:
                a = encode(whole)
            a_docs.append(np.asarray(a, np.int64))
            b_docs.append(np.asarray(b, np.int64))
        n_a, n_b = np.array([len(x) for x in a_docs]), np.array([len(x) for x in b_docs])
        # Tokens of all texts in one row: every text ends where both have an end.
        a_ids, b_ids = np.concatenate(a_docs), np.concatenate(b_docs)
        a_ends, b_ends = common_ends(np.cumsum(a_lengths[a_ids]), np.cumsum(b_lengths[b_ids]))
        a_ends, b_ends = a_ends + 1, b_ends + 1
        group_doc = np.searchsorted(np.cumsum(n_a), a_ends - 1, "right")
        n_groups = np.bincount(group_doc, minlength=n)
        sizes = np.diff(a_ends, prepend=0) * np.diff(b_ends, prepend=0)
        n_links = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(n_groups)))]
        strings = written.write(a_ids, b_ids, a_ends, b_ends) if len(a_ends) else []
        groups, at = [], 0
        for size in (n_a + n_b).tolist():
            text = "".join(strings[at : at + size])[:-1]
            groups.append(hashlib.sha256(text.encode()).hexdigest() if digests and text else text)
            at += size
        return n_a, n_b, n_groups, np.diff(n_links), groups, linked_pairs(a_ids, b_ids, a_ends, b_ends, group_doc, span)

    return align_texts


MEASURES = [T.StructField(x, T.LongType()) for x in ("n_a", "n_b", "n_groups", "n_links")]
CORPUS_MEASURES = [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]


def align(
    df: DataFrame, tokens: ByteLevelTokens, pieces: bytes, text: str = "text", keep: list[str] | None = None, digests: bool = False
) -> DataFrame:
    """Align the byte-level tokens (a) of every text with its sentencepiece ones (b).

    Both encode the text after one space.  Where tokens of both end at the same
    byte, the text is cut into groups; each a token is linked with each b token of
    its group.  Strings of special tokens are ordinary text.  Null and empty texts,
    and those that sentencepiece alters, have no tokens.

    Returns the columns `keep` with n_a, n_b, n_groups, n_links, groups (as
    `a1,a2|b1;a3|b2,b3`; with `digests` the SHA-256 of that as groups_sha256,
    empty without tokens), and, counting in how many documents two ids are linked:
    n_best (links whose count is the highest of their a id) and count_sum (the sum
    over all links).  Where `keep` has one of these names, the new column gets an
    underscore after it.

    Each task gathers the distinct pairs of a block of documents.  Only those are
    counted across the corpus, and the counts go back to the blocks, so no pair is
    shuffled once per document.
    """
    keep = keep or []
    kept = df.select(*[F.col(f"`{c}`") for c in keep])
    result = fresh_fields(kept, [*MEASURES, T.StructField("groups_sha256" if digests else "groups", T.StringType())])
    block, links, times, pairs, holders = (fresh_name(kept, x) for x in ("_block", "_links", "_times", "_pairs", "_holders"))
    source = df.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(fresh_name(kept, "_text")))
    inner = [
        T.StructField(block, T.StringType()), T.StructField(links, T.BinaryType()), T.StructField(times, T.BinaryType()),
        T.StructField(pairs, T.ArrayType(T.LongType())), T.StructField(holders, T.ArrayType(T.LongType())),
    ]
    schema = T.StructType([*kept.schema.fields, *result, *inner])
    arrow, wide, block_pairs = to_arrow_schema(schema), len(keep), BLOCK_PAIRS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        align_texts = slice_aligner(tokens, pieces, digests)
        number, parts, docs, held = 0, [], 0, 0

        def written() -> Iterator[pa.RecordBatch]:
            """The block's documents; the first one carries the block's distinct pairs."""
            found, at, count = np.unique(np.concatenate([p[2][1] for p in parts]), return_inverse=True, return_counts=True)
            name, start = f"{TaskContext.get().partitionId()}-{number}", 0
            for i, (columns, measures, (doc, _, linked)) in enumerate(parts):
                n = len(measures[-1])
                edges = np.searchsorted(doc, np.arange(n + 1))
                cut = lambda values: [values[a:b].astype("<u4").tobytes() for a, b in zip(edges, edges[1:])]
                first = i == 0
                made = [
                    *measures, [name] * n, cut(at[start : start + len(doc)]), cut(linked),
                    [found if first else None, *[None] * (n - 1)], [count if first else None, *[None] * (n - 1)],
                ]
                start += len(doc)
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(v, arrow.field(wide + j).type) for j, v in enumerate(made))], names=arrow.names)

        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                *measures, linked = align_texts(part.column(wide).to_pylist())
                parts.append((part.columns[:wide], measures, linked))
                held += len(linked[0])
                if held >= block_pairs:
                    yield from written()
                    number, parts, held = number + 1, [], 0
        if parts:
            yield from written()

    documents = stored(source.mapInArrow(run, schema), "alignment")
    span = max(_piece_count(pieces), 1)
    listed = documents.where(F.col(pairs).isNotNull()).select(
        F.col(block).alias("block"), F.posexplode(F.arrays_zip(F.col(pairs).alias("pair"), F.col(holders).alias("docs"))).alias("at", "x")
    ).select("block", "at", "x.pair", "x.docs")
    # An a id has at most as many partners as there are pieces.
    same_a = Window.partitionBy(F.expr(f"pair div {span}"))
    counts = listed.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("best", F.col("count") == F.max("count").over(same_a))
    weights = listed.join(counts, "pair").select("block", "at", "count", "best")
    out = T.StructType([*kept.schema.fields, *result, *fresh_fields(kept, CORPUS_MEASURES)])
    names = to_arrow_schema(out).names

    def weigh(docs: pa.Table, weights: pa.Table) -> pa.Table:
        place = weights.column("at").to_numpy()
        count, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], best[place] = weights.column("count").to_numpy(), weights.column("best").to_numpy()
        sums = [[], []]
        for at, linked in zip(docs.column(links), docs.column(times)):
            at, linked = np.frombuffer(at.as_py(), "<u4"), np.frombuffer(linked.as_py(), "<u4").astype(np.int64)
            sums[0].append(int(linked @ best[at]))
            sums[1].append(int(linked @ count[at]))
        return pa.table([*docs.columns[: len(names) - 2], *(pa.array(s, pa.int64()) for s in sums)], names=names)

    return documents.drop(pairs, holders).groupBy(block).cogroup(weights.groupBy("block")).applyInArrow(weigh, out)


def _piece_count(pieces: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()
