"""Passages that occur more than once in a corpus, found word by word."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tillroll.llm.storage import numbered, stored
from tillroll.llm.texts import map_texts

WINDOW = 35
# Words a task collects before it sends their hashes on, and text bytes per bucket.
FLUSH_WORDS = 1 << 20
BUCKET_BYTES = 16 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(35).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, longer on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            fill = lambda x: np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, x, np.uint64))), dtype=np.uint64)
            self.up, self.down = fill(np.uint64(_BASE)), fill(np.uint64(pow(_BASE, -1, 1 << 64)))
        return self.up, self.down


class Passages:
    """The words of a text, and hashes of all runs of k words.

    Words are separated by ASCII white space.  A run's hash is that of its words
    joined by single spaces, taken from prefix sums, so it costs the same for any k.
    """

    def __init__(self, text: str, powers: _Powers):
        self.words = text.encode("utf-8", "replace").split()  # bytes split at ASCII white space only
        joined = np.frombuffer(b" ".join(self.words), np.uint8)
        up, self.down = powers.upto(len(joined) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[joined] * up[: len(joined)], dtype=np.uint64)))
        gaps = np.flatnonzero(joined == 32)
        self.starts = np.concatenate(([0], gaps + 1))
        self.ends = np.concatenate((gaps, [len(joined)]))

    def hashes(self, k: int, at: np.ndarray | None = None) -> np.ndarray:
        """Hashes of the runs that start at the words `at`, or at every word."""
        if at is None:
            at = np.arange(max(len(self.words) - k + 1, 0))
        first = self.starts[at]
        h = (self.sums[self.ends[at + k - 1]] - self.sums[first]) * self.down[first]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def digests(self, k: int, at: np.ndarray) -> np.ndarray:
        """XXH3 of the bytes of the runs of k words that start at the words `at`.

        Sums of powers can agree for long words built alike; this reads every byte.
        """
        joined = memoryview(b" ".join(self.words))
        return np.array([xxh3_64_intdigest(joined[a:b]) for a, b in zip(self.starts[at].tolist(), self.ends[at + k - 1].tolist())], np.uint64)


_SENT = T.StructType(
    [T.StructField("bucket", T.IntegerType())] + [T.StructField(x, T.BinaryType()) for x in ("keys", "asks", "rows", "places")]
)
_SENT_ARROW = pa.schema([("bucket", pa.int32())] + [(x, pa.binary()) for x in ("keys", "asks", "rows", "places")])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of sorted `values`, and where each begins, with the length at the end."""
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)
    return values[starts], np.append(starts, len(values))


def _send(all_: np.ndarray, asked: np.ndarray, rows: np.ndarray, places: np.ndarray, bits: int, key: type, turn: int) -> pa.RecordBatch:
    """What a task tells each bucket about the hashes `all_` it has seen.

    Every hash goes out once.  The places `asked` about are (row, place) with a
    hash among `all_`.  A hash seen twice here answers its places at once: they
    travel without a key, to buckets in turn.  So a passage that very many texts
    share sends one key and no place from each flush to its bucket.
    """
    all_ = np.sort(all_)
    first = np.concatenate(([True], all_[1:] != all_[:-1])) if len(all_) else np.zeros(0, bool)
    keys = all_[first]
    counts = np.diff(np.append(np.flatnonzero(first), len(all_)))
    index = np.searchsorted(keys, asked)
    known = counts[index] > 1 if len(asked) else np.zeros(0, bool)
    out = [(turn % (1 << bits), b"", b"", rows[known].tobytes(), places[known].tobytes())] if known.any() else []
    order = np.argsort(index[~known], kind="stable")
    index, rows, places = index[~known][order], rows[~known][order], places[~known][order]
    # Only buckets that get a hash; their number grows with the corpus.
    buckets, edges = _runs(keys >> np.uint64(64 - bits))
    cuts = np.searchsorted(index, edges)
    for b, i, j, c, d in zip(buckets.tolist(), edges, edges[1:], cuts, cuts[1:]):
        part = (keys[i:j] >> np.uint64(32 - bits)).astype(np.uint32) if key is np.uint32 else keys[i:j]
        out.append((b, part.tobytes(), (index[c:d] - i).astype(np.uint32).tobytes(), rows[c:d].tobytes(), places[c:d].tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*out), _SENT_ARROW)], schema=_SENT_ARROW)


def _repeated(texts: DataFrame, find: Callable, bits: int, key: type) -> DataFrame:
    """Rows and places whose hash occurs at least twice among all hashes.

    `find` takes a text's passages and, if there is one, the list beside it, and
    returns all its hashes, the positions among them to ask about and their places.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, held, size, turn = _Powers(), [], 0, 0
        join = lambda i, t: np.concatenate([x[i] for x in held]).astype(t, copy=False)
        for batch in batches:
            given = batch.column(2) if batch.num_columns > 2 else None
            for i, (row, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                all_, ask, places = find(Passages(text.as_py() or "", powers), None if given is None else np.array(given[i].as_py()))
                if len(all_):
                    held.append((all_, all_[ask], np.full(len(places), row), places))
                    size += len(all_)
                if size >= FLUSH_WORDS:
                    turn += 1
                    yield _send(join(0, np.uint64), join(1, np.uint64), join(2, np.int64), join(3, np.int32), bits, key, turn + row)
                    held, size = [], 0
        if held:
            yield _send(join(0, np.uint64), join(1, np.uint64), join(2, np.int64), join(3, np.int32), bits, key, row)

    def answer(sent: pd.DataFrame) -> pd.DataFrame:
        keys = np.sort(np.concatenate([np.frombuffer(x, key) for x in sent["keys"]]))
        twice = np.unique(keys[1:][keys[1:] == keys[:-1]])
        rows, places = [], []
        for k, a, r, p in zip(sent["keys"], sent["asks"], sent["rows"], sent["places"]):
            r, p = np.frombuffer(r, np.int64), np.frombuffer(p, np.int32)
            if k:
                asked = np.frombuffer(k, key)[np.frombuffer(a, np.uint32)]
                at = np.searchsorted(twice, asked)
                yes = np.zeros(len(asked), bool)
                yes[at < len(twice)] = twice[at[at < len(twice)]] == asked[at < len(twice)]
                r, p = r[yes], p[yes]
            rows.append(r)
            places.append(p)
        rows, places = np.concatenate(rows), np.concatenate(places)
        # Packed by the group of texts they belong to, so few rows travel.
        to = (rows ^ (rows >> 33)) % (1 << bits)
        order = np.argsort(to, kind="stable")
        groups, ends = _runs(to[order])
        out = [(g, rows[order[i:j]].tobytes(), places[order[i:j]].tobytes()) for g, i, j in zip(groups.tolist(), ends, ends[1:])]
        return pd.DataFrame(out, columns=["texts", "rows", "places"]).astype({"texts": "int32"})

    def gather(part: pd.DataFrame) -> pd.DataFrame:
        rows, places = np.frombuffer(b"".join(part["rows"]), np.int64), np.frombuffer(b"".join(part["places"]), np.int32)
        order = np.argsort(rows, kind="stable")
        rows, places = rows[order], places[order]
        cuts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        return pd.DataFrame({"row": rows[cuts], "places": pd.Series(np.split(places, cuts[1:]), dtype=object)})

    return (
        texts.mapInArrow(hashes, _SENT).groupBy("bucket").applyInPandas(answer, "texts int, rows binary, places binary")
        .groupBy("texts").applyInPandas(gather, "row long, places array<int>")
    )


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where windows of `window` words start that also start elsewhere.

    `texts` has row (unique) and text.  Returns row and places (word positions)
    for texts with such windows.

    Blocks of about half a window that don't overlap serve as anchors, so every
    window holds one.  All runs of a block's length, at every word, probe
    the anchors.  Only windows around an anchor that occurs elsewhere are then
    compared whole, by a 64-bit hash of all their bytes; together they cover the
    maximal repeats.  A false hit of an anchor costs a comparison, no word.
    """
    block = (window + 1) // 2
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, (size // BUCKET_BYTES).bit_length())

    def anchors(text: Passages, _) -> tuple:
        every = text.hashes(block) if len(text.words) >= window else np.zeros(0, np.uint64)
        at = np.arange(0, len(every), block)
        return every, at, at // block

    def around(text: Passages, blocks: np.ndarray) -> tuple:
        at = np.unique(blocks[:, None] * block - np.arange(window - block + 1))
        at = at[(at >= 0) & (at <= len(text.words) - window)]
        return text.digests(window, at), np.arange(len(at)), at

    found = stored(_repeated(texts, anchors, bits, np.uint32), "repeats")
    candidates = texts.join(found, "row").select("row", "text", "places")
    return stored(_repeated(candidates, around, bits, np.uint64), "repeats")


KEPT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])


def without_repeats(docs: DataFrame, text: str = "text", keep: list[str] | None = None, window: int = WINDOW, digests: bool = False) -> DataFrame:
    """Remove every word that lies in a repeated window.

    A window is repeated if its words also start at another place, in the same
    text or another; all copies go, and windows are judged on the input.  Returns
    the columns `keep` with n_words, n_removed and kept: the remaining words
    joined by single spaces, or with `digests` the SHA-256 of that.  Null texts
    have no words.
    """
    keep = keep or []
    rows = numbered(docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)], F.col(f"`{text}`").alias("text")), "row", "repeats")
    windows = repeated_windows(rows.select("row", "text"), window)
    fields = [f"k{i}" for i in range(len(keep))]
    source = rows.join(windows, "row", "left").select(*fields, F.coalesce("text", F.lit("")).alias("text"), "places")
    schema = T.StructType([*source.schema.fields[: len(keep)], *KEPT.fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(len(keep)), batch.column(len(keep) + 1)):
                words = text.as_py().encode("utf-8", "replace").split()
                total = len(words)
                if places.is_valid:
                    change = np.zeros(total + 1, np.int64)
                    at = np.array(places.as_py())
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    words = [w for w, n in zip(words, np.cumsum(change).tolist()) if not n]
                left = b" ".join(words)
                rows.append((total, total - len(words), hashlib.sha256(left).hexdigest() if digests else left.decode()))
            made = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *(pa.array(list(v), t) for v, t in zip(made, (pa.int64(), pa.int64(), pa.string())))], names=schema.names
            )

    return source.mapInArrow(cut, schema).toDF(*keep, *KEPT.names)
