"""Near-duplicate texts by SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.components import connected_components
from tillroll.llm.storage import fresh_name, numbered, row_numbers, stored, without_rows
from tillroll.llm.texts import map_texts

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Shingles whose bits are counted at once; bounds the memory of a long text.
_BLOCK = 1 << 16
# The lower bit of each two-bit segment of a fingerprint.
_LOW = 0x5555555555555555


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit i is set if more than half the shingle hashes set it.

    Shingles are `words` consecutive words of the text with A-Z lower-cased,
    joined by spaces; a shorter text is one shingle, one without words gives 0.
    """
    # For bytes, lower() and split() know ASCII letters and white space only.
    parts = text.encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(x) + 1 for x in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(parts) - words, 0)
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s:e], SEED) for s, e in zip(starts[: last + 1].tolist(), ends[min(words, len(parts)) - 1 :].tolist())], "<u8"
    )
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[i : i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", keep: list[str] | None = None, words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns `keep` and the fingerprint of each text as a signed 64-bit integer."""

    def build():
        return lambda texts: [(h - (1 << 64) if (h := fingerprint(t, words)) >> 63 else h,) for t in texts]

    return map_texts(docs, text, keep or [], T.StructType([T.StructField("fingerprint", T.LongType())]), build)


def _counts(x: Column) -> Column:
    """The number of set bits in each two-bit segment, as 00, 01 or 11.

    In this notation the Manhattan distance between the counts of two
    fingerprints is the number of differing bits.  It never exceeds the
    distance between the fingerprints themselves.
    """
    shifted = F.shiftrightunsigned(x, 1)
    some, both = x.bitwiseOR(shifted).bitwiseAND(F.lit(_LOW)), x.bitwiseAND(shifted).bitwiseAND(F.lit(_LOW))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _cell_and_next(cell: Column, segments: int) -> Column:
    """A grid cell and the cells in which one of its segments counts one bit more."""
    more = [
        cell.bitwiseOR(F.shiftleft(F.when(cell.bitwiseAND(F.lit(1 << 2 * i)) == 0, F.lit(1)).otherwise(F.lit(2)).cast("long"), 2 * i))
        for i in range(segments)
    ]
    return F.array_distinct(F.array(cell, *more))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs a, b of distinct fingerprints with at most `max_bits` differing bits.

    A range join on a grid.  A fingerprint lies at the bit counts of its
    segments; within the distance sought, the Manhattan distance between two
    such points is at most `max_bits`.  The segments form max_bits // 2 + 1
    bands, so in one band the points are at most one step apart: each point
    probes its own cell of the band and those one step up.  Candidates then pass
    the Manhattan bound, and after it the exact distance.  Pairs can repeat.
    """
    bands = max_bits // 2 + 1
    cuts = [round(32 * k / bands) for k in range(bands + 1)]
    points = prints.select(F.col(prints.columns[0]).alias("x")).distinct().withColumn("at", _counts(F.col("x")))

    def place(band: int, own: Column):
        return lambda cell: F.struct(F.lit(band).alias("band"), cell.alias("cell"), (cell == own).alias("own"))

    def cells(expand: bool) -> Column:
        each = []
        for band, (low, high) in enumerate(zip(cuts, cuts[1:])):
            width = 2 * (high - low)
            own = F.shiftrightunsigned("at", 2 * low).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
            each.append(F.transform(_cell_and_next(own, high - low) if expand else F.array(own), place(band, own)))
        return F.inline(F.concat(*each))

    index = points.select("x", "at", cells(False)).select(F.col("x").alias("b"), F.col("at").alias("b_at"), "band", "cell")
    probes = points.select("x", "at", cells(True)).withColumnsRenamed({"x": "a", "at": "a_at"})
    return (
        probes.join(index, ["band", "cell"])
        .where(~F.col("own") | (F.col("a") < F.col("b")))
        .where(F.bit_count(F.col("a_at").bitwiseXOR(F.col("b_at"))) <= max_bits)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, row: str | None = None
) -> DataFrame:
    """For every row of `docs`, the group of near-duplicates it belongs to.

    Fingerprints at most `max_bits` apart are linked, and groups are the
    connected components.  Equal fingerprints collapse before the search, so
    copies cost nothing.  Null, empty and blank texts share fingerprint 0 and
    link like any others.

    Returns row (its number, that in the column `row` if given), doc_id,
    fingerprint (signed), component_id (smallest doc_id of the group; null if all
    are null) and component_row (the row that carries it, one of them where rows
    repeat a doc_id).
    """
    source = docs.select(row_numbers(row).alias("row"), F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    rows = stored(fingerprints(source, "text", ["row", "doc_id"], words), "fingerprints")
    prints = stored(
        rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.min_by("row", F.coalesce("doc_id", F.lit(2**63 - 1))).alias("row")
        ),
        "fingerprints",
    )
    groups = connected_components(near_links(prints.select("fingerprint"), max_bits))
    labelled = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min_by("row", F.coalesce("doc_id", F.lit(2**63 - 1))).alias("component_row")
    )
    members = stored(labelled.select("fingerprint", "component").join(least, "component").drop("component"), "fingerprints")
    return rows.join(members, "fingerprint").select("row", "doc_id", "fingerprint", "component_id", "component_row")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`docs` with one row of each group of near-duplicates, columns unchanged."""
    row = fresh_name(docs, "_row")
    rows = numbered(docs, row, "fingerprints")
    return without_rows(rows, row, near_duplicates(rows, text, doc_id, row=row).where("row <> component_row"))
