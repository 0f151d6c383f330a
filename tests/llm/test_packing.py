"""Packing documents into sequences: cheapest cuts by brute force, and an exact round trip."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import byte_level, packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokens():
    with open(FILE) as f:
        return byte_level.byte_level_tokens(f.read())


def padding(size, length):
    return 0 if size & (size - 1) == 0 else length - size


def cost_of(cuts, costs, length):
    return sum(padding(b - a, length) + costs[b] for a, b in zip([0, *cuts], cuts))


@pytest.mark.parametrize("seed", range(8))
def test_cuts_are_the_cheapest(seed):
    rng, length = random.Random(seed), 64
    end = rng.randrange(1, 700)
    costs = {p: rng.randrange(0, 9) for p in range(1, end + 1) if rng.random() < 0.4 or p == end or p % 40 == 0}
    places = sorted(costs)
    best = {0: 0}
    for p in places:
        # Short sequences without padding are tried from STEP tokens on.
        fits = [q for q in best if p - q <= length and (p - q >= packing.STEP or padding(p - q, length))]
        short = [q for q in best if p - q < packing.STEP and not padding(p - q, length)]
        best[p] = costs[p] + min([best[q] + padding(p - q, length) for q in fits] + [best[q] + length - (p - q) for q in short])
    cuts = packing.best_cuts(np.array(places), np.array([costs[p] for p in places]), length)
    assert cuts[-1] == end and cuts == sorted(set(cuts)) and set(cuts) <= set(places)
    assert max(np.diff([0, *cuts])) <= length
    assert cost_of(cuts, costs, length) <= best[end]


def made_up_texts():
    rng = random.Random(11)
    sentence = lambda: " ".join(rng.choice(["One", "red", "fox", "naïve", "漢字", "x1"]) for _ in range(rng.randrange(1, 30))) + rng.choice([".", "!", "?\n"])
    texts = [" ".join(sentence() for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    return texts + [None, "", " ", texts[0], texts[0], "w" * 9000, " " * 150_000 + "x", "a<|endoftext|>b", "no end " * 3000]


def test_pieces_give_all_ids_back_and_fill_sequences(spark, tokens):
    texts = made_up_texts()
    # Columns of the input may have names that the operator uses inside.
    df = spark.createDataFrame([(i, t, "r", i % 3) for i, t in enumerate(texts)], "doc_id long, text string, _text string, row int").repartition(3, "row")
    pieces = packing.pack(df, tokens, keep=["doc_id", "_text"]).collect()
    library = Tokenizer.from_file(FILE)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0 and p._text == "r"
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda p: p.start)
        expected = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert b"".join(p.ids for p in parts) == expected
        assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        assert {p.doc_tokens for p in parts} == {len(expected) // 4}
    filled = wasted = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        sizes = [p.length for p in parts]
        assert [p.offset for p in parts] == [0, *np.cumsum(sizes)[:-1]] and sum(sizes) <= packing.LENGTH
        filled, wasted = filled + sum(sizes), wasted + padding(sum(sizes), packing.LENGTH)
    assert wasted < 0.01 * filled


def test_digests_empty_tables_and_clashing_names(spark, tokens):
    df = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    row = packing.pack(df, tokens, keep=["doc_id"], digests=True).first()
    ids = np.array(Tokenizer.from_file(FILE).encode("a b c").ids + [0], "<u4").tobytes()
    assert row.ids_crc32 == zlib.crc32(ids)
    assert packing.pack(df.limit(0), tokens, keep=["doc_id"]).count() == 0
    assert packing.pack(df, tokens).count() == 1
    assert "start_" in packing.pack(df.withColumn("start", F.lit(1)), tokens, keep=["start"]).first()
    with pytest.raises(ValueError):
        packing.pack(df, tokens, length=1000)
