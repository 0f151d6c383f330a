"""Corpus operators against brute force, on small made-up rows with odd cases."""

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import bpe, embeddings, exact_dedup, mixing, pii, repeats, simhash, token_counts, toxicity, warc
from tillroll.operators import components

# Columns that the operators also use as names of their own.
SCHEMA = "doc_id long, text string, source string, row long, digest string, _row string, fingerprint string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, 7, "d", "r", "f") for i, t, s in rows], SCHEMA)


def made_up_texts():
    """Copies, near copies, blanks, nulls, a repeated row and one long text."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7)))
    texts = [" ".join(word() for _ in range(rng.randrange(1, 90))) for _ in range(40)]
    shared = " ".join(word() for _ in range(50))
    texts += [texts[0], texts[0].upper(), texts[1] + " end", f"x {shared} y", f"{shared}\n{shared}", "", None, " \t ", " ".join(texts) * 5, "É", "é"]
    rows = [(i, t, rng.choice(["a", "b", "é", None])) for i, t in enumerate(texts)]
    return rows + [rows[2], (None, texts[3], "a"), (None, None, None)]


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


def lower(text):
    return (text or "").encode().lower()


def test_exact_duplicates(spark, docs):
    groups = defaultdict(list)
    for i, t, _ in ROWS:
        groups[lower(t)].append(i)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    kept = Counter(bytes(r.digest) for r in found if r.kept)
    assert kept == {hashlib.sha256(t).digest(): 1 for t in groups}
    for r in found:
        ids = next(v for t, v in groups.items() if hashlib.sha256(t).digest() == bytes(r.digest))
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def test_digest_index_outlives_its_session_object(spark, docs, tmp_path):
    first = exact_dedup.DigestIndex(spark, f"{tmp_path}/index", 4)
    exact_dedup.exact_duplicates(docs.where("doc_id < 20"), first).count()
    again = exact_dedup.DigestIndex(spark, f"{tmp_path}/index", 4)
    found = exact_dedup.exact_duplicates(docs, again)
    assert found.where("kept AND doc_id < 20").count() == 0
    assert again.entries().count() == len({lower(t) for _, t, _ in ROWS})


def brute_fingerprint(text):
    words = lower(text).split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, docs):
    prints = [brute_fingerprint(t) for _, t, _ in ROWS]
    group = list(range(len(ROWS)))
    for i in range(len(ROWS)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((ROWS[i][0] for i in range(len(ROWS)) if group[i] == g and ROWS[i][0] is not None), default=None) for g in group}
    expected = Counter((i, p, least[g]) for (i, _, _), p, g in zip(ROWS, prints, group))
    found = simhash.near_duplicates(docs)
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found.collect()) == expected
    assert simhash.drop_near_duplicates(docs).count() == len(set(group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 3, 4])
def test_near_links_find_every_pair(spark, bits):
    rng = random.Random(bits)
    prints = {0, 2**64 - 1} | {rng.getrandbits(64) for _ in range(20)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), n)) for p in list(prints) for n in range(1, 6)}
    signed = lambda p: p - 2**64 if p >> 63 else p
    found = {frozenset((a % 2**64, b % 2**64)) for a, b in simhash.near_links(spark.createDataFrame([(signed(p),) for p in prints], "x long"), bits).collect()}
    assert found == {frozenset((a, b)) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= bits}


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(0, 60), s) for i, s in enumerate(rng.choices(["a", "b", "c", None], [80, 15, 4, 1], k=900))]
    docs = documents(spark, rows + rows[:3] + [(None, None, "a")])
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows) + 4
    whole = sum(r.size for r in found)
    assert sum({r.source_size: r.target for r in found}.values()) == pytest.approx(whole)
    taken = Counter()
    for r in found:
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size and r.target <= 3 * r.source_size + 1e-6
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 60 for (_, target), n in taken.items())
    key = lambda rs: sorted(str((r.doc_id, r.size, r.copies)) for r in rs)
    assert key(found) == key(mixing.mix(docs).collect())
    assert mixing.mixed(docs).count() == sum(r.copies for r in found)
    assert mixing.mix(docs.limit(0)).count() == 0


SPLITS = "spark.sql.files.minPartitionNum"


@pytest.fixture
def split_anew(spark):
    """A function after which scans are split differently, as when executors join or are lost."""
    spark.conf.set(SPLITS, "64")
    yield lambda: spark.conf.set(SPLITS, "1")
    spark.conf.unset(SPLITS)


@pytest.mark.parametrize("job", [
    exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates, mixing.mixed, lambda docs: repeats.without_repeats(docs, keep=["doc_id"])])
def test_results_hold_when_scans_are_split_anew(spark, docs, tmp_path, split_anew, job):
    docs.repartition(8, "text").write.parquet(f"{tmp_path}/docs")
    found = job(spark.read.parquet(f"{tmp_path}/docs"))
    rows = lambda: Counter(map(str, found.select("*").collect()))
    before = rows()
    split_anew()
    assert rows() == before


def test_archives_hold_when_scans_are_split_anew(spark, tmp_path, split_anew, monkeypatch):
    # Made-up pages: every third has the same payload.
    rows = [(i, f"http://a.org/{i}", "<p>same</p>" * 200 if i % 3 == 0 else f"<p>{i}</p>" * 200) for i in range(60)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(8, "page_id").write.parquet(f"{tmp_path}/pages")
    keep = warc.stored
    monkeypatch.setattr(warc, "stored", lambda df, job: (keep(df, job), split_anew())[0])
    found = warc.archive_pages(spark.read.parquet(f"{tmp_path}/pages"), f"{tmp_path}/w").collect()
    assert {r.page_id: r.refers_to for r in found if r.record_type == "revisit"} == {i: 57 for i in range(0, 57, 3)}


def test_repeated_passages(spark, docs):
    words = [(t or "").encode().split() for _, t, _ in ROWS]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = Counter()
    for (i, _, _), w in zip(ROWS, words):
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        expected[i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    found = repeats.without_repeats(docs, keep=["doc_id"])
    assert Counter(map(tuple, found.collect())) == expected
    assert repeats.without_repeats(docs.limit(0), keep=["doc_id"]).count() == 0


def test_long_words_built_alike_are_not_repeats(spark):
    # Made-up words of two letters in an order whose sums of powers of two agree.
    order = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    rest = " ".join(f"w{i}" for i in range(34))
    docs = documents(spark, [(1, f"{order} {rest}", "a"), (2, f"{order.translate({97: 98, 98: 97})} {rest}", "a")])
    assert [r.n_removed for r in repeats.without_repeats(docs, keep=["doc_id"]).collect()] == [0, 0]


def test_byte_pairs_equal_the_library(spark, docs):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    extra = documents(spark, [(1000, "$" * 5000 + "<|endoftext|> 中文　\u0085x", "a")])
    for r in bpe.round_trip(docs.union(extra), ranks, keep=["text"]).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "") and r.decoded == (r.text or "").encode()


def test_token_counts_equal_the_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    extra = documents(spark, [(1000, "ΑΣ İ֑ don't <|endoftext|> 'S", "a"), (1001, "ΟΔΟΣ é 12½", "a")])
    for r in token_counts.count_tokens(docs.union(extra), token_counts.read_tokenizer(spark, "file://" + path), keep=["text"]).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids) and r.n_bytes == len((r.text or "").encode())


def test_embeddings_of_two_lengths(spark):
    rng = np.random.default_rng(3)

    def made_up(n, d):
        base = rng.standard_normal((n, d))
        near = base[: n // 3] + 0.1 * rng.standard_normal((n // 3, d))
        return np.concatenate((base, near, base[:5], 2 * base[5:8])).astype("float32").astype(float)

    sets = [made_up(150, 16), made_up(40, 12), made_up(3, 1)]
    rows, start = [], 0
    for x in sets:
        rows += [(start + i, v.tolist()) for i, v in enumerate(x)]
        start += len(x)
    rows += [(10_000 - i, [0.5] * 3) for i in range(20)]  # one more length, all equal
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(20_000 + i, v) for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in embeddings.near_duplicates(df).collect()}
    assert len(found) == len(rows)
    start = hits = true = 0
    for x in sets:
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        linked = unit @ unit.T >= 0.95
        links = np.array([found[start + i].n_links for i in range(len(x))])
        assert (links <= linked.sum(1) - 1).all()
        hits, true = hits + links.sum(), true + linked.sum() - len(x)
        reach = np.linalg.matrix_power(linked.astype(float), len(x)) > 0
        if links.sum() == linked.sum() - len(x):
            assert [found[start + i].component_id for i in range(len(x))] == (start + reach.argmax(1)).tolist()
        start += len(x)
    assert hits >= 0.95 * true
    assert all(found[10_000 - i].n_links == 19 and found[10_000 - i].component_id == 9_981 for i in range(20))
    assert all(found[20_000 + i].n_links == 0 and found[20_000 + i].kept for i in range(len(bad)))
    assert embeddings.near_duplicates(df.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é</p>" * 200
    rows = [(1, "http://www.b.org/x?q=1", page), (2, "https://a.b.org/", page), (3, "http://b.org/X", "short"), (4, None, "short"),
            (5, "http://c.org/ a\r\nWARC/1.1", None), (6, "http://[bad", "WARC/1.1\r\n\r\n" * 3), (None, "http://c.org/", page)]
    found = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/w").collect()
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    by = {r.page_id: r for r in found}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (by[i].payload_bytes, by[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: r.refers_to for i, r in by.items() if r.record_type == "revisit"} == {1: 2}
    # Each record can be unpacked alone from its place in the file, and any gzip reader takes the whole file.
    for r in found:
        packed = (tmp_path / "w" / r.archive).read_bytes()
        (fields, block), = warc.records(zlib.decompressobj(31).decompress(packed[r.offset :]))
        assert fields["WARC-Record-ID"] == f"<urn:page:{'' if r.page_id is None else r.page_id}>"
        assert r.record_type == "revisit" or block.endswith((dict((i, h) for i, _, h in rows)[r.page_id] or "").encode())
        assert len(list(warc.records(gzip.decompress(packed)))) == sum(x.archive == r.archive for x in found)
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(none, f"{tmp_path}/none").count() == 0


def test_members_of_any_size_are_read_back(spark, tmp_path):
    rng = random.Random(3)
    noise = rng.randbytes(40_000).hex()
    pages = ["", noise, "a" * (17 << 20), "é" * 9, noise * 2]
    found = warc.archive_pages(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("url", F.lit("http://a.org/")), f"{tmp_path}/w")
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in found.collect()} == {
        i: (len(p.encode()), hashlib.sha1(p.encode()).hexdigest()) for i, p in enumerate(pages)}
    with pytest.raises(ValueError, match="cut off"):
        list(warc.members(gzip.compress(b"abc")[:-3]))


@pytest.mark.parametrize("k", [0, 1, 2, 3, 7, 8])
def test_loser_tree_merges_runs(k):
    rng = random.Random(k)
    runs = [sorted(rng.randrange(30) for _ in range(rng.randrange(12))) for _ in range(k)]
    assert list(warc.merge_runs(runs, lambda x: x)) == sorted(x for r in runs for x in r)


def test_histories_merge_captures_of_all_archives(spark):
    rng = random.Random(6)
    rows = [
        (f"k{rng.randrange(4)}", f"2024-01-0{rng.randrange(1, 4)}", rng.choice([None, 1, 2]), f"a{i % 5}", i, "response", None, "d", 1) for i in range(400)
    ]
    index = spark.createDataFrame(rows, warc._INDEX).repartition(6)
    found = [tuple(r) for r in warc.capture_histories(index, 3).collect()]
    assert found == sorted(rows, key=warc._capture)
    assert warc.capture_histories(index.limit(0)).count() == 0


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "a@b.com_c@d.org call +49 (030) 1234567 or 10.0.0.255, 10.0.0.256; 4111 1111 1111 1111 and 4111111111111112"
    assert [(text[a:b], kind) for a, b, kind in pii.fixed_spans(text)] == [
        ("a@b.com", "email"), ("_c@d.org", "email"), ("+49 (030) 1234567", "phone"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"),
    ]
    docs = documents(spark, [(1, text, "a"), (2, None, "a"), (3, "", "a"), (4, "tel: (030) 1234-5678 9, version 1234567", "a")])
    found = {r.doc_id: r.spans for r in pii.find(docs, pii.fit(docs), keep=["doc_id"]).collect()}
    assert [s.fixed for s in found[1]].count(True) == 5 and found[2] == found[3] == []
    assert pii.find(docs.limit(0), pii.fit(docs.limit(0)), keep=["doc_id"]).count() == 0


def test_international_numbers_are_offered_as_phones(spark):
    # Made-up phone numbers, the last with 15 digits after the prefix.
    numbers = ["0033 6 12 34 56 78", "0044 20 7946 0958", "001 212 555 0100", "+(49) 1512 3456 789", "00 49 15123 45678 901"]
    docs = documents(spark, [(i, f"please call {n} today", "a") for i, n in enumerate(numbers)])
    for n in numbers:
        text = f"please call {n} today"
        assert [(text[a:b], kind) for a, b, kind, _ in pii.candidates(text, pii.fixed_spans(text))] == [(n, "phone")]
    found = pii.find(docs, pii.fit(docs), keep=["doc_id"]).collect()
    assert all([s.kind for s in r.spans] == ["phone"] for r in found) and len(found) == len(numbers)
    # Without a prefix a long number is a card or nothing.
    assert [k for *_, k, _ in pii.candidates("4222222222222 4222222222223", [])] == ["card"]


def plain_spans(text):
    """The fixed patterns, each searched for as it is written."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), m.end(), kind) for kind, pattern, fits in kinds for m in re.finditer(pattern, text) if fits(m)]
    return sorted(found, key=lambda s: (s[0], pii.KINDS.index(s[2])))


def test_fixed_patterns_equal_a_plain_search():
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choice("0123456789012345 .-+@()ab\n") for _ in range(rng.randrange(60)))
        assert pii.fixed_spans(text) == plain_spans(text), text


def test_loosely_written_numbers_are_found(spark):
    rng = random.Random(9)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    # Made-up telephone numbers, and numbers of the same length that are none.
    phones = [f"please call 0049 {digits(3)} {digits(7)} today" for _ in range(150)] + [f"my tel 00{rng.choice(['33', '44'])} {digits(9)}." for _ in range(150)]
    others = [f"see order {digits(10)} again" for _ in range(150)] + [f"release build {digits(4)}.{digits(4)}.{digits(2)} came" for _ in range(150)]
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(phones + others)])
    found = {r.doc_id for r in pii.find(docs, pii.fit(docs), keep=["doc_id"]).collect() if any(s.kind == "phone" for s in r.spans)}
    right = sum(i < len(phones) for i in found)
    assert right >= 0.95 * len(phones) and right >= 0.95 * len(found)


def weigh_all_taggings(base, slopes, moves, at, inputs, length):
    """Every tagging of a text with its chance under the chain."""
    own = np.full(length, base)
    own[at] *= np.exp(inputs @ slopes)
    taggings = np.array(list(product((0, 1), repeat=length)))
    weight = np.where(taggings == 1, own, 1.0).prod(1) * moves[taggings[:, :-1], taggings[:, 1:]].prod(1)
    return taggings, weight / weight.sum()


@pytest.mark.parametrize("at", [[0], [7], [3], [0, 1, 7], [2, 5, 6], list(range(8))])
def test_chances_of_toxic_words_against_all_taggings(at):
    rng = np.random.default_rng(len(at) + at[0])
    theta, inputs = rng.normal(0, 1, toxicity.INPUTS + 4), rng.normal(0, 1, (len(at), toxicity.INPUTS))
    base, slopes, moves = np.exp(theta[0]), theta[1:-3], toxicity._moves(theta)
    taggings, chance = weigh_all_taggings(base, slopes, moves, at, inputs, 8)
    model = toxicity.Model({}, base, slopes, moves, 0.0, (0.0, 0.0))
    assert np.allclose(model.marginals(at, [tuple(x) for x in inputs], 8), (chance @ taggings)[at])
    # The same chances steer the fit: a window with the words, one that counts three times without.
    none, plain = weigh_all_taggings(base, slopes, moves, [], inputs[:0], 8)
    found = toxicity.Evidence(np.zeros(len(at), int), np.array(at), inputs)
    kinds = lambda t, p: np.array([p @ ((t[:, :-1] == a) & (t[:, 1:] == b)).sum(1) for a, b in ((0, 1), (1, 0), (1, 1))])
    expected = [[chance @ taggings.sum(1) + 3 * plain @ none.sum(1)], (chance @ taggings)[at] @ inputs, kinds(taggings, chance) + 3 * kinds(none, plain)]
    assert np.allclose(toxicity._expected(theta, found, np.array([1.0, 3.0]), 8), np.concatenate(expected))


def test_inputs_of_a_word():
    lexicon = {"zorgul": 5.0, "zorg*": 4.0, "*rgul": 3.0, "*orgul": 3.5}
    model = toxicity.Model(lexicon, 0.1, np.ones(toxicity.INPUTS), np.ones((2, 2)), 0.0, (0.0, 0.0))
    assert toxicity._finder(model)("a Zorgul b zorgen c d e f g megazorgul") == (10, [1, 3, 9], [
        (5.0, 4.0, 3.5, 0.0, 4.0, 20 / 21), (0.0, 4.0, 0.0, 5.0, 0.0, 20 / 23), (0.0, 0.0, 3.5, 0.0, 0.0, 20 / 29),
    ])
    assert toxicity._finder(model)("") == (0, [], [])


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    # Made-up words; a toxic text holds forms of one made-up insult.
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 6)))
    rows, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        words = [word() for _ in range(40)]
        if toxic:
            for k in rng.sample(range(40), 5):
                words[k] = "zorgul" + rng.choice(["", "en", "ir", "os", "ta", "um"])
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    docs = documents(spark, rows + [(None, None, "a"), (5000, "", "a")])
    table = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int")
    left = {r.doc_id for r in toxicity.drop_toxic(docs, table).collect()}
    wrong = [i for i, toxic in labels if (i in left) == bool(toxic)]
    assert len(wrong) <= 9 and {None, 5000} <= left
    assert toxicity.drop_toxic(docs, table.limit(0)).count() == len(rows) + 2


def test_toxicity_learns_from_all_windows(spark, monkeypatch):
    # Made-up words and one made-up insult, 300 times in one long text.
    rows = [(i, f"w{'abcdefghij'[i % 10] * 3} zorgul", "a") for i in range(3200)] + [(3200, "wa zorgul " * 300, "a")]
    rows += [(i, "wa wb wc", "a") for i in range(3201, 3700)]
    labels = spark.createDataFrame([(i, int(i <= 3200)) for i, *_ in rows], "doc_id long, toxic int")
    seen, fit_chain = [], toxicity._fit_chain
    monkeypatch.setattr(toxicity, "_fit_chain", lambda evidence, tags, weight: (seen.append((tags, weight)), fit_chain(evidence, tags, weight))[1])
    toxicity.fit(documents(spark, rows), labels)
    (tags, weight), = seen
    zorgul = (tags > 0).sum()
    assert zorgul >= 3200 + 300 and weight.sum() == 1 + 3699 + 600 // toxicity.WINDOW + 1


def test_offsets_count_characters_of_the_original_text():
    text = "İstanbul zorgul İİ zorgul"
    words = toxicity._words(text.lower())
    assert [text[a:b] for a, b in toxicity._places(text, {i for i, w in enumerate(words) if w == "zorgul"})] == ["zorgul", "zorgul"]


def test_pipeline_keeps_columns_of_any_name(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    extra = ["score", "spans", "_text", "ids", "n_tokens", "decoded", "row", "taken", "fingerprint"]
    docs.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in extra]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, *extra, "n_tokens_", "ids_", "decoded_"]
    assert out.where(" OR ".join(f"{c} <> concat('{c}', doc_id)" for c in extra)).count() == 0 < out.count()


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "n_tokens", "ids", "decoded"]
    assert out.where(F.col("decoded").cast("string") != F.col("text")).count() == 0
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
