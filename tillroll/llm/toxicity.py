"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts

# Labelled documents the model is fitted on, at most.
TRAINING_DOCS = 20_000
THRESHOLD = 0.7
# Lexicon entries kept, and what an entry needs: distinct left neighbours in
# toxic texts, and log-odds of toxic against clean documents.
LEXICON = 50_000
MIN_CONTEXTS = 6
MIN_LOG_ODDS = 3.0
# Lengths of word beginnings and endings that may enter the lexicon, so that
# inflected forms and compounds are known too.
PREFIXES = (4, 5, 6, 7)
ENDINGS = (4, 5, 6)
# What the chain sees of a word with evidence, see `_inputs`.
INPUTS = 6
# Words on each side that count as neighbours.
NEAR = 3
# Tokens per window of the training documents, and windows handled at once.
WINDOW = 64
BLOCK = 2048
CACHED_WORDS = 500_000

_words = re.compile(r"[^\W\d_]+").findall


def features(word: str) -> list[str]:
    """The word itself, its beginnings, which end in `*`, and its endings, which begin with it."""
    size = len(word)
    return [word, *[word[:n] + "*" for n in PREFIXES if size >= n], *["*" + word[-n:] for n in ENDINGS if size > n]]


def _inputs(at: list[int], evidence: list[tuple[float, float, float]]) -> list[tuple[float, ...]]:
    """What the chain sees of the words `at` with evidence.

    The weights of the whole word, its best beginning and its best ending; the
    strongest evidence within NEAR words before and after; and how early in the text
    the word stands, from 1 falling to 0.
    """
    strength = list(map(max, evidence))
    out = []
    for i, t in enumerate(at):
        j, before = i - 1, 0.0
        while j >= 0 and t - at[j] <= NEAR:
            before = max(before, strength[j])
            j -= 1
        j, after = i + 1, 0.0
        while j < len(at) and at[j] - t <= NEAR:
            after = max(after, strength[j])
            j += 1
        out.append((*evidence[i], before, after, 20 / (20 + t)))
    return out


@dataclass
class Model:
    """A fitted tagger: lexicon weights, chain potentials and the document score.

    State 1 is toxic.  A word without lexicon evidence has the potential `base`
    for state 1 against 1 for state 0; inputs x multiply it by exp(slopes x).
    `moves` holds the transition potentials.
    """

    lexicon: dict[str, float]
    base: float
    slopes: np.ndarray
    moves: np.ndarray
    bias: float
    weights: tuple[float, float]

    def evidence(self, word: str) -> tuple[float, float, float] | None:
        """Weights of the word, its best beginning and its best ending; None if it has none."""
        whole = start = end = 0.0
        for x in features(word):
            if weight := self.lexicon.get(x):
                if x[0] == "*":
                    end = max(end, weight)
                elif x[-1] == "*":
                    start = max(start, weight)
                else:
                    whole = weight
        return (whole, start, end) if whole or start or end else None

    def marginals(self, at: list[int], inputs: list[tuple[float, ...]], length: int) -> list[float]:
        """Chance of state 1 at the words `at`, by forward-backward over the whole text.

        All other words have the same potentials, so a stretch of them is a power
        of one matrix.
        """
        plain = self.moves * np.array([1.0, self.base])
        value, vector = np.linalg.eig(plain)
        back = np.linalg.inv(vector)
        top = value.max()

        def stretch(n: int) -> np.ndarray:
            return (vector * (value / top) ** n) @ back

        toxic = self.base * np.exp(np.clip(np.array(inputs) @ self.slopes, -30, 30))
        potentials = np.column_stack([np.ones(len(at)), toxic])
        forward, state, before = [], np.array([1.0, self.base]), 0
        for i, (t, own) in enumerate(zip(at, potentials)):
            if t:
                state = (state @ stretch(t - before - 1) if t - before > 1 else state) @ self.moves * own
            else:
                state = own
            state = state / state.sum()
            forward.append(state)
            before = t
        after, rest, out = length, np.ones(2), []
        for i in range(len(at) - 1, -1, -1):
            gap = after - at[i] - 1
            if after == length:
                rest = stretch(gap) @ rest if gap else rest
            else:
                rest = stretch(gap) @ (self.moves @ (potentials[i + 1] * rest)) if gap else self.moves @ (potentials[i + 1] * rest)
            rest = rest / rest.sum()
            both = forward[i] * rest
            out.append(float(both[1] / both.sum()))
            after = at[i]
        return out[::-1]

    def score(self, expected: float, length: int) -> float:
        """Document score from the expected number of toxic words."""
        z = self.bias + self.weights[0] * math.log1p(expected) + self.weights[1] * expected / max(length, 1)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


@dataclass
class Evidence:
    """The words with evidence in a set of windows, ordered by window."""

    window: np.ndarray
    place: np.ndarray
    inputs: np.ndarray

    def part(self, start: int, end: int) -> Evidence:
        """The words of the windows from `start` up to `end`, windows counted from `start`."""
        a, b = np.searchsorted(self.window, (start, end))
        return Evidence(self.window[a:b] - start, self.place[a:b], self.inputs[a:b])


def _moves(theta: np.ndarray) -> np.ndarray:
    return np.exp(np.array([[0.0, theta[-3]], [theta[-2], theta[-1]]]))


def _counts(toxic: np.ndarray, pairs: np.ndarray, found: Evidence, weight: np.ndarray) -> np.ndarray:
    """What each parameter of the chain multiplies, summed over windows.

    `toxic` has the chance of state 1 per window and place, `pairs` (moves 0-1, 1-0,
    1-1) those of each kind of transition per window.
    """
    own = (toxic[found.window, found.place] * weight[found.window]) @ found.inputs
    return np.concatenate([[weight @ toxic.sum(1)], own, weight @ pairs])


def _expected(theta: np.ndarray, found: Evidence, weight: np.ndarray, length: int = WINDOW) -> np.ndarray:
    """Expected counts under the chain with parameters `theta`, by forward-backward."""
    moves = _moves(theta)
    own = np.ones((len(weight), length, 2))
    own[:, :, 1] = math.exp(theta[0])
    own[found.window, found.place, 1] *= np.exp(np.clip(found.inputs @ theta[1:-3], -30, 30))
    forward, backward = np.empty_like(own), np.empty_like(own)
    forward[:, 0] = own[:, 0] / own[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        x = forward[:, t - 1] @ moves * own[:, t]
        forward[:, t] = x / x.sum(1, keepdims=True)
    backward[:, -1] = 1
    for t in range(length - 2, -1, -1):
        x = (own[:, t + 1] * backward[:, t + 1]) @ moves.T
        backward[:, t] = x / x.sum(1, keepdims=True)
    both = forward * backward
    toxic = both[:, :, 1] / both.sum(2)
    pairs = forward[:, :-1, :, None] * moves * (own * backward)[:, 1:, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return _counts(toxic, pairs.sum(1).reshape(-1, 4)[:, 1:], found, weight)


def _fit_chain(found: Evidence, tags: np.ndarray, weight: np.ndarray, steps: int = 100) -> tuple[float, np.ndarray, np.ndarray]:
    """Potentials that maximise the likelihood of the tags, with an L2 penalty.

    `tags` has a row per window, which counts `weight` times.  Gradients are observed less
    expected counts, the latter from forward-backward over a block of windows at once.
    """
    n = weight.sum()
    # Base, slopes, moves 0-1, 1-0 and 1-1.
    theta = np.array([-2.0, *[0.3] * INPUTS, 0.0, 0.0, 0.0])
    a, b = tags[:, :-1], tags[:, 1:]
    seen = _counts(tags, np.column_stack([((1 - a) * b).sum(1), (a * (1 - b)).sum(1), (a * b).sum(1)]), found, weight)
    mean, square = np.zeros(len(theta)), np.zeros(len(theta))
    for turn in range(1, steps + 1):
        expected = sum(_expected(theta, found.part(i, i + BLOCK), weight[i : i + BLOCK]) for i in range(0, len(weight), BLOCK))
        slope = (seen - expected) / n - 0.001 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return math.exp(theta[0]), theta[1:-3], _moves(theta)


def _fit_score(x: np.ndarray, y: np.ndarray) -> tuple[float, tuple[float, float]]:
    """Logistic regression with a small L2 penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        penalty = np.diag([1e-3, 0.1, 0.1])
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return float(w[0]), (float(w[1]), float(w[2]))


def _lexicon(train: DataFrame) -> dict[str, float]:
    """Log-odds of the features that mark toxic texts.

    A feature must follow several distinct words in toxic texts, so that the rare
    words of one text with many copies don't enter.
    """
    schema = "feature string, context long, toxic long, clean long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean, contexts = Counter(), Counter(), defaultdict(set)
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = _words(text.lower())
                (toxic if label else clean).update({f for w in set(words) for f in features(w)})
                if label:
                    for left, word in zip([""] + words, words):
                        for f in features(word):
                            if len(contexts[f]) < MIN_CONTEXTS:
                                contexts[f].add(left)
        rows = [(f, None, toxic[f], clean[f]) for f in toxic.keys() | clean.keys()]
        rows += [(f, crc32(x.encode("utf-8", "replace")), 0, 0) for f, xs in contexts.items() for x in xs]
        for i in range(0, len(rows), 50_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*rows[i : i + 50_000]), (pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                names=["feature", "context", "toxic", "clean"],
            )

    toxic, clean = (train.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()[i] or 0 for i in (0, 1))
    if not toxic or not clean:
        return {}
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    found = (
        train.select("text", "toxic").mapInArrow(count, schema)
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count_distinct("context").alias("contexts"))
        .where(F.col("contexts") >= MIN_CONTEXTS).withColumn("odds", odds).where(F.col("odds") >= MIN_LOG_ODDS)
        .orderBy(F.desc("odds"), "feature").limit(LEXICON)
    )
    return {r.feature: r.odds for r in found.select("feature", "odds").collect()}


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", training_docs: int = TRAINING_DOCS) -> Model:
    """Fit the tagger on documents labelled toxic or not.

    `labels` has doc_id and toxic; of repeated ids the larger label counts, null
    labels don't.  At most `training_docs` labelled documents, chosen by hash,
    are used.  Tokens are labelled by the lexicon learned from the documents:
    a word of a toxic document is toxic if it is in the lexicon.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs)
    )
    # The sample has at most `training_docs` rows of two numbers.
    train = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    lexicon = _lexicon(train)
    model = Model(lexicon, 0.1, np.ones(INPUTS), np.ones((2, 2)), -3.0, (0.0, 0.0))
    if not lexicon:
        return model
    result = T.StructType([T.StructField("length", T.LongType()), T.StructField("places", T.ArrayType(T.LongType())), T.StructField("inputs", T.ArrayType(T.ArrayType(T.DoubleType())))])

    def build():
        find = _finder(model)
        return lambda texts: list(map(find, texts))

    rows = map_texts(train, "text", ["toxic"], result, build).collect()
    # All windows without evidence are alike and count as one with their number.
    window, place, inputs, toxic, plain, last = [], [], [], [], 1, 0
    for r in rows:
        before, own = -1, last
        for t, x in zip(r.places, r.inputs):
            if t // WINDOW != before:
                before, last = t // WINDOW, last + 1
            window.append(last)
            place.append(t % WINDOW)
            inputs.append(x)
            toxic.append(float(r.toxic))
        plain += r.length // WINDOW + 1 - (last - own)
    found = Evidence(np.array(window, int), np.array(place, int), np.array(inputs).reshape(-1, INPUTS))
    tags, weight = np.zeros((last + 1, WINDOW)), np.ones(last + 1)
    tags[found.window, found.place] = toxic
    weight[0] = plain
    model.base, model.slopes, model.moves = _fit_chain(found, tags, weight)
    sums = [(sum(model.marginals(r.places, r.inputs, r.length)) if r.places else 0.0, max(r.length, 1)) for r in rows]
    x = np.array([(math.log1p(m), m / n) for m, n in sums])
    model.bias, model.weights = _fit_score(x, np.array([float(r.toxic) for r in rows]))
    return model


def _finder(model: Model):
    """A function from a text to its number of words and the places and inputs of those with evidence."""
    known: dict[str, tuple[float, float, float] | None] = {}

    def find(text: str) -> tuple[int, list[int], list[tuple[float, ...]]]:
        words = _words(text.lower())
        new = {w for w in set(words) if w not in known}
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = set(words)
        for w in new:
            known[w] = model.evidence(w)
        evidence = list(map(known.__getitem__, words))
        at = [i for i, e in enumerate(evidence) if e] if any(evidence) else []
        return len(words), at, _inputs(at, [evidence[i] for i in at])

    return find


def _places(text: str, words: set[int]) -> list[tuple[int, int]]:
    """Where the words of these numbers, counted in the lower-cased text, lie in `text`."""
    lower = text.lower()
    found = [m.span() for i, m in enumerate(re.finditer(r"[^\W\d_]+", lower)) if i in words]
    if len(lower) != len(text):  # some letters become two
        at = [i for i, c in enumerate(text) for _ in c.lower()]
        found = [(at[a], at[b - 1] + 1) for a, b in found]
    return found


def score(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns `keep`, score (0 to 1) and the offending spans of every text.

    The score rises with the expected number of toxic words.  Spans are
    (start, end) in characters of the text, end exclusive, of words that are toxic
    with a chance of at least one half.  Null and empty texts get
    the score of a text without evidence and no spans.
    """
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    result = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(span))])

    def build():
        find = _finder(model)

        def one(text: str) -> tuple:
            length, at, inputs = find(text)
            if not at:
                return model.score(0.0, length), []
            chances = model.marginals(at, inputs, length)
            toxic = {t for t, p in zip(at, chances) if p >= 0.5}
            places = _places(text, toxic) if toxic else []
            return model.score(sum(chances), length), [{"start": a, "end": b} for a, b in places]

        return lambda texts: list(map(one, texts))

    return map_texts(docs, text, keep or [], result, build)


def held_out(doc_id: Column) -> Column:
    """The third of the ids that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", threshold: float = THRESHOLD) -> DataFrame:
    """`docs` without the documents that score `threshold` or more, columns unchanged."""
    model = fit(docs, labels.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))), text, doc_id)
    # Plain numbers as names, so that no column of `docs` is taken for a score.
    numbers = [str(i) for i in range(len(docs.columns))]
    scored = score(docs.toDF(*numbers), model, numbers[docs.columns.index(text)], numbers)
    return scored.where(F.col("score") < threshold).select(*numbers).toDF(*docs.columns)
