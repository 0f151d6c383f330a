"""Personal data in texts: fixed patterns, and further spans by weak supervision."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone")
# Chance from which a candidate span counts as personal data.
THRESHOLD = 0.9

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# A run of digits is only tried from its start: a match from within it would imply one from there.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Looser shapes in which the same data is written; the vote decides on them.
_LOOSE_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64}\s?(?:@|\(at\)|\[at\])\s?[\w-]{1,63}(?:\s?(?:\.|\(dot\)|\[dot\])\s?[\w-]{1,63}){1,8}", re.I)
_LOOSE_NUMBER = re.compile(r"(?<![\w+(.-])(?:\+|00)?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w-])")

# Words near a span that speak for its kind, and words that speak against personal data.
CUES = {
    "email": {"mail", "email", "e-mail", "contact", "write", "correo", "courriel"},
    "ip": {"ip", "address", "host", "server", "login", "client"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "payment", "tarjeta", "carte", "karte"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "sms", "telefon", "telefono", "telephone"},
}
AGAINST = {"version", "isbn", "issn", "order", "invoice", "id", "no", "page", "chapter", "release", "build", "sku"}
# Known beginnings and endings: top-level domains, card issuers, telephone country codes.
DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "it", "nl", "ch", "at"}
ISSUERS = ("4", "34", "37", "51", "52", "53", "54", "55", "6011", "65")
COUNTRIES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "52", "55", "61", "81", "86", "91")


def subscriber_digits(span: str) -> tuple[str, bool]:
    """The digits of a number without the international prefix + or 00, and whether it had one."""
    digits = _NOT_DIGITS.sub("", span)
    if span.startswith("+"):
        return digits, True
    return digits.removeprefix("00"), digits.startswith("00")


def luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each span that the fixed patterns accept, by start."""
    out, done = [], 0
    at = text.find("@")
    while at >= 0:
        # The part before "@" starts where its characters begin, or where the last match ended.
        low = at
        while low > done and _LOCAL.match(text[low - 1]):
            low -= 1
        m = _EMAIL.match(text, low) if low < at else None
        if m:
            out.append((m.start(), m.end(), "email"))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-9:]) <= 255 for x in m[0].split(".")):
            out.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37 and 14 <= len(d := _NOT_DIGITS.sub("", m[0])) <= 19 and luhn(d):
            out.append((m.start(), m.end(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                out.append((m.start(), m.end(), "phone"))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, fixed: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str, bool]]:
    """Fixed spans, and loosely written ones that touch none of them; the flag tells which."""
    for start, end, kind in fixed:
        yield start, end, kind, True
    free = lambda m: all(m.end() <= s or e <= m.start() for s, e, _ in fixed)
    if "@" in text or re.search(r"[(\[]at[)\]]", text, re.I):
        for m in _LOOSE_EMAIL.finditer(text):
            if free(m):
                yield m.start(), m.end(), "email", False
    for m in _LOOSE_NUMBER.finditer(text):
        digits, international = subscriber_digits(m[0])
        phone = len(digits) <= (15 if international else 12)
        # A long number with a wrong check digit is no card.
        if free(m) and (phone or luhn(_NOT_DIGITS.sub("", m[0]))):
            yield m.start(), m.end(), "phone" if phone else "card", False


def votes(text: str, start: int, end: int, kind: str) -> tuple[int, ...]:
    """What each labeler says of a span: 1 personal, -1 not, 0 nothing.

    The labelers judge the form, the check sum or size, known beginnings and
    endings, and the words around the span.
    """
    span = text[start:end]
    digits = _NOT_DIGITS.sub("", span)
    near = set(re.findall(r"[a-z-]+", text[max(0, start - 40) : end + 20].lower()))
    context = 1 if near & CUES[kind] else -1 if near & AGAINST else 0
    if kind == "email":
        form = 1 if "@" in span and " " not in span else 0
        size = 1 if re.search(r"[A-Za-z]", span.split("@")[0]) else -1
        known = 1 if re.findall(r"\w+", span.lower())[-1] in DOMAINS else -1
    elif kind == "ip":
        form, size, known = 1, 1 if not span.startswith("0") else -1, -1 if span.startswith(("0.", "1.0.", "2.0.")) else 0
    elif kind == "card":
        form = 1 if re.fullmatch(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{2,7}", span) else -1
        size, known = 1 if luhn(digits) else -1, 1 if digits.startswith(ISSUERS) else -1
    else:
        form = 1 if re.match(r"\+|00|\(", span) else 0 if re.search(r"[ .-]", span) else -1
        size, known = 1 if 9 <= len(subscriber_digits(span)[0]) <= 15 else -1, 1 if span[0] in "+0" and digits.lstrip("0").startswith(COUNTRIES) else 0
    return form, size, known, context


# Values of each span feature: number of digits, separators, and the word before, by hash.
FEATURES = (21, 7, 33)


def features(text: str, start: int, end: int) -> tuple[int, ...]:
    """What the classifier sees of a span and its context besides the votes."""
    span = text[start:end]
    signs = set(re.findall(r"[ ().-]", span))
    before = re.findall(r"[^\W\d_]+", text[max(0, start - 24) : start].lower())
    return (
        min(len(_NOT_DIGITS.sub("", span)), 20),
        6 if len(signs) > 1 else 1 + " -.()".index(*signs) if signs else 0,
        crc32(before[-1].encode("utf-8", "replace")) % 32 if before else 32,
    )


def _design(x: np.ndarray) -> np.ndarray:
    """Votes as they are, and a column for each value of each feature."""
    shown = [x[:, 4 + i : 5 + i] == np.arange(size) for i, size in enumerate(FEATURES)]
    return np.hstack([np.ones((len(x), 1)), x[:, :4], *shown]).astype(float)


def fit(docs: DataFrame, text: str = "text") -> dict[str, np.ndarray]:
    """Weights of a span classifier for each kind that occurs.

    Votes and features are counted over all documents; however many there are, the
    combinations are bounded.  For each kind, expectation-maximisation estimates
    from the votes alone how reliable each labeler is and how likely each
    combination is personal.  A logistic classifier of votes, span and context
    then learns from these estimates.
    """
    names = ["kind", *"abcdefg"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                t = value.as_py() or ""
                seen.update((kind, *votes(t, a, b, kind), *features(t, a, b)) for a, b, kind, _ in candidates(t, fixed_spans(t)))
        if seen:
            columns = [*zip(*seen), list(seen.values())]
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in columns], names=[*names, "n"])

    counted = docs.select(F.col(f"`{text}`")).mapInArrow(count, "kind string, " + ", ".join(f"{c} long" for c in names[1:]) + ", n long")
    rows = counted.groupBy(*names).agg(F.sum("n").alias("n")).orderBy(*names).collect()
    weights = {}
    for kind in KINDS:
        own = np.array([r[1:] for r in rows if r.kind == kind], float)
        if len(own):
            patterns, of = np.unique(own[:, :4], axis=0, return_inverse=True)
            soft = _estimate(patterns, np.bincount(of.ravel(), own[:, -1]))[of.ravel()]
            weights[kind] = _classify(_design(own[:, :-1]), soft, own[:, -1])
    return weights


def _estimate(x: np.ndarray, n: np.ndarray, turns: int = 50) -> np.ndarray:
    """Chance of the positive class for each vote pattern, from agreement alone."""
    chance = 1 / (1 + np.exp(-1.5 * x.sum(1)))  # starts from the majority
    one_hot = np.stack([x == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(turns):
        logs = []
        for weight in (n * (1 - chance), n * chance):
            says = (weight[:, None, None] * one_hot).sum(0) + 1.0
            says /= says.sum(1, keepdims=True)
            logs.append(np.log((weight.sum() + 1) / (n.sum() + 2)) + (one_hot * np.log(says)).sum((1, 2)))
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return chance


def _classify(x: np.ndarray, soft: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    w, penalty = np.zeros(x.shape[1]), 0.5 * np.eye(x.shape[1])
    share = n / n.sum() * min(n.sum(), 1000)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (share * (soft - p)) - penalty @ w)
    return w


_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("fixed", T.BooleanType())])


def find(docs: DataFrame, weights: dict[str, np.ndarray], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns `keep` and spans: (start, end, kind, fixed) by start, then kind.

    Offsets count characters, end exclusive.  Spans of the fixed patterns always
    stay; others join them if the classifier gives them at least THRESHOLD.  Null
    and empty texts have none.
    """

    def build():
        @lru_cache(100_000)
        def chance(kind: str, seen: tuple[int, ...]) -> float:
            if kind not in weights:
                return 0.0
            return float(1 / (1 + np.exp(-np.clip(_design(np.array([seen])) @ weights[kind], -30, 30)))[0])

        def one(t: str) -> tuple:
            found = [
                (a, b, kind, fixed) for a, b, kind, fixed in candidates(t, fixed_spans(t))
                if fixed or chance(kind, votes(t, a, b, kind) + features(t, a, b)) >= THRESHOLD
            ]
            found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
            return ([dict(zip(("start", "end", "kind", "fixed"), s)) for s in found],)

        return lambda texts: list(map(one, texts))

    return map_texts(docs, text, keep or [], T.StructType([T.StructField("spans", T.ArrayType(_SPAN))]), build)
