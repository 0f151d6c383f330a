"""Token counts of whole texts without encoding most of their words."""

from __future__ import annotations

import json
import os
import unicodedata

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts

CACHED_WORDS = 500_000


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The JSON text of a tokenizer file."""
    return spark.read.text(path, wholetext=True).first().value


def split_pattern(config: dict) -> str:
    """The pattern whose matches are the words the tokenizer encodes separately.

    Raises ValueError for a tokenizer that prepares texts in another way than
    composing, lower-casing and splitting by one pattern.
    """
    steps = [x["type"] for x in (config.get("normalizer") or {}).get("normalizers", [])]
    splits = [x for x in (config.get("pre_tokenizer") or {}).get("pretokenizers", []) if x["type"] == "Split"]
    if steps != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or not splits[0]["invert"]:
        raise ValueError("the tokenizer must compose, lower-case and split texts by one pattern")
    return splits[0]["pattern"]["Regex"]


def word_tokenizer(tokenizer_json: str):
    """The tokenizer for single words of a text that is normalised already."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(json.dumps(json.loads(tokenizer_json) | {"normalizer": None}))


def words_of_one_token(tokenizer_json: str) -> set[str]:
    """Vocabulary strings that the tokenizer encodes, on their own, as one token."""
    from tokenizers import decoders

    tokenizer = word_tokenizer(tokenizer_json)
    end = json.loads(tokenizer_json)["model"].get("end_of_word_suffix") or ""
    decode = decoders.ByteLevel().decode
    words = sorted({decode([x.removesuffix(end)]) for x in tokenizer.get_vocab() if x.endswith(end)})
    whole = regex.compile(split_pattern(json.loads(tokenizer_json))).fullmatch
    coded = tokenizer.encode_batch(words, add_special_tokens=False)
    return {w for w, c in zip(words, coded) if len(c.ids) == 1 and whole(w)}


RESULT = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])


def count_tokens(df: DataFrame, tokenizer_json: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """UTF-8 length and token count of every text, as the tokenizers library gives them.

    Words proven to be one token are only looked up.  Each other word is merged
    once per task and remembered.  A text that holds the string of a special
    token is encoded whole, since the library cuts it there first.  Null and
    empty texts count 0.
    """
    config = json.loads(tokenizer_json)
    pattern = split_pattern(config)
    special = [x["content"] for x in config.get("added_tokens", [])]
    single = words_of_one_token(tokenizer_json)

    def build():
        # One thread per task: Spark runs the tasks in parallel.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        whole_texts, single_words = Tokenizer.from_str(tokenizer_json), word_tokenizer(tokenizer_json)
        words_of = regex.compile(pattern).findall
        known = dict.fromkeys(single, 1)

        def split(text: str) -> list[str]:
            # Lower-casing is by character: a capital sigma never becomes a final one.
            return words_of(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

        def count(texts: list[str]) -> list[tuple]:
            split_texts = [None if any(x in t for x in special) else split(t) for t in texts]
            new = [w for w in set().union(*filter(None, split_texts)) if w not in known]
            known.update(zip(new, (len(x.ids) for x in single_words.encode_batch_fast(new, add_special_tokens=False))))
            rows = [
                (
                    len(text.encode("utf-8", "replace")),
                    len(whole_texts.encode(text, add_special_tokens=False).ids) if words is None else sum(map(known.__getitem__, words)),
                )
                for text, words in zip(texts, split_texts)
            ]
            if len(known) > len(single) + CACHED_WORDS:
                known.clear()
                known.update(dict.fromkeys(single, 1))
            return rows

        return count

    return map_texts(df, text, keep or [], RESULT, build)
