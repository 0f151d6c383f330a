"""Byte-level BPE of a tokenizer file, and the bytes each of its tokens stands for."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from tillroll.llm.bpe import PATTERN


@dataclass
class ByteLevelTokens:
    """Ids by token bytes, ids by the strings of special tokens, and the file's text."""

    ranks: dict[bytes, int]
    special: dict[str, int]
    source: str

    def encoder(self, special: bool) -> Callable[[str], np.ndarray]:
        """A function from a text to its ids.

        With `special`, strings of special tokens become their ids; otherwise they
        are ordinary text.  tiktoken gives the same ids as the tokenizers library
        several times faster, but gives up on very long runs of blanks; such texts
        go to that library.
        """
        import tiktoken

        known = self.special if special else {}
        fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=known)
        allowed = set(known)

        def encode(text: str) -> np.ndarray:
            try:
                return fast.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
            except ValueError:
                return np.array(_library(self.source, special).encode(text, add_special_tokens=False).ids, np.uint32)

        return encode


@lru_cache(2)
def _library(source: str, special: bool):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = not special
    return tokenizer


def byte_level_tokens(tokenizer_json: str) -> ByteLevelTokens:
    """The vocabulary of a byte-level BPE tokenizer.

    Raises ValueError for a tokenizer that works in another way, or whose ids do
    not rise with the rank of the merge that makes the token.
    """
    from tokenizers import pre_tokenizers

    config = json.loads(tokenizer_json)
    model, steps = config["model"], config["pre_tokenizer"] or {}
    if model["type"] != "BPE" or config["normalizer"] or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space"):
        raise ValueError("the tokenizer must be byte-level BPE without normalising or adding a space")
    # Printable bytes stand for themselves; the others follow in order above them.
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    shown = [ord(c) for c in letters if ord(c) < 256]
    byte_of = dict(zip(letters, shown + sorted(set(range(256)) - set(shown))))
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of merged tokens must rise with their rank")
    special = {x["content"]: x["id"] for x in config.get("added_tokens") or []}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
    return ByteLevelTokens(ranks, special, tokenizer_json)
