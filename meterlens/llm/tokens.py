"""Byte-level byte-pair tokenisation with the vocabulary of a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import re

import tiktoken
from tokenizers import Tokenizer as Library

# How the vocabulary's pre-tokeniser splits text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The fast encoder runs out of stack on longer white space.
LONG_SPACE = re.compile(r"\s{20000}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: itself if it is visible, else the next from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Tokenizer:
    """Encodes texts as ``tokenizers`` does without special tokens added, several times faster.

    Holds for byte-level BPE files whose ids are in the order of their merges. Special
    tokens that stand in a text become their own id. Pickles without its encoder, which
    every process builds once.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.stored = file.read()
        stored = json.loads(self.stored)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        letters = _byte_letters()
        self.ranks = {
            bytes(letters[c] for c in token): number
            for token, number in stored["model"]["vocab"].items()
            if token not in self.special
        }
        self.encoder = None

    def __getstate__(self):
        return self.__dict__ | {"encoder": None}

    def ids(self, text: str) -> list[int]:
        if self.encoder is None:
            self.encoder = tiktoken.Encoding(
                "corpus", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special
            )
        if LONG_SPACE.search(text):
            return Library.from_str(self.stored).encode(text, add_special_tokens=False).ids
        if any(token in text for token in self.special):
            return self.encoder.encode(text, allowed_special="all")
        return self.encoder.encode_ordinary(text)
