"""Byte-pair encoding of words, with every shared prefix of words encoded once.

The last token of a word's encoding decides all of it: take that token away and what is
left is encoded as if it stood alone. A token can end a prefix if the pair of it and the
last token of what stands before it survives byte-pair merging, and only one token can.
So each prefix needs one state, its last token.

The distinct words of some texts form a trie. It is traversed depth first, in the order of
the sorted words, with the states of the current path on a stack: going down adds a state
for each new character, and what the next word shares with this one stays as it is.
"""

from __future__ import annotations

import gc
import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlens.llm.common import text_or_empty

# When more words than these are known, those not met since the last such time are forgotten.
KNOWN_WORDS = 100_000
# Characters of text whose new words are encoded together. Their ids leave the worker together, too.
TOGETHER = 2_000_000
# Texts that are decoded together.
DECODED_TOGETHER = 1_000
NEVER = 1 << 60


class Merges:
    """The merge rules of a byte-pair vocabulary whose words end in a marked character."""

    def __init__(self, model: dict):
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        ids = [(self.vocab[a], self.vocab[b]) for a, b in pairs]
        self.rank = {pair: i for i, pair in enumerate(ids)}
        self.made = {self.vocab[a + b]: i for i, (a, b) in enumerate(pairs)}
        self.parts = ids
        if len(self.made) < len(ids) or any(self.made.get(part, -1) >= i for i, pair in enumerate(ids) for part in pair):
            raise ValueError("every merge must make a token of its own from tokens made before it")
        self.lengths = {i: len(t.removesuffix(self.suffix)) for t, i in self.vocab.items()}
        # What tokens, within a word and at its end, can end in: the token itself, or -1.
        self.inner, self.final = {}, {}
        for token, i in self.vocab.items():
            endings, token = (self.final if token.endswith(self.suffix) else self.inner), token.removesuffix(self.suffix)
            for start in range(1, len(token)):
                endings.setdefault(token[start:], -1)
            endings[token] = i
        self.survives: dict[int, bool] = {}
        self.sides: tuple[dict, dict] = {}, {}

    def _side(self, token: int, part: int) -> list[tuple[int, int]]:
        """The symbols at one end of ``token`` while it is merged, each with the rank of the merge that ends it."""
        if (side := self.sides[part].get(token)) is None:
            side, at, until = [], token, NEVER
            while until >= 0:
                side.append((at, until))
                until = self.made.get(at, -1)
                at = self.parts[until][part]
            self.sides[part][token] = side
        return side

    def adjacent(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when their characters are merged together.

        They don't if some merge over the border comes before the symbols there are merged
        into their own sides. Merges of one rank happen from left to right.
        """
        pair = left << 32 | right
        if (known := self.survives.get(pair)) is None:
            known, ends = True, self._side(right, 0)
            for a, a_until in self._side(left, 1):
                for b, b_until in ends:
                    rank = self.rank.get((a, b))
                    if rank is not None and rank < a_until and rank <= b_until:
                        known = False
            if len(self.survives) > KNOWN_WORDS:
                self.survives.clear()
            self.survives[pair] = known
        return known

    def _last(self, word: str, end: int, states: list[int], endings: dict[str, int]) -> int:
        """The last token of ``word[:end]``, given those of all shorter prefixes."""
        start, survives = end - 1, self.survives
        while (token := endings.get(word[start:end])) is not None:
            if token >= 0:
                if not start:
                    return token
                pair = states[start] << 32 | token
                if survives[pair] if pair in survives else self.adjacent(states[start], token):
                    return token
            if not start:
                break
            start -= 1
        raise ValueError(f"no token ends {word[:end]!r}")

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each distinct word, as 32-bit numbers."""
        found, states, before = {}, [-1], ""
        for word in sorted(set(words)):
            # A word that is a token needs no states, and the path so far stays.
            if (token := self.final.get(word, -1)) >= 0:
                found[word] = array("i", [token]).tobytes()
                continue
            shared, most = 0, min(len(states), len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del states[min(shared, len(word) - 1) + 1 :]
            for end in range(len(states), len(word)):
                states.append(self._last(word, end, states, self.inner))
            token, end = self._last(word, len(word), states, self.final), len(word)
            ids = [token]
            while end := end - self.lengths[token]:
                token = states[end]
                ids.append(token)
            found[word] = array("i", ids[::-1]).tobytes()
            before = word
        return found


class WordEncoder:
    """Encodes texts as ``tokenizers`` does with the same vocabulary file.

    ``stored`` is the file's content. Its own normaliser and pre-tokeniser split the texts
    into words, which must not reach over white space. Special tokens in a text become
    their own ids.
    """

    def __init__(self, stored: str):
        settings = json.loads(stored)
        self.merges = Merges(settings["model"])
        library = Tokenizer.from_str(stored)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        # With no special token it matches nothing.
        self.at_special = regex.compile("(" + ("|".join(map(regex.escape, self.special)) or "(?!)") + ")")
        # Printable ASCII is split the same by the file's own pattern, only faster.
        first = (settings["pre_tokenizer"].get("pretokenizers") or [settings["pre_tokenizer"]])[0]
        matches_are_words = first["type"] == "Split" and first["behavior"] == "Removed" and first["invert"]
        self.pattern = regex.compile(first["pattern"]["Regex"]) if matches_are_words else None
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _pieces(self, chunk: str) -> list[str]:
        """Words, and special tokens, of a stretch of text without ASCII white space."""
        if (parts := self.at_special.split(chunk))[1:]:
            return [w for p in parts for w in ([p] if p in self.special else self._pieces(p))]
        return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(chunk))]

    def _learn(self, chunks: set[bytes]) -> None:
        texts = {c: c.decode("utf-8", "replace") for c in chunks}
        plain = [c for c, t in texts.items() if self.pattern and t.isascii() and t.isprintable()]
        if self.at_special.search("\n".join(map(texts.__getitem__, plain))):
            plain = [c for c in plain if not self.at_special.search(texts[c])]
        normal = self.normalizer.normalize_str("\n".join(map(texts.pop, plain))).split(" ")
        pieces = dict(zip(plain, map(self.pattern.findall, normal), strict=True)) if plain else {}
        pieces |= {c: self._pieces(t) for c, t in texts.items()}
        encoded = {w: array("i", [i]).tobytes() for w, i in self.special.items()}
        fresh = {w for words in pieces.values() for w in words} - encoded.keys()
        # Plain words met before, then without the punctuation that they have here.
        for word in fresh:
            if word.isascii() and (ids := self.known.get(word.encode())) is not None:
                encoded[word] = ids
        encoded |= self.merges.encode(fresh - encoded.keys())
        for chunk, words in pieces.items():
            self.known[chunk] = b"".join(map(encoded.__getitem__, words))

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        chunks = [t.encode("utf-8", "replace").split() for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        unknown = set().union(*chunks) - self.known.keys()
        met = unknown & self.older.keys()
        self.known |= {c: self.older[c] for c in met}
        # Nothing here makes cycles, and collections would go through all new words again and again.
        gc.disable()
        try:
            self._learn(unknown - met)
        finally:
            gc.enable()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, c)), np.int32) for c in chunks]


def token_names(stored: str) -> pa.Array:
    """The text of every token, special tokens included, by id."""
    settings = json.loads(stored)
    names = {i: t for t, i in settings["model"]["vocab"].items()} | {t["id"]: t["content"] for t in settings["added_tokens"]}
    return pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())


def _together(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in groups of bounded length."""
    group, held = [], 0
    for value in texts:
        group.append(value.as_py())
        held += len(group[-1])
        if held > TOGETHER:
            yield group
            group, held = [], 0
    if group:
        yield group


def id_lists(encoder: WordEncoder, texts: pa.Array) -> Iterator[pa.ListArray]:
    """Token ids of the texts, in arrays of bounded size however many texts come at once."""
    for group in _together(texts):
        ids = encoder.ids(group)
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))


def joined_names(names: pa.Array, lists: pa.ListArray) -> Iterator[pa.StringArray]:
    """The names of each list's ids, a space between them, in arrays of bounded size."""
    for at in range(0, len(lists), DECODED_TOGETHER):
        ids = lists.slice(at, DECODED_TOGETHER)
        ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(ids), 0))
        ends = pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())])
        words = pa.ListArray.from_arrays(ends, names.take(ids.flatten()), mask=ids.is_null())
        yield pc.binary_join(words, " ")


def with_token_ids(docs: DataFrame, stored: str, text: str = "text", column: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``column``; a null text has none, like an empty one.

    ``stored`` is the content of a ``tokenizers`` JSON file with a word-end suffix.
    """
    shared = docs.sparkSession.sparkContext.broadcast(stored)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(shared.value)
        for texts in batches:
            yield from id_lists(encoder, texts)

    return docs.withColumn(column, encoded(text_or_empty(text)))


def with_decoded_text(docs: DataFrame, stored: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """``docs`` with the text of the token ids in ``ids``, a space between tokens, in ``column``.

    Null stays null.
    """
    names = docs.sparkSession.sparkContext.broadcast(token_names(stored))

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield from joined_names(names.value, lists)

    return docs.withColumn(column, decoded(F.col(ids)))
