"""Credentials in texts: fixed patterns plus formats learned by grammar inference.

The patterns find assignments, access keys and hexadecimal keys. Their values teach one
probabilistic automaton a kind: the values' prefix tree, in which states are merged as
long as their ends and next characters are statistically compatible. The automata then
score every other candidate by how likely its format is.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from meterlens.llm.common import Shared, text_or_empty

# Kind, pattern, group with the value, and its least length. Letters are ASCII only.
PATTERNS = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
LEARNED = "learned"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
DIGIT, LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
SPAN_TYPE = "array<struct<kind: string, start: long, end: long, value: string>>"


def pattern_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every pattern match that is long enough, by start, then kind."""
    found = [
        (m.start(), i, kind, m.end(), m[group])
        for i, (kind, pattern, group, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(found)]


@dataclass
class Automaton:
    """A probabilistic automaton over characters, learned from example strings."""

    strings: list[str]
    alpha: float = 0.05
    seen: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    edges: list[dict[str, list[int]]] = field(default_factory=list)
    floor: float = 0.0

    def __post_init__(self):
        self._state()
        for s in self.strings:
            at = 0
            for c in s:
                self.seen[at] += 1
                edge = self.edges[at].get(c)
                if edge is None:
                    edge = self.edges[at][c] = [self._state(), 0]
                edge[1] += 1
                at = edge[0]
            self.seen[at] += 1
            self.ends[at] += 1
        self._merge_states()
        scores = sorted(self.score(s) for s in self.strings)
        self.floor = scores[len(scores) // 100] if scores else math.inf
        self.strings = []

    def _state(self) -> int:
        self.seen.append(0)
        self.ends.append(0)
        self.edges.append({})
        return len(self.seen) - 1

    def _differ(self, f1: int, n1: int, f2: int, n2: int) -> bool:
        """Hoeffding's bound on two observed shares."""
        if not n1 or not n2:
            return False
        return abs(f1 / n1 - f2 / n2) > math.sqrt(0.5 * math.log(2 / self.alpha)) * (n1**-0.5 + n2**-0.5)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if self._differ(self.ends[a], self.seen[a], self.ends[b], self.seen[b]):
                return False
            for c in self.edges[a].keys() | self.edges[b].keys():
                to_a, to_b = self.edges[a].get(c), self.edges[b].get(c)
                if self._differ(to_a[1] if to_a else 0, self.seen[a], to_b[1] if to_b else 0, self.seen[b]):
                    return False
                if to_a and to_b:
                    pairs.append((to_a[0], to_b[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for c, (state, count) in self.edges[b].items():
                edge = self.edges[a].get(c)
                if edge is None:
                    self.edges[a][c] = [state, count]
                else:
                    edge[1] += count
                    pairs.append((edge[0], state))

    def _merge_states(self) -> None:
        """Visit states from the root; fold each into a settled compatible one or settle it."""
        settled = [0]
        while True:
            fresh = [e for s in settled for e in self.edges[s].values() if e[0] not in settled]
            if not fresh:
                return
            edge = max(fresh, key=lambda e: e[1])
            state = edge[0]
            match = next((s for s in settled if self._compatible(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                edge[0] = match
                self._fold(match, state)

    def score(self, text: str) -> float:
        """Mean log2 probability of the characters and the end; unseen steps stay in place."""
        total, at = 0.0, 0
        for c in text:
            edge = self.edges[at].get(c)
            total += math.log2((edge[1] if edge else 0.01) / (self.seen[at] + 1))
            at = edge[0] if edge else at
        total += math.log2((self.ends[at] or 0.01) / (self.seen[at] + 1))
        return total / (len(text) + 1)


def learn_formats(docs: DataFrame, text: str = "text", max_values: int = 1_000) -> dict[str, Automaton]:
    """An automaton a kind, from the values that the patterns find in all of ``docs``.

    At most ``max_values`` different values a kind, picked by their hash, are learned from.
    """

    @F.pandas_udf("array<struct<kind: string, value: string>>")
    def labelled(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [(kind, value) for kind, _, _, value in pattern_spans(t)])

    found = docs.select(F.explode(labelled(text_or_empty(text))).alias("f")).select("f.kind", "f.value").distinct()
    order = F.row_number().over(_by_hash())
    rows: list[Row] = found.withColumn("n", order).where(F.col("n") <= max_values).select("kind", "value").collect()
    values: dict[str, list[str]] = {}
    for kind, value in sorted(map(tuple, rows)):
        values.setdefault(kind, []).append(value)
    return {kind: Automaton(strings) for kind, strings in values.items()}


def _by_hash():
    from pyspark.sql import Window

    return Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")


def secret_spans(text: str, formats: dict[str, Automaton]) -> list[tuple[str, int, int, str]]:
    """The pattern spans, and the other candidates that one of the ``formats`` finds likely.

    A candidate is a run of 12 or more credential characters with a letter and a digit. It
    is taken if it is as likely as all but the least likely hundredth of the examples.
    """
    spans = pattern_spans(text)
    more = []
    for m in CANDIDATE.finditer(text):
        value = m[0]
        if not DIGIT.search(value) or not LETTER.search(value):
            continue
        if any(start < m.end() and m.start() < end for _, start, end, _ in spans):
            continue
        if any(a.score(value) >= a.floor for a in formats.values()):
            more.append((LEARNED, m.start(), m.end(), value))
    return sorted(spans + more, key=lambda s: s[1]) if more else spans


def with_secrets(docs: DataFrame, formats: dict[str, Automaton], text: str, column: str) -> DataFrame:
    """``docs`` with all secrets of ``text`` in ``column``: kind, start, end (exclusive), value.

    Positions count code points. A null text has none, like an empty one.
    """
    shared = Shared(docs.sparkSession, formats)

    @F.pandas_udf(SPAN_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: secret_spans(t, shared.value))

    return docs.withColumn(column, spans(text_or_empty(text)))


def redact(docs: DataFrame, formats: dict[str, Automaton], text: str = "text") -> DataFrame:
    """``docs`` with every secret value in ``text`` replaced by ``[secret]``. Null stays null."""
    shared = Shared(docs.sparkSession, formats)

    def cleaned(value: str | None) -> str | None:
        if value is None:
            return None
        parts, at = [], 0
        for _, start, end, secret in secret_spans(value, shared.value):
            start = max(at, end - len(secret))
            if end > start:
                parts += [value[at:start], "[secret]"]
                at = end
        return "".join(parts) + value[at:]

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(cleaned)

    return docs.withColumn(text, clean(F.col(text)))
