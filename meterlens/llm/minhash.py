"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once; the top bits of the hash choose one of 512 bins and
each bin keeps its smallest hash. An empty bin copies the first filled bin of an order
that is fixed for it, so texts with few shingles stay comparable. Two bits of every
bin are stored, and the share of equal bins is corrected for chance agreement.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.common import text_or_empty

BIN_BITS, KEPT_BITS, SHINGLE_WORDS = 9, 2, 5
BINS = 1 << BIN_BITS
EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BIN_BITS)
# Row i is the order in which bin i looks for a filled bin.
DONORS = np.random.default_rng(7).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)
LAST_ID = (1 << 63) - 1


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def sketch(text: str) -> np.ndarray | None:
    """The kept bits of every bin, None for a text without words.

    A-Z are lower-cased; fewer words than a shingle make one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return None
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(42)), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(shingles)]
    shingles = np.append(np.sort(_mixed(shingles)), np.uint64(0))
    first = np.searchsorted(shingles[:-1], EDGES)
    least = shingles[first]
    filled = (first < len(shingles) - 1) & (least >> np.uint64(64 - BIN_BITS) == np.arange(BINS, dtype=np.uint64))
    empty = np.flatnonzero(~filled)
    if len(empty):
        donors = DONORS[empty]
        least[empty] = least[donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]]
    return (least & np.uint64((1 << KEPT_BITS) - 1)).astype(np.uint8)


def packed(bins: np.ndarray | None) -> str:
    """A sketch as hexadecimal text, four bins a byte; empty for no sketch."""
    if bins is None:
        return ""
    quads = bins.reshape(-1, 4)
    return (quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6).tobytes().hex()


def unpacked(fingerprint: str) -> np.ndarray | None:
    if not fingerprint:
        return None
    octets = np.frombuffer(bytes.fromhex(fingerprint), np.uint8)
    return (octets[:, None] >> np.arange(0, 8, KEPT_BITS, dtype=np.uint8) & 3).reshape(-1)


def likeness(a: np.ndarray | None, b: np.ndarray | None) -> float:
    """Estimated share of common shingles (Jaccard), from 0 to 1. Two empty texts are alike."""
    if a is None or b is None:
        return float(a is b)
    chance = 0.5**KEPT_BITS
    return max(0.0, (float(np.mean(a == b)) - chance) / (1 - chance))


def consecutive(docs: DataFrame, id_column: str, text: str, parts: int) -> DataFrame:
    """Rows dealt out in ranges of ascending id, each range followed by the row after it.

    Returns ``part``, ``lead`` (true for the row that belongs to the next range), ``id``
    and ``text``, sorted within partitions. After the last range comes the first row. A
    range ends at approximate quantiles of the ids, so texts are shuffled once. Null ids
    come last; equal ids are ordered by text and share a range.
    """
    rows = docs.select(
        F.coalesce(F.col(id_column), F.lit(LAST_ID)).cast("long").alias("order"),
        F.col(id_column).alias("id"),
        text_or_empty(text).alias("text"),
    )
    shares = [i / parts for i in range(1, parts)] or [0.5]
    cuts = np.unique(np.array(rows.agg(F.percentile_approx("order", shares, 10 * parts)).first()[0] or [0], np.int64))

    @F.pandas_udf("int")
    def part_of(ids):
        import pandas as pd

        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="left").astype(np.int32))

    dealt = rows.withColumn("part", part_of("order"))
    firsts = sorted(tuple(r) for r in rows.select(part_of("order").alias("part"), "order").groupBy("part").agg(F.min("order")).collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    leads = dealt.where(F.col("order").isin(list(before)))
    if before:
        earlier = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        leads = leads.withColumn("part", earlier[F.col("order")].cast("int"))
    both = dealt.withColumn("lead", F.lit(False)).unionByName(leads.withColumn("lead", F.lit(True)))
    return both.repartition("part").sortWithinPartitions("part", "lead", "order", "text").select("part", "lead", "id", "text")


def with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
    """Each row's id and text with the next row's text, from rows that ``consecutive`` dealt."""
    held = None
    for batch in batches:
        for part, lead, id_, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if held is not None and held[0] == part:
                yield held[1], held[2], text
            held = None if lead else (part, id_, text)


def fingerprints(docs: DataFrame, text: str, column: str) -> DataFrame:
    """``docs`` with the packed fingerprint of ``text`` (null: as empty) in ``column``."""

    @F.pandas_udf("string")
    def of(texts):
        return texts.map(lambda t: packed(sketch(t)))

    return docs.withColumn(column, of(text_or_empty(text)))
