"""Near-duplicate documents by SimHash and a self-join of binary tries.

A fingerprint takes each of its 64 bits from the majority of the text's shingle
hashes. Documents are linked if their fingerprints differ in at most three bits. Two
such fingerprints agree in at least one of their four 16-bit quarters, so the
fingerprints go into four tries, each starting with another quarter, and equal first
quarters share a task. There, pairs of trie nodes are traversed together from the
root down: a pair of nodes carries the number of bits that differ on the way to it and
is dropped as soon as that exceeds the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.common import connected_components, stored, text_or_empty

QUARTERS = 4
# Node pairs traversed at once; more are split and taken one part after the other.
FRONTIER = 1_000_000


def text_fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are parted by ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65_536):
        octets = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


class Forest:
    """Union of items by smallest number, over arrays of links."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self) -> np.ndarray:
        while True:
            above = self.parent[self.parent]
            if np.array_equal(above, self.parent):
                return self.parent
            self.parent = above

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            roots = self.roots()
            ra, rb = roots[a], roots[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.parent, np.maximum(ra, rb), np.minimum(ra, rb))


def trie_links(keys: np.ndarray, budget: int, shared_bits: int) -> np.ndarray:
    """For each of the sorted distinct ``keys``, the first key that it is linked with.

    Looks at keys that agree in their first ``shared_bits`` bits. A trie node is a range
    of the sorted keys. Links of links count: the result holds components' first keys.
    """
    forest = Forest(len(keys))
    groups = np.flatnonzero(np.diff(keys >> np.uint64(64 - shared_bits), prepend=~keys[:1] >> np.uint64(64 - shared_bits)))
    ends = np.append(groups[1:], len(keys))
    many = ends - groups > 1
    nodes = (groups[many], ends[many])
    none = np.empty(0, np.int64)
    work = [(shared_bits, *nodes, none, none, none, none, none)]
    while work:
        depth, lo, hi, a0, a1, b0, b1, bits = work.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            near = np.bitwise_count(keys[a] ^ keys[b]) <= budget
            forest.link(a[near], b[near])
            a0, a1, b0, b1, bits = (x[~single] for x in (a0, a1, b0, b1, bits))
        if depth == 64 or not len(lo) + len(a0):
            continue
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            work.append((depth, none, none, *(x[half:] for x in (a0, a1, b0, b1, bits))))
            work.append((depth, lo, hi, *(x[:half] for x in (a0, a1, b0, b1, bits))))
            continue
        bit = np.uint64(63 - depth)

        def middle(first, last):
            branch = ((keys[first] >> bit) | np.uint64(1)) << bit
            return np.clip(np.searchsorted(keys, branch), first, last)

        mid, am, bm = middle(lo, hi), middle(a0, a1), middle(b0, b1)
        parts = [
            (lo, mid, mid, hi, np.ones(len(lo), np.int64)),
            (a0, am, b0, bm, bits),
            (am, a1, bm, b1, bits),
            (a0, am, bm, b1, bits + 1),
            (am, a1, b0, bm, bits + 1),
        ]
        pairs = [np.concatenate(x) for x in zip(*parts)]
        keep = (pairs[1] > pairs[0]) & (pairs[3] > pairs[2]) & (pairs[4] <= budget)
        lo, hi = np.concatenate([lo, mid]), np.concatenate([mid, hi])
        many = hi - lo > 1
        work.append((depth + 1, lo[many], hi[many], *(x[keep] for x in pairs)))
    return forest.roots()


def _partition_links(budget: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not rows:
            return
        quarter, print_ = (np.concatenate(x) for x in zip(*rows))
        for q in range(QUARTERS):
            fingerprints = print_[quarter == q].view(np.uint64)
            turn = np.uint64(16 * q)
            back = np.uint64((64 - 16 * q) % 64)
            keys = np.sort((fingerprints << turn) | (fingerprints >> back) if q else fingerprints)
            if len(keys) < 2:
                continue
            root = trie_links(keys, budget, 16)
            linked = np.flatnonzero(root != np.arange(len(keys)))
            ends = [((k >> turn) | (k << back) if q else k).view(np.int64) for k in (keys[linked], keys[root[linked]])]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

    return links


def with_fingerprints(docs: DataFrame, text: str, column: str, shingle_words: int = 3) -> DataFrame:
    """``docs`` with the SimHash of ``text`` (null: as empty) in the long column ``column``."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.withColumn(column, prints(text_or_empty(text)))


def near_duplicates(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Smallest ``id`` that each row reaches over links of at most ``max_bits`` bits.

    ``prints`` has the columns ``id`` and ``fingerprint`` and is read more than once, so
    it should be stored. Returns one row for each of its rows, with ``component_id``.
    Equal fingerprints are one trie key however many rows carry them. Rows with a null
    id take part and get their component's smallest id, null if it has none.
    """
    if not 0 <= max_bits < QUARTERS:
        raise ValueError(f"max_bits must be from 0 to {QUARTERS - 1}")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "fingerprints")
    quarters = F.explode(F.array(*[F.struct(F.lit(q).alias("q"), F.shiftrightunsigned("fingerprint", 48 - 16 * q).bitwiseAND(0xFFFF).alias("head")) for q in range(QUARTERS)]))
    tries = classes.select("fingerprint", quarters.alias("t")).repartition("t.q", "t.head")
    links = tries.select("t.q", "fingerprint").mapInArrow(_partition_links(max_bits), "a long, b long")
    roots = connected_components(links)
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one row of each group of near-duplicate documents, the first one stored.

    Every column is kept as it is. Rows are told apart by their place in the table, so
    null and repeated ids don't matter.
    """
    name = "_row_" + "_".join(docs.columns)
    numbered = stored(
        with_fingerprints(docs, text, f"{name}_print", shingle_words).withColumn(name, F.monotonically_increasing_id()),
        "numbered",
    )
    prints = numbered.select(F.col(name).alias("id"), F.col(f"{name}_print").alias("fingerprint"))
    kept = near_duplicates(prints, max_bits).where("id = component_id").select(F.col("id").alias(name))
    return numbered.join(kept, name, "left_semi").select(*docs.columns)
