"""Document quality by logistic regression over hashed word n-grams.

A text's features are its words, its pairs of neighbouring words and the same two for
word shapes (``Word!!`` has the shape ``Aa!!``), hashed into a fixed number of slots.
The weights are learned with follow-the-regularised-leader updates, in shards whose
weights are averaged, and a text's score is a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.common import text_or_empty

BITS = 18
SHARDS = 4
EPOCHS = 10
# Learning rate, its offset, and the L1 and L2 penalties of the updates.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.001

# Capitals become A, other letters and all bytes outside ASCII a, digits 9.
SHAPES = bytes(
    65 if 65 <= b <= 90 else 57 if 48 <= b <= 57 else 97 if 97 <= b <= 122 or b > 127 else b for b in range(256)
)
RUN = re.compile(rb"A{2,}|a{2,}|9{2,}")


def _slots(words: list[bytes], kind: int) -> np.ndarray:
    """Slots of the words and of their neighbouring pairs; equal neighbours share one slot."""
    one = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    two[one[:-1] == one[1:]] = 1
    hashes = np.concatenate([one, two ^ np.uint64(0xD6E8FEB86659FD93)]) + np.uint64(kind)
    return (hashes * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(64 - BITS)).astype(np.int64)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct slots of a text and their counts, scaled to length one. Slot 0 is the bias."""
    octets = text.encode("utf-8", "replace")
    shapes = RUN.sub(lambda m: m[0][:1], octets.translate(SHAPES)).split()
    slots = np.concatenate([_slots(octets.lower().split(), 0), _slots(shapes, 1)])
    slots, counts = np.unique(slots, return_counts=True)
    return np.append(slots, 0), np.append(counts / max(1.0, np.sqrt(np.square(counts).sum())), 1.0)


def learn(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after passing over (slots, values, label) examples ``epochs`` times."""
    z, n, w = np.zeros(1 << BITS), np.zeros(1 << BITS), np.zeros(1 << BITS)
    for _ in range(epochs):
        for slots, values, label in examples:
            gradient = (_sigmoid(w[slots] @ values) - label) * values
            squares = n[slots] + gradient**2
            z[slots] += gradient - (np.sqrt(squares) - np.sqrt(n[slots])) / ALPHA * w[slots]
            n[slots] = squares
            pull = z[slots]
            w[slots] = np.where(
                np.abs(pull) > L1, (np.sign(pull) * L1 - pull) / ((BETA + np.sqrt(squares)) / ALPHA + L2), 0.0
            )
    return w


def _sigmoid(x: float) -> float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def _train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [
        (*features(text), label) for b in batches for text, label in zip(b.column(0).to_pylist(), b.column(1).to_pylist())
    ]
    if examples:
        weights = learn(examples)
        slots = np.flatnonzero(weights)
        share = np.full(len(slots), float(len(examples)))
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(weights[slots] * share)], names=["slot", "weight"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> np.ndarray:
    """Weights learned from ``labels`` (``id``, ``label`` 0 or 1) for ``docs`` (``id``, ``text``).

    Uses at most ``max_rows`` labelled rows, picked by a hash of the id; rows with a null
    id or label are left out. Without any labelled text all weights are zero, and every
    score is one half.
    """
    picked = labels.select("id", F.col("label").cast("int").alias("label")).where("id is not null and label in (0, 1)")
    picked = picked.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    examples = docs.select("id", text_or_empty("text").alias("text")).join(F.broadcast(picked), "id")
    shards = examples.select("text", "label", F.xxhash64("id").alias("h")).repartition(SHARDS, "h")
    sums = shards.select("text", "label").mapInArrow(_train_shard, "slot long, weight double")
    rows = sums.groupBy("slot").agg(F.sum("weight").alias("weight")).toPandas()
    weights = np.zeros(1 << BITS, np.float32)
    if len(rows):
        total = picked.join(docs.select("id"), "id", "left_semi").count()
        weights[rows["slot"]] = rows["weight"] / total
    return weights


def with_quality(docs: DataFrame, weights: np.ndarray, text: str, column: str) -> DataFrame:
    """``docs`` with the chance in ``column`` that ``text`` is of good quality (null: as empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w = shared.value

        def of(value: str) -> float:
            slots, values = features(value)
            return float(_sigmoid(w[slots] @ values))

        return pd.Series([of(t) for t in texts], dtype=float)

    return docs.withColumn(column, score(text_or_empty(text)))
