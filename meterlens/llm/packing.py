"""Packing tokenised documents into windows of equal length with hardly any padding.

Documents are cut into full windows and a shorter rest. The rests' lengths make a
histogram no longer than the window. All combinations of up to three lengths that fill a
window exactly are enumerated, and non-negative least squares finds how often to use each
so that together they use up the histogram. The rounded counts say which rests share a
window; what rounding leaves over is packed greedily end to end and cut where a window is
full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.common import Shared, stored, text_or_empty
from meterlens.llm.tokens import Tokenizer

END = 0
# About as many rests of one length are numbered in one task.
NUMBERED_TOGETHER = 500
PACKED = ["id", "doc_tokens", "start", "ids", "sequence_id", "offset"]


def combinations(window: int) -> np.ndarray:
    """Rows of up to three lengths (0: none) that add up to ``window``, ascending in a row."""
    a, b = np.meshgrid(np.arange(window // 3 + 1), np.arange(1, window // 2 + 1), indexing="ij")
    c = window - a - b
    fits = (a <= b) & (b <= c)
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram.

    Multiplicative updates keep the counts non-negative. They are rounded so that running
    totals stay right, then lowered where a length would be used more often than it occurs.
    """
    size = len(histogram)
    target = histogram.astype(float).copy()
    target[0] = 0.0

    def used(x):
        total = sum(np.bincount(combos[:, i], x, size) for i in range(3))
        total[0] = 0.0
        return total

    def gathered(y):
        return y[combos].sum(axis=1)

    pull = gathered(target)
    x = pull / max(1.0, pull.sum()) * target.sum() / 3
    for _ in range(rounds):
        x *= pull / np.maximum(gathered(used(x)), 1e-12)
    counts = np.diff(np.floor(np.cumsum(x) + 0.5), prepend=0.0).astype(np.int64)
    left = histogram.astype(np.int64).copy()
    for i in np.flatnonzero(counts)[np.argsort(-counts[counts > 0], kind="stable")]:
        lengths, times = np.unique(combos[i][combos[i] > 0], return_counts=True)
        counts[i] = min(counts[i], int((left[lengths] // times).min()))
        left[lengths] -= counts[i] * times
    return counts


@dataclass
class Plan:
    """Where the rest with a given length and number goes."""

    window: int
    starts: list[np.ndarray]
    sequences: list[np.ndarray]
    offsets: list[np.ndarray]
    planned: np.ndarray
    loose_from: np.ndarray
    loose_sequence: int
    total: int

    @classmethod
    def of(cls, histogram: np.ndarray) -> Plan:
        window = len(histogram)
        combos = combinations(window)
        counts = repeat_counts(histogram, combos)
        combos, counts = combos[counts > 0], counts[counts > 0]
        first = np.cumsum(counts) - counts
        offsets = np.cumsum(combos, axis=1) - combos
        length, place = combos.ravel(), np.arange(combos.size)
        order = place[np.argsort(length, kind="stable")]
        order = order[length[order] > 0]
        bounds = np.searchsorted(length[order], np.arange(window + 1))
        starts, sequences, places, planned = [], [], [], np.zeros(window, np.int64)
        for size in range(window):
            mine = order[bounds[size] : bounds[size + 1]]
            times = counts[mine // 3]
            starts.append(np.cumsum(times) - times)
            sequences.append(first[mine // 3])
            places.append(offsets.ravel()[mine])
            planned[size] = times.sum()
        loose = (histogram - planned) * np.arange(window)
        full = int(counts.sum())
        total = full - (-int(loose.sum()) // window)
        return cls(window, starts, sequences, places, planned, np.cumsum(loose) - loose, full, total)

    def places(self, length: int, number: int) -> list[tuple[int, int, int, int]]:
        """(sequence, offset there, start in the rest, length) of each part of a rest."""
        if number < self.planned[length]:
            i = int(np.searchsorted(self.starts[length], number, side="right")) - 1
            sequence = self.sequences[length][i] + number - self.starts[length][i]
            return [(int(sequence), int(self.offsets[length][i]), 0, length)]
        at = int(self.loose_from[length]) + (number - int(self.planned[length])) * length
        sequence, offset = divmod(at, self.window)
        head = min(length, self.window - offset)
        parts = [(self.loose_sequence + sequence, offset, 0, head)]
        if head < length:
            parts.append((self.loose_sequence + sequence + 1, 0, head, length - head))
        return parts


def tokenized(docs: DataFrame, id_column: str, text: str, tokenizer: Tokenizer, window: int) -> DataFrame:
    """Every document's token ids, its end included, cut at multiples of ``window``."""
    shared = Shared(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch():
            columns = list(zip(*rows))
            kinds = [id_type, pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=list("abcde"))

        rows, held = [], 0
        for b in batches:
            id_type = b.schema.field(0).type
            for doc_id, value in zip(b.column(0).to_pylist(), b.column(1)):
                ids = np.array([*shared.value.ids(value.as_py()), END], "<u4")
                for at in range(0, len(ids), window):
                    part = ids[at : at + window]
                    rows.append((doc_id, len(ids), at, len(part), part.tobytes()))
                held += len(ids)
                if held > 1_000_000:
                    yield batch()
                    rows, held = [], 0
        if rows:
            yield batch()

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, doc_tokens long, start long, length int, ids binary"
    return docs.select(F.col(id_column), text_or_empty(text)).mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: Tokenizer, id_column: str = "doc_id", text: str = "text", window: int = 1024) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most ``window`` tokens.

    Columns: ``id``, ``doc_tokens``, ``start`` (the document's ids before the piece),
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` in the sequence.
    Every token is in exactly one piece, and at most one sequence is not full. A null text
    is an empty one: its end alone. Repeated rows are packed once each.
    """
    pieces = tokenized(docs, id_column, text, tokenizer, window)
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    rests = pieces.where(F.col("length") < window)
    histogram = np.zeros(window, np.int64)
    for length, count in rests.groupBy("length").count().collect():
        histogram[length] = count
    plan = Plan.of(histogram)
    shared = Shared(docs.sparkSession, plan)

    groups = int(histogram.max()) // NUMBERED_TOGETHER + 1
    rests = rests.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")
    sizes = stored(rests.groupBy("length", "group").count().select("length", "group", before.alias("before")), "sizes")
    number = F.row_number().over(Window.partitionBy("length", "group").orderBy("piece")) - 1
    numbered = rests.withColumn("number", number).join(sizes, ["length", "group"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, number = b.column("length").to_pylist(), b.column("number").to_pylist()
            starts, ids = b.column("start").to_pylist(), b.column("ids")
            rows = [
                (i, starts[i] + at, ids[i].as_py()[4 * at : 4 * (at + size)], sequence, offset)
                for i in range(len(length))
                for sequence, offset, at, size in shared.value.places(length[i], number[i])
            ]
            row, *columns = zip(*rows) if rows else [()] * 5
            row = pa.array(row, pa.int64())
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            arrays = [b.column(c).take(row) for c in ("id", "doc_tokens")] + [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, names=PACKED)

    full = pieces.where(F.col("length") == window).select(
        "id", "doc_tokens", "start", "ids", (F.col("piece") + plan.total).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, doc_tokens long, start long, ids binary, sequence_id long, offset long"
    columns = ["id", "doc_tokens", "start", "length", "ids", (F.col("number") + F.col("before")).alias("number")]
    return full.union(numbered.select(*columns).mapInArrow(placed, schema))
