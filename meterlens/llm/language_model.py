"""Scoring texts with a hashed maximum-entropy language model.

A word's probability is that of its class given the words before it, times its own within
the class. Frequent words are classes of their own, the others share one by their ending.
The class follows a softmax over hashed features: the classes of the last word, of the one
before it and of the third last (skips), and of the last two together (an n-gram). All
training texts are passed over in parallel; tasks update the weights by gradients, and their
weights are averaged after each pass.

The third last word's weights only multiply the chances that the last two words give. So the
softmax sums of all contexts are one matrix product, and no context of three words is ever
worked out by itself.

Texts are encoded in chunks with a vocabulary of their own. Only words and counts are
shuffled, once a chunk, and the vocabulary is never held in one place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.common import Shared, stored, text_or_empty

CHUNK_TOKENS = 1_500_000
# Classes of frequent words and of endings, and rows of the weight table.
FREQUENT, ENDINGS, ROWS = 192, 64, 2_304
CLASSES = FREQUENT + ENDINGS
# Classes a word before can have, one of them for no word, and the third last word's first row.
BEFORE = CLASSES + 1
THIRD = ROWS - BEFORE
PASSES, BATCH, RATE = 2, 2_048, 0.3
# Weight rows that travel together when weights are averaged.
ROW_BLOCK = 64
AVERAGED_TOGETHER = 64
# The end of a text stands for a word; no other word is empty.
END = b""


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words in their chunk's vocabulary."""

    def chunk():
        places = np.concatenate(texts)
        lengths = np.array([len(t) for t in texts], np.int32)
        learned = np.repeat(np.array(training, bool), lengths)
        words = list(vocabulary)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        # A word's number ends with the class of its last two bytes.
        hashes = hashes & ~np.uint64(ENDINGS - 1) | np.fromiter((sum(w[-2:]) % ENDINGS for w in words), np.uint64, len(words))
        counts = np.bincount(places[learned], minlength=len(words)).astype(np.uint32)
        binary = [pa.array([x.tobytes()], pa.binary()) for x in (lengths, places, hashes, counts)]
        return pa.RecordBatch.from_arrays([pa.array([ids], pa.list_(kind)), pa.array([training]), *binary], names=list("abcdef"))

    def fresh():
        return [], [], [], defaultdict(count().__next__)

    ids, training, texts, vocabulary = fresh()
    size = 0
    for batch in batches:
        kind = batch.schema.field(0).type
        for doc_id, learn, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = [*text.encode("utf-8", "replace").lower().split(), END]
            texts.append(np.fromiter(map(vocabulary.__getitem__, words), np.uint32, len(words)))
            ids.append(doc_id)
            training.append(bool(learn))
            size += len(words)
            if size >= CHUNK_TOKENS:
                yield chunk()
                ids, training, texts, vocabulary = fresh()
                size = 0
    if ids:
        yield chunk()


def _vocabularies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for number, hashes, counts in zip(*(c.to_pylist() for c in batch.columns)):
            hashes, counts = np.frombuffer(hashes, np.int64), np.frombuffer(counts, np.uint32).astype(np.int64)
            arrays = [np.full(len(hashes), number), np.arange(len(hashes)), hashes, counts]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=list("abcd"))


@dataclass
class Model:
    """Weights, frequent words' hashes (sorted, with their classes), and totals by class."""

    frequent: np.ndarray
    classes: np.ndarray
    weights: np.ndarray
    tokens: int = 0
    words: int = 0
    class_tokens: np.ndarray | None = None
    class_words: np.ndarray | None = None

    def classes_of(self, hashes: np.ndarray) -> np.ndarray:
        found = FREQUENT + (hashes & (ENDINGS - 1))
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            found = np.where(self.frequent[at] == hashes, self.classes[at], found)
        return found


def contexts(classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number for the classes of the two words before each word, and the class before those.

    ``CLASSES`` stands for what is before a text.
    """
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(classes)) - np.repeat(starts, lengths)
    found = []
    for back in (1, 2, 3):
        before = np.full(len(classes), CLASSES, np.int64)
        inside = np.flatnonzero(place >= back)
        before[inside] = classes[inside - back]
        found.append(before)
    return found[0] * BEFORE + found[1], found[2]


def feature_rows(number: np.ndarray) -> np.ndarray:
    """Weight rows of the last two words: the bias, each of their classes, and both together."""
    last, second = number // BEFORE, number % BEFORE
    singles = 1 + 2 * BEFORE
    pair = singles + (last * 1_000_003 + second * 7_919) % (THIRD - singles)
    return np.stack([np.zeros_like(last), 1 + last, 1 + BEFORE + second, pair], axis=1)


def logits(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of each line's weight rows, less their largest value."""
    total = weights[rows[:, 0]]
    for i in range(1, rows.shape[1]):
        total += weights[rows[:, i]]
    return total - total.max(axis=1, keepdims=True)


def third_logits(weights: np.ndarray) -> np.ndarray:
    return logits(weights, np.arange(THIRD, ROWS)[:, None])


def softmax_sums(two: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Softmax sum of every pair of a line of ``two`` and one of ``third``, both exponentials."""
    return np.maximum(two @ third.T, np.float32(1e-30))


def descend(weights: np.ndarray, squares: np.ndarray, number: np.ndarray, third: np.ndarray, classes: np.ndarray) -> None:
    """One pass of gradient updates over words given by their context and class.

    Equal contexts are taken together; each weight's step shrinks with its past gradients.
    """

    def counted(lines: np.ndarray, columns: np.ndarray, times: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        return np.bincount(lines * shape[1] + columns, times, shape[0] * shape[1]).reshape(shape).astype(np.float32)

    words, times = np.unique((number * BEFORE + third) * CLASSES + classes, return_counts=True)
    context, third, classes = words // (BEFORE * CLASSES), words // CLASSES % BEFORE, words % CLASSES
    distinct, first = np.unique(context, return_index=True)
    order = np.random.default_rng(len(words)).permutation(len(distinct))
    ends = np.append(first[1:], len(words))
    for at in range(0, len(order), BATCH):
        chosen = order[at : at + BATCH]
        rows = feature_rows(distinct[chosen])
        sizes = ends[chosen] - first[chosen]
        own = np.repeat(np.arange(len(chosen)), sizes)
        items = np.arange(sizes.sum()) + np.repeat(first[chosen] - (np.cumsum(sizes) - sizes), sizes)
        by_two, by_third = np.exp(logits(weights, rows)), np.exp(third_logits(weights))
        share = counted(own, third[items], times[items], (len(chosen), BEFORE)) / softmax_sums(by_two, by_third)
        gradient = by_two * (share @ by_third) - counted(own, classes[items], times[items], by_two.shape)
        changes = [(np.arange(THIRD, ROWS), by_third * (share.T @ by_two) - counted(third[items], classes[items], times[items], by_third.shape))]
        for i in range(rows.shape[1]):
            by_row = np.argsort(rows[:, i], kind="stable")
            touched, starts = np.unique(rows[by_row, i], return_index=True)
            changes.append((touched, np.add.reduceat(gradient[by_row], starts, axis=0)))
        for touched, change in changes:
            squares[touched] += change**2
            weights[touched] -= RATE * change / np.sqrt(squares[touched])


def _trained(shared):
    """A task's weights after all of its chunks, times its training words, in blocks of rows."""

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, seen = None, None, 0
        for batch in batches:
            for training, lengths, places, hashes in zip(*(c.to_pylist() for c in batch.columns)):
                model = shared.value
                if weights is None:
                    weights, squares = model.weights.copy(), np.full_like(model.weights, 1.0)
                lengths, places = np.frombuffer(lengths, np.int32), np.frombuffer(places, np.uint32)
                classes = model.classes_of(np.frombuffer(hashes, np.int64))[places]
                learned = np.repeat(np.array(training, bool), lengths)
                if learned.any():
                    number, third = contexts(classes, lengths)
                    descend(weights, squares, number[learned], third[learned], classes[learned])
                    seen += int(learned.sum())
        if seen:
            blocks = [weights[at : at + ROW_BLOCK].tobytes() for at in range(0, ROWS, ROW_BLOCK)]
            arrays = [pa.array(range(len(blocks)), pa.int64()), pa.array([seen] * len(blocks), pa.int64()), pa.array(blocks, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["block", "seen", "weights"])

    return trained


def _averaged(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Averages of the blocks that meet in a task, by the training words behind them."""
    sums: dict[int, list] = {}
    for batch in blocks:
        for block, seen, weights in zip(*(c.to_pylist() for c in batch.columns)):
            entry = sums.setdefault(block, [0, 0.0])
            entry[0] += seen
            entry[1] = entry[1] + np.frombuffer(weights, np.float32).astype(float) * seen
    if sums:
        seen = [entry[0] for entry in sums.values()]
        averages = [(total / words).astype(np.float32).tobytes() for words, total in sums.values()]
        arrays = [pa.array(list(sums), pa.int64()), pa.array(seen, pa.int64()), pa.array(averages, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, names=["block", "seen", "weights"])


def _train(chunks: DataFrame, counts: DataFrame) -> Model:
    spark = chunks.sparkSession
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).toPandas()
    order = np.argsort(top["word"].to_numpy(np.int64))
    model = Model(top["word"].to_numpy(np.int64)[order], order.astype(np.int64), np.zeros((ROWS, CLASSES), np.float32))
    rest = counts.where(~F.col("word").isin([int(w) for w in model.frequent])) if len(top) else counts
    totals = rest.groupBy(F.col("word").bitwiseAND(ENDINGS - 1).alias("ending")).agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toPandas()
    model.class_tokens, model.class_words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    model.class_tokens[FREQUENT + totals["ending"].to_numpy(np.int64)] = totals["tokens"]
    model.class_words[FREQUENT + totals["ending"].to_numpy(np.int64)] = totals["words"]
    model.tokens, model.words = int(top["count"].sum() + totals["tokens"].sum()), len(top) + int(totals["words"].sum())
    shares = model.class_tokens + 1.0
    shares[: len(top)] += top["count"].to_numpy()
    model.weights[0] = np.log(shares / shares.sum())
    for _ in range(PASSES):
        shared = Shared(spark, model)
        schema = "block long, seen long, weights binary"
        parts = chunks.select("training", "lengths", "places", "hashes").mapInArrow(_trained(shared), schema)
        # Averaging in groups first keeps the number of blocks that meet in a task low.
        groups = parts.withColumn("group", F.spark_partition_id() % AVERAGED_TOGETHER).repartition("block", "group")
        groups = groups.drop("group").mapInArrow(_averaged, schema)
        averages = groups.repartition("block").mapInArrow(_averaged, schema).collect()
        for row in averages:
            at = row["block"] * ROW_BLOCK
            model.weights[at : at + ROW_BLOCK] = np.frombuffer(row["weights"], np.float32).reshape(-1, CLASSES)
    return model


def _scored(shared, kind: pa.DataType):
    def scored(known: pa.Table, chunk: pa.Table) -> pa.Table:
        names = ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        kinds = [kind, pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        if not chunk.num_rows:
            return pa.table([pa.array([], k) for k in kinds], names=names)
        model, row = shared.value, chunk.to_pylist()[0]
        lengths, places = np.frombuffer(row["lengths"], np.int32), np.frombuffer(row["places"], np.uint32)
        hashes = np.frombuffer(row["hashes"], np.int64)
        counts = np.zeros(len(hashes), np.int64)
        counts[known["place"].to_numpy()] = known["count"].to_numpy()
        word_class = model.classes_of(hashes)
        share = (counts + 1.0) / (model.class_tokens + model.class_words + 1.0)[word_class]
        within = np.where(word_class < FREQUENT, 0.0, np.log10(share))
        base = np.log10((counts + 1.0) / (model.tokens + model.words + 1.0))
        classes = word_class[places]
        number, third = contexts(classes, lengths)
        distinct, which = np.unique(number, return_inverse=True)
        by_context = np.argsort(which, kind="stable")
        ends = np.cumsum(np.bincount(which, minlength=len(distinct)))
        by_third = third_logits(model.weights)
        chance, first = np.empty(len(places)), 0
        for at in range(0, len(distinct), 8_192):
            by_two = logits(model.weights, feature_rows(distinct[at : at + 8_192]))
            sums = np.log(softmax_sums(np.exp(by_two), np.exp(by_third)))
            last = ends[min(at + 8_192, len(distinct)) - 1]
            words = by_context[first:last]
            line, before, own = which[words] - at, third[words], classes[words]
            chance[words] = by_two[line, own] + by_third[before, own] - sums[line, before]
            first = last
        starts = np.cumsum(lengths) - lengths
        score = np.add.reduceat(chance / np.log(10) + within[places], starts)
        known_words = np.add.reduceat((counts > 0)[places].astype(np.int64), starts)
        columns = [row["ids"], lengths, known_words, np.full(len(lengths), model.tokens), np.add.reduceat(base[places], starts), score]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return scored


def score_texts(docs: DataFrame, id_column: str, text: str, training: str) -> DataFrame:
    """Log10 probability of every text, from a model of the texts where ``training`` is true.

    A-Z are lower-cased; a text is its words, parted by ASCII white space, and its end. A null
    text is an empty one: its end alone. Returns ``id``, ``n_tokens``, ``n_known`` (words that
    occur in training texts), ``train_tokens``, ``base_score`` (each word by its add-one
    frequency alone) and ``score``. A word that no training text has counts as one word of
    its class. Every row is scored, repeated ones too.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = docs.schema[id_column].dataType
    schema = f"ids array<{kind.simpleString()}>, training array<boolean>, lengths binary, places binary, hashes binary, counts binary"
    columns = [F.col(id_column), F.col(training), text_or_empty(text)]
    chunks = docs.select(*columns).mapInArrow(_encoded, schema)
    chunks = stored(chunks.withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    words = chunks.select("chunk", "hashes", "counts").mapInArrow(_vocabularies, "chunk long, place long, word long, count long")
    counts = stored(words.where("count > 0").groupBy("word").agg(F.sum("count").alias("count")), "words")
    shared = Shared(docs.sparkSession, _train(chunks, counts))
    known = words.select("chunk", "place", "word").join(counts.select("word", "count"), "word").select("chunk", "place", "count")
    payload = chunks.select("chunk", "ids", "lengths", "places", "hashes")
    result = f"id {kind.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return known.groupBy("chunk").cogroup(payload.groupBy("chunk")).applyInArrow(_scored(shared, to_arrow_type(kind)), result)
