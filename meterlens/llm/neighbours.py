"""Approximate nearest neighbours by cross-polytope hashing.

Unit vectors are turned by fast pseudo-random rotations (three rounds of random signs and
a Hadamard transform) and assigned to the nearest signed axis. Each table has another
rotation. A query looks into the buckets of the axes nearest to it in every table, and
everything found there is ranked by exact Euclidean distance.

Eight tables with sixteen probes find over nine tenths of the ten nearest neighbours of
random 64-dimensional vectors, the hardest case; clustered vectors need fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.common import stored

# Index vectors compared together; larger buckets are split into blocks.
BLOCK = 2_048


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors, padded to a power of two, after a table's pseudo-random rotation."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    random = np.random.default_rng(1_000 + table)
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    for _ in range(3):
        out *= random.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), -1)
            half *= 2
        out /= np.sqrt(size)
    return out


def buckets(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector, nearest first."""
    turned = rotated(vectors, table)
    axes = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-axes, axis=1, kind="stable")[:, : min(probes, axes.shape[1])]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _bucketed(tables: int, probes: int):
    """Rows of (id, vector) to one row a table and probed bucket; vectors of one size a bucket."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(1)])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(rows))
                vectors = _matrix(part.column(1), size)
                unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                for table in range(tables):
                    found = buckets(unit, table, probes)
                    copies = part.take(pa.array(np.repeat(np.arange(len(rows)), found.shape[1])))
                    keys = [np.full(found.size, table), np.full(found.size, size), found.ravel()]
                    arrays = [*(pa.array(k.astype(np.int32)) for k in keys), *copies.columns]
                    yield pa.RecordBatch.from_arrays(arrays, names=["table", "size", "bucket", "id", "vector"])

    return assign


def nearest(queries: np.ndarray, ids: np.ndarray, block: np.ndarray, block_ids: np.ndarray, k: int):
    """(query, neighbour, distance) of each query's ``k`` nearest block vectors but itself.

    A matrix product preselects with a margin for its rounding; distances are then exact.
    """
    own, other = np.square(queries).sum(axis=1), np.square(block).sum(axis=1)
    squares = own[:, None] + other - 2 * queries @ block.T
    squares[ids[:, None] == block_ids] = np.inf
    margin = 1e-12 * (own + other.max())
    limit = np.partition(squares, min(k, len(block)) - 1, axis=1)[:, min(k, len(block)) - 1] + margin
    q, b = np.nonzero((squares <= limit[:, None]) & np.isfinite(squares))
    distance = np.sqrt(np.square(queries[q] - block[b]).sum(axis=1))
    order = np.lexsort((block_ids[b], distance, q))
    q, b, distance = q[order], b[order], distance[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return ids[q[keep]], block_ids[b[keep]], distance[keep]


def _ranked(k: int):
    """Streams sorted rows: a block's index vectors come first, its queries after them."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, block, block_ids = None, [], []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(5)], axis=1)
            cuts = np.append(np.flatnonzero(np.any(np.diff(keys, axis=0, prepend=keys[:1] - 1), axis=1)), len(keys))
            for first, last in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(first, last - first)
                vectors, ids = _matrix(part.column(6), keys[first, 1]), part.column(5).to_numpy()
                if tuple(keys[first, :4]) != key:
                    key, block, block_ids = tuple(keys[first, :4]), [], []
                if not keys[first, 4]:
                    block.append(vectors)
                    block_ids.append(ids)
                elif block:
                    found, those = np.concatenate(block), np.concatenate(block_ids)
                    for at in range(0, len(ids), 1_000):
                        rows = nearest(vectors[at : at + 1_000], ids[at : at + 1_000], found, those, k)
                        yield pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["query_id", "vec_id", "score"])

    return rank


def _search(index: DataFrame, queries: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    kind = "table int, size int, bucket int, id long, vector array<double>"
    key = ["table", "size", "bucket"]
    members = stored(index.mapInArrow(_bucketed(tables, 1), kind), "buckets")
    blocks = members.groupBy(key).agg((F.count("*") / BLOCK + 1).cast("int").alias("blocks"))
    asked = queries.mapInArrow(_bucketed(tables, probes), kind).join(blocks, key)
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    order = [*key, "block", "asks"]
    rows = members.withColumn("asks", F.lit(0)).select(*order, "id", "vector").union(
        asked.withColumn("asks", F.lit(1)).select(*order, "id", "vector")
    )
    dealt = rows.repartition(*key, "block").sortWithinPartitions(*order)
    found = dealt.mapInArrow(_ranked(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 8, probes: int = 16
) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of the ``queries``, other than itself.

    Both have a long ``id`` and a numeric array ``vector``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and the Euclidean distance ``score``; ties go to the smaller id.
    Vectors that are null, zero or hold a null, NaN or infinite component take no part, nor
    do null ids; vectors are compared with those of their own length. Of equal vectors only
    the ``k + 1`` smallest ids can be among the nearest, so only those are indexed. Queries
    for which too few neighbours turn up look into every bucket of one table instead.
    """
    value = F.transform("vector", lambda x: x.cast("double"))
    usable = F.expr("id is not null and vector is not null and exists(vector, x -> x <> 0)") & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    copies = Window.partitionBy("vector").orderBy("id")
    index = vectors.select(F.col("id").cast("long").alias("id"), value.alias("vector")).where(usable)
    index = index.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "vector")
    index = stored(index, "vectors")
    queries = stored(queries.select(F.col("id").cast("long").alias("id"), value.alias("vector")).where(usable), "queries")
    found = stored(_search(index, queries, k, tables, probes), "neighbours")
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stored(queries.join(enough, "id", "left_anti"), "queries")
    if short.isEmpty():
        return found
    return found.join(short, F.col("query_id") == F.col("id"), "left_anti").unionByName(_search(index, short, k, 1, 1 << 30))
