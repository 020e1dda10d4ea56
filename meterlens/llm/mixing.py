"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is the amount of text that its weight asks for over the amount
that it has. Every document is repeated a Poisson-distributed number of times with that
mean: a hash of the document is the uniform number at which the distribution is
inverted, so the mix is the same each time. The copies are then shuffled globally.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.common import stored, text_or_empty

# A larger mean is the sum of several draws, each with at most this mean.
MEAN_STEP = 16.0


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """``source`` and ``size``: characters of its texts, and one for each text's end."""
    size = F.sum(F.length(text_or_empty(text)) + 1).cast("double")
    return docs.groupBy(F.col(source).alias("source")).agg(size.alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weights proportional to a power of each source's size: below 1, small sources gain."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def poisson_counts(means: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Poisson-distributed counts with the given means, fixed by 64-bit ``hashes``."""
    counts = np.zeros(len(means), np.int64)
    draws = np.ceil(means / MEAN_STEP).astype(np.int64)
    state = hashes.astype(np.int64).view(np.uint64)
    for draw in range(int(draws.max(initial=0))):
        state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(draw + 1)
        state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        uniform = ((state ^ (state >> np.uint64(31))) >> np.uint64(11)).astype(float) * 2.0**-53
        mean = np.where(draw < draws, means / np.maximum(draws, 1), 0.0)
        chance = np.exp(-mean)
        below, k = chance.copy(), 0
        # Beyond 100 the chance is under the resolution of the uniform number.
        while k < 100 and (more := uniform >= below).any():
            counts += more & (mean > 0)
            k += 1
            chance = chance * mean / k
            below += chance
    return counts


def mix(
    docs: DataFrame,
    weights: DataFrame,
    sizes: DataFrame | None = None,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
    total: float | None = None,
    seed: int = 42,
) -> DataFrame:
    """``docs`` repeated so that sources make up their share of ``weights``, in random order.

    ``weights`` has ``source`` (null is a source too) and ``weight``; a source without a
    positive weight is left out. ``total`` is the amount of text to aim for, that of
    ``docs`` by default. Rows that are equal in id and text get the same count. Columns
    stay as they are, empty and null texts count as one character.
    """
    sizes = sizes if sizes is not None else source_sizes(docs, source, text)
    rated = sizes.join(weights.where("weight > 0").withColumnRenamed("source", "named"), F.expr("source <=> named"))
    rated = stored(rated.select("source", "size", "weight"), "rates")
    all_weights, all_sizes = rated.agg(F.sum("weight"), F.sum("size")).first()
    if not all_weights:
        return docs.limit(0)
    target = total or all_sizes
    rate, of, key, copy = (f"_{n}_{'_'.join(docs.columns)}" for n in ("rate", "of", "key", "copy"))
    rates = rated.select(F.col("source").alias(of), (F.col("weight") / all_weights * target / F.col("size")).alias(rate))

    @F.pandas_udf("long")
    def counts(means: pd.Series, hashes: pd.Series) -> pd.Series:
        return pd.Series(poisson_counts(means.to_numpy(float), hashes.to_numpy()))

    def keyed(*more: Column) -> Column:
        return F.xxhash64(F.lit(seed), F.col(id_column), F.col(text), *more)

    copies = docs.join(rates, F.col(source).eqNullSafe(F.col(of))).withColumn(copy, counts(rate, keyed()))
    copies = copies.where(F.col(copy) > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
    shuffled = copies.withColumn(key, keyed(F.col(copy))).select(*docs.columns, key)
    return shuffled.repartition(key).sortWithinPartitions(key).select(*docs.columns)
