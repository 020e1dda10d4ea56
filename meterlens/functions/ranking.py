"""Consecutive 1-based positions over a sorted set of distinct keys.

Meter column order, month row numbers and year columns all need a dense position in
a total order. ``Window.orderBy`` without a partition would move every key into one
task; instead the keys are range-partitioned and sorted across tasks, and each
row's position is its partition's offset plus its index within the partition
(``zipWithIndex``). The sort's range partitioner is built once, so the counting pass
and the numbering pass see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sequential_positions(df: DataFrame, order_by: Sequence[str], name: str = "pos") -> DataFrame:
    """``df`` (distinct on ``order_by``) plus ``name``: its 1-based rank in that order.

    Strings compare by their UTF-8 bytes, which is code-point order, so ``'Total'``
    sorts before ``'total'``. NULL keys sort first.
    """
    ordered = df.orderBy(*[F.asc_nulls_first(c) for c in order_by])
    schema = T.StructType(ordered.schema.fields + [T.StructField(name, T.LongType(), False)])
    indexed = ordered.rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1] + 1))
    return ordered.sparkSession.createDataFrame(indexed, schema, verifySchema=False)
