"""Joining many rows to a small dimension whose key has few distinct values.

Per-request views join request-month rows to the monthly summary on the month: a
key with only a few hundred values. A plain shuffle join would put each month's
rows in one task. A dimension whose measured size is small is broadcast; beyond that bound the dimension is replicated over ``salts`` copies and
the large side is spread over them by a hash of its own columns, so no task holds a
whole month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of its values, as text, up to which a dimension is broadcast.
BROADCAST_MAX_BYTES = 64 << 20
# Copies of an oversized dimension, and so the spread of each hot key.
SALTS = 64


def values_size(df: DataFrame) -> int:
    """Bytes of all values written as text, names of any length included."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def size_checked_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_MAX_BYTES,
    salts: int = SALTS,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys``, broadcasting ``small`` only when its
    values, measured by one aggregate job, take at most ``max_bytes``; otherwise salt."""
    if values_size(small) <= max_bytes:
        return big.join(F.broadcast(small), list(keys), how)
    salted_small = small.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    salted_big = big.withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts)).cast("int")
    )
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
