"""An exactly-once changelog sink for streaming aggregations in update mode.

Each micro-batch's updated groups are written by ``foreachBatch`` into
``epoch-<n>/attempt-<id>`` and committed with a marker. A micro-batch replayed after
a restart finds its epoch already committed and writes nothing, so every epoch is
stored once without deleting anything. The current table is, per key, the row from
the newest epoch that touched it. ``compact`` folds the epochs into a committed
snapshot so that reading the table does not slow down as the stream ages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.plans import storage

EPOCH = "_epoch"


def _epoch_dir(root: str, epoch_id: int) -> str:
    return f"{root.rstrip('/')}/epoch-{epoch_id:012d}"


class ChangelogSink:
    """``foreachBatch`` writer of committed per-epoch outputs.

    ``parts`` maps a part name to a function turning the micro-batch into the rows
    to store under that name (by default one part, ``rows``, with the batch as is).
    """

    def __init__(self, root: str, parts: dict | None = None):
        self.root = root
        self.parts = parts or {"rows": lambda df: df}

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        epoch = _epoch_dir(self.root, epoch_id)
        if any(storage.is_committed(spark, a) for a in storage.list_children(spark, epoch)):
            return
        attempt = f"{epoch}/attempt-{storage.stamp()}"
        batch = batch.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
        if len(self.parts) > 1:
            batch = batch.persist()
        try:
            for name, make in self.parts.items():
                make(batch).write.parquet(f"{attempt}/{name}")
        finally:
            if len(self.parts) > 1:
                batch.unpersist()
        storage.commit(spark, attempt)


def _epoch_number(path: str) -> int:
    return int(path.rstrip("/").rsplit("epoch-", 1)[-1])


def _snapshot_epoch(path: str) -> int:
    return int(path.rstrip("/").rsplit("snapshot-", 1)[-1].split("-", 1)[0])


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """The committed snapshot covering the most epochs, if any."""
    snaps = [
        c for c in storage.list_children(spark, root)
        if c.rsplit("/", 1)[-1].startswith("snapshot-") and storage.is_committed(spark, c)
    ]
    return max(snaps, key=_snapshot_epoch) if snaps else None


def committed_parts(spark: SparkSession, root: str, part: str = "rows") -> list[str]:
    """Paths to read for ``part``: the newest snapshot, then the first committed
    attempt of every later epoch."""
    snapshot = latest_snapshot(spark, root)
    after = _snapshot_epoch(snapshot) if snapshot else -1
    paths = [f"{snapshot}/{part}"] if snapshot else []
    for epoch in storage.list_children(spark, root):
        if "/epoch-" not in epoch or _epoch_number(epoch) <= after:
            continue
        attempts = [a for a in storage.list_children(spark, epoch) if storage.is_committed(spark, a)]
        if attempts:
            paths.append(f"{attempts[0]}/{part}")
    return paths


def read_changes(spark: SparkSession, root: str, part: str = "rows") -> DataFrame | None:
    paths = committed_parts(spark, root, part)
    return spark.read.parquet(*paths) if paths else None


def compact(
    spark: SparkSession, root: str, keys: Sequence[str] | None, parts: Sequence[str] = ("rows",)
) -> str | None:
    """Fold every committed epoch into one committed snapshot and return its path.

    With ``keys`` (an update-mode changelog) the snapshot keeps the newest row per
    key; without (an append-only log) it keeps every row. All ``parts`` of the log go
    into the same snapshot. Readers then read the snapshot and only the epochs after
    it, so reading cost stops growing with the stream's age. Epoch folders are left
    in place.
    """
    first = committed_parts(spark, root, parts[0])
    epochs = [_epoch_number(p.split("/attempt-")[0]) for p in first if "/attempt-" in p]
    if not epochs:
        return latest_snapshot(spark, root)
    snapshot = f"{root.rstrip('/')}/snapshot-{max(epochs):012d}-{storage.stamp()}"
    for part in parts:
        changes = spark.read.parquet(*committed_parts(spark, root, part))
        rows = latest_rows(changes, keys, keep_epoch=True) if keys else changes
        rows.write.parquet(f"{snapshot}/{part}")
    storage.commit(spark, snapshot)
    return snapshot


def latest_rows(changes: DataFrame, keys: Sequence[str], keep_epoch: bool = False) -> DataFrame:
    """Per key, the values from the newest epoch that updated it.

    NULL keys form their own groups, as in the aggregation that produced them.
    """
    values = [c for c in changes.columns if c not in set(keys) | {EPOCH}]
    carried = values + ([EPOCH] if keep_epoch else [])
    newest = F.max_by(F.struct(*carried), F.col(EPOCH))
    return changes.groupBy(*keys).agg(newest.alias("_v")).select(
        *keys, *[F.col(f"_v.{v}").alias(v) for v in carried]
    )
