"""Keeping stored summaries current by merging newly loaded batches.

Readings land in load batches. Each refresh run finds the batches (by ``batch_id``,
in ``loaded_at`` order) that no committed run has merged, aggregates only their
rows into mergeable state, and combines that with the stored state by grouping the
union again. Late rows simply update the (month, meter) or (year, weekday, meter)
group they fall in, however old.

State and the list of batches a run merged are written into one version folder and
committed together under the number after the commit they build on. A number can be
taken once, so of two runs that overlap one commits and the other starts again from
the new state. A run that stops before committing leaves nothing that counts.

Mergeable state:

* monthly: ``day_mask`` (OR of day-of-month bits of positive readings) and the
  energy sum; merging ORs masks and sums sums (NULL if all NULL, NaN if any NaN);
* weekday: the positive-energy sum per (year, weekday, meter).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions.calendar import METER, USAGE, ntz_literal
from meterlens.functions.joins import size_checked_join
from meterlens.operators import summaries
from meterlens.plans import storage
from meterlens.sources.readings import LOADED_READING_SCHEMA


@dataclass(frozen=True)
class SummaryKind:
    keys: tuple[str, ...]
    state: Callable[[DataFrame], DataFrame]
    merge: tuple
    publish: Callable[[DataFrame], DataFrame]


def _monthly_merge():
    return (F.bit_or("day_mask").alias("day_mask"), F.sum(USAGE).alias(USAGE))


def _weekday_merge():
    return (F.sum(USAGE).alias(USAGE),)


MONTHLY = SummaryKind(("month", METER), summaries.monthly_state, "monthly", summaries.monthly_from_state)
WEEKDAY = SummaryKind(("year_num", "day_no", METER), summaries.weekday_state, "weekday", summaries.weekday_from_state)

_MERGES = {"monthly": _monthly_merge, "weekday": _weekday_merge}


class IncrementalSummary:
    """A stored summary under ``root`` that each :meth:`refresh` brings up to date."""

    def __init__(self, spark: SparkSession, root: str, kind: SummaryKind = MONTHLY):
        self.spark = spark
        self.root = root
        self.kind = kind

    def _versions(self) -> list[str]:
        return storage.numbered_versions(self.spark, self.root)

    def merged_batches(self) -> DataFrame:
        """``batch_id, loaded_at`` of every batch merged by a committed run."""
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], "batch_id bigint, loaded_at timestamp_ntz")
        return self.spark.read.parquet(*[f"{v}/batches" for v in versions])

    def state(self) -> DataFrame | None:
        versions = self._versions()
        return self.spark.read.parquet(f"{versions[-1]}/state") if versions else None

    def pending_batches(self, readings: DataFrame, max_batches: int | None = None) -> DataFrame:
        """Batches present in ``readings`` that no committed run has merged, oldest first.

        Every stored batch id is compared with the merged ones, so batches count
        whatever order they landed in.
        """
        merged = self.merged_batches().select("batch_id")
        batches = readings.select("batch_id", "loaded_at").distinct()
        pending = batches.join(merged, "batch_id", "left_anti")
        if max_batches is not None:
            pending = pending.orderBy("loaded_at", "batch_id").limit(max_batches)
        return pending

    def refresh(
        self,
        readings: DataFrame,
        max_batches: int | None = None,
        before_commit: Callable[[str], None] | None = None,
    ) -> str | None:
        """Merge pending batches of ``readings`` (all five stored columns).

        ``max_batches`` bounds the batches one run takes, in ``loaded_at`` order.
        ``before_commit`` is called with the written, not yet committed version
        folder. Returns the committed version, or None when nothing was pending.
        """
        base = self._versions()
        version = storage.new_version(self.root)
        pending = self.pending_batches(readings, max_batches)
        pending.write.parquet(f"{version}/batches")
        taken = self.spark.read.parquet(f"{version}/batches")
        if taken.isEmpty():
            return None
        ids = taken.select("batch_id")
        # All rows of a batch share its landing time, so the earliest landing time of
        # the taken batches bounds the rows to read; the bound reaches the scan.
        first_landed = taken.agg(F.min("loaded_at")).first()[0]
        recent = readings.where(F.col("loaded_at") >= ntz_literal(first_landed))
        # The batch list is counted: broadcast when small, else salted, so a batch
        # holding a large share of the rows is still read by many tasks.
        rows = size_checked_join(
            recent, ids, ["batch_id"], spread_by=["end_date_time", "meter_name"], how="left_semi"
        )
        delta = self.kind.state(rows)
        previous = self.spark.read.parquet(f"{base[-1]}/state") if base else None
        combined = delta if previous is None else previous.unionByName(delta)
        merged = combined.groupBy(*self.kind.keys).agg(*_MERGES[self.kind.merge]())
        merged.write.parquet(f"{version}/state")
        if before_commit is not None:
            before_commit(version)
        if not storage.commit_numbered(self.spark, self.root, len(base) + 1, version):
            return self.refresh(readings, max_batches, before_commit)
        return version

    def published(self) -> DataFrame:
        """The stored summary in its published columns (empty before the first merge)."""
        state = self.state()
        if state is None:
            empty = self.spark.createDataFrame([], LOADED_READING_SCHEMA)
            state = self.kind.state(empty.select("end_date_time", "meter_name", "total_usage_kwh"))
        return self.kind.publish(state)
