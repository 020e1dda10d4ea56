"""What the text operators share: tables, working storage and connected components."""

from __future__ import annotations

import pickle
import tempfile
import uuid
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def working_folder(spark: SparkSession, name: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which all machines share.

    Only a local session without that setting gets a temporary folder of its own.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="run-")
        context.setCheckpointDir(base)
    return f"{base.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that nothing recomputes it.

    Row numbers and other results that depend on the order of rows stay as written,
    also when executors are lost later.
    """
    path = working_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Shared:
    """A broadcast value of the package's own classes, for workers that don't have the package.

    Plain broadcasts name a class by its module, which workers would have to import.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self.held = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self) -> Any:
        held = self.held.value
        # Each process unpickles it once.
        if "value" not in held:
            held["value"] = pickle.loads(held["pickled"])
        return held["value"]


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _measure(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has two long columns ``a`` and ``b``. Returns ``node`` and ``root``, one row
    a node, roots included. Each round hangs every node's larger neighbours, then its
    smaller ones, on its smallest neighbour until only stars are left; the number of
    links never grows and the minimum is aggregated before it is joined back, so a node
    with millions of links is no single task's work.
    """
    links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while (now := _measure(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        down = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        )
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        links = (
            down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least)
            .distinct()
            .checkpoint()
        )
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
