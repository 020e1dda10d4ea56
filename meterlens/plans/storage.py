"""Atomic publishing of tables as committed version folders.

A published table is a root folder of versions. Each run writes a fresh folder
``version-<utc stamp>-<random>`` and, only after every part is fully written,
creates an empty ``_COMMITTED`` marker in it. Readers only ever look at committed
versions, so they never see a half-written table, and a run that stops midway
leaves an uncommitted folder that is simply ignored. Nothing is deleted or renamed;
retention of old versions is left to the operator.

Paths go through the Hadoop file-system API of the session, so the same code works
on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"
PREFIX = "version-"
# The kind of storage whose files can have two names.
HARD_LINKS = "file"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    p, fs = _fs(spark, path)
    fs.create(p, False).close()


def stamp() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_version(root: str) -> str:
    """Path of a fresh, not yet existing version folder under ``root``."""
    return f"{root.rstrip('/')}/{PREFIX}{stamp()}"


def commit(spark: SparkSession, version: str) -> None:
    touch(spark, f"{version}/{MARKER}")


def is_committed(spark: SparkSession, version: str) -> bool:
    return exists(spark, f"{version}/{MARKER}")


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of ``root``, oldest first."""
    names = [c for c in list_children(spark, root) if c.rsplit("/", 1)[-1].startswith(PREFIX)]
    return [v for v in names if is_committed(spark, v)]


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def publish(df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new committed version of the table at ``root``."""
    version = new_version(root)
    df.write.mode("errorifexists").format(fmt).save(f"{version}/data")
    commit(df.sparkSession, version)
    return version


def move_once(spark: SparkSession, source: str, target: str) -> bool:
    """Give a complete file another name; False if a file has that name already.

    On HDFS this is one atomic step, and so is the hard link that local disks get. Object
    stores that copy and delete instead don't keep two runs apart here: keep tables with
    numbered commits on one of the others.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    (a, fs), (b, _) = _fs(spark, source), _fs(spark, target)
    try:
        if fs.getScheme() == HARD_LINKS:
            paths = [jvm.java.io.File(p.toUri().getPath()).toPath() for p in (b, a)]
            jvm.java.nio.file.Files.createLink(*paths)
        else:
            never_over = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri()).rename(a, b, never_over)
    except Py4JJavaError:
        if fs.exists(b):
            return False
        raise
    return True


def commit_numbered(spark: SparkSession, root: str, number: int, version: str) -> bool:
    """Make ``version`` the ``number``-th commit of ``root``; False if another run was first.

    The commit is a file that holds the version's name. It is written beside the version and
    only gets its number once it is complete, so a run that stops in between leaves nothing
    that readers or later runs could trip over.
    """
    entry, fs = _fs(spark, f"{version}/commit-{stamp()}")
    out = fs.create(entry, False)
    out.write(bytearray(version.rsplit("/", 1)[-1].encode()))
    out.close()
    commits, _ = _fs(spark, f"{root.rstrip('/')}/commits")
    fs.mkdirs(commits)
    return move_once(spark, str(entry.toString()), f"{root.rstrip('/')}/commits/{number:010d}")


def numbered_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders of the numbered commits of ``root``, in order."""
    folder, fs = _fs(spark, f"{root.rstrip('/')}/commits")
    if not fs.exists(folder):
        return []
    versions = []
    for status in sorted(fs.listStatus(folder), key=lambda s: s.getPath().getName()):
        file = fs.open(status.getPath())
        versions.append(f"{root.rstrip('/')}/{spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, 'UTF-8')}")
        file.close()
    return versions


def read_latest(spark: SparkSession, root: str, part: str = "data", fmt: str = "parquet") -> DataFrame:
    """The newest committed version of a published table."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.format(fmt).load(f"{version}/{part}")


def scratch_root(spark: SparkSession, name: str) -> str:
    """A folder for a job's outputs under the cluster's shared checkpoint folder.

    The folder comes from the session's ``spark.checkpoint.dir`` (or the context's
    checkpoint directory); each call returns a new sub-folder so runs never share
    output paths.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return f"{base.rstrip('/')}/meterlens/{name}/{stamp()}"
