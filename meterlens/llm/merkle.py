"""Merkle trees over tables: one digest a table, and for every row a witness to check it by.

Rows are leaves of one tree a group, in a given order; the groups' roots are leaves of one
more tree. Each run of three nodes becomes a node, level by level; a level's last run may
be shorter.

Leaves are appended in order, one block of them after the other. A leaf's witness starts
empty and lies with the subtree that is still open; whenever later siblings complete that
subtree, the witnesses under it grow by them. Blocks hold a whole number of subtrees, so
they are built apart from each other, and their roots are then appended to a tree of
blocks in the same way, which extends the witnesses of all leaves in a block at once.
"""

from __future__ import annotations

import hashlib

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.joins import size_checked_join
from meterlens.llm.common import stored

ARITY = 3
# Levels built within a block, which holds ARITY**BLOCK_LEVELS nodes.
BLOCK_LEVELS = 8
BLOCK = ARITY**BLOCK_LEVELS


def row_digest(*columns: str | Column) -> Column:
    """SHA-256, in lower-case hex, of the columns' values, each with its length before it.

    A null counts as ``-``, so it differs from an empty text.
    """

    def part(column):
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def parent(digests: list[bytes]) -> bytes:
    """Digest of a run of nodes: SHA-256 of their digests as hex text."""
    return hashlib.sha256("".join(map(bytes.hex, digests)).encode()).digest()


class Appender:
    """A growing tree whose open subtrees hold the witnesses of the leaves below them.

    ``open[level]`` has up to ``ARITY - 1`` nodes that wait for their siblings. A node is its
    digest and the range of its leaves. A witness is one byte a level, telling how many
    siblings stand before and after, and the siblings' digests.
    """

    def __init__(self):
        self.open: list[list[tuple[bytes, int, int]]] = [[]]
        self.places: list[bytearray] = []
        self.siblings: list[bytearray] = []

    def append(self, digest: bytes) -> None:
        at = len(self.places)
        self.places.append(bytearray())
        self.siblings.append(bytearray())
        self._wait(0, (digest, at, at + 1))

    def _wait(self, level: int, node: tuple[bytes, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, last) in enumerate(run):
            place, others = i * ARITY + len(run) - 1 - i, b"".join(digests[:i] + digests[i + 1 :])
            for leaf in range(first, last):
                self.places[leaf].append(place)
                self.siblings[leaf] += others
        self._wait(level + 1, (parent(digests), run[0][1], run[-1][2]))

    def root(self, levels: int | None = None) -> bytes:
        """Complete the open subtrees, up to ``levels`` or until one node is left."""
        level = 0
        while level != levels and (levels is not None or len(self.open) > level + 1 or len(self.open[level]) > 1):
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def folded(leaf: bytes, places: bytes, siblings: bytes) -> bytes:
    """The root that a leaf and its witness lead to."""
    at = 0
    for place in places:
        before, after = divmod(place, ARITY)
        others = [siblings[i : i + 32] for i in range(at, at + 32 * (before + after), 32)]
        leaf = parent([*others[:before], leaf, *others[before:]])
        at += 32 * (before + after)
    return leaf


def _appended(table: pa.Table) -> pa.Table:
    """A block's nodes with their witnesses within the block and its top node."""
    table = table.sort_by("at")
    tree = Appender()
    for digest in table.column("digest").to_pylist():
        tree.append(digest)
    # A tree of one block ends at its root; larger ones go on above their blocks.
    top = tree.root(None if table.column("nodes")[0].as_py() <= BLOCK else BLOCK_LEVELS)
    grown = {"places": map(bytes, tree.places), "siblings": map(bytes, tree.siblings), "top": [top] * len(table)}
    for name, values in grown.items():
        table = table.append_column(name, pa.array(values, pa.binary()))
    return table


def _joined(rows: DataFrame, above: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join to a smaller table in which a tree may be null and may hold most of the rows."""
    above = above.withColumn("tree", F.struct("tree"))
    return size_checked_join(rows.withColumn("tree", F.struct("tree")), above, keys, ["at"]).withColumn("tree", F.col("tree.tree"))


def numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their place ``at`` in their ``tree``, by ``id``, and the tree's size ``nodes``.

    They are sorted over all tasks, and a task's nodes of a tree follow those of the tasks before.
    """
    order = [F.col(c).asc_nulls_first() for c in ("tree", "id", "digest")]
    rows = stored(nodes.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "sorted")
    rows = rows.withColumn("task", F.shiftright("at", 33))
    sizes = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("tree")
    before = F.sum("size").over(whole.orderBy("task")) - F.col("size")
    starts = sizes.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("nodes"))
    placed = _joined(rows, stored(starts, "starts"), ["tree", "task"])
    return placed.select(*nodes.columns, (F.col("at") + F.col("shift")).alias("at"), "nodes")


def witnessed(nodes: DataFrame) -> DataFrame:
    """Numbered ``nodes`` with their witness, ``places`` and ``siblings``, and their tree's root ``top``."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema.fields)
    block = F.floor(F.col("at") / BLOCK)
    done = nodes.groupBy("tree", block).applyInArrow(_appended, f"{fields}, places binary, siblings binary, top binary")
    done = stored(done, "blocks")
    if done.where(F.col("nodes") > BLOCK).isEmpty():
        return done
    # The blocks' tops make trees BLOCK times smaller, so this ends after a few turns.
    tops = done.where(F.col("at") % BLOCK == 0)
    above = witnessed(tops.select("tree", block.alias("at"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"), F.col("top").alias("digest")))
    return _extended(done.withColumn("block", block), above.withColumnRenamed("at", "block"), ["tree", "block"]).select(*done.columns)


def _extended(rows: DataFrame, above: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose witnesses go on with those of the nodes that ``above`` has for them."""
    more = above.select(*keys, *[F.col(c).alias(f"{c}_above") for c in ("places", "siblings", "top")])
    longer = {c: F.concat(c, f"{c}_above") for c in ("places", "siblings")}
    return _joined(rows, more, keys).withColumns(longer | {"subtop": F.col("top"), "top": F.col("top_above")})


def manifest(rows: DataFrame, tree: str, order: str, leaf: Column, keep: Column | None = None) -> DataFrame:
    """A leaf and its witness for every row, and the digests that stand for all rows.

    ``leaf`` is a row's digest in hex (see ``row_digest``). Rows with one value of ``tree``,
    null too, make a tree in ascending ``order``, nulls first and ties by digest; the trees'
    roots, by ``tree``, nulls first, make the last one. Returns ``id`` (the order column),
    ``tree``, ``leaf``, ``subroot``, ``root`` (hex), the witness from leaf to root in
    ``places`` and ``siblings``, and ``kept`` with the value of ``keep``. Repeated rows are
    a leaf each. An empty table has no root and gives no rows.
    """
    nodes = rows.select(
        F.col(tree).alias("tree"), F.col(order).alias("id"), F.unhex(leaf).alias("digest"), (F.lit(None) if keep is None else keep).cast("string").alias("kept")
    )
    leaves = witnessed(numbered(stored(nodes, "leaves")))
    roots = leaves.where("at = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("id"), F.col("top").alias("digest"))
    roots = witnessed(numbered(stored(roots, "roots"))).withColumn("tree", F.col("id"))
    whole = _extended(leaves, roots, ["tree"])
    names = {"leaf": "digest", "subroot": "subtop", "root": "top"}
    digests = [F.lower(F.hex(column)).alias(name) for name, column in names.items()]
    return whole.select("id", "tree", *digests, "places", "siblings", "kept")


def with_folded_root(witnesses: DataFrame, leaf: str, column: str) -> DataFrame:
    """The root, in ``column``, that the digest in ``leaf`` and each row's witness lead to.

    It equals the manifest's root only if the leaf is the one that the manifest was made of.
    """

    @F.pandas_udf("string")
    def fold(leaves: pd.Series, places: pd.Series, siblings: pd.Series) -> pd.Series:
        return pd.Series([folded(bytes.fromhex(a), p, s).hex() for a, p, s in zip(leaves, places, siblings)], dtype=object)

    return witnesses.withColumn(column, fold(leaf, "places", "siblings"))


def witness_digest() -> Column:
    """SHA-256 of a witness's sibling digests, from leaf to root and left to right."""
    return F.sha2(F.lower(F.hex("siblings")), 256)
