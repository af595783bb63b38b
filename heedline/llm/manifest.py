"""A manifest of a dataset: hash trees whose root stands for every record, and for each record the proof that it belongs.

The records of each series are the leaves of a tree in which every eight
neighbours become one hash; the trees' roots are the leaves of a last tree.
A record's proof lists the hashes beside its way up to the root.

Tasks build aligned blocks of a tree by appending leaves one by one.  When a
subtree is complete, the proofs of all records below it grow by its siblings.
The roots of the blocks are then appended in the same way, until one is left, and
what their proofs gained is handed down to the records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedline.llm.common import stored
from heedline.operators.sizing import broadcast_if_bounded

FANOUT = 8
#: Tasks build subtrees of this height: 4,096 leaves.
BLOCK_HEIGHT = 4
_PATH = "array<struct<before: string, after: string>>"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class Step(NamedTuple):
    """The siblings' hashes on both sides of a node, joined."""

    before: str
    after: str


class Subtree(NamedTuple):
    digest: str
    witnesses: list[list[Step]]  # of the leaves below, from the bottom up to this node


class Appended:
    """A tree that grows leaf by leaf; each leaf's witness is a list that fills up as its siblings are completed."""

    def __init__(self) -> None:
        self.open: list[list[Subtree]] = []

    def append(self, leaf: str) -> list[Step]:
        witness: list[Step] = []
        self._place(0, Subtree(leaf, [witness]))
        return witness

    def _place(self, level: int, node: Subtree) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [node.digest for node in run]
        for i, node in enumerate(run):
            step = Step("".join(digests[:i]), "".join(digests[i + 1:]))
            for witness in node.witnesses:
                witness.append(step)
        self._place(level + 1, Subtree(digest(*digests), [w for node in run for w in node.witnesses]))

    def root(self, height: int = 0) -> str:
        """Complete what is open, up to a single node, and on to ``height`` if that is higher."""
        level = 0
        while level < height or level < len(self.open) - 1 or len(self.open[level]) != 1:
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0].digest


def record_digest(*fields: str | Column) -> Column:
    """The hash of a record: each field as its length in UTF-8 bytes, a colon and its text, NULL as a hyphen."""
    texts = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    return F.sha2(F.concat(*(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
                             for text in texts)), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the manifest's only if the record is unchanged."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 within each tree in the given order, and ``nodes``, the tree's size; nothing is sorted in one task."""
    ordered = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()))
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    parts = stored(parts.select("tree", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                                F.sum("n").over(Window.partitionBy("tree")).alias("nodes")))
    return (ordered.join(broadcast_if_bounded(parts), ["tree", "part"])
            .withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("part", "at", "first", "before"))


def _built(table: pa.Table, block_height: int) -> tuple[pa.Table, list[list[Step]], str]:
    """A block's nodes in order, their witnesses within it and its root."""
    table = table.sort_by("place")
    tree = Appended()
    witnesses = [tree.append(node) for node in table.column("digest").to_pylist()]
    whole = table.column("nodes")[0].as_py() > FANOUT ** block_height  # then other blocks stand beside it
    return table, witnesses, tree.root(block_height if whole else 0)


def _block(block_height: int) -> Column:
    return F.floor(F.col("place") / FANOUT ** block_height).alias("block")


def _levels(leaves: DataFrame, block_height: int) -> list[DataFrame]:
    """The nodes of all trees, block level by block level: first the leaves, last one node for each tree."""

    def reduce(table: pa.Table) -> pa.Table:
        ordered, _, root = _built(table, block_height)
        nodes = -(-ordered.column("nodes")[0].as_py() // FANOUT ** block_height)
        return pa.table({"tree": ordered.column("tree")[:1], "place": ordered.column("block")[:1],
                         "nodes": pa.array([nodes], pa.int64()), "digest": [root]})

    levels = [leaves]
    while (levels[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        nodes = levels[-1].select("tree", _block(block_height), "place", "nodes", "digest")
        levels.append(stored(nodes.groupBy("tree", "block").applyInArrow(reduce, "tree string, place long, nodes long, digest string")))
    return levels


def _handed_down(nodes: DataFrame, above: DataFrame, block_height: int) -> DataFrame:
    """``nodes`` with ``path``, ``subroot`` and ``root``: their witnesses in their block, then that of the block's root."""

    def extend(table: pa.Table, block: pa.Table) -> pa.Table:
        ordered, witnesses, _ = _built(table, block_height)
        higher = block.column("path")[0].as_py()
        paths = [[step._asdict() for step in witness] + higher for witness in witnesses]
        ends = {name: pa.array([block.column(name)[0].as_py()] * len(ordered), pa.string()) for name in ("subroot", "root")}
        step = pa.struct([("before", pa.string()), ("after", pa.string())])
        return ordered.drop_columns("block").append_column("path", pa.array(paths, pa.list_(step))) \
            .append_column("subroot", ends["subroot"]).append_column("root", ends["root"])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema]
    schema = ", ".join([*columns, f"path {_PATH}", "subroot string", "root string"])
    blocks = above.select("tree", F.col("place").alias("block"), "path", "subroot", "root")
    return (nodes.withColumn("block", _block(block_height)).groupBy("tree", "block")
            .cogroup(blocks.groupBy("tree", "block")).applyInArrow(extend, schema))


def with_proofs(records: DataFrame, record_id: str, series: str, leaf: str = "leaf",
                block_height: int = BLOCK_HEIGHT) -> DataFrame:
    """The records with ``subroot`` (their series' root), ``root`` (the manifest's) and ``path`` (their proof).

    ``leaf`` holds each record's hash, see ``record_digest``.  The leaves of a
    series ascend by id, those with equal ids by hash, NULL first; series ascend by their UTF-8
    bytes, the one of NULL first.  Records that are repeated are leaves of their
    own.  Keep ``records`` narrow: they are shuffled, texts aren't needed.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in records.columns)).alias("record")  # whatever the columns are called
    tree = F.when(F.col(series).isNull(), "").otherwise(F.concat(F.lit("="), F.col(series).cast("string")))
    rows = stored(records.select(tree.alias("tree"), F.col(record_id).alias("id"), F.col(leaf).alias("digest"),
                                 F.monotonically_increasing_id().alias("row"), kept))
    levels = _levels(stored(_numbered(rows, ["id", "digest", "row"]).drop("id", "row")), block_height)
    one_each = levels[-1].select("tree", "digest")
    top = _levels(stored(_numbered(one_each.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"])),
                  block_height)
    no_steps = F.array().cast(_PATH).alias("path")
    known = top[-1].select("*", no_steps, F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(top[:-1]):
        known = stored(_handed_down(nodes, known, block_height))
    known = known.select(F.col("of").alias("tree") if "of" in known.columns else "tree", F.lit(0).cast("long").alias("place"),
                         "path", F.col("digest").alias("subroot"), "root")
    if len(levels) == 1:  # each series has a single record
        return levels[0].join(known.drop("place"), "tree").select("record.*", "subroot", "root", "path")
    for nodes in reversed(levels[1:-1]):
        known = stored(_handed_down(nodes, known, block_height))
    return _handed_down(levels[0], known, block_height).select("record.*", "subroot", "root", "path")


def audit(records: DataFrame, record_id: str, series: str, fields: list[str], found: dict[str, str]) -> DataFrame:
    """Check records against the manifest of what they were.

    ``fields`` make up a record; ``found`` names, for some of them, the column that
    holds what the field is now.  Returns for each record its id, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (the hash of all hashes in its proof, from the
    bottom up and from left to right), ``folded_root`` (where the record as it is now leads to) and
    ``verified``, whether that is the root.
    """
    leaves = records.select(F.col(record_id).alias("id"), F.col(series).alias("series"), record_digest(*fields).alias("leaf"),
                            record_digest(*(found.get(field, field) for field in fields)).alias("now"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return (with_proofs(leaves, "id", "series")
            .select(F.col("id").alias(record_id), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded_root(F.col("now"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
