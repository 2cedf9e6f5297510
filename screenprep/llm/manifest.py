"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of a tree per group, whose roots are the leaves of one
more tree.  Every node is the digest of up to three consecutive ones below it.

The trees are built in aligned blocks of 3**7 nodes.  A block is small enough
for a part of a task, its root is a node of the block above, and the levels of
a block need nothing of any other.  A received row that differs makes a new
version of the tree: it copies the ancestors of its leaf inside the block,
shares all other nodes, and goes on along the path of the block above.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenprep.operators.numbering import dense_row_ids
from screenprep.operators.relational import bounded_join
from screenprep.session import ensure_checkpoint_dir

WAYS = 3
LEVELS = 7
BLOCK = WAYS**LEVELS

NODE = "tree long, position long, nodes long, id long, digest string"
PATH = "tree long, position long, id long, digest string, path array<string>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Tree:
    """The levels of a block of nodes; ``whole`` if the block is a tree of its own, which ends with its root."""

    def __init__(self, nodes: list[str], whole: bool):
        self.levels = [nodes]
        while len(self.levels[-1]) > 1 if whole else len(self.levels) <= LEVELS:
            below = self.levels[-1]
            self.levels.append([digest("".join(below[k : k + WAYS])) for k in range(0, len(below), WAYS)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def path(self, at: int) -> list[str]:
        """What stands left and right of a node among its siblings, level by level."""
        found = []
        for level in self.levels[:-1]:
            first = at - at % WAYS
            found += ["".join(level[first:at]), "".join(level[at + 1 : first + WAYS])]
            at //= WAYS
        return found


def version(leaf: str, path: list[str]) -> list[str]:
    """The nodes that a version of the tree with another ``leaf`` has of its own, from the leaf to the root."""
    copied = [leaf]
    for left, right in zip(path[::2], path[1::2]):
        copied.append(digest(left + copied[-1] + right))
    return copied


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: every value as its UTF-8 length, a colon and its text; null as a dash."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in text)), 256)


def _by_block(rows: DataFrame, work: Callable[[list[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of every block, in order of position; ``rows`` start with tree, block and position."""
    names = [c.split()[0] for c in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
    kinds = [types[c.split()[1]] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]):
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, block in groupby(each, lambda row: row[:2]):
            made = list(work(list(block)))
            columns = zip(*made) if made else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "tree", "block").sortWithinPartitions("tree", "block", "position").mapInArrow(run, schema)


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def _above(nodes: DataFrame) -> DataFrame:
    """The roots of all blocks, as nodes of the next blocks above."""

    def work(block):
        tree, at, _, n, _ = block[0]
        yield tree, at, -(-n // BLOCK), None, Tree([row[4] for row in block], n <= BLOCK).root

    return _by_block(nodes.select("tree", _block(), "position", "nodes", "digest"), work, NODE).checkpoint()


def _climbed(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the nodes above them, block level by block level, until every tree has one."""
    stages, most = [nodes], nodes.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        stages.append(_above(stages[-1]))
        most = -(-most // BLOCK)
    return stages


def _below(nodes: DataFrame, above: DataFrame, top: bool) -> DataFrame:
    """The whole path of every node; ``above`` has those of the blocks' roots.

    ``digest`` becomes the root of the node's group, which in the ``top`` tree is the node itself.
    """

    def work(block):
        _, _, _, _, _, subroot, upper = block[0]
        tree = Tree([row[5] for row in block[1:]], block[1][3] <= BLOCK)
        for at, (in_, _, position, _, id_, own, _) in enumerate(block[1:]):
            yield in_, position, id_, own if top else subroot, tree.path(at) + upper

    return _by_block(_with_paths(nodes, above), work, PATH)


def _proofs(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Proof of every leaf, and the root of the version that has what was received in its place."""

    def work(block):
        _, _, _, _, _, subroot, upper, _ = block[0]
        tree = Tree([row[5] for row in block[1:]], block[1][3] <= BLOCK)
        for at, (_, _, _, _, id_, leaf, _, got) in enumerate(block[1:]):
            path = tree.path(at) + upper
            yield id_, leaf, subroot, path, version(got or leaf, path)[-1]

    return _by_block(_with_paths(leaves, above, "got"), work, "id long, leaf string, subroot string, proof array<string>, folded_root string")


def _with_paths(nodes: DataFrame, above: DataFrame, *more: str) -> DataFrame:
    """The rows of every block after one that has the path of the block's root."""
    nothing = lambda kind: F.lit(None).cast(kind)
    rows = nodes.select("tree", _block(), "position", "nodes", "id", "digest", nothing("array<string>").alias("path"), *more)
    first = above.select(
        "tree", F.col("position").alias("block"), F.lit(-1).cast("long").alias("position"), nothing("long").alias("nodes"), nothing("long").alias("id"), "digest", "path",
        *(nothing("string").alias(c) for c in more),
    )
    return first.union(rows)


def audited(docs: DataFrame, received: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source") -> DataFrame:
    """Check received rows against the manifest of ``docs``.

    Both tables need ``columns`` and ``key`` (a long); others are ignored.
    ``docs`` has one tree per value of ``group`` (null first, then by bytes),
    with its rows in order of ``key``.  A row of ``docs`` without a received one
    of equal key counts as received unchanged; of several, the one whose digest
    is smallest is checked.

    Returns for every row of ``docs``: ``key``, ``leaf`` (its digest),
    ``subroot`` (root of its group), ``root``, ``proof`` (texts left and right of
    its ancestors, from the leaf up), ``folded_root`` (root of the version with
    the received row) and ``verified`` (whether that is the root).  Repeated
    rows are leaves of their own.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    copies = received.select(F.col(key).alias("of"), row_digest(columns).alias("got")).groupBy("of").agg(F.min("got").alias("got"))
    leaves = docs.select(F.col(key).cast("long").alias("id"), F.col(group).cast("string").alias("group"), row_digest(columns).alias("digest"))
    leaves = leaves.join(copies, F.col("id") == F.col("of"), "left").drop("of")
    leaves = dense_row_ids(leaves.checkpoint(), ["group", "id", "digest"], "row")
    groups = leaves.groupBy(F.col("group").alias("in")).agg(F.min("row").alias("tree"), F.count("*").alias("nodes"))
    leaves = bounded_join(leaves, groups, F.col("group").eqNullSafe(F.col("in")))
    leaves = leaves.select("tree", (F.col("row") - F.col("tree")).alias("position"), "nodes", "id", "digest", "got").checkpoint()

    stages = _climbed(leaves.drop("got"))
    subroots = dense_row_ids(stages[-1].select(F.col("tree").alias("id"), "digest"), ["id"], "position")
    top = _climbed(subroots.select(F.lit(0).cast("long").alias("tree"), "position", F.lit(subroots.count()).cast("long").alias("nodes"), "id", "digest"))
    root = top[-1].first()
    root = root and root["digest"]

    paths = top[-1].select("tree", "position", "id", "digest", F.array().cast("array<string>").alias("path"))
    for nodes in top[-2::-1]:
        paths = _below(nodes, paths, top=True)
    paths = paths.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("position"), "digest", "path")
    for nodes in stages[-2:0:-1]:
        paths = _below(nodes, paths, top=False)
    found = _proofs(leaves, paths)
    verified = (F.col("folded_root") == F.lit(root)).alias("verified")
    return found.select(F.col("id").alias(key), "leaf", "subroot", F.lit(root).alias("root"), "proof", "folded_root", verified)
