"""A Merkle manifest of a dataset: one root vouches for every row, and a short witness ties each row to it.

Rows form a tree for each group, and the groups' roots form the tree on top.
Leaves are appended in order.  A finished subtree stays open until its sibling
is finished too; each then adds the other's root to the witnesses of its
leaves.  Aligned blocks of leaves grow like this in parallel, and their roots
are appended to the next tree in the same way.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from dockwise.llm.text import durable

HEIGHT = 12  # of the subtree that one task grows at a time: 4,096 leaves
SMALL = 10_000  # rows of a table that may be broadcast, each with a witness of one or two kilobytes
# A witness has an entry for each level: the sibling's digest after a sign for its side, or nothing for a node without one.
LEFT, RIGHT = "<", ">"


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class WitnessedTree:
    """A tree that grows leaf by leaf and keeps the witness of every leaf up to date."""

    def __init__(self) -> None:
        self.count = 0
        self.open: list[tuple[str, int] | None] = []  # for each level, a subtree without its sibling: root and first leaf
        self.levels: list[list[str]] = []  # for each level, the witness entries of all leaves

    def append(self, leaf: str) -> None:
        for entries in self.levels:
            entries.append("")
        node, level, self.count = (leaf, self.count), 0, self.count + 1
        while level < len(self.open) and self.open[level]:
            node, self.open[level] = self._joined(level, self.open[level], node), None
            level += 1
        if level == len(self.open):
            self.open.append(None)
            self.levels.append([""] * self.count)
        self.open[level] = node

    def _joined(self, level: int, left: tuple[str, int], right: tuple[str, int]) -> tuple[str, int]:
        entries = self.levels[level]
        entries[left[1] : right[1]] = [RIGHT + right[0]] * (right[1] - left[1])
        entries[right[1] :] = [LEFT + left[0]] * (self.count - right[1])
        return _digest(left[0], right[0]), left[1]

    def close(self, height: int | None = None) -> tuple[str, list[tuple[str, ...]]]:
        """The root and each leaf's witness; a node without a sibling is hashed alone, up to ``height`` or the top."""
        full = len(self.open) - 1
        top = height if height is not None else full + any(self.open[:full])
        node = None
        for level in range(top):
            left = self.open[level] if level <= full else None
            if level > full:
                self.levels.append([""] * self.count)
            if node and left:
                node = self._joined(level, left, node)
            elif node or left:
                digest, first = node or left
                node = _digest(digest), first
        return (node or self.open[top])[0], list(zip(*self.levels[:top])) if top else [()] * self.count


def leaf_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    sibling = lambda entry: F.substring(entry, 2, 64)
    return F.aggregate(
        witness,
        leaf,
        lambda node, entry: F.sha2(
            F.when(entry.startswith(LEFT), F.concat(sibling(entry), node)).otherwise(F.concat(node, sibling(entry))), 256
        ),
    )


def witness_digest(witness: Column) -> Column:
    """SHA-256 of the siblings' digests in a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda entry: F.substring(entry, 2, 64)), ""), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their tree (from 0) and the tree's ``size``."""
    # The written rows keep their partitions, so numbers taken from these stay the same when read again.
    by = ["tree", *order, "digest"]
    kept = durable(nodes.repartitionByRange(*by).sortWithinPartitions(*by)).withColumn("at", F.monotonically_increasing_id())
    part = F.shiftright("at", 33).alias("part")
    # A row for each partition and tree: sorted, so about as many as there are of both.
    counts = kept.groupBy("tree", part).agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select(F.col("tree").alias("of"), "part", (before - F.col("first")).alias("offset"), F.sum("rows").over(whole).alias("size"))
    met = kept.join(offsets, F.col("tree").eqNullSafe(F.col("of")) & (F.shiftright("at", 33) == F.col("part")))
    return met.withColumn("place", F.col("at") + F.col("offset")).drop("at", "of", "part", "offset")


def _looked_up(found: DataFrame) -> DataFrame:
    """``found``, written once and marked for a broadcast if it has few rows."""
    found = durable(found)
    return F.broadcast(found) if found.count() <= SMALL else found


def _grown(placed: DataFrame) -> DataFrame:
    """``placed`` nodes (tree, digest, place, size and others) with witness and root of their aligned block."""

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree = WitnessedTree()
        for leaf in block.column("digest").to_pylist():
            tree.append(leaf)
        alone = block.column("size")[0].as_py() <= 1 << HEIGHT
        root, witnesses = tree.close(None if alone else HEIGHT)
        return block.append_column("witness", pa.array(witnesses, pa.list_(pa.string()))).append_column("root", pa.array([root] * len(block)))

    schema = StructType([*placed.schema.fields]).add("witness", ArrayType(StringType())).add("root", StringType())
    return placed.groupBy("tree", F.shiftright("place", HEIGHT)).applyInArrow(grow, schema)


def _witnessed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` (tree, digest, the columns of ``order`` and others) with witness and root of their tree."""
    placed = _placed(nodes, order)
    tallest = placed.agg(F.max("size")).first()[0] or 0
    steps = [_grown(placed)]
    while tallest > 1 << HEIGHT:  # the blocks' roots are the leaves of a tree of their own
        tallest = -(-tallest // (1 << HEIGHT))
        roots = steps[-1].where((F.col("place") % (1 << HEIGHT) == 0) & (F.col("size") > 1 << HEIGHT))
        blocks = F.ceil(F.col("size") / (1 << HEIGHT)).alias("size")
        steps.append(_grown(roots.select("tree", F.col("root").alias("digest"), F.shiftright("place", HEIGHT).alias("place"), blocks)))
    found = steps.pop()
    while steps:
        above = _looked_up(
            found.select(F.col("tree").alias("of"), F.col("place").alias("block"), F.col("witness").alias("more"), F.col("root").alias("top"))
        )
        same = F.col("tree").eqNullSafe(F.col("of")) & (F.shiftright("place", HEIGHT) == F.col("block"))
        witness = F.when(F.col("more").isNull(), F.col("witness")).otherwise(F.concat("witness", "more"))
        met = steps.pop().join(above, same, "left")
        found = met.withColumns({"witness": witness, "root": F.coalesce("top", "root")}).drop("of", "block", "more", "top")
    return found.drop("place", "size")


def build_manifest(rows: DataFrame, leaf: Column, tree: str, order: str, keep: list[str]) -> DataFrame:
    """Every row's leaf with the roots above it: the columns of ``keep``, then leaf, witness, subroot and root.

    ``leaf`` is the row's digest (see :func:`leaf_digest`), ``tree`` the column
    that groups rows, and ``order`` the one that sorts them in their group.
    Nulls form a group of their own and come first; rows that agree in
    ``order`` are sorted by digest.  An empty table has an empty manifest.
    """
    row = F.struct(*[F.col(c) for c in keep]).alias("row")
    leaves = _witnessed(rows.select(row, F.col(tree).cast("string").alias("tree"), F.col(order).alias("order"), leaf.alias("digest")), ["order"])
    groups = leaves.select(F.col("tree").alias("name"), F.col("root").alias("digest")).distinct().withColumn("tree", F.lit(""))
    tops = _looked_up(_witnessed(groups, ["name"]).select("name", F.col("witness").alias("above"), F.col("root").alias("top")))
    found = leaves.join(tops, F.col("tree").eqNullSafe(F.col("name")))
    return found.select(
        "row.*", F.col("digest").alias("leaf"), F.concat("witness", "above").alias("witness"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )


def audit(rows: DataFrame, leaf: Column, tree: str, order: str, copy: str) -> DataFrame:
    """Check a copy of every row against the manifest of the originals.

    ``copy`` is the column with the copy's leaf digest.  Returns the ``order``
    column, leaf, subroot, root, proof_sha256 (digest of the witness),
    folded_root (what the copy and the witness lead to) and verified.
    """
    found = build_manifest(rows, leaf, tree, order, [order, copy]).withColumn("folded_root", folded_root(F.col(copy), F.col("witness")))
    proof = witness_digest(F.col("witness")).alias("proof_sha256")
    return found.select(order, "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
