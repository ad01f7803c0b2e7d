"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

A fingerprint has 64 bits, cut into six blocks.  Two fingerprints that differ
in at most four bits agree in two blocks at least, so they meet in one of
fifteen shards, one for each pair of blocks and its value.  A shard's
fingerprints form BK-trees: a child hangs from its parent by the number of
bits in which they differ, and a search within r bits follows only the edges
from d - r to d + r.  Shards too large for one tree become several trees, and
each pair of trees is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.llm.components import smallest_reachable
from dockwise.llm.text import durable, whole_text

# Six blocks of the 64 bits: first bit and width.
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
MAX_BITS = len(BLOCKS) - 2
TREE_SIZE = 4096
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of a UTF-8 text: bit by bit the majority of its shingles' XXH64 hashes, 0 for a text without words."""
    found = text.lower().split()  # of bytes: lower-cases A-Z only and splits at ASCII white space only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(shingle)))) if len(found) >= shingle else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.dtype(">u8"))
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, code) of every document; ``code`` holds the fingerprint's bits as a long.  A null text is empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(text, shingle) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    texts = docs.select("doc_id", whole_text().cast("binary").alias("text"))
    return texts.mapInArrow(hashed, "doc_id long, code long")


class BKTrees:
    """Many BK-trees built side by side; ``group`` tells which tree a code belongs to."""

    def __init__(self, group: np.ndarray, codes: np.ndarray):
        self.codes = codes
        edge_keys, children = [], []
        place = np.arange(len(codes))
        branch = group.astype(np.int64)
        parents: np.ndarray | None = None
        while len(place):
            # The first code of each branch becomes its node; the others go below it, by their distance.
            branches, first, inverse = np.unique(branch, return_index=True, return_inverse=True)
            nodes = place[first]
            if parents is None:
                self.groups, self.roots = branches, nodes
            else:
                edge_keys.append(branches)
                children.append(nodes)
            below = np.ones(len(place), bool)
            below[first] = False
            parents = nodes[inverse][below]
            place = place[below]
            branch = parents * 65 + np.bitwise_count(codes[parents] ^ codes[place])
        keys = np.concatenate([np.empty(0, np.int64), *edge_keys])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.children = np.concatenate([np.empty(0, np.int64), *children])[order]

    def within(self, group: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, place of a code) of the group's tree that differ in at most ``radius`` bits."""
        at = np.minimum(np.searchsorted(self.groups, group), len(self.groups) - 1)
        query = np.flatnonzero(self.groups[at] == group)
        node = self.roots[at[query]]
        found = []
        while len(query):
            distance = np.bitwise_count(self.codes[node] ^ codes[query]).astype(np.int64)
            hit = distance <= radius
            found.append((query[hit], node[hit]))
            low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), side="right")
            edges = high - low
            query = np.repeat(query, edges)
            node = self.children[np.repeat(low - np.cumsum(edges) + edges, edges) + np.arange(edges.sum())]
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (query, node)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the linked places, and all that shares their labels, the smallest label."""
    while len(a):
        left, right = labels[a], labels[b]
        apart = left != right
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels[:] = shorter


def tree_links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links (a, b) that join all documents of a tree pair that similar fingerprints connect.

    ``rows``: tree (number of the tree pair), searches (the row only searches),
    code and doc.  One link per document at most, whatever the number of similar pairs.
    """
    rows = rows.sort_values(["tree", "doc"], ignore_index=True)
    tree = np.unique(rows["tree"].to_numpy(), return_inverse=True)[1]
    codes, doc = rows["code"].to_numpy().view(np.uint64), rows["doc"].to_numpy()
    searches, alone = rows["searches"].to_numpy(), rows["alone"].to_numpy()
    held = np.flatnonzero(~searches)
    trees = BKTrees(tree[held], codes[held])
    asking = np.flatnonzero(searches | alone)
    labels = np.arange(len(rows))
    # So many searches at a time that their visits fit in memory, even if each one sees its whole tree.
    visits = np.cumsum(np.bincount(tree[held], minlength=tree.max() + 1)[tree[asking]])
    for part in np.split(asking, np.flatnonzero(np.diff(visits // _PAIRS_AT_ONCE)) + 1):
        query, node = trees.within(tree[part], codes[part], radius)
        _merge(labels, part[query], held[node])
    linked = labels != np.arange(len(rows))
    return pd.DataFrame({"a": doc[linked], "b": doc[labels[linked]]})


def _shards(code: Column) -> Column:
    """One shard number for every pair of blocks with their values."""
    part = lambda block: F.shiftrightunsigned(code, block[0]).bitwiseAND((1 << block[1]) - 1)
    return F.array(
        *[
            F.lit(k << 22).cast("long") + F.shiftleft(part(one), 11) + part(two)
            for k, (one, two) in enumerate(combinations(BLOCKS, 2))
        ]
    )


def similar_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between documents of ``codes`` (doc, code; each code once) that connect all within ``radius`` bits."""
    if not 0 <= radius <= MAX_BITS:
        raise ValueError(f"the shards find up to {MAX_BITS} differing bits, not {radius}")
    sharded = codes.select("doc", "code", F.explode(_shards(F.col("code"))).alias("shard"))
    crowded = sharded.groupBy("shard").count().where("count > 1")
    trees = F.ceil(F.col("count") / TREE_SIZE).cast("int")
    home = F.pmod(F.xxhash64("code"), F.col("trees")).cast("int")
    placed = sharded.join(crowded, "shard").select("doc", "code", "shard", trees.alias("trees")).withColumn("home", home)
    # A code is held by its own tree and meets every other tree of its shard once.
    pairs = placed.select(
        "doc", "code", "shard", "home", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("other")
    ).select(
        "doc",
        "code",
        F.xxhash64("shard", F.least("home", "other"), F.greatest("home", "other")).alias("tree"),
        (F.col("home") > F.col("other")).alias("searches"),
        (F.col("home") == F.col("other")).alias("alone"),
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size < 100_000:
                continue
            rows = pd.concat(waiting)
            last = rows["tree"].to_numpy() == rows["tree"].iloc[-1]  # its tree may go on in the next batch
            if not last.all():
                yield tree_links(rows[~last], radius)
            waiting, size = [rows[last]], int(last.sum())
        if size:
            yield tree_links(pd.concat(waiting), radius)

    return pairs.repartition("tree").sortWithinPartitions("tree").mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and group of every document of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable over fingerprints that differ in at most ``radius`` bits.
    Null and empty texts share fingerprint zero.  Repeated rows stay repeated;
    a row without an id gets its fingerprint and no component.
    """
    marked = durable(fingerprints(docs, shingle))
    codes = durable(marked.where("doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("doc")))
    groups = smallest_reachable(similar_links(codes, radius))
    # Same-text copies share a code, so the joins are between codes, not documents.
    named = codes.join(groups, codes["doc"] == groups["node"], "left").select(
        "code", F.coalesce("component", "doc").alias("component_id")
    )
    return marked.join(named, "code", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with their own columns, of each near-duplicate group only the document with the smallest id.

    Repeated rows of that document are copies too: one of them stays.  Rows
    without an id cannot be told apart and all stay.
    """
    copies = near_duplicates(docs, shingle, radius).where("doc_id > component_id").select(F.col("doc_id").alias("key"))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("key"),
        F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("unnamed"),
    )
    return rows.join(copies, "key", "left_anti").dropDuplicates(["key", "unnamed"]).select("row.*")
